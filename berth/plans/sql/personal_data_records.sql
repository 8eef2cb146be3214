-- Which records of which log are about each account; how a record is written out is left open.
WITH g AS (
GATE_REQUESTS_STATEMENT
), r AS (
  SELECT uid, 'user_writes' AS source, seq, ts FROM user_writes
  UNION ALL SELECT uid, 'booking_forms', seq, ts FROM booking_forms
  UNION ALL SELECT uid, 'payment_attempts', seq, ts FROM payment_attempts
  UNION ALL SELECT uid, 'auth_events', seq, ts FROM auth_events
  UNION ALL SELECT uid, 'contact_messages', seq, ts FROM contact_messages
  UNION ALL SELECT uid, 'page_requests', seq, ts FROM g
  UNION ALL SELECT a.uid, 'signup_attempts', s.seq, s.ts FROM signup_attempts s JOIN accounts a ON lower(a.email) = lower(s.email)
)
SELECT DISTINCT r.uid, r.source, r.seq, r.ts FROM r JOIN accounts USING (uid) WHERE r.seq IS NOT NULL

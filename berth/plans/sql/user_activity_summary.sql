-- One line per account with its state flags and activity counts.
WITH st AS (
REPLAY_USER_STATE
), s AS (
SCREEN_PAYMENTS_STATEMENT
), p AS (SELECT uid, count(*) AS payments, count(*) FILTER (WHERE outcome = 'accepted') AS accepted FROM s GROUP BY uid),
a AS (
  SELECT uid, count(*) AS sign_ins, count(DISTINCT client_id) AS clients
  FROM (SELECT DISTINCT * FROM auth_events) WHERE action = 'sign_in' AND uid IS NOT NULL GROUP BY uid
), m AS (SELECT uid, count(*) AS messages FROM (SELECT DISTINCT * FROM contact_messages) WHERE uid IS NOT NULL GROUP BY uid)
SELECT x.uid,
  coalesce(st.booking_seq IS NOT NULL, false) AS has_booking,
  coalesce(st.card_seq IS NOT NULL, false) AS has_card,
  coalesce(st.confirmation_number IS NOT NULL, false) AS has_confirmation,
  CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, CAST(coalesce(p.accepted, 0) AS BIGINT) AS accepted,
  CAST(coalesce(a.sign_ins, 0) AS BIGINT) AS sign_ins, CAST(coalesce(a.clients, 0) AS BIGINT) AS clients,
  CAST(coalesce(m.messages, 0) AS BIGINT) AS messages
FROM accounts x
LEFT JOIN st ON st.uid = x.uid LEFT JOIN p ON p.uid = x.uid LEFT JOIN a ON a.uid = x.uid LEFT JOIN m ON m.uid = x.uid

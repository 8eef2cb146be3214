-- Each contact message with the sender's booking, card, payment and page from records below its seq.
WITH m AS (
  SELECT DISTINCT c.seq, c.uid, c.message FROM contact_messages c JOIN accounts USING (uid)
), v AS (
VALID_WRITES
), s AS (
  SELECT m.seq, coalesce(max(v.seq) FILTER (v.kind = 'signup'), -1) AS signup_seq,
    max(v.seq) FILTER (v.kind = 'booking') AS booking_seq, max(v.seq) FILTER (v.kind = 'card') AS card_seq,
    arg_max(v.booking, v.seq) FILTER (v.kind = 'booking') AS booking
  FROM m LEFT JOIN v ON v.uid = m.uid AND v.seq < m.seq GROUP BY m.seq
), x AS (
SCREEN_PAYMENTS_STATEMENT
), p AS (
  SELECT m.seq, arg_max(x.outcome, x.seq) AS outcome, arg_max(x.ts, x.seq) AS ts
  FROM m JOIN x ON x.uid = m.uid AND x.seq < m.seq GROUP BY m.seq
), g AS (
GATE_REQUESTS_STATEMENT
), l AS (
  SELECT m.seq, arg_max(g.page, g.seq) AS page FROM m JOIN g ON g.uid = m.uid AND g.seq < m.seq GROUP BY m.seq
)
SELECT m.seq, m.uid, m.message,
  CASE WHEN booking_seq > signup_seq THEN booking['destination'] END AS destination,
  CASE WHEN booking_seq > signup_seq THEN booking['start_date'] END AS start_date,
  coalesce(card_seq > signup_seq, false) AS has_card,
  p.outcome AS payment_outcome, p.ts AS payment_ts, l.page AS last_page
FROM m JOIN s USING (seq) LEFT JOIN p USING (seq) LEFT JOIN l USING (seq)

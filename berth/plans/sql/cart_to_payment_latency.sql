-- Per destination: signed-in passenger-page loads, those paid before the account's next load, and the median delay.
WITH g AS (
GATE_REQUESTS_STATEMENT
), d AS (
DECODE_SELECTIONS_STATEMENT
), l AS (
  SELECT g.uid, g.seq, g.ts, d.destination, lead(g.seq) OVER (PARTITION BY g.uid ORDER BY g.seq) AS next_seq
  FROM g JOIN d USING (seq) WHERE g.page = 'passenger.html' AND g.uid IS NOT NULL
), a AS (
  SELECT l.seq, l.ts, l.destination, arg_min(p.ts, p.seq) AS paid_ts
  FROM l LEFT JOIN payment_attempts p ON p.uid = l.uid AND p.seq > l.seq AND (l.next_seq IS NULL OR p.seq < l.next_seq)
  GROUP BY ALL
)
SELECT destination, CAST(count(*) AS BIGINT) AS loads, CAST(count(paid_ts) AS BIGINT) AS attempted,
  median(CAST(epoch_us(paid_ts) - epoch_us(ts) AS DOUBLE)) / 1e6 AS median_seconds
FROM a GROUP BY destination

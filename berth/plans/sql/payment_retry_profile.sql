-- Attempts and failures before each user's first accepted card.
WITH s AS (
SCREEN_PAYMENTS_STATEMENT
), f AS (
  SELECT uid, min(seq) FILTER (WHERE outcome = 'accepted') AS acc_seq, min(seq) AS first_seq FROM s GROUP BY uid
)
SELECT f.uid, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE s.outcome <> 'accepted') AS BIGINT) AS failures,
  max(s.ts) FILTER (WHERE s.seq = f.acc_seq) AS first_accepted_ts,
  CASE WHEN f.acc_seq IS NOT NULL THEN CAST(count(*) FILTER (WHERE s.outcome <> 'accepted' AND s.seq < f.acc_seq) AS BIGINT) END
    AS failures_before_accept,
  CAST(floor((epoch_us(max(s.ts) FILTER (WHERE s.seq = f.acc_seq)) - epoch_us(max(s.ts) FILTER (WHERE s.seq = f.first_seq)))
        / 1000000.0) AS BIGINT) AS seconds_to_accept
FROM s JOIN f USING (uid)
GROUP BY f.uid, f.acc_seq

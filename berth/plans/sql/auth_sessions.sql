-- Each sign-in, ended by the same browser's next auth event.
WITH a AS (SELECT DISTINCT seq, ts, client_id, action, uid FROM auth_events),
n AS (
  SELECT *, lead(seq) OVER w AS end_seq, lead(ts) OVER w AS end_ts, lead(action) OVER w AS ended_by
  FROM a WINDOW w AS (PARTITION BY client_id ORDER BY seq)
)
SELECT seq AS start_seq, client_id, uid, ts AS start_ts, end_seq, end_ts, ended_by,
  CAST(floor((epoch_us(end_ts) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM n WHERE action = 'sign_in'

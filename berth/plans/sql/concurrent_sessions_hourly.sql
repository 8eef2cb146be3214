-- Sessions open at some point of each UTC hour between the first sign-in and the last auth event.
WITH s AS (
AUTH_SESSIONS_STATEMENT
), h AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('hour', min(start_ts)) FROM s),
    (SELECT date_trunc('hour', max(ts)) FROM auth_events), INTERVAL 1 HOUR)) AS hour
)
SELECT h.hour, CAST(count(s.start_seq) AS BIGINT) AS sessions
FROM h LEFT JOIN s ON s.start_ts < h.hour + INTERVAL 1 HOUR AND (s.end_ts IS NULL OR s.end_ts > h.hour)
GROUP BY h.hour

-- Visits: a new one starts at a browser's first load or after more than 30 idle minutes.
WITH r AS (
PAGE_REQUESTS_PARSED
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY client_id ORDER BY seq)
), s AS (SELECT *, sum(new) OVER (PARTITION BY client_id ORDER BY seq) AS k FROM g)
SELECT min(seq) AS session_seq, client_id, min(ts) AS start_ts, max(ts) AS end_ts,
  CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT page) AS BIGINT) AS pages
FROM s GROUP BY client_id, k

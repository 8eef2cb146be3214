-- Valid writes and distinct users per UTC day and kind.
WITH v AS (
VALID_WRITES
)
SELECT CAST(ts AS DATE) AS day, kind, CAST(count(*) AS BIGINT) AS writes, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM v GROUP BY 1, 2

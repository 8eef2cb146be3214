-- Daily card attempts per screening outcome with distinct users.
WITH s AS (
SCREEN_PAYMENTS_STATEMENT
)
SELECT CAST(ts AS DATE) AS day, outcome, CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM s GROUP BY 1, 2

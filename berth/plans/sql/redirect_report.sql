-- Daily requests per page by gate outcome.
WITH g AS (
GATE_REQUESTS_STATEMENT
)
SELECT CAST(ts AS DATE) AS day, page, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE outcome = 'allow') AS BIGINT) AS allowed,
  CAST(count(*) FILTER (WHERE outcome = 'redirect') AS BIGINT) AS redirected,
  CAST(count(*) FILTER (WHERE outcome = 'ungated') AS BIGINT) AS ungated
FROM g GROUP BY 1, 2

-- Daily sign-up attempts per verdict with distinct browsers.
WITH v AS (
ADMIT_SIGNUPS_STATEMENT
)
SELECT CAST(v.ts AS DATE) AS day, v.verdict, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(DISTINCT a.client_id) AS BIGINT) AS clients
FROM v JOIN signup_attempts a USING (seq) GROUP BY 1, 2

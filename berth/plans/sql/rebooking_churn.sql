-- Users with two or more booking versions and how much they varied.
WITH h AS (
BOOKING_HISTORY_STATEMENT
)
SELECT uid, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT destination) AS BIGINT) AS destinations,
  CAST(count(DISTINCT (start_date, end_date)) AS BIGINT) AS sailings,
  CAST(count(*) FILTER (WHERE ended_by = 'signup') AS BIGINT) AS reset_by_signup
FROM h GROUP BY uid HAVING count(*) >= 2

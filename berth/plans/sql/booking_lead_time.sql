-- Days from booking write to departure per catalog destination.
WITH v AS (
VALID_WRITES
), b AS (
  SELECT booking['destination'] AS destination,
    CASE WHEN regexp_full_match(booking['start_date'], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(booking['start_date'], '%m/%d/%Y') AS DATE) END AS sd, CAST(ts AS DATE) AS d
  FROM v WHERE kind = 'booking'
)
SELECT destination, CAST(count(*) AS BIGINT) AS writes, CAST(min(sd - d) AS INT) AS min_lead_days,
  CAST(max(sd - d) AS INT) AS max_lead_days, avg(sd - d) AS avg_lead_days
FROM b WHERE sd IS NOT NULL AND destination IN (SELECT destination FROM destinations) GROUP BY destination

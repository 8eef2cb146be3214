-- Accounts per creation week, how many booked, and days from creation to the first booking write.
WITH v AS (
VALID_WRITES
), f AS (SELECT uid, arg_min(ts, seq) AS first_ts FROM v WHERE kind = 'booking' GROUP BY uid),
a AS (
  SELECT x.uid, CAST(x.created_at AS DATE) AS created, CAST(f.first_ts AS DATE) AS booked_on
  FROM accounts x LEFT JOIN f USING (uid)
)
SELECT CAST(date_trunc('week', created) AS DATE) AS week, CAST(count(*) AS BIGINT) AS accounts,
  CAST(count(booked_on) AS BIGINT) AS booked, avg(booked_on - created) AS avg_days_to_booking,
  CAST(min(booked_on - created) AS INT) AS min_days, CAST(max(booked_on - created) AS INT) AS max_days
FROM a GROUP BY 1

-- Each month's three most booked destinations over every valid booking write.
WITH v AS (
VALID_WRITES
), c AS (
  SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month, booking['destination'] AS destination,
    count(*) AS bookings
  FROM v WHERE kind = 'booking' GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY bookings DESC, destination ASC) AS rank FROM c)
SELECT month, CAST(rank AS INT) AS rank, destination, CAST(bookings AS BIGINT) AS bookings FROM r WHERE rank <= 3

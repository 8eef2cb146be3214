-- The twenty most loaded complete passenger-page selections.
WITH s AS (
DECODE_SELECTIONS_STATEMENT
), c AS (
  SELECT destination, start_date, end_date, room_type, room_price, count(*) AS requests
  FROM s WHERE complete GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, destination ASC NULLS FIRST, start_date ASC NULLS FIRST,
         end_date ASC NULLS FIRST, room_type ASC NULLS FIRST, room_price ASC NULLS FIRST) AS INT) AS rank,
  destination, start_date, end_date, room_type, room_price, CAST(requests AS BIGINT) AS requests
FROM c
ORDER BY rank LIMIT 20

-- Passenger-page loads whose price token differs from the chosen room's list price.
WITH s AS (
DECODE_SELECTIONS_STATEMENT
)
SELECT s.seq, s.client_id, s.room_type, s.room_price, TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2)) AS list_price
FROM s JOIN rooms r ON r.room_type = s.room_type
WHERE s.page = 'passenger.html'
  AND (s.room_price IS NULL OR s.room_price <> TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2)))

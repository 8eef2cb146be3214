-- Current bookings checked against destinations, sailings and rooms.
WITH st AS (
REPLAY_USER_STATE
), b AS (
  SELECT uid, booking_destination AS destination, booking_start_date AS sd, booking_end_date AS ed,
    replace(booking_room_type, '%20', ' ') AS room_type,
    CASE WHEN regexp_full_match(booking_room_price, '\$[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(substr(booking_room_price, 2) AS DECIMAL(10,2)) END AS price
  FROM st WHERE booking_seq IS NOT NULL
)
SELECT b.uid, b.destination, d.label, d.port,
  CASE WHEN s.sailing_id IS NOT NULL THEN CAST(try_strptime(s.start_date, '%m/%d/%Y') AS DATE) END AS start_date,
  CASE WHEN s.sailing_id IS NOT NULL THEN CAST(try_strptime(s.end_date, '%m/%d/%Y') AS DATE) END AS end_date,
  CAST(date_diff('day', CAST(try_strptime(s.start_date, '%m/%d/%Y') AS DATE),
                 CAST(try_strptime(s.end_date, '%m/%d/%Y') AS DATE)) AS INT) AS nights,
  b.room_type, TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2)) AS list_price, b.price,
  d.destination IS NULL AS unknown_destination, s.sailing_id IS NULL AS unknown_sailing,
  r.room_id IS NULL AS unknown_room,
  r.room_id IS NOT NULL AND (b.price IS NULL OR b.price <> TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2))) AS price_mismatch
FROM b
LEFT JOIN destinations d ON d.destination = b.destination
LEFT JOIN sailings s ON s.start_date = b.sd AND s.end_date = b.ed
LEFT JOIN rooms r ON r.room_type = b.room_type

-- Cart of every user with a current booking; only the first two '%20' of
-- the room name become spaces.
WITH st AS (
REPLAY_USER_STATE
)
SELECT uid, booking_destination AS destination,
  CASE WHEN booking_room_type IS NULL THEN NULL
       ELSE array_to_string(
         CASE WHEN len(string_split(booking_room_type, '%20')) <= 3 THEN string_split(booking_room_type, '%20')
              ELSE list_concat(string_split(booking_room_type, '%20')[1:2],
                               [array_to_string(string_split(booking_room_type, '%20')[3:], '%20')]) END,
         ' ') END AS room,
  booking_room_price AS price,
  booking_start_date || ' to ' || booking_end_date AS dates
FROM st WHERE booking_seq IS NOT NULL

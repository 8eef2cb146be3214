-- Bookings, travellers and list-price revenue per matched destination, sailing and room.
WITH st AS (
REPLAY_USER_STATE
), b AS (
  SELECT st.uid, d.destination, s.sailing_id, r.room_id, TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2)) AS price,
    1 + CASE WHEN coalesce(booking_p2_first_name, '') <> '' OR coalesce(booking_p2_last_name, '') <> ''
        OR coalesce(booking_p2_dob, '') <> '' OR coalesce(booking_p2_city, '') <> ''
        OR coalesce(booking_p2_state, '') <> '' OR coalesce(booking_p2_zip, '') <> ''
        OR coalesce(booking_p2_email, '') <> '' OR coalesce(booking_p2_phone_number, '') <> '' THEN 1 ELSE 0 END AS pax
  FROM st
  JOIN destinations d ON d.destination = st.booking_destination
  JOIN sailings s ON s.start_date = st.booking_start_date AND s.end_date = st.booking_end_date
  JOIN rooms r ON r.room_type = replace(st.booking_room_type, '%20', ' ')
  WHERE st.booking_seq IS NOT NULL
)
SELECT destination, sailing_id, room_id, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(pax) AS BIGINT) AS passengers,
  CAST(sum(price) AS DECIMAL(20,2)) AS list_revenue
FROM b GROUP BY 1, 2, 3

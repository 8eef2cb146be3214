-- Bookings and travellers per departure port and sailing date.
WITH st AS (
REPLAY_USER_STATE
), b AS (
  SELECT d.port, CAST(try_strptime(s.start_date, '%m/%d/%Y') AS DATE) AS start_date,
    1 + CASE WHEN coalesce(booking_p2_first_name, '') <> '' OR coalesce(booking_p2_last_name, '') <> ''
        OR coalesce(booking_p2_dob, '') <> '' OR coalesce(booking_p2_city, '') <> ''
        OR coalesce(booking_p2_state, '') <> '' OR coalesce(booking_p2_zip, '') <> ''
        OR coalesce(booking_p2_email, '') <> '' OR coalesce(booking_p2_phone_number, '') <> '' THEN 1 ELSE 0 END AS pax
  FROM st
  JOIN destinations d ON d.destination = st.booking_destination
  JOIN sailings s ON s.start_date = st.booking_start_date AND s.end_date = st.booking_end_date
  WHERE st.booking_seq IS NOT NULL
)
SELECT port, start_date, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(pax) AS BIGINT) AS passengers FROM b GROUP BY 1, 2

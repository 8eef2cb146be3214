-- Every level of the revenue cube, each from the bookings themselves.
WITH st AS (
REPLAY_USER_STATE
), sold AS (
  SELECT st.uid, d.port, CAST(date_trunc('month', CAST(try_strptime(s.start_date, '%m/%d/%Y') AS DATE)) AS DATE) AS month, r.room_type,
    TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2)) AS price
  FROM st
  JOIN destinations d ON d.destination = st.booking_destination
  JOIN sailings s ON s.start_date = st.booking_start_date AND s.end_date = st.booking_end_date
  JOIN rooms r ON r.room_type = replace(st.booking_room_type, '%20', ' ')
  WHERE st.booking_seq IS NOT NULL AND st.card_seq IS NOT NULL AND st.confirmation_number IS NOT NULL
    AND st.confirm_seq > st.booking_seq AND try_strptime(s.start_date, '%m/%d/%Y') IS NOT NULL
), levels AS (
  SELECT port, month, room_type, count(*) AS bookings, CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM sold GROUP BY CUBE (port, month, room_type)
), people AS (
NAMED_TRAVELLERS
)
SELECT l.port, l.month, l.room_type, CAST(l.bookings AS BIGINT) AS bookings,
  (SELECT CAST(count(DISTINCT (p.first, p.last, p.dob)) AS BIGINT) FROM sold x JOIN people p ON p.uid = x.uid
   WHERE (l.port IS NULL OR x.port = l.port) AND (l.month IS NULL OR x.month = l.month) AND (l.room_type IS NULL OR x.room_type = l.room_type)) AS travellers,
  l.revenue
FROM levels l WHERE l.bookings > 0

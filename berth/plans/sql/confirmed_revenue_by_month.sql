-- List-price revenue of paid bookings confirmed after booking, by sailing month.
WITH st AS (
REPLAY_USER_STATE
)
SELECT CAST(date_trunc('month', CAST(try_strptime(s.start_date, '%m/%d/%Y') AS DATE)) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS bookings, CAST(sum(TRY_CAST(substr(r.room_price, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM st
JOIN destinations d ON d.destination = st.booking_destination
JOIN sailings s ON s.start_date = st.booking_start_date AND s.end_date = st.booking_end_date
JOIN rooms r ON r.room_type = replace(st.booking_room_type, '%20', ' ')
WHERE st.booking_seq IS NOT NULL AND st.card_seq IS NOT NULL AND st.confirmation_number IS NOT NULL
  AND st.confirm_seq > st.booking_seq
GROUP BY 1

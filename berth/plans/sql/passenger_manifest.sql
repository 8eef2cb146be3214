-- Travellers of current bookings; slot 2 only when one of its fields is filled.
WITH st AS (
REPLAY_USER_STATE
)
SELECT uid, 1 AS slot, booking_p1_first_name AS first_name, booking_p1_last_name AS last_name,
  booking_p1_dob AS dob, booking_p1_city AS city, booking_p1_state AS state, booking_p1_zip AS zip,
  booking_p1_email AS email, booking_p1_phone_number AS phone_number,
  booking_destination AS destination, booking_start_date AS start_date, booking_end_date AS end_date
FROM st WHERE booking_seq IS NOT NULL
UNION ALL
SELECT uid, 2, booking_p2_first_name, booking_p2_last_name, booking_p2_dob, booking_p2_city, booking_p2_state,
  booking_p2_zip, booking_p2_email, booking_p2_phone_number, booking_destination, booking_start_date, booking_end_date
FROM st WHERE booking_seq IS NOT NULL
  AND (coalesce(booking_p2_first_name, '') <> '' OR coalesce(booking_p2_last_name, '') <> ''
    OR coalesce(booking_p2_dob, '') <> '' OR coalesce(booking_p2_city, '') <> ''
    OR coalesce(booking_p2_state, '') <> '' OR coalesce(booking_p2_zip, '') <> ''
    OR coalesce(booking_p2_email, '') <> '' OR coalesce(booking_p2_phone_number, '') <> '')

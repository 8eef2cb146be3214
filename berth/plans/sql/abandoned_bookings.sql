-- Current bookings with no card, or no confirmation issued after the booking.
WITH st AS (
REPLAY_USER_STATE
)
SELECT uid,
  CASE WHEN card_seq IS NULL THEN 'no_card' ELSE 'no_confirmation' END AS stage,
  booking_seq, booking_destination AS destination, booking_start_date AS start_date
FROM st
WHERE booking_seq IS NOT NULL
  AND (card_seq IS NULL OR confirmation_number IS NULL OR confirm_seq < booking_seq)

-- Current bookings whose card was stored before the booking.
WITH st AS (
REPLAY_USER_STATE
)
SELECT uid, booking_seq, card_seq, card_brand, card_last4, booking_destination AS destination,
  booking_start_date AS start_date
FROM st WHERE booking_seq IS NOT NULL AND card_seq IS NOT NULL AND card_seq < booking_seq

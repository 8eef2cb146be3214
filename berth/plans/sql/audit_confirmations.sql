-- Confirmation numbers that are shared, lack a booking or card, or predate the booking.
WITH st AS (
REPLAY_USER_STATE
), h AS (
  SELECT *, count(*) OVER (PARTITION BY confirmation_number) AS holders FROM st WHERE confirmation_number IS NOT NULL
)
SELECT uid, confirmation_number, CAST(holders AS BIGINT) AS holders, holders > 1 AS shared,
  booking_seq IS NULL AS no_booking, card_seq IS NULL AS no_card, coalesce(booking_seq > confirm_seq, false) AS stale
FROM h
WHERE holders > 1 OR booking_seq IS NULL OR card_seq IS NULL OR coalesce(booking_seq > confirm_seq, false)

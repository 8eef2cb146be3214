-- The document of each distinct non-empty key the payment page was loaded with.
WITH r AS (
PAGE_REQUESTS_PARSED
), k AS (SELECT DISTINCT q AS key FROM r WHERE page = 'payment.html' AND q IS NOT NULL AND q <> ''),
st AS (
REPLAY_USER_STATE
)
SELECT k.key, st.uid IS NOT NULL AS found, st.first_name,
  coalesce(st.booking_seq IS NOT NULL, false) AS has_booking, coalesce(st.card_seq IS NOT NULL, false) AS has_card
FROM k LEFT JOIN st ON st.uid = k.key

-- Attempts, valid numbers and accepted payments per brand, all four brands listed.
WITH s AS (
SCREEN_PAYMENTS_STATEMENT
)
SELECT b.brand, CAST(count(s.seq) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE s.number_valid) AS BIGINT) AS valid_numbers,
  CAST(count(*) FILTER (WHERE s.outcome = 'accepted') AS BIGINT) AS accepted
FROM (VALUES ('visa'), ('mastercard'), ('amex'), ('other')) b(brand) LEFT JOIN s ON s.brand = b.brand
GROUP BY b.brand

-- Card screening: the first failing check (owner, number, CVV), brand and last four digits.
WITH p AS (
  SELECT seq, uid, ts, owner, cvv, regexp_replace(card_number, '[ -]', '', 'g') AS num FROM payment_attempts
), b AS (
  SELECT *,
    CASE WHEN regexp_matches(num, '^4') THEN 'visa'
         WHEN regexp_matches(num, '^3[47]') THEN 'amex'
         WHEN regexp_matches(num, '^(5[1-5]|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)') THEN 'mastercard'
         ELSE 'other' END AS brand,
    list_sum(list_transform(range(length(num)), lambda i:
      CASE WHEN i % 2 = 1
           THEN CASE WHEN 2 * TRY_CAST(substr(reverse(num), i + 1, 1) AS INT) > 9
                     THEN 2 * TRY_CAST(substr(reverse(num), i + 1, 1) AS INT) - 9
                     ELSE 2 * TRY_CAST(substr(reverse(num), i + 1, 1) AS INT) END
           ELSE TRY_CAST(substr(reverse(num), i + 1, 1) AS INT) END)) AS digit_sum
  FROM p
), v AS (
  SELECT *,
    coalesce(regexp_full_match(num, '[0-9]+') AND digit_sum % 10 = 0
      AND CASE brand WHEN 'visa' THEN length(num) IN (13, 16, 19) WHEN 'amex' THEN length(num) = 15
                     WHEN 'mastercard' THEN length(num) = 16 ELSE length(num) BETWEEN 12 AND 19 END, false) AS number_valid,
    coalesce(regexp_full_match(cvv, '[0-9]{3,4}'), false) AS cvv_valid,
    length(owner) + length(regexp_replace(owner, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS owner_units
  FROM b
)
SELECT seq, uid, ts, brand, CASE WHEN number_valid THEN right(num, 4) END AS last4, number_valid, cvv_valid,
  CASE WHEN owner IS NULL OR owner_units < 5 THEN 'Wrong name'
       WHEN NOT number_valid THEN 'Wrong card number'
       WHEN NOT cvv_valid THEN 'Wrong CVV' ELSE 'accepted' END AS outcome
FROM v

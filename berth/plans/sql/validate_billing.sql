-- Failed fields of each billing address (lengths in UTF-16 code units).
WITH b AS (
  SELECT seq, uid, billing['street_address'] AS st, billing['city'] AS city, billing['zipcode'] AS zip,
    billing['email'] AS email
  FROM payment_attempts WHERE billing IS NOT NULL
), u AS (
  SELECT *,
    length(st) + length(regexp_replace(st, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS st_n,
    length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS city_n,
    length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS email_n
  FROM b
), l AS (
  SELECT seq, uid, list_filter([
    CASE WHEN st IS NULL OR st = '' OR st_n > 45 THEN 'street_address' END,
    CASE WHEN city IS NULL OR city = '' OR city_n > 20 THEN 'city' END,
    CASE WHEN zip IS NULL OR zip = '' OR NOT regexp_full_match(zip, '[0-9]{1,5}') THEN 'zipcode' END,
    CASE WHEN email IS NULL OR email = '' OR email_n > 40 OR NOT regexp_full_match(email, '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*') THEN 'email' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM u
)
SELECT seq, uid, failed, len(failed) = 0 AS valid FROM l

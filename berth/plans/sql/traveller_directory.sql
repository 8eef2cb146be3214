-- Distinct travellers of current bookings by trimmed, lower-cased name and trimmed birth date.
WITH m AS (
PASSENGER_MANIFEST_STATEMENT
), n AS (
  SELECT uid, destination,
    lower(regexp_replace(first_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS first,
    lower(regexp_replace(last_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS last,
    regexp_replace(dob, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS dob
  FROM m
)
SELECT first, last, dob, CAST(count(*) AS BIGINT) AS bookings, CAST(count(DISTINCT uid) AS BIGINT) AS users,
  CAST(count(DISTINCT destination) AS BIGINT) AS destinations
FROM n WHERE first IS NOT NULL AND first <> '' AND last IS NOT NULL AND last <> ''
GROUP BY first, last, dob

-- Manifest rows with names and birth date made comparable, people without a full name left out.
SELECT * FROM (SELECT uid, slot, start_date, end_date,
    lower(regexp_replace(first_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS first,
    lower(regexp_replace(last_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS last,
    regexp_replace(dob, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS dob
  FROM (
PASSENGER_MANIFEST_STATEMENT
)) WHERE first <> '' AND last <> ''

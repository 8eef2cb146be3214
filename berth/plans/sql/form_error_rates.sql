-- How often each checked passenger field fails, over all forms.
WITH v AS (
VALIDATE_PASSENGERS_STATEMENT
), f AS (SELECT unnest(failed) AS field FROM v)
SELECT field, CAST(count(*) AS BIGINT) AS failures, (SELECT CAST(count(*) AS BIGINT) FROM booking_forms) AS forms,
  count(*) / (SELECT count(*) FROM booking_forms) AS rate
FROM f GROUP BY field

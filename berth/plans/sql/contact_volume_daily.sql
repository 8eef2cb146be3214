-- Daily contact messages, distinct senders and empty or blank messages.
WITH m AS (SELECT DISTINCT * FROM contact_messages)
SELECT CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT uid) AS BIGINT) AS senders,
  CAST(count(*) FILTER (WHERE regexp_full_match(message, '[\t\n\x0B\f\r\x{85}\p{Z}]*')) AS BIGINT) AS empty
FROM m GROUP BY 1

-- Normalised contact texts sent by at least two different accounts.
WITH m AS (SELECT DISTINCT * FROM contact_messages WHERE uid IS NOT NULL),
n AS (
  SELECT lower(regexp_replace(regexp_replace(message, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS text, uid, ts FROM m
)
SELECT text, CAST(count(DISTINCT uid) AS BIGINT) AS senders, CAST(count(*) AS BIGINT) AS messages,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM n WHERE text <> '' GROUP BY text HAVING count(DISTINCT uid) >= 2

-- Accounts signed in from at least three browsers.
WITH a AS (SELECT DISTINCT * FROM auth_events WHERE action = 'sign_in' AND uid IS NOT NULL)
SELECT uid, CAST(count(DISTINCT client_id) AS BIGINT) AS clients, CAST(count(*) AS BIGINT) AS sign_ins,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM a GROUP BY uid HAVING count(DISTINCT client_id) >= 3

-- Sign-up verdicts: an attempt is admitted when its address is well formed, no account
-- held it at the attempt's time, and no earlier attempt with the address was admitted.
WITH a AS (
  SELECT seq, ts, email,
    CASE WHEN regexp_full_match(email, '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*') THEN lower(email) END AS email_key
  FROM signup_attempts
), free AS (
  SELECT a.* FROM a
  WHERE a.email_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM accounts x WHERE lower(x.email) = a.email_key AND x.created_at <= a.ts)
)
SELECT a.seq, a.ts, a.email,
  CASE WHEN a.email_key IS NULL THEN 'bad_email'
       WHEN a.seq IN (SELECT f.seq FROM free f WHERE NOT EXISTS (
              SELECT 1 FROM free g WHERE g.email_key = f.email_key AND g.seq < f.seq)) THEN 'ok'
       ELSE 'email_taken' END AS verdict,
  a.email_key
FROM a

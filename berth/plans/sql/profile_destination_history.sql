-- Every destination that the account behind a profile picked after the profile was made.
WITH v AS (
ADMIT_SIGNUPS_STATEMENT
), d AS (
DECODE_SELECTIONS_STATEMENT
), g AS (
GATE_REQUESTS_STATEMENT
)
SELECT d.seq, v.seq AS profile_seq, d.ts, d.destination, lead(d.seq) OVER (PARTITION BY v.seq ORDER BY d.seq) AS valid_until_seq
FROM v JOIN accounts a ON lower(a.email) = lower(v.email) JOIN g ON g.uid = a.uid JOIN d ON d.seq = g.seq
WHERE v.verdict = 'ok' AND d.page = 'dates.html' AND d.destination <> '' AND d.seq > v.seq

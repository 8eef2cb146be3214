-- Every valid booking write with its version and the next booking or signup write of the uid.
WITH v AS (
VALID_WRITES
), bs AS (
  SELECT seq, uid, ts, kind, booking,
    lead(seq) OVER w AS nseq, lead(kind) OVER w AS nkind
  FROM v WHERE kind IN ('booking', 'signup') WINDOW w AS (PARTITION BY uid ORDER BY seq)
), b AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS version FROM bs WHERE kind = 'booking')
SELECT seq, uid, ts, CAST(version AS INT) AS version,
  booking['destination'] AS destination, booking['start_date'] AS start_date, booking['end_date'] AS end_date,
  booking['room_type'] AS room_type, booking['room_price'] AS room_price,
  nseq AS valid_until_seq, nkind AS ended_by, nseq IS NULL AS current
FROM b

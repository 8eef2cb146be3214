-- State rows whose uid equals no account uid, with their valid write counts and kinds.
WITH st AS (
REPLAY_USER_STATE
), v AS (
VALID_WRITES
), o AS (SELECT uid, booking_seq IS NOT NULL AS has_booking FROM st WHERE uid NOT IN (SELECT uid FROM accounts))
SELECT o.uid, CAST(count(*) AS BIGINT) AS writes,
  list_filter(['signup', 'booking', 'card', 'confirm'], lambda k: list_contains(list(v.kind), k)) AS kinds,
  o.has_booking
FROM o JOIN v ON v.uid = o.uid GROUP BY o.uid, o.has_booking

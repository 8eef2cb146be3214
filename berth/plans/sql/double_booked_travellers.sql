-- Travellers of equal names, booked by different users on sailings that overlap.
WITH people AS (
  SELECT n.uid, slot, first, last, dob, CAST(try_strptime(s.start_date, '%m/%d/%Y') AS DATE) AS start, CAST(try_strptime(s.end_date, '%m/%d/%Y') AS DATE) AS finish
  FROM (
NAMED_TRAVELLERS
) n JOIN sailings s ON s.start_date = n.start_date AND s.end_date = n.end_date
)
SELECT a.uid AS uid_a, a.slot AS slot_a, b.uid AS uid_b, b.slot AS slot_b, a.first, a.last, a.start AS start_a, b.start AS start_b,
  coalesce(a.dob = b.dob AND a.dob <> '', false) AS same_dob
FROM people a JOIN people b ON a.first = b.first AND a.last = b.last AND a.uid < b.uid AND a.start < b.finish AND b.start < a.finish

-- Failed fields of each passenger form: passenger one all required, e-mails well formed.
WITH f AS (SELECT seq, uid, booking['passenger_one'] AS p1, booking['passenger_two'] AS p2 FROM booking_forms),
l AS (
  SELECT seq, uid, list_filter([
    CASE WHEN p1['first_name'] IS NULL OR p1['first_name'] = '' THEN 'passenger_one.first_name' END,
    CASE WHEN p1['last_name'] IS NULL OR p1['last_name'] = '' THEN 'passenger_one.last_name' END,
    CASE WHEN p1['dob'] IS NULL OR p1['dob'] = '' THEN 'passenger_one.dob' END,
    CASE WHEN p1['city'] IS NULL OR p1['city'] = '' THEN 'passenger_one.city' END,
    CASE WHEN p1['state'] IS NULL OR p1['state'] = '' THEN 'passenger_one.state' END,
    CASE WHEN p1['zip'] IS NULL OR p1['zip'] = '' THEN 'passenger_one.zip' END,
    CASE WHEN p1['email'] IS NULL OR p1['email'] = '' OR NOT regexp_full_match(p1['email'], '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*')
         THEN 'passenger_one.email' END,
    CASE WHEN p1['phone_number'] IS NULL OR p1['phone_number'] = '' THEN 'passenger_one.phone_number' END,
    CASE WHEN p2['email'] IS NOT NULL AND p2['email'] <> '' AND NOT regexp_full_match(p2['email'], '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*')
         THEN 'passenger_two.email' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM f
)
SELECT seq, uid, failed, len(failed) = 0 AS valid FROM l

-- Current user state: per uid, each group's highest-seq valid write,
-- with groups older than the latest signup cleared.
WITH v AS (
VALID_WRITES
),
s AS (SELECT uid, arg_max(signup, seq) AS signup, max(seq) AS seq FROM v WHERE kind = 'signup' GROUP BY uid),
b AS (SELECT uid, arg_max(booking, seq) AS booking, max(seq) AS seq FROM v WHERE kind = 'booking' GROUP BY uid),
c AS (SELECT uid, arg_max(card, seq) AS card, max(seq) AS seq FROM v WHERE kind = 'card' GROUP BY uid),
k AS (SELECT uid, arg_max(confirmation_number, seq) AS num, max(seq) AS seq FROM v WHERE kind = 'confirm' GROUP BY uid),
u AS (SELECT DISTINCT uid FROM v),
j AS (
  SELECT u.uid, s.signup AS su, s.seq AS signup_seq,
    CASE WHEN s.seq IS NULL OR b.seq > s.seq THEN b.booking END AS bk,
    CASE WHEN s.seq IS NULL OR b.seq > s.seq THEN b.seq END AS booking_seq,
    CASE WHEN s.seq IS NULL OR c.seq > s.seq THEN c.card END AS cd,
    CASE WHEN s.seq IS NULL OR c.seq > s.seq THEN c.seq END AS card_seq,
    CASE WHEN s.seq IS NULL OR k.seq > s.seq THEN k.num END AS confirmation_number,
    CASE WHEN s.seq IS NULL OR k.seq > s.seq THEN k.seq END AS confirm_seq
  FROM u LEFT JOIN s USING (uid) LEFT JOIN b USING (uid) LEFT JOIN c USING (uid) LEFT JOIN k USING (uid)
)
SELECT uid,
  su['first_name'] AS first_name, su['last_name'] AS last_name, signup_seq,
  bk['passenger_one']['first_name'] AS booking_p1_first_name,
  bk['passenger_one']['last_name'] AS booking_p1_last_name,
  bk['passenger_one']['dob'] AS booking_p1_dob,
  bk['passenger_one']['city'] AS booking_p1_city,
  bk['passenger_one']['state'] AS booking_p1_state,
  bk['passenger_one']['zip'] AS booking_p1_zip,
  bk['passenger_one']['email'] AS booking_p1_email,
  bk['passenger_one']['phone_number'] AS booking_p1_phone_number,
  bk['passenger_two']['first_name'] AS booking_p2_first_name,
  bk['passenger_two']['last_name'] AS booking_p2_last_name,
  bk['passenger_two']['dob'] AS booking_p2_dob,
  bk['passenger_two']['city'] AS booking_p2_city,
  bk['passenger_two']['state'] AS booking_p2_state,
  bk['passenger_two']['zip'] AS booking_p2_zip,
  bk['passenger_two']['email'] AS booking_p2_email,
  bk['passenger_two']['phone_number'] AS booking_p2_phone_number,
  bk['destination'] AS booking_destination,
  bk['start_date'] AS booking_start_date,
  bk['end_date'] AS booking_end_date,
  bk['room_type'] AS booking_room_type,
  bk['room_price'] AS booking_room_price,
  bk['email'] AS booking_email,
  booking_seq,
  cd['owner'] AS card_owner, cd['brand'] AS card_brand, cd['last4'] AS card_last4,
  cd['exp_month'] AS card_exp_month, cd['exp_year'] AS card_exp_year,
  card_seq, confirmation_number, confirm_seq
FROM j

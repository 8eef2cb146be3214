-- Valid writes, each seq once, with every payload field as its own column and the UTC day.
WITH v AS (
VALID_WRITES
)
SELECT seq, ts, uid, kind,
  signup['first_name'] AS signup_first_name, signup['last_name'] AS signup_last_name,
  booking['passenger_one']['first_name'] AS booking_p1_first_name,
  booking['passenger_one']['last_name'] AS booking_p1_last_name,
  booking['passenger_one']['dob'] AS booking_p1_dob,
  booking['passenger_one']['city'] AS booking_p1_city,
  booking['passenger_one']['state'] AS booking_p1_state,
  booking['passenger_one']['zip'] AS booking_p1_zip,
  booking['passenger_one']['email'] AS booking_p1_email,
  booking['passenger_one']['phone_number'] AS booking_p1_phone_number,
  booking['passenger_two']['first_name'] AS booking_p2_first_name,
  booking['passenger_two']['last_name'] AS booking_p2_last_name,
  booking['passenger_two']['dob'] AS booking_p2_dob,
  booking['passenger_two']['city'] AS booking_p2_city,
  booking['passenger_two']['state'] AS booking_p2_state,
  booking['passenger_two']['zip'] AS booking_p2_zip,
  booking['passenger_two']['email'] AS booking_p2_email,
  booking['passenger_two']['phone_number'] AS booking_p2_phone_number,
  booking['destination'] AS booking_destination, booking['start_date'] AS booking_start_date,
  booking['end_date'] AS booking_end_date, booking['room_type'] AS booking_room_type,
  booking['room_price'] AS booking_room_price, booking['email'] AS booking_email,
  card['owner'] AS card_owner, card['brand'] AS card_brand, card['last4'] AS card_last4,
  card['exp_month'] AS card_exp_month, card['exp_year'] AS card_exp_year,
  confirmation_number, CAST(ts AS DATE) AS day
FROM v

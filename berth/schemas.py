"""Fixed schemas of the raw tables and of the user state.

Every reader passes one of these to ``spark.read.schema(..)`` so no job ever
infers a schema from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()

PASSENGER_FIELDS = ["first_name", "last_name", "dob", "city", "state", "zip", "email", "phone_number"]
PASSENGER = T.StructType([T.StructField(f, S) for f in PASSENGER_FIELDS])

# The five selection tokens carried from page to page, in URL order.
TOKEN_FIELDS = ["destination", "start_date", "end_date", "room_type", "room_price"]
BOOKING = T.StructType(
    [T.StructField("passenger_one", PASSENGER), T.StructField("passenger_two", PASSENGER)]
    + [T.StructField(f, S) for f in TOKEN_FIELDS]
    + [T.StructField("email", S)]
)
CARD_FIELDS = ["owner", "brand", "last4", "exp_month", "exp_year"]
CARD = T.StructType([T.StructField(f, S) for f in CARD_FIELDS])
SIGNUP = T.StructType([T.StructField("first_name", S), T.StructField("last_name", S)])
BILLING = T.StructType(
    [T.StructField(f, S) for f in ["street_address", "city", "zipcode", "email"]]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "user_writes": _struct(
        ("seq", L), ("ts", TS), ("uid", S), ("kind", S), ("signup", SIGNUP),
        ("booking", BOOKING), ("card", CARD), ("confirmation_number", L),
    ),
    "accounts": _struct(("uid", S), ("email", S), ("created_at", TS)),
    "signup_attempts": _struct(
        ("seq", L), ("ts", TS), ("client_id", S), ("email", S), ("first_name", S), ("last_name", S),
    ),
    "booking_forms": _struct(("seq", L), ("ts", TS), ("uid", S), ("booking", BOOKING)),
    "payment_attempts": _struct(
        ("seq", L), ("ts", TS), ("uid", S), ("owner", S), ("card_number", S), ("cvv", S),
        ("exp_month", S), ("exp_year", S), ("billing", BILLING),
    ),
    "page_requests": _struct(("seq", L), ("ts", TS), ("client_id", S), ("url", S)),
    "auth_events": _struct(("seq", L), ("ts", TS), ("client_id", S), ("action", S), ("uid", S)),
    "contact_messages": _struct(("seq", L), ("ts", TS), ("uid", S), ("message", S)),
    "catalog_pages": _struct(("page_id", L), ("fetched_at", TS), ("url", S), ("html", S)),
    "destinations": _struct(("destination", S), ("label", S), ("port", S)),
    "sailings": _struct(("sailing_id", T.IntegerType()), ("start_date", S), ("end_date", S)),
    "rooms": _struct(("room_id", T.IntegerType()), ("room_type", S), ("room_price", S)),
}

# Kinds of document write and the payload column each one sets.
WRITE_KINDS = ["signup", "booking", "card", "confirm"]
PAYLOAD_OF_KIND = {
    "signup": "signup",
    "booking": "booking",
    "card": "card",
    "confirm": "confirmation_number",
}

# Nested form of the user state: one row per uid, a payload and seq per group.
STATE_NESTED = _struct(
    ("uid", S),
    ("signup", SIGNUP), ("signup_seq", L),
    ("booking", BOOKING), ("booking_seq", L),
    ("card", CARD), ("card_seq", L),
    ("confirmation_number", L), ("confirm_seq", L),
)

# Flat columns of the user state, in published order.
STATE_COLUMNS: list[str] = (
    ["uid", "first_name", "last_name", "signup_seq"]
    + [f"booking_p1_{f}" for f in PASSENGER_FIELDS]
    + [f"booking_p2_{f}" for f in PASSENGER_FIELDS]
    + [f"booking_{f}" for f in TOKEN_FIELDS]
    + ["booking_email", "booking_seq"]
    + [f"card_{f}" for f in CARD_FIELDS]
    + ["card_seq", "confirmation_number", "confirm_seq"]
)

SEQ_COLUMNS = {"signup": "signup_seq", "booking": "booking_seq", "card": "card_seq", "confirm": "confirm_seq"}


def state_flat_schema() -> T.StructType:
    fields = []
    for name in STATE_COLUMNS:
        dtype = L if name.endswith("_seq") or name == "confirmation_number" else S
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)

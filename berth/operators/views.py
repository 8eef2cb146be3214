"""Read-side views of the user state: cart, manifest, audits, lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions import decode_first_two_spaces
from berth.schemas import PASSENGER_FIELDS


def cart_view(state: DataFrame) -> DataFrame:
    """What each user's cart shows now, from the flat state.

    The cart page decodes only the first two '%20' of the room name and
    shows the URL key of the destination as stored.
    """
    return state.filter(F.col("booking_seq").isNotNull()).select(
        "uid",
        F.col("booking_destination").alias("destination"),
        decode_first_two_spaces(F.col("booking_room_type")).alias("room"),
        F.col("booking_room_price").alias("price"),
        F.concat(F.col("booking_start_date"), F.lit(" to "), F.col("booking_end_date")).alias("dates"),
    )


def has_second_traveller() -> Column:
    """True when at least one field of the booking's second passenger is neither NULL nor ''."""
    filled = F.lit(False)
    for f in PASSENGER_FIELDS:
        filled = filled | F.coalesce(F.col(f"booking_p2_{f}") != "", F.lit(False))
    return filled


def passenger_manifest(state: DataFrame) -> DataFrame:
    """One row per traveller of each current booking.

    Slot 1 is always listed; slot 2 only when at least one of its eight
    fields is neither NULL nor ''.
    """
    def slot(n: int, prefix: str):
        return F.struct(
            F.lit(n).alias("slot"),
            *[F.col(f"booking_{prefix}_{f}").alias(f) for f in PASSENGER_FIELDS],
        )

    slots = F.array(slot(1, "p1"), F.when(has_second_traveller(), slot(2, "p2")))
    return (
        state.filter(F.col("booking_seq").isNotNull())
        .select(
            "uid", "booking_destination", "booking_start_date", "booking_end_date",
            F.inline(F.filter(slots, lambda s: s.isNotNull())),
        )
        .select(
            "uid", "slot", *PASSENGER_FIELDS,
            F.col("booking_destination").alias("destination"),
            F.col("booking_start_date").alias("start_date"),
            F.col("booking_end_date").alias("end_date"),
        )
    )


def audit_confirmations(state: DataFrame) -> DataFrame:
    """Confirmation numbers that are shared, lack a booking or card, or predate the booking.

    ``holders`` is a count per number: an aggregation joined back on the
    number, so a number held by very many users is counted map-side.
    """
    held = state.filter(F.col("confirmation_number").isNotNull())
    holders = held.groupBy("confirmation_number").agg(F.count("*").alias("holders"))
    out = held.join(holders, "confirmation_number").select(
        "uid", "confirmation_number", "holders",
        (F.col("holders") > 1).alias("shared"),
        F.col("booking_seq").isNull().alias("no_booking"),
        F.col("card_seq").isNull().alias("no_card"),
        F.coalesce(F.col("booking_seq") > F.col("confirm_seq"), F.lit(False)).alias("stale"),
    )
    return out.filter(F.col("shared") | F.col("no_booking") | F.col("no_card") | F.col("stale"))


def abandoned_bookings(state: DataFrame) -> DataFrame:
    """Current bookings never paid ('no_card') or never confirmed after being made."""
    stage = F.when(F.col("card_seq").isNull(), "no_card").when(
        F.col("confirmation_number").isNull() | (F.col("confirm_seq") < F.col("booking_seq")),
        "no_confirmation",
    )
    return (
        state.filter(F.col("booking_seq").isNotNull())
        .select("uid", stage.alias("stage"), "booking_seq",
                F.col("booking_destination").alias("destination"),
                F.col("booking_start_date").alias("start_date"))
        .filter(F.col("stage").isNotNull())
    )


def lookup_users(keys: DataFrame, state: DataFrame) -> DataFrame:
    """The document for each requested key, with ``found`` false for unknown keys."""
    found = state.select(
        F.col("uid").alias("key"), "first_name",
        F.col("booking_seq").isNotNull().alias("has_booking"),
        F.col("card_seq").isNotNull().alias("has_card"),
        F.lit(True).alias("found"),
    )
    return keys.join(found, "key", "left").select(
        "key",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "first_name",
        F.coalesce(F.col("has_booking"), F.lit(False)).alias("has_booking"),
        F.coalesce(F.col("has_card"), F.lit(False)).alias("has_card"),
    )

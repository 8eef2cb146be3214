"""Validation of the delivered document write log.

A write is valid when its uid is not empty, its kind is exactly one of
signup, booking, card or confirm (case and spaces matter), that kind's
payload is present, and a booking carries all five selection tokens.
Rows that repeat a seq are copies of one write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.schemas import PASSENGER_FIELDS, PAYLOAD_OF_KIND, TOKEN_FIELDS, WRITE_KINDS


def _tokens_present(booking: Column) -> Column:
    cond = booking.isNotNull()
    for f in TOKEN_FIELDS:
        cond = cond & booking[f].isNotNull()
    return cond


def payload_present(kind: str) -> Column:
    """The payload of a ``kind`` write is there (a booking needs all five tokens)."""
    if kind == "booking":
        return _tokens_present(F.col("booking"))
    return F.col(PAYLOAD_OF_KIND[kind]).isNotNull()


def has_valid_uid() -> Column:
    return F.col("uid").isNotNull() & (F.col("uid") != "")


def write_reject_reason(df: DataFrame) -> Column:
    """NULL for a valid write, else why it is quarantined."""
    kind = F.col("kind")
    payload_missing = (
        F.when(kind == "signup", F.col("signup").isNull())
        .when(kind == "booking", F.col("booking").isNull())
        .when(kind == "card", F.col("card").isNull())
        .when(kind == "confirm", F.col("confirmation_number").isNull())
    )
    return (
        F.when(F.col("uid").isNull() | (F.col("uid") == ""), "empty_uid")
        .when(kind.isNull() | ~kind.isin(*WRITE_KINDS), "unknown_kind")
        .when(payload_missing, "missing_payload")
        .when((kind == "booking") & ~_tokens_present(F.col("booking")), "missing_token")
    )


def valid_writes(writes: DataFrame) -> DataFrame:
    """Valid rows of the write log (copies of one seq are kept; folds ignore them)."""
    return writes.filter(write_reject_reason(writes).isNull())


def distinct_valid_writes(writes: DataFrame) -> DataFrame:
    """Valid writes with each seq once.

    Copies are equal rows, so the de-duplication is an aggregation on seq
    with a map-side partial step: a seq delivered many times collapses
    before the shuffle.
    """
    return valid_writes(writes).dropDuplicates(["seq"])


def flatten_write_payloads(df: DataFrame) -> list[Column]:
    """The payload structs of a write as flat columns, as the log table stores them."""
    cols = [F.col("signup.first_name").alias("signup_first_name"), F.col("signup.last_name").alias("signup_last_name")]
    for slot, name in (("p1", "passenger_one"), ("p2", "passenger_two")):
        cols += [F.col(f"booking.{name}.{f}").alias(f"booking_{slot}_{f}") for f in PASSENGER_FIELDS]
    cols += [F.col(f"booking.{f}").alias(f"booking_{f}") for f in TOKEN_FIELDS]
    cols.append(F.col("booking.email").alias("booking_email"))
    cols += [F.col(f"card.{f}").alias(f"card_{f}") for f in ("owner", "brand", "last4", "exp_month", "exp_year")]
    cols.append(F.col("confirmation_number"))
    return cols

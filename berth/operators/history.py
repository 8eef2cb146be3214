"""Booking versions the document overwrote, recovered from the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.operators.sequence import CHUNK, Chunking, chunking_for, first_copy
from berth.schemas import TOKEN_FIELDS

#: What a version holds besides its place in the user's history.
FACTS = ("ts", *TOKEN_FIELDS)


def booking_history(writes: DataFrame, chunking: Chunking | None = None, facts: tuple[str, ...] = FACTS) -> DataFrame:
    """One row per valid booking write (copies of a seq collapse), with the write that ended it.

    A booking stops being current at the uid's next booking or signup write;
    card and confirm writes leave it in place.  ``version`` is the booking's
    1-based position among the uid's bookings.

    Writes are read and shuffled once: each chunk of a uid's writes is scanned
    by itself, and its summary tells the chunk before it what comes next.
    Spark shares the shuffle between rows and summaries only if both use the
    same columns, so a caller that needs few ``facts`` should name them.
    """
    bs = writes.filter(F.col("kind").isin("booking", "signup")).select(
        "uid", "seq", "kind", *[(F.col(f"booking.{f}") if f in TOKEN_FIELDS else F.col(f)).alias(f) for f in facts])
    bs = first_copy(bs, ["uid"], "seq", chunking or chunking_for(bs, "seq"))
    booking = F.when(F.col("kind") == "booking", F.col("seq"))
    chunks = bs.groupBy("uid", CHUNK).agg(
        F.min("seq").alias("_start"), F.min(booking).alias("_booked"), F.count(booking).alias("_bookings"),
        F.min(F.xxhash64("uid", "seq", "kind", *facts)).alias("_all_columns"))
    first_kind = F.when(F.col("_start") == F.col("_booked"), "booking").otherwise("signup")
    chunks = chunks.withColumn("_first", F.when(F.col("_all_columns").isNotNull(), F.struct(F.col("_start").alias("seq"), first_kind.alias("kind"))))
    of_uid = Window.partitionBy("uid").orderBy(CHUNK)
    chunks = chunks.select(
        "uid", CHUNK, F.lead("_first").over(of_uid).alias("_later"),
        F.coalesce(F.sum("_bookings").over(of_uid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    in_chunk = Window.partitionBy("uid", CHUNK).orderBy("seq")
    bs = bs.select(
        "*", F.lead(F.struct("seq", "kind")).over(in_chunk).alias("_near"),
        F.count(booking).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_nth"))
    ended = F.coalesce("_near", "_later")
    return bs.filter(F.col("kind") == "booking").join(chunks, ["uid", CHUNK]).select(
        "seq", "uid", *[f for f in facts if f == "ts"], (F.col("_earlier") + F.col("_nth")).cast("int").alias("version"),
        *[f for f in facts if f != "ts"],
        ended["seq"].alias("valid_until_seq"),
        ended["kind"].alias("ended_by"),
        ended.isNull().alias("current"),
    )


def rebooking_churn(history: DataFrame) -> DataFrame:
    """Users with at least two booking versions, and how much they varied."""
    return (
        history.groupBy("uid")
        .agg(
            F.count("*").alias("versions"),
            F.countDistinct("destination").alias("destinations"),
            F.countDistinct("start_date", "end_date").alias("sailings"),
            F.count(F.when(F.col("ended_by") == "signup", 1)).alias("reset_by_signup"),
        )
        .filter(F.col("versions") >= 2)
    )

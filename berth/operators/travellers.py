"""The people on current bookings, across the users who booked them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.functions.text import strip_ws

PERSON = ["first", "last", "dob"]
#: Days in a time bucket of the overlap join, about the length of a sailing.
BUCKET_DAYS = 7


def normal_name(name: Column) -> Column:
    """A name without white space at its ends, in lower case."""
    return F.lower(strip_ws(name))


def named_travellers(manifest: DataFrame) -> DataFrame:
    """The manifest's travellers who have a first and a last name, with ``first``, ``last`` and ``dob`` made comparable."""
    return manifest.select(
        "uid", "slot", "destination", "start_date", "end_date",
        normal_name(F.col("first_name")).alias("first"),
        normal_name(F.col("last_name")).alias("last"),
        strip_ws(F.col("dob")).alias("dob"),
    ).filter(F.col("first").isNotNull() & (F.col("first") != "") & F.col("last").isNotNull() & (F.col("last") != ""))


def double_booked(people: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Pairs of rows of different users with equal names whose sailings overlap.

    A traveller is listed in every time bucket the sailing touches, so rows
    meet by name and bucket in an equi-join; an overlap starts in one bucket
    only, and the pair is taken there.  Sailings that meet on one day, one
    ending and the other starting, do not overlap.
    """

    def bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / bucket_days)

    spread = people.filter("start_date IS NOT NULL AND end_date IS NOT NULL").withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("start_date")), bucket(F.greatest("start_date", "end_date")))))
    sides = [spread.select("first", "last", "bucket", *[F.col(c).alias(f"{c[:-5] if c.endswith('_date') else c}_{side}") for c in ("uid", "slot", "start_date", "end_date", "dob")])
             for side in "ab"]
    pairs = sides[0].join(sides[1], ["first", "last", "bucket"]).filter(
        (F.col("uid_a") < F.col("uid_b")) & (F.col("start_a") < F.col("end_b")) & (F.col("start_b") < F.col("end_a"))
        & (F.col("bucket") == bucket(F.greatest("start_a", "start_b"))))
    same_dob = F.coalesce((F.col("dob_a") == F.col("dob_b")) & (F.col("dob_a") != ""), F.lit(False))
    return pairs.select("uid_a", "slot_a", "uid_b", "slot_b", "first", "last", "start_a", "start_b", same_dob.alias("same_dob"))


def revenue_cube(sold: DataFrame, people: DataFrame) -> DataFrame:
    """Bookings, distinct travellers and revenue per port, month and room, and per every subset of the three.

    Bookings are summed per full combination first, and a traveller is kept
    once per combination, so what each subtotal adds up grows with the number
    of combinations and people, not of bookings.  Columns summed over are NULL.
    """
    keys = ["port", "month", "room_type"]
    sums = sold.groupBy(*keys).agg(F.count("*").alias("bookings"), F.sum("list_price").alias("revenue")).cube(*keys).agg(
        F.sum("bookings").alias("bookings"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    who = people.join(sold, "uid").select(*keys, F.struct(*PERSON).alias("person")).distinct()
    heads = who.cube(*keys).agg(F.countDistinct("person").alias("travellers")).select(*[F.col(k).alias(f"_{k}") for k in keys], "travellers")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return sums.filter("bookings > 0").join(heads, same, "left").select(*keys, "bookings", F.coalesce("travellers", F.lit(0)).alias("travellers"), "revenue")

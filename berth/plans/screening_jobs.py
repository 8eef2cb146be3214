"""Jobs that screen form submissions: cards, passengers, billing, sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.time import utc_date

from berth.operators import screening as sc
from berth.sources import Tables


def screen_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every card attempt screened as the payment form does, first failure reported."""
    return sc.screen_payments(Tables(spark, root).payment_attempts).select(*sc.SCREEN_COLUMNS)


def validate_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Failed fields of every submitted passenger form."""
    return sc.validate_passengers(Tables(spark, root).booking_forms)


def validate_billing(spark: SparkSession, root: str) -> DataFrame:
    """Failed fields of every billing address entered with a payment."""
    return sc.validate_billing(Tables(spark, root).payment_attempts)


def card_brand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Card attempts, valid numbers and accepted payments per brand."""
    return sc.card_brand_summary(sc.screen_payments(Tables(spark, root).payment_attempts))


def form_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each passenger form field fails validation."""
    return sc.form_error_rates(sc.validate_passengers(Tables(spark, root).booking_forms))


def daily_payment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment attempts by screening outcome, with distinct users."""
    s = sc.screen_payments(Tables(spark, root).payment_attempts)
    return s.groupBy(utc_date(F.col("ts")).alias("day"), "outcome").agg(
        F.count("*").alias("attempts"), F.countDistinct("uid").alias("users"))


def payment_retry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and failures before each user's first accepted card, and the time it took.

    Two aggregations per uid (the first accepted attempt, then the counts
    relative to it), both with map-side partial steps.
    """
    s = sc.screen_payments(Tables(spark, root).payment_attempts).filter(F.col("uid").isNotNull())
    accepted = F.col("outcome") == "accepted"
    firsts = s.groupBy("uid").agg(
        F.min(F.when(accepted, F.struct("seq", "ts"))).alias("_acc"),
        F.min(F.struct("seq", "ts")).alias("_first"),
    )
    j = s.select("uid", "seq", "outcome").join(firsts, "uid")
    failed = F.col("outcome") != "accepted"
    agg = j.groupBy("uid").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.count(F.when(failed & (F.col("seq") < F.col("_acc.seq")), 1)).alias("_before"),
        F.first("_acc").alias("_acc"),
        F.first("_first").alias("_first"),
    )
    has = F.col("_acc").isNotNull()
    return agg.select(
        "uid", "attempts", "failures",
        F.col("_acc.ts").alias("first_accepted_ts"),
        F.when(has, F.col("_before")).cast("long").alias("failures_before_accept"),
        F.when(has, F.floor((F.unix_micros(F.col("_acc.ts")) - F.unix_micros(F.col("_first.ts"))) / 1_000_000))
        .cast("long").alias("seconds_to_accept"),
    )


def admit_signups(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of each sign-up attempt: bad address, address taken, or admitted."""
    t = Tables(spark, root)
    return sc.admit_signups(t.signup_attempts, t.accounts).select("seq", "ts", "email", "verdict", "email_key")


def signup_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sign-up attempts by verdict, with distinct browsers."""
    t = Tables(spark, root)
    v = sc.admit_signups(t.signup_attempts, t.accounts)
    return v.groupBy(utc_date(F.col("ts")).alias("day"), "verdict").agg(
        F.count("*").alias("attempts"), F.countDistinct("client_id").alias("clients"))

"""Reports over the write log, current bookings, accounts and contact messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.functions.time import utc_date

from berth.functions import parse_site_date
from berth.functions.text import is_white_only, squeeze_ws, strip_ws
from berth.operators.dimensions import broadcast_if_small
from berth.operators import history as hist
from berth.operators import linkage, views
from berth.operators.sequence import chunking_for
from berth.operators.travellers import named_travellers, normal_name
from berth.operators.screening import screen_payments
from berth.plans.state_jobs import current_state
from berth.schemas import PASSENGER_FIELDS
from berth.sources import Tables
from berth.sources.writes import distinct_valid_writes, valid_writes


def _clean_writes(spark: SparkSession, root: str) -> DataFrame:
    return distinct_valid_writes(Tables(spark, root).user_writes)


def booking_history(spark: SparkSession, root: str, facts: tuple[str, ...] = hist.FACTS) -> DataFrame:
    """Every booking version a user stored, and the write that ended it."""
    writes = Tables(spark, root).user_writes
    return hist.booking_history(valid_writes(writes), chunking_for(writes, "seq"), facts)


def rebooking_churn(spark: SparkSession, root: str) -> DataFrame:
    """Users who replaced their booking, with how much they varied."""
    return hist.rebooking_churn(booking_history(spark, root, ("destination", "start_date", "end_date")))


def daily_write_volume(spark: SparkSession, root: str) -> DataFrame:
    """Valid writes and distinct users per UTC day and kind."""
    return _clean_writes(spark, root).groupBy(utc_date(F.col("ts")).alias("day"), "kind").agg(
        F.count("*").alias("writes"), F.countDistinct("uid").alias("users"))


def top_writers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` uids with the most valid writes."""
    counts = _clean_writes(spark, root).groupBy("uid").agg(F.count("*").alias("writes"))
    order = [F.col("writes").desc(), F.col("uid").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "uid", "writes")


def top_destinations_monthly(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each month's ``n`` most booked destinations by booking writes.

    Counts are per (month, destination), so the ranking window runs over
    already-aggregated rows: a month holds at most one row per destination.
    """
    b = _clean_writes(spark, root).filter(F.col("kind") == "booking")
    counts = b.groupBy(F.trunc(utc_date(F.col("ts")), "month").alias("month"),
                       F.col("booking.destination").alias("destination")).agg(F.count("*").alias("bookings"))
    w = Window.partitionBy("month").orderBy(F.col("bookings").desc(), F.col("destination").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("month", "rank", "destination", "bookings")
    )


def _traveller_rows(bookings: DataFrame) -> DataFrame:
    """Passenger one, and passenger two unless all its fields are NULL or '', of each booking row."""
    filled = F.lit(False)
    for f in PASSENGER_FIELDS:
        c = F.col(f"booking.passenger_two.{f}")
        filled = filled | (c.isNotNull() & (c != ""))
    slots = F.array(F.col("booking.passenger_one"), F.when(filled, F.col("booking.passenger_two")))
    return bookings.select("uid", "seq", F.col("booking.destination").alias("destination"),
                           F.explode(F.filter(slots, lambda s: s.isNotNull())).alias("p"))


def approx_distinct_travellers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct travellers per destination over every booking write ever made.

    Every destination with a booking write gets a row; travellers without a
    first or last name are not counted (their key is NULL, which the
    HyperLogLog++ sketch ignores).
    """
    b = _clean_writes(spark, root).filter(F.col("kind") == "booking")
    t = _traveller_rows(b).select(
        "destination",
        normal_name(F.col("p.first_name")).alias("first"),
        normal_name(F.col("p.last_name")).alias("last"),
        strip_ws(F.col("p.dob")).alias("dob"),
    )
    named = F.col("first").isNotNull() & (F.col("first") != "") & F.col("last").isNotNull() & (F.col("last") != "")
    key = F.when(named, F.to_json(F.struct("first", "last", "dob")))
    return t.groupBy("destination").agg(F.approx_count_distinct(key, rsd=0.005).cast("double").alias("travellers"))


def traveller_directory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct travellers of current bookings by normalised name and birth date."""
    m = named_travellers(views.passenger_manifest(current_state(spark, root)))
    return m.groupBy("first", "last", "dob").agg(
        F.count("*").alias("bookings"), F.countDistinct("uid").alias("users"),
        F.countDistinct("destination").alias("destinations"))


def booking_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Days between booking and departure per destination, over every booking write."""
    t = Tables(spark, root)
    b = _clean_writes(spark, root).filter(F.col("kind") == "booking").select(
        F.col("booking.destination").alias("destination"),
        parse_site_date(F.col("booking.start_date")).alias("_start"), "ts")
    keys = t.destinations.select("destination").distinct()
    lead = F.datediff(F.col("_start"), utc_date(F.col("ts")))
    return (
        b.filter(F.col("_start").isNotNull())
        .join(broadcast_if_small(keys), "destination")
        .groupBy("destination")
        .agg(F.count("*").alias("writes"), F.min(lead).cast("int").alias("min_lead_days"),
             F.max(lead).cast("int").alias("max_lead_days"), F.avg(lead).alias("avg_lead_days"))
    )


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per account: booking state, payment attempts, sign-ins and contact messages.

    Every source is aggregated to one row per uid before the joins, so the
    joins are one-to-one on the account key.
    """
    t = Tables(spark, root)
    state = current_state(spark, root, fields=[]).select(
        "uid",
        F.col("booking_seq").isNotNull().alias("_b"), F.col("card_seq").isNotNull().alias("_c"),
        F.col("confirmation_number").isNotNull().alias("_n"))
    pays = screen_payments(t.payment_attempts).groupBy("uid").agg(
        F.count("*").alias("payments"), F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"))
    signs = (
        t.auth_events.dropDuplicates(["seq"]).filter((F.col("action") == "sign_in") & F.col("uid").isNotNull())
        .groupBy("uid").agg(F.count("*").alias("sign_ins"), F.countDistinct("client_id").alias("clients"))
    )
    msgs = t.contact_messages.dropDuplicates(["seq"]).filter(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count("*").alias("messages"))
    j = (
        t.accounts.select("uid")
        .join(state, "uid", "left").join(pays, "uid", "left").join(signs, "uid", "left").join(msgs, "uid", "left")
    )
    z = F.lit(0)
    return j.select(
        "uid",
        F.coalesce("_b", F.lit(False)).alias("has_booking"),
        F.coalesce("_c", F.lit(False)).alias("has_card"),
        F.coalesce("_n", F.lit(False)).alias("has_confirmation"),
        *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ("payments", "accepted", "sign_ins", "clients", "messages")],
    )


def contact_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily contact messages, distinct senders and empty messages."""
    m = Tables(spark, root).contact_messages.dropDuplicates(["seq"])
    return m.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("messages"), F.countDistinct("uid").alias("senders"),
        F.count(F.when(is_white_only(F.col("message")), 1)).alias("empty"))


def duplicate_message_texts(spark: SparkSession, root: str, min_senders: int = 2) -> DataFrame:
    """Normalised message texts sent by at least ``min_senders`` different accounts."""
    m = Tables(spark, root).contact_messages.dropDuplicates(["seq"]).filter(F.col("uid").isNotNull())
    text = F.lower(squeeze_ws(F.col("message")))
    return (
        m.select(text.alias("text"), "uid", "ts").filter(F.col("text") != "")
        .groupBy("text")
        .agg(F.countDistinct("uid").alias("senders"), F.count("*").alias("messages"),
             F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .filter(F.col("senders") >= min_senders)
    )


def stale_card_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings whose stored card was written before the booking, to ask for payment again.

    A new booking keeps the card of an earlier one; these users have not
    paid for the booking they hold now.
    """
    s = current_state(spark, root)
    return s.filter(F.col("booking_seq").isNotNull() & F.col("card_seq").isNotNull()
                    & (F.col("card_seq") < F.col("booking_seq"))).select(
        "uid", "booking_seq", "card_seq", "card_brand", "card_last4",
        F.col("booking_destination").alias("destination"), F.col("booking_start_date").alias("start_date"))


def signup_to_first_booking(spark: SparkSession, root: str) -> DataFrame:
    """Per week of account creation: accounts, how many booked, and days to their first booking.

    The first booking is the account's lowest-seq valid booking write; days
    run from the UTC date of account creation to the UTC date of that write.
    Weeks start on Monday.
    """
    t = Tables(spark, root)
    first = (
        _clean_writes(spark, root).filter(F.col("kind") == "booking")
        .groupBy("uid").agg(F.min(F.struct("seq", "ts")).alias("_first"))
    )
    acc = t.accounts.select("uid", "created_at").join(first, "uid", "left")
    days = F.datediff(utc_date(F.col("_first.ts")), utc_date(F.col("created_at")))
    return acc.groupBy(F.date_trunc("week", utc_date(F.col("created_at"))).cast("date").alias("week")).agg(
        F.count("*").alias("accounts"),
        F.count("_first").alias("booked"),
        F.avg(days).alias("avg_days_to_booking"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts whose names differ in one edit at most and whose mailboxes in two."""
    state = current_state(spark, root, fields=["signup.first_name", "signup.last_name"])
    return linkage.duplicate_accounts(linkage.account_people(Tables(spark, root).accounts, state))

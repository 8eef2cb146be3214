"""What accounts did around checkout: time to payment, open selections, and the situation behind a message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions import url_page
from berth.functions.time import utc_date
from berth.operators.selections import decode_selections
from berth.operators.sequence import Chunking, carry_last, carry_last_each, chunking_for, rank_within
from berth.sources.writes import payload_present


def payment_delays(loads: DataFrame, payments: DataFrame, chunking: Chunking) -> DataFrame:
    """(destination, micros) per load (uid, seq, ts, destination): time to the account's first payment before its next load.

    ``micros`` is NULL for a load without a payment.  Each payment is given to
    the latest load before it in one ordered scan per account.
    """
    empty = F.lit(None).cast("struct<seq:bigint,ts:timestamp,destination:string>")
    both = loads.select("uid", "seq", "ts", F.lit(0).alias("paid"), F.struct("seq", "ts", "destination").alias("load")).unionByName(
        payments.select("uid", "seq", "ts", F.lit(1).alias("paid"), empty.alias("load")))
    linked = carry_last(both, ["uid"], ["seq", "paid"], "load", "mine", chunking).filter("mine IS NOT NULL")
    payment = F.when((F.col("paid") == 1) & (F.col("seq") > F.col("mine.seq")), F.struct("seq", "ts"))
    return linked.groupBy("mine").agg(F.min(payment).alias("first")).select(
        "mine.destination", (F.unix_micros("first.ts") - F.unix_micros("mine.ts")).alias("micros"))


def median_delays(delays: DataFrame) -> DataFrame:
    """Loads, loads with a payment and the exact median delay in seconds, per destination.

    The middle values come from ranks within pieces of a destination's delays,
    so that no task holds all of a popular destination.
    """
    keyed = delays.withColumn("key", F.coalesce(F.concat(F.lit("="), "destination"), F.lit("")))
    counts = keyed.groupBy("key", "destination").agg(F.count("*").alias("loads"), F.count("micros").alias("attempted"))
    timed = keyed.filter("micros IS NOT NULL").select("key", "micros")
    ranked = rank_within(timed, ["key"], ["micros"], "place", chunking_for(timed, "micros"))
    middle = ranked.join(counts.select("key", "attempted"), "key").filter("place IN ((attempted + 1) DIV 2, (attempted + 2) DIV 2)")
    medians = middle.groupBy("key").agg((F.avg("micros") / 1_000_000).alias("median_seconds"))
    return counts.join(medians, "key", "left").select("destination", "loads", "attempted", "median_seconds")


def latest_selections(requests: DataFrame) -> DataFrame:
    """Each browser's latest passenger-page load: its dates, whether it is complete and open, and whether the browser ever went on to pay.

    A selection is open until a later load of the payment page.
    """
    page = url_page(F.col("url"))
    passenger = decode_selections(requests).filter(F.col("page") == "passenger.html").groupBy("client_id").agg(
        F.min(F.when(F.col("complete"), F.col("seq"))).alias("first_seq"),
        F.max(F.struct("seq", "start_date", "end_date", "complete")).alias("last"))
    paying = requests.filter(page == "payment.html").groupBy("client_id").agg(F.max("seq").alias("paying_seq"))
    return passenger.join(paying, "client_id", "left").select(
        "last.start_date", "last.end_date",
        (F.col("last.complete") & F.coalesce(F.col("paying_seq") < F.col("last.seq"), F.lit(True))).alias("open"),
        F.when(F.col("first_seq").isNotNull(), F.coalesce(F.col("paying_seq") > F.col("first_seq"), F.lit(False)).cast("int")).alias("went_on"))


def messages_in_context(messages: DataFrame, writes: DataFrame, screened: DataFrame, loads: DataFrame, chunking: Chunking) -> DataFrame:
    """Each message (seq, uid, message) with the sender's booking, card, payment and page just before it.

    All logs are merged per account and scanned in order, once.  Copies of a
    write or page load change nothing; messages come once each.  Records with the
    message's own seq sort after it and so don't count; a sign-up clears the
    booking and card before it.
    """
    facts = {
        "signup": "bigint", "booked": "struct<seq:bigint,destination:string,start_date:string>", "card": "bigint",
        "payment": "struct<outcome:string,ts:timestamp>", "page": "string",
    }

    def rows(df: DataFrame, is_record: int, **known) -> DataFrame:
        values = [known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in facts.items()]
        return df.select("uid", "seq", F.lit(is_record).alias("is_record"), known.get("message", F.lit(None)).cast("string").alias("message"), *values)

    def write(kind: str):
        return (F.col("kind") == kind) & payload_present(kind)

    booked = F.struct("seq", "booking.destination", "booking.start_date")
    log = rows(messages, 0, message=F.col("message")).unionByName(
        rows(writes.filter("uid IS NOT NULL"), 1, signup=F.when(write("signup"), F.col("seq")), booked=F.when(write("booking"), booked),
             card=F.when(write("card"), F.col("seq")))
    ).unionByName(rows(screened, 1, payment=F.struct("outcome", "ts"))).unionByName(rows(loads, 1, page=F.col("page")))
    senders = messages.select("uid").distinct()
    log = log.join(senders, "uid", "left_semi")
    log = carry_last_each(log, ["uid"], ["seq", "is_record"], {name: f"last_{name}" for name in facts}, chunking)
    since = F.coalesce("last_signup", F.lit(-1 << 63))
    has_booking = F.col("last_booked.seq") > since
    return log.filter("is_record = 0").select(
        "seq", "uid", "message",
        F.when(has_booking, F.col("last_booked.destination")).alias("destination"),
        F.when(has_booking, F.col("last_booked.start_date")).alias("start_date"),
        F.coalesce(F.col("last_card") > since, F.lit(False)).alias("has_card"),
        F.col("last_payment.outcome").alias("payment_outcome"), F.col("last_payment.ts").alias("payment_ts"),
        F.col("last_page").alias("last_page"))


def forecast_travellers(sailings: DataFrame, booked: DataFrame, selections: DataFrame, today) -> DataFrame:
    """Booked and expected travellers per sailing (sailing_id, start, end as dates).

    Every open selection for a sailing still ahead adds the share of browsers
    that went on to payment after a selection, times the travellers of an
    average booking (``booked`` has sailing_id and travellers per booking).
    """
    rate = selections.agg(F.avg("went_on")).first()[0] or 0.0
    party = booked.agg(F.avg("travellers")).first()[0] or 1.0
    waiting = selections.filter("open").groupBy(F.col("start_date").alias("start"), F.col("end_date").alias("end")).agg(F.count("*").alias("n"))
    taken = booked.groupBy("sailing_id").agg(F.sum("travellers").alias("booked"))
    open_ = F.when(F.col("start") > F.lit(today), F.coalesce("n", F.lit(0))).otherwise(0)
    return sailings.join(waiting, ["start", "end"], "left").join(taken, "sailing_id", "left").select(
        "sailing_id", F.col("start").alias("start_date"), F.coalesce("booked", F.lit(0)).cast("long").alias("booked"),
        open_.cast("long").alias("open_selections")).withColumn("expected", F.col("booked") + F.col("open_selections") * F.lit(rate * party))


def last_day(requests: DataFrame):
    """UTC date of the newest page load."""
    return requests.agg(utc_date(F.max("ts"))).first()[0]

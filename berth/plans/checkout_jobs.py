"""Jobs about what happens around checkout: payment delays, expected travellers, and what support staff look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions import parse_site_date, url_page
from berth.operators import catalog as cat
from berth.operators import checkout
from berth.operators import journeys as jr
from berth.operators.screening import screen_payments
from berth.operators.selections import decode_selections
from berth.operators.sequence import chunking_for
from berth.operators.state import SELECTION
from berth.plans.intake_jobs import contact_rows
from berth.plans.state_jobs import current_state, data_slug
from berth.sources import Tables, new_run_folder
from berth.sources.store import ensure_checkpoint_dir


def cart_to_payment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from a signed-in passenger-page load to the account's first payment after it, per destination."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    chunking = chunking_for(t.page_requests, "seq")
    requests = t.page_requests.dropDuplicates(["seq"]).filter(url_page(F.col("url")) == "passenger.html")
    users = jr.gate_requests(requests, t.auth_events.dropDuplicates(["seq"]), chunking=chunking).filter("uid IS NOT NULL").select("seq", "uid")
    loads = decode_selections(requests).select("seq", "ts", "destination").join(users, "seq")
    return checkout.median_delays(checkout.payment_delays(loads, t.payment_attempts.filter("uid IS NOT NULL"), chunking).checkpoint())


def sailing_load_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Travellers expected on each sailing, from bookings and passenger-page selections still open."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    state = current_state(spark, root, require_any=False, fields=[*SELECTION, "booking.passenger_two"])
    booked = cat.resolve_bookings(state, t.destinations, t.sailings, t.rooms).filter("sailing_id IS NOT NULL").select("sailing_id", "travellers").checkpoint()
    sailings = t.sailings.select("sailing_id", parse_site_date(F.col("start_date")).alias("start"), parse_site_date(F.col("end_date")).alias("end"))
    selections = checkout.latest_selections(t.page_requests).checkpoint()
    return checkout.forecast_travellers(sailings, booked, selections, checkout.last_day(t.page_requests))


def contact_context(spark: SparkSession, root: str) -> DataFrame:
    """What each contact message's sender had booked, paid and last looked at when writing it."""
    t = Tables(spark, root)
    chunking = chunking_for(t.page_requests, "seq")
    messages = contact_rows(t.contact_messages.dropDuplicates(["seq"]), t.accounts).select("seq", "uid", "message")
    loads = jr.gate_requests(t.page_requests, t.auth_events, chunking=chunking)
    return checkout.messages_in_context(
        messages, t.user_writes, screen_payments(t.payment_attempts), loads.filter("uid IS NOT NULL"), chunking)


def personal_data_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every record held about each account holder, one row per account and record, to answer data-access requests.

    ``record`` is the record's further fields as JSON, without security codes
    and with the last four characters of a card number only.  The export is
    ordered by account, so that one holder's records are read from few files.
    """
    t = Tables(spark, root)
    payments = t.payment_attempts.drop("cvv").withColumn("card_number", F.right("card_number", F.lit(4)))
    once = {name: getattr(t, name).dropDuplicates(["seq"]) for name in ("user_writes", "auth_events", "contact_messages", "page_requests")}
    owners = t.accounts.select("uid", F.lower("email").alias("address"))
    signups = t.signup_attempts.join(owners, F.lower("email") == F.col("address")).drop("address")
    users = jr.gate_requests(once["page_requests"], once["auth_events"]).filter("uid IS NOT NULL").select("seq", "uid")
    logs = {
        "user_writes": once["user_writes"], "booking_forms": t.booking_forms, "payment_attempts": payments, "auth_events": once["auth_events"],
        "contact_messages": once["contact_messages"], "page_requests": once["page_requests"].join(users, "seq"), "signup_attempts": signups,
    }
    records = None
    for source, log in logs.items():
        further = F.to_json(F.struct(*[c for c in log.columns if c not in ("uid", "seq", "ts")]))
        part = log.filter("uid IS NOT NULL AND seq IS NOT NULL").select("uid", F.lit(source).alias("source"), "seq", "ts", further.alias("record"))
        records = part if records is None else records.unionByName(part)
    held = records.join(t.accounts.select("uid"), "uid", "left_semi").repartitionByRange("uid", "seq").sortWithinPartitions("uid", "seq")
    folder = new_run_folder(spark, "personal_data", data_slug(root))
    held.write.parquet(folder)
    return spark.read.schema(held.schema).parquet(folder)

"""Jobs that take in raw submissions and logs and persist what they produce.

Every job here is safe to re-run: appends skip keys already written, and
state snapshots are committed under a token naming their inputs, so a
restart after a stop finds the version it already wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.time import utc_date

from berth.functions import url_page, url_query, url_well_formed
from berth.operators import journeys as jr
from berth.operators import screening as sc
from berth.operators import state as st
from berth.operators.sequence import carry_first, chunking_for
from berth.plans.state_jobs import (
    booking_form_writes, current_state, current_state_nested, data_slug, input_fingerprint,
)
from berth.schemas import BOOKING, CARD, SIGNUP, STATE_COLUMNS, state_flat_schema
from berth.sources import SnapshotStore, Tables, job_folder, new_run_folder
from berth.sources.logs import append_once
from berth.sources.tree import export_user_tree as export_tree
from berth.sources.export import read_export
from berth.sources.tree import LOADED_COLUMNS, is_document, read_user_tree, rejected, typed_users, write_user_tree
from berth.sources.writes import flatten_write_payloads, write_reject_reason

# Seed of the confirmation number draw; the same seed, key and load always draw the same number.
CONFIRMATION_SEED = "berth-confirmation"
CONFIRMATION_RANGE = 10_000_000


def _store(spark: SparkSession, root: str, name: str) -> str:
    return job_folder(spark, name, data_slug(root))


def _append_writes(spark: SparkSession, root: str, rows: DataFrame, origin: str) -> DataFrame:
    """Append flat writes to the write log and return those of their ``origin``, which numbers its own seqs."""
    log = append_once(spark, rows.withColumn("origin", F.lit(origin)), _store(spark, root, "write_log"), ["seq"], ["origin", "day"])
    return log.filter(F.col("origin") == origin).drop("origin")


def ingest_user_writes(spark: SparkSession, root: str) -> DataFrame:
    """Append clean writes, each seq once, to the day-partitioned write log; quarantine the rest."""
    raw = Tables(spark, root).user_writes
    tagged = raw.withColumn("reason", write_reject_reason(raw)).withColumn("day", utc_date(F.col("ts")))
    clean = tagged.filter(F.col("reason").isNull()).dropDuplicates(["seq"]).select(
        "seq", "ts", "uid", "kind", *flatten_write_payloads(tagged), "day")
    bad = tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"]).select(
        "seq", "ts", "uid", "kind", "reason", "day")
    append_once(spark, bad, _store(spark, root, "write_quarantine"), ["seq"], ["day"])
    return _append_writes(spark, root, clean, "delivered")


def ingest_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Append page loads, each seq once and split into page and query, to a day-partitioned table."""
    raw = Tables(spark, root).page_requests.withColumn("day", utc_date(F.col("ts")))
    ok = url_well_formed(F.col("url"))
    good = raw.filter(ok).dropDuplicates(["seq"]).select(
        "seq", "ts", "client_id", "url", "day",
        url_page(F.col("url")).alias("page"), url_query(F.col("url")).alias("query"))
    bad = raw.filter(~ok).dropDuplicates(["seq"]).select(
        "seq", "ts", "client_id", "url", "day", F.lit("malformed_url").alias("reason"))
    append_once(spark, bad, _store(spark, root, "request_quarantine"), ["seq"], ["day"])
    return append_once(spark, good, _store(spark, root, "request_log"), ["seq"], ["day"])


def _new_account_uid(seq_col: str = "seq") -> F.Column:
    return F.concat(F.lit("a"), F.substring(F.sha2(F.concat_ws(":", F.lit("account"), F.col(seq_col)), 256), 1, 27))


def signup_intake(spark: SparkSession, root: str) -> DataFrame:
    """Admit sign-up attempts; create an account and a name-only document for each admitted one.

    New account keys derive from the attempt's seq, so a re-run produces
    the same keys; a key that happens to equal an existing account's is
    derived again with a second salt.
    """
    t = Tables(spark, root)
    verdicts = sc.admit_signups(t.signup_attempts, t.accounts)
    day = utc_date(F.col("ts")).alias("day")
    append_once(spark, verdicts.select("seq", "ts", "client_id", "email", "verdict", "email_key", day),
                _store(spark, root, "signup_verdicts"), ["seq"], ["day"])
    ok = verdicts.filter(F.col("verdict") == "ok").withColumn("uid", _new_account_uid())
    taken = t.accounts.select(F.col("uid"), F.lit(True).alias("_clash"))
    ok = ok.join(taken, "uid", "left").withColumn(
        "uid",
        F.when(F.col("_clash"), F.concat(F.lit("b"), F.substring(
            F.sha2(F.concat_ws(":", F.lit("account-2"), F.col("seq")), 256), 1, 27))).otherwise(F.col("uid")),
    ).drop("_clash")
    append_once(spark, ok.select("uid", "email", F.col("ts").alias("created_at"), day),
                _store(spark, root, "accounts_added"), ["uid"], ["day"])
    writes = ok.select(
        "seq", "ts", "uid", F.lit("signup").alias("kind"),
        F.struct(F.col("first_name"), F.col("last_name")).cast(SIGNUP).alias("signup"),
        F.lit(None).cast(BOOKING).alias("booking"), F.lit(None).cast(CARD).alias("card"),
        F.lit(None).cast("bigint").alias("confirmation_number"))
    _append_writes(spark, root, writes.select("seq", "ts", "uid", "kind", *flatten_write_payloads(writes), day), "signup")
    return ok.select("seq", "email", "first_name", "last_name", "uid")


def _commit_state(spark: SparkSession, root: str, name: str, state_flat: DataFrame, token: str) -> DataFrame:
    store = SnapshotStore(spark, _store(spark, root, name))
    _, path = store.commit(state_flat, token, sort_by=["uid"])
    return store.read(path, state_flat_schema()).select(*STATE_COLUMNS)


def booking_intake(spark: SparkSession, root: str) -> DataFrame:
    """Validate passenger forms, quarantine invalid ones and store valid ones as bookings."""
    t = Tables(spark, root)
    forms = t.booking_forms
    verdicts = sc.validate_passengers(forms)
    dated = verdicts.join(forms.select("seq", "ts", "booking", utc_date(F.col("ts")).alias("day")).dropDuplicates(["seq"]), "seq")
    append_once(spark, dated.select(*verdicts.columns, "day"), _store(spark, root, "booking_form_verdicts"), ["seq"], ["day"])
    append_once(spark, dated.filter(~F.col("valid")), _store(spark, root, "booking_form_quarantine"), ["seq"], ["day"])
    valid_forms = forms.join(verdicts.filter(F.col("valid")).select("seq"), "seq", "left_semi")
    state = st.flatten_state(st.merge_into_state(current_state_nested(spark, root),
                                                 booking_form_writes(valid_forms))).select(*STATE_COLUMNS)
    token = f"forms:{input_fingerprint(forms)}:writes:{input_fingerprint(t.user_writes)}"
    return _commit_state(spark, root, "booking_intake_state", state, token)


def card_writes(screened: DataFrame) -> DataFrame:
    """Accepted attempts as card writes, with brand and last four digits only."""
    return screened.filter(F.col("outcome") == "accepted").select(
        "uid", "seq", F.lit("card").alias("kind"),
        F.lit(None).cast(SIGNUP).alias("signup"),
        F.lit(None).cast(BOOKING).alias("booking"),
        F.struct(F.col("owner"), F.col("brand"), F.col("last4"), F.col("exp_month"), F.col("exp_year")).cast(CARD)
        .alias("card"),
        F.lit(None).cast("bigint").alias("confirmation_number"),
    )


def upsert_cards(spark: SparkSession, root: str) -> DataFrame:
    """Store each accepted payment's card group in the user's document."""
    screened = sc.screen_payments(Tables(spark, root).payment_attempts)
    return st.flatten_state(st.merge_into_state(current_state_nested(spark, root),
                                                card_writes(screened))).select(*STATE_COLUMNS)


def payment_intake(spark: SparkSession, root: str) -> DataFrame:
    """Screen every card attempt and store accepted cards in a new state version."""
    screened = sc.screen_payments(Tables(spark, root).payment_attempts)
    out = screened.select(*sc.SCREEN_COLUMNS)
    append_once(spark, out.withColumn("day", utc_date(F.col("ts"))), _store(spark, root, "payment_verdicts"), ["seq"], ["day"])
    t = Tables(spark, root)
    token = f"payments:{input_fingerprint(t.payment_attempts)}:writes:{input_fingerprint(t.user_writes)}"
    _commit_state(spark, root, "payment_intake_state", upsert_cards(spark, root), token)
    return out


def confirmation_loads(requests: DataFrame, seed: str = CONFIRMATION_SEED) -> DataFrame:
    """Confirmation-page loads with their key and a drawn number in 1..10,000,000."""
    loads = requests.filter(url_page(F.col("url")) == "confirmation.html").select(
        "seq", url_query(F.col("url")).alias("key")).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col("key"), F.col("seq").cast("string")))
    draw = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % CONFIRMATION_RANGE + 1
    return loads.select("seq", "key", draw.alias("number"))


def assign_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Give each confirmation load a number and store the latest per key in the state."""
    t = Tables(spark, root)
    loads = confirmation_loads(t.page_requests.dropDuplicates(["seq"]))
    writes = loads.select(
        F.col("key").alias("uid"), "seq", F.lit("confirm").alias("kind"),
        F.lit(None).cast(SIGNUP).alias("signup"), F.lit(None).cast(BOOKING).alias("booking"),
        F.lit(None).cast(CARD).alias("card"), F.col("number").alias("confirmation_number"))
    keys = loads.select(F.col("key").alias("uid")).distinct()
    state = current_state_nested(spark, root)
    touched = state.join(keys, "uid", "left_semi")
    merged = st.merge_into_state(touched, writes)
    known = touched.select("uid", F.lit(True).alias("_known"))
    return merged.join(known, "uid", "left").select(
        "uid", "confirm_seq", "confirmation_number", F.col("_known").isNull().alias("created"))


def contact_rows(messages: DataFrame, accounts: DataFrame, *also: Column) -> DataFrame:
    """Messages of senders with an account, with the account email, a stable key and the columns ``also``."""
    m = messages.filter(F.col("uid").isNotNull())
    return m.join(accounts.select("uid", "email"), "uid").select(
        "seq", "uid", "email", "message",
        F.sha2(F.concat_ws(":", F.col("uid"), F.col("seq").cast("string")), 256).alias("contact_key"), *also)


def append_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Append contact messages with the sender's account email to the contact table.

    The table has a folder per month: messages are few and short, and a folder
    per day would cost more time than writing them.
    """
    t = Tables(spark, root)
    rows = contact_rows(t.contact_messages.dropDuplicates(["seq"]), t.accounts, F.trunc(utc_date(F.col("ts")), "month").alias("month"))
    return append_once(spark, rows, _store(spark, root, "monthly_contacts"), ["seq"], ["month"]).drop("month")


def profile_rows(verdicts: DataFrame) -> DataFrame:
    """A flat profile per admitted sign-up, booking fields still empty."""
    ok = verdicts.filter(F.col("verdict") == "ok")
    return ok.select(
        "seq",
        F.sha2(F.concat_ws(":", F.lit("profile"), F.col("seq").cast("string")), 256).alias("profile_id"),
        "first_name", "last_name", "email",
        *[F.lit("").alias(c) for c in ("destination", "suite", "date", "confirmation_num")],
    )


def insert_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Create a flat profile for every admitted sign-up."""
    t = Tables(spark, root)
    return profile_rows(sc.admit_signups(t.signup_attempts, t.accounts))


def profile_picks(profiles: DataFrame, accounts: DataFrame, picks: DataFrame) -> DataFrame:
    """``picks`` with the ``profile_seq`` of the profile each was made for; only picks after the profile was made count.

    A profile belongs to the account with its address, letter case aside;
    ``picks`` (uid, seq, destination) are what signed-in accounts chose.
    """
    owners = accounts.select("uid", F.lower("email").alias("address"))
    return (
        profiles.select(F.col("seq").alias("profile_seq"), F.lower("email").alias("address"))
        .join(owners, "address")
        .join(picks, "uid")
        .filter(F.col("seq") > F.col("profile_seq"))
        .drop("address", "uid")
    )


def set_destinations(profiles: DataFrame, accounts: DataFrame, picks: DataFrame) -> DataFrame:
    """Profiles with the latest destination picked after each was made.

    Profiles without a later pick keep their destination, and no pick makes a
    new profile.
    """
    chosen = profile_picks(profiles, accounts, picks).groupBy(F.col("profile_seq").alias("seq")).agg(F.max_by("destination", "seq").alias("picked"))
    return profiles.join(chosen, "seq", "left").withColumn("destination", F.coalesce("picked", "destination")).select(*profiles.columns)


def destination_picks(tables: Tables) -> DataFrame:
    """(uid, seq, ts, destination) of each destination that a signed-in account picked.

    A pick is a load of the dates page, whose query is the destination.
    """
    loads = tables.page_requests.dropDuplicates(["seq"]).filter(url_page(F.col("url")) == "dates.html")
    users = jr.gate_requests(loads, tables.auth_events.dropDuplicates(["seq"])).filter("uid IS NOT NULL").select("seq", "uid")
    return loads.select("seq", "ts", url_query(F.col("url")).alias("destination")).filter("destination <> ''").join(users, "seq")


def update_profile_destination(spark: SparkSession, root: str) -> DataFrame:
    """Set each existing profile's destination to the latest one its account picked since."""
    t = Tables(spark, root)
    return set_destinations(insert_profiles(spark, root), t.accounts, destination_picks(t))


def profile_destination_history(spark: SparkSession, root: str) -> DataFrame:
    """Every destination a profile was given, and the pick that replaced it."""
    t = Tables(spark, root)
    picks = profile_picks(insert_profiles(spark, root), t.accounts, destination_picks(t)).withColumn("_pick", F.col("seq"))
    dated = carry_first(picks, ["profile_seq"], ["seq"], "_pick", "valid_until_seq", chunking_for(t.page_requests, "seq"))
    return dated.select("seq", "profile_seq", "ts", "destination", "valid_until_seq")


def load_user_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Load a keyed document tree into typed user rows; what is no document is written to ``tree_rejects``."""
    users, rejects = read_user_tree(spark, folder)
    rejects.write.parquet(new_run_folder(spark, "tree_rejects", data_slug(folder)))
    return users.select(*LOADED_COLUMNS)


def export_user_tree(spark: SparkSession, root: str) -> DataFrame:
    """Write the user state as a keyed document tree in the site's store format."""
    exported = export_tree(current_state(spark, root))
    folder = new_run_folder(spark, "user_tree", data_slug(root))
    write_user_tree(exported, folder)
    return exported


def restore_database_export(spark: SparkSession, path: str) -> DataFrame:
    """Load a one-line export of the whole database back into typed users and contacts.

    Both tables and the children that are no documents, with their key and raw
    text, are written to new folders of the store.  The result lists the rows
    of both tables; columns of the other collection are NULL.
    """
    folder = new_run_folder(spark, "restored_export", data_slug(path))
    read_export(spark, path).write.partitionBy("collection").parquet(f"{folder}/nodes")
    nodes = spark.read.schema("key string, node variant, collection string").parquet(f"{folder}/nodes")
    users, rejects = typed_users(nodes.filter("collection = 'Users'"))
    others = nodes.filter("collection = 'contacts'")
    texts = F.try_variant_get("node", "$", "struct<messgae:string,email:string>")
    contacts = others.filter(is_document()).select("key", texts["messgae"].alias("message"), texts["email"].alias("email"))
    users.write.parquet(f"{folder}/users")
    contacts.write.parquet(f"{folder}/contacts")
    rejects.unionByName(rejected(others)).write.parquet(f"{folder}/rejects")
    restored = [spark.read.parquet(f"{folder}/{name}") for name in ("users", "contacts")]
    people = restored[0].withColumnRenamed("uid", "key").withColumn("collection", F.lit("Users"))
    both = people.unionByName(restored[1].withColumn("collection", F.lit("contacts")), allowMissingColumns=True)
    return both.select("collection", "key", "message", "email", *[c for c in LOADED_COLUMNS if c != "uid"])

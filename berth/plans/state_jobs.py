"""Jobs that build, refresh and read the user document state.

Each public function takes the session and the folder holding the raw
tables and returns a DataFrame; jobs that persist state also write a new
snapshot version under the session's shared store.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators import state as st
from berth.operators import views
from berth.schemas import CARD, SIGNUP, STATE_COLUMNS, state_flat_schema
from berth.sources import SnapshotStore, Tables, job_folder, new_run_folder
from berth.sources.writes import distinct_valid_writes, valid_writes
from berth.functions import url_page, url_query
from berth.functions.time import utc_instant

# Instants used by the point-in-time jobs (UTC).
REFRESH_CUTOFF = datetime(2026, 6, 1)
AS_OF_INSTANT = datetime(2026, 6, 30, 23, 59, 59, 999999)
CHANGES_FROM = datetime(2026, 5, 1)
CHANGES_TO = datetime(2026, 9, 1)
LATE_SIGNUP_CUTOFF = datetime(2026, 7, 1)


def data_slug(root: str) -> str:
    """A short stable name for a data folder, to keep stores of different inputs apart."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def user_state_store(spark: SparkSession, root: str) -> SnapshotStore:
    return SnapshotStore(spark, job_folder(spark, "user_state", data_slug(root)))


def current_state(spark: SparkSession, root: str, require_any: bool = True, fields: list[str] | None = None) -> DataFrame:
    """Flat current state folded from the whole write log (lazy, nothing written).

    ``require_any=False`` keeps uids whose writes are all invalid, with every
    group NULL; jobs that keep only rows with a booking use it so the fold
    reads the booking columns alone.  ``fields`` names the payload fields a
    job needs; the others are NULL then.
    """
    return st.replay_flat(Tables(spark, root).user_writes, require_any, fields)


def current_state_nested(spark: SparkSession, root: str) -> DataFrame:
    return st.replay(Tables(spark, root).user_writes)


def replay_user_state(spark: SparkSession, root: str) -> DataFrame:
    """Fold the whole write log into current state and store it as a new snapshot version."""
    store = user_state_store(spark, root)
    token = f"full:{datetime.now().isoformat()}"
    _, path = store.commit(current_state(spark, root), token, sort_by=["uid"])
    return store.read(path, state_flat_schema()).select(*STATE_COLUMNS)


def cart_view(spark: SparkSession, root: str) -> DataFrame:
    """Every user's cart now: destination, room, price and dates of the current booking."""
    return views.cart_view(current_state(spark, root, require_any=False, fields=st.SELECTION))


# Raised when the state fold gives other documents for the same writes, so that stored versions are not reused.
FOLD_VERSION = 2


LOG_FILES = "path string, size long, changed timestamp"


def log_files(log: DataFrame) -> set[tuple]:
    """(path, size, time of change) of the files that hold a table's rows; reads none of its columns."""
    file = F.col("_metadata")
    files = log.select(file["file_path"].alias("path"), file["file_size"].alias("size"), file["file_modification_time"].alias("changed"))
    return {tuple(row) for row in files.distinct().collect()}


def refresh_user_state(spark: SparkSession, root: str) -> DataFrame:
    """Bring the snapshot of writes before the cutoff up to date with the writes after it.

    Reads the previous snapshot version and only the newer log rows, folds
    them together and writes a new version.  The snapshot keeps the list of
    log files it was made from: rows of files that came later are new
    whatever their time, and it is made again only if one of its own files
    has changed or gone.  Versions are named by the base version and the log's
    files, so a re-run or a restart after a stop returns the version already
    written.
    """
    writes = Tables(spark, root).user_writes
    older = F.col("ts") < utc_instant(REFRESH_CUTOFF)
    store = SnapshotStore(spark, job_folder(spark, "user_state_refresh", data_slug(root)))
    files = log_files(writes)
    name = hashlib.sha256(repr(sorted(files)).encode()).hexdigest()
    kind = f"base:{FOLD_VERSION}:{REFRESH_CUTOFF.isoformat()}:"
    base = store.latest(kind)
    folded = {tuple(row) for row in store.read(f"{base[1]}/files", LOG_FILES).collect()} if base else set()
    if base is None or folded - files:
        tables = {"state": st.replay_flat(writes.filter(older)).sortWithinPartitions("uid"), "files": spark.createDataFrame(sorted(files), LOG_FILES)}
        base, folded = store.commit_tables(tables, kind + name), files
    late = F.col("_metadata.file_path").isin([path for path, _, _ in files - folded])
    since = ~older | F.col("ts").isNull()
    newer = writes.filter(since | late if files - folded else since)
    state = st.nest_state(store.read(f"{base[1]}/state", state_flat_schema()))
    refreshed = st.flatten_state(st.merge_into_state(state, valid_writes(newer))).select(*STATE_COLUMNS)
    _, path = store.commit(refreshed, f"refresh:{base[0]}:{name}", sort_by=["uid"])
    return store.read(path, state_flat_schema()).select(*STATE_COLUMNS)


def input_fingerprint(df: DataFrame) -> str:
    """Names an input, and the fold that reads it, for restart tokens.

    Made of the row count, the greatest seq and a hash sum of whole rows, so a
    corrected payload under an old seq makes a new name.
    """
    row = df.agg(F.count("*").alias("n"), F.max("seq").alias("hi"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{FOLD_VERSION}:{row['n']}:{row['hi']}:{row['h']}"


def repair_user_keys(spark: SparkSession, root: str) -> DataFrame:
    """User state with writes under damaged keys given back to the account they were meant for.

    The state is stored as a new snapshot version and the damaged keys are
    listed under ``damaged_keys``; the write log stays as it is.  Writes are
    folded per key first, so that only one row per key changes hands.
    """
    t = Tables(spark, root)
    valid = valid_writes(t.user_writes)
    folder = new_run_folder(spark, "damaged_keys", data_slug(root))
    st.damaged_keys(valid.select("uid").distinct(), t.accounts).write.parquet(folder)
    folded = valid.groupBy("uid").agg(*st.group_maxima())
    repaired = st.flatten_state(st.resolve_groups(st.rekey(folded, spark.read.parquet(folder)))).select(*STATE_COLUMNS)
    store = SnapshotStore(spark, job_folder(spark, "repaired_user_state", data_slug(root)))
    _, path = store.commit(repaired, folder, sort_by=["uid"])
    return store.read(path, state_flat_schema()).select(*STATE_COLUMNS)


def user_state_as_of(spark: SparkSession, root: str, instant: datetime = AS_OF_INSTANT) -> DataFrame:
    """Every user's document as it stood at ``instant`` (writes with ts at or before it)."""
    writes = Tables(spark, root).user_writes
    return st.replay_flat(writes.filter(F.col("ts") <= utc_instant(instant)))


def user_state_changes(spark: SparkSession, root: str, start: datetime = CHANGES_FROM,
                       end: datetime = CHANGES_TO) -> DataFrame:
    """Users whose document changed between two instants, and which groups changed."""
    writes = Tables(spark, root).user_writes
    seqs = ["signup_seq", "booking_seq", "card_seq", "confirm_seq"]
    a = st.replay(writes.filter(F.col("ts") < utc_instant(start)), fields=[]).select(
        "uid", *[F.col(c).alias(f"a_{c}") for c in seqs], F.lit(True).alias("in_a"))
    b = st.replay(writes.filter(F.col("ts") < utc_instant(end)), fields=[]).select("uid", *seqs)
    j = b.join(a, "uid", "left")
    names = {"signup_seq": "signup", "booking_seq": "booking", "card_seq": "card", "confirm_seq": "confirm"}
    groups = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"a_{c}")), F.lit(names[c])) for c in seqs
    ]))
    return (
        j.select("uid", F.when(F.col("in_a").isNull(), "new").otherwise("changed").alias("change"),
                 groups.alias("groups"))
        .filter(F.size("groups") > 0)
    )


def set_users(spark: SparkSession, root: str, cutoff: datetime = LATE_SIGNUP_CUTOFF) -> DataFrame:
    """Apply sign-up writes at or after ``cutoff`` to the state of the writes before it."""
    writes = Tables(spark, root).user_writes
    base = st.replay(writes.filter(F.col("ts") < utc_instant(cutoff)))
    late = valid_writes(writes.filter(~(F.col("ts") < utc_instant(cutoff)))).filter(F.col("kind") == "signup")
    return st.flatten_state(st.merge_into_state(base, late)).select(*STATE_COLUMNS)


def upsert_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Merge submitted passenger forms into the current state as booking writes."""
    t = Tables(spark, root)
    return st.flatten_state(st.merge_into_state(current_state_nested(spark, root),
                                                booking_form_writes(t.booking_forms))).select(*STATE_COLUMNS)


def booking_form_writes(forms: DataFrame) -> DataFrame:
    """Passenger forms with a uid and all five tokens, as booking writes."""
    tokens_ok = F.lit(True)
    for f in ("destination", "start_date", "end_date", "room_type", "room_price"):
        tokens_ok = tokens_ok & F.col(f"booking.{f}").isNotNull()
    return forms.filter(F.col("uid").isNotNull() & F.col("booking").isNotNull() & tokens_ok).select(
        "uid", "seq", F.lit("booking").alias("kind"),
        F.lit(None).cast(SIGNUP).alias("signup"),
        "booking",
        F.lit(None).cast(CARD).alias("card"),
        F.lit(None).cast("bigint").alias("confirmation_number"),
    )


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    """Current document of each key the payment page was loaded with."""
    t = Tables(spark, root)
    req = t.page_requests
    keys = (
        req.filter(url_page(F.col("url")) == "payment.html")
        .select(url_query(F.col("url")).alias("key"))
        .filter(F.col("key").isNotNull() & (F.col("key") != ""))
        .distinct()
    )
    return views.lookup_users(keys, current_state(spark, root, fields=["signup.first_name"]))


def audit_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Confirmation numbers that are shared, lack a booking or card, or predate the booking."""
    return views.audit_confirmations(current_state(spark, root, fields=[]))


def abandoned_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings never paid, or never confirmed after they were made."""
    return views.abandoned_bookings(current_state(spark, root, fields=st.SELECTION))


def passenger_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every traveller of every current booking, one row per passenger slot."""
    return views.passenger_manifest(current_state(spark, root, require_any=False))


def orphan_user_keys(spark: SparkSession, root: str) -> DataFrame:
    """State rows whose uid matches no account exactly, with their valid write counts and kinds."""
    t = Tables(spark, root)
    state = current_state(spark, root, fields=[]).select("uid", F.col("booking_seq").isNotNull().alias("has_booking"))
    orphans = state.join(t.accounts.select("uid"), "uid", "left_anti")
    per_uid = (
        distinct_valid_writes(t.user_writes)
        .join(orphans.select("uid"), "uid", "left_semi")
        .groupBy("uid")
        .agg(F.count("*").alias("writes"), F.collect_set("kind").alias("kind_set"))
    )
    order = F.array(*[F.lit(k) for k in ("signup", "booking", "card", "confirm")])
    kinds = F.filter(order, lambda k: F.array_contains(F.col("kind_set"), k))
    return orphans.join(per_uid, "uid").select("uid", "writes", kinds.alias("kinds"), "has_booking")

"""Laws the jobs must obey, checked against brute-force versions and round trips."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from berth.operators import state as st
from berth.operators.history import booking_history
from berth.operators.sequence import Chunking, carry_first, carry_last, rank_within
from berth.plans import intake_jobs, state_jobs
from berth.schemas import STATE_COLUMNS, TABLES
from berth.sources import SnapshotStore, Tables, job_folder
from berth.sources.logs import append_once
from berth.sources.writes import valid_writes
from berth.sources.tree import LOADED_COLUMNS, export_user_tree, read_user_tree, tree_lines
from compare import rows_of_spark


def _sorted(df, cols):
    return sorted(rows_of_spark(df, cols), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_chunked_scans_equal_plain_windows(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 3001):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(1, 40)}"
        val = rnd.randint(0, 99) if rnd.random() < 0.3 else None
        rows.append((key, seq * 3, val))
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    tiny = Chunking(origin=0, width=37)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select(
        "k", "seq",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("inc"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("exc"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("nxt"),
        F.row_number().over(w).alias("rank"),
    )
    got = carry_last(df, ["k"], ["seq"], "v", "inc", tiny)
    got = carry_last(got, ["k"], ["seq"], "v", "exc", tiny, inclusive=False)
    got = carry_first(got, ["k"], ["seq"], "v", "nxt", tiny)
    got = rank_within(got, ["k"], ["seq"], "rank", tiny)
    cols = ["k", "seq", "inc", "exc", "nxt", "rank"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_booking_versions_do_not_depend_on_chunks(spark):
    """Made-up writes, some delivered twice, against a walk through each user's writes."""
    rnd = random.Random(5)
    writes = [("hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 20)}", seq * 3, rnd.choice(["booking", "booking", "signup", "card"])) for seq in range(600)]
    want, last = [], {}
    for uid, seq, kind in reversed(writes):
        if kind == "booking":
            want.append((uid, seq, *last.get(uid, (None, None)), sum(w[0] == uid and w[1] <= seq and w[2] == "booking" for w in writes)))
        if kind != "card":
            last[uid] = (seq, kind)
    log = spark.createDataFrame(writes + writes[::7], "uid string, seq long, kind string").withColumn("booking", F.struct(F.col("kind").alias("destination")))
    for width in (1, 37, 5000):
        got = booking_history(log, Chunking(origin=90, width=width), ("destination",))
        assert sorted(map(tuple, got.select("uid", "seq", "valid_until_seq", "ended_by", "version").collect())) == sorted(want)


def _sequential_fold(rows):
    """Apply valid writes one by one in seq order, as the site's store does."""
    docs = {}
    seen = set()
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        uid, kind = r["uid"], r["kind"]
        if not uid or kind not in ("signup", "booking", "card", "confirm"):
            continue
        payload = {"signup": r["signup"], "booking": r["booking"], "card": r["card"],
                   "confirm": r["confirmation_number"]}[kind]
        if payload is None:
            continue
        if kind == "booking" and any(payload[f] is None for f in
                                     ("destination", "start_date", "end_date", "room_type", "room_price")):
            continue
        doc = docs.setdefault(uid, {})
        if kind == "signup":
            doc.clear()
        doc[kind] = (r["seq"], payload)
    return docs


def test_replay_equals_sequential_fold_for_any_order_copies_and_split(spark, sf0001):
    raw = Tables(spark, sf0001).user_writes
    rows = [r.asDict(recursive=True) for r in raw.collect()]
    want = _sequential_fold(rows)
    rnd = random.Random(3)
    shuffled = rows + rnd.sample(rows, 50)
    rnd.shuffle(shuffled)
    half = len(shuffled) // 2
    df = spark.createDataFrame(shuffled, TABLES["user_writes"])
    first = spark.createDataFrame(shuffled[:half], TABLES["user_writes"])
    second = spark.createDataFrame(shuffled[half:], TABLES["user_writes"])
    for state in (st.replay(df), st.merge_into_state(st.replay(first), valid_writes(second))):
        got = {r["uid"]: r.asDict(recursive=True) for r in state.collect()}
        assert set(got) == set(want)
        for uid, doc in want.items():
            g = got[uid]
            for kind, seq_col, col in (("signup", "signup_seq", "signup"), ("booking", "booking_seq", "booking"),
                                       ("card", "card_seq", "card"), ("confirm", "confirm_seq", "confirmation_number")):
                if kind in doc:
                    assert g[seq_col] == doc[kind][0] and g[col] == doc[kind][1], (uid, kind)
                else:
                    assert g[seq_col] is None and g[col] is None, (uid, kind)


def test_refresh_equals_full_replay(spark, sf001):
    cols = STATE_COLUMNS
    assert _sorted(state_jobs.refresh_user_state(spark, sf001), cols) == _sorted(state_jobs.current_state(spark, sf001), cols)


def test_refresh_rerun_returns_the_same_version(spark, sf0001):
    a = _sorted(state_jobs.refresh_user_state(spark, sf0001), STATE_COLUMNS)
    b = _sorted(state_jobs.refresh_user_state(spark, sf0001), STATE_COLUMNS)
    assert a == b


def test_point_in_time_state_ignores_later_rows(spark, sf001):
    cut = datetime(2026, 6, 30, 23, 59, 59, 999999)
    raw = Tables(spark, sf001).user_writes
    want = st.replay_flat(raw.filter(F.col("ts") <= F.lit("2026-06-30T23:59:59.999999Z").cast("timestamp")))
    got = state_jobs.user_state_as_of(spark, sf001, cut)
    assert _sorted(got, STATE_COLUMNS) == _sorted(want, STATE_COLUMNS)


def test_upserts_equal_replay_over_the_extended_log(spark, sf001):
    t = Tables(spark, sf001)
    forms = state_jobs.booking_form_writes(t.booking_forms)
    base = valid_writes(t.user_writes).select(*st.WRITE_COLUMNS)
    want = st.flatten_state(st.fold_writes(base.unionByName(forms))).select(*STATE_COLUMNS)
    assert _sorted(state_jobs.upsert_bookings(spark, sf001), STATE_COLUMNS) == _sorted(want, STATE_COLUMNS)


def test_set_users_equals_replay_over_base_and_updates(spark, sf001):
    t = Tables(spark, sf001)
    cutoff = F.lit("2026-07-01T00:00:00Z").cast("timestamp")
    raw = t.user_writes
    log = raw.filter(F.col("ts") < cutoff).unionByName(
        raw.filter((F.col("ts") >= cutoff) & (F.col("kind") == "signup")))
    assert _sorted(state_jobs.set_users(spark, sf001), STATE_COLUMNS) == _sorted(st.replay_flat(log), STATE_COLUMNS)


def test_document_tree_round_trip(spark, sf0001, tmp_path):
    state = state_jobs.current_state(spark, sf0001)
    folder = str(tmp_path / "tree")
    lines = tree_lines(export_user_tree(state))
    # Made-up children that are not documents: a bare number and an array.
    broken = ['{"u1": {"firstName": "A"', "[1, 2]", "7", "null"]  # made-up lines that are no tree at all
    extra = spark.createDataFrame([(x,) for x in ['{"confirmationNumber": 5}', '{"list": [1, 2]}', "", *broken]], "value string")
    lines.unionByName(extra).write.text(folder)
    users, rejects = read_user_tree(spark, folder)
    assert _sorted(users, LOADED_COLUMNS) == _sorted(state, LOADED_COLUMNS)
    found = rejects.collect()
    assert sorted(r["key"] for r in found if r["key"]) == ["confirmationNumber", "list"]
    assert sorted(r["raw"] for r in found if not r["key"]) == sorted(broken)


def test_append_once_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.createDataFrame([(1, "a", "2026-01-01"), (2, "b", "2026-01-02")], "seq long, v string, day string")
    append_once(spark, rows, path, ["seq"], ["day"])
    again = spark.createDataFrame([(2, "b", "2026-01-02"), (3, "c", "2026-01-02")], "seq long, v string, day string")
    out = append_once(spark, again, path, ["seq"], ["day"])
    assert sorted(r["seq"] for r in out.collect()) == [1, 2, 3]


def test_snapshot_commit_is_restartable(spark):
    store = SnapshotStore(spark, job_folder(spark, "test_store", str(random.random())))
    df = spark.createDataFrame([("u1",)], "uid string")
    v1 = store.commit(df, "token-a")
    v2 = store.commit(df, "token-a")
    v3 = store.commit(df, "token-b")
    assert v1 == v2 and v3[0] == v1[0] + 1 and store.latest()[0] == v3[0]


def test_ingest_rerun_adds_nothing(spark, sf0001):
    first = intake_jobs.ingest_user_writes(spark, sf0001).count()
    second = intake_jobs.ingest_user_writes(spark, sf0001).count()
    raw = Tables(spark, sf0001).user_writes
    assert first == second == valid_writes(raw).select("seq").distinct().count()


def test_confirmation_draws_are_stable_and_in_range(spark):
    req = spark.createDataFrame(
        [(s, datetime(2026, 1, 1) + timedelta(seconds=s), "c", f"https://h.test/confirmation.html?k{s % 3}")
         for s in range(200)], TABLES["page_requests"])
    a = intake_jobs.confirmation_loads(req).collect()
    b = intake_jobs.confirmation_loads(req).collect()
    assert sorted(a) == sorted(b) and all(1 <= r["number"] <= 10_000_000 for r in a)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from berth.plans import journey_jobs, report_jobs, screening_jobs

    jobs = [report_jobs.daily_write_volume, journey_jobs.concurrent_sessions_hourly, journey_jobs.redirect_report,
            screening_jobs.daily_payment_outcomes, report_jobs.top_destinations_monthly]

    def collect_all():
        out = []
        for job in jobs:
            df = job(spark, sf0001)
            df = df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])
            out.append(_sorted(df, df.columns))
        return out

    utc = collect_all()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = collect_all()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted


def test_signup_intake_keys_are_new_unique_and_stable(spark, sf0001):
    t = Tables(spark, sf0001)
    first = {r["seq"]: r["uid"] for r in intake_jobs.signup_intake(spark, sf0001).collect()}
    again = {r["seq"]: r["uid"] for r in intake_jobs.signup_intake(spark, sf0001).collect()}
    existing = {r["uid"] for r in t.accounts.select("uid").collect()}
    assert first == again and len(set(first.values())) == len(first) and not set(first.values()) & existing
    admitted = {r["seq"] for r in intake_jobs.sc.admit_signups(t.signup_attempts, t.accounts).collect()
                if r["verdict"] == "ok"}
    assert set(first) == admitted


def test_destinations_come_from_later_picks_of_the_same_account(spark):
    profiles = spark.createDataFrame([(10, "A@x.test", ""), (20, "b@x.test", ""), (30, "c@x.test", "")], "seq long, email string, destination string")
    accounts = spark.createDataFrame([("ua", "a@X.test"), ("ub", "b@x.test"), ("ud", "d@x.test")], "uid string, email string")
    picks = spark.createDataFrame([("ua", 5, "Cuba"), ("ua", 11, "Europe"), ("ua", 12, "Hawaii"), ("ub", 19, "Cuba"), ("ud", 99, "Cuba")], "uid string, seq long, destination string")
    got = {r["seq"]: r["destination"] for r in intake_jobs.set_destinations(profiles, accounts, picks).collect()}
    assert got == {10: "Hawaii", 20: "", 30: ""}


def test_destinations_are_set_on_the_given_tables(spark, sf001):
    assert intake_jobs.update_profile_destination(spark, sf001).filter("destination <> ''").count() > 0


def test_a_corrected_payload_names_another_input(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, payload string")
    second = spark.createDataFrame([(1, "a"), (2, "c")], "seq long, payload string")
    assert state_jobs.input_fingerprint(first) != state_jobs.input_fingerprint(second)

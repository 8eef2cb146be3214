"""Jobs without a SQL statement, checked against plain Python over the same rows."""

from collections import defaultdict

from berth.functions import url_page, url_query
from berth.operators import journeys as jr
from berth.operators.sequence import chunking_for
from berth.plans import journey_jobs
from berth.sources import Tables
from pyspark.sql import functions as F


def test_clusters_match_union_find(spark, sf001):
    auth = Tables(spark, sf001).auth_events
    links = [(r["client_id"], r["uid"]) for r in
             auth.filter((F.col("action") == "sign_in") & F.col("uid").isNotNull()).select("client_id", "uid").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in links:
        parent[find(("client", c))] = find(("uid", u))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        smallest = min((n[1] for n in nodes if n[0] == "uid"), key=lambda s: s.encode())
        for t, m in nodes:
            want[(t, m)] = (smallest, len(nodes))
    got = {(r["member_type"], r["member"]): (r["cluster"], r["size"])
           for r in journey_jobs.device_account_clusters(spark, sf001).collect()}
    assert got == want


def test_funnel_by_destination_matches_sequential_walk(spark, sf001):
    req = Tables(spark, sf001).page_requests.dropDuplicates(["seq"])
    rows = req.select("client_id", "seq", url_page(F.col("url")).alias("page"),
                      url_query(F.col("url")).alias("q")).collect()
    per_client = defaultdict(list)
    for r in rows:
        per_client[r["client_id"]].append(r)
    counts = defaultdict(int)
    for client, items in per_client.items():
        depth, dest = 0, None
        for r in sorted(items, key=lambda r: r["seq"]):
            if depth < 6 and r["page"] == jr.FUNNEL_PAGES[depth]:
                depth += 1
                if depth == 2:
                    dest = r["q"]
        for step in range(2, depth + 1):
            counts[(dest, step)] += 1
    short = jr.funnel_by_destination(req, chunking=chunking_for(req, "seq", 500))
    for df in (journey_jobs.funnel_by_destination(spark, sf001), short):
        assert {(r["destination"], r["step"]): r["clients"] for r in df.collect()} == dict(counts)


def test_approximate_counts_stay_within_three_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r["day"]: r["n"] for r in t.page_requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("client_id").alias("n")).collect()}
    approx = {r["day"]: r["visitors"] for r in journey_jobs.approx_daily_visitors(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_duration_quantiles_are_observed_values_near_their_rank(spark, sf001):
    sessions = journey_jobs.auth_sessions(spark, sf001).filter(F.col("end_seq").isNotNull())
    per_day = defaultdict(list)
    for r in sessions.select(F.to_date("start_ts").alias("day"), "duration_seconds").collect():
        per_day[r["day"]].append(r["duration_seconds"])
    for r in journey_jobs.approx_session_duration_quantiles(spark, sf001).collect():
        values = sorted(per_day[r["day"]])
        n = len(values)
        assert r["sessions"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_traveller_estimates_stay_within_three_percent(spark, sf001):
    from berth.plans import report_jobs
    from berth.sources.writes import distinct_valid_writes

    exact = defaultdict(set)
    destinations = set()
    rows = distinct_valid_writes(Tables(spark, sf001).user_writes).filter(F.col("kind") == "booking").collect()
    for r in rows:
        b = r["booking"]
        destinations.add(b["destination"])
        slots = [b["passenger_one"]]
        p2 = b["passenger_two"]
        if p2 is not None and any(p2[f] not in (None, "") for f in p2.asDict()):
            slots.append(p2)
        for p in slots:
            first = (p["first_name"] or "").strip().lower()
            last = (p["last_name"] or "").strip().lower()
            if first and last:
                exact[b["destination"]].add((first, last, None if p["dob"] is None else p["dob"].strip()))
    got = {r["destination"]: r["travellers"] for r in report_jobs.approx_distinct_travellers(spark, sf001).collect()}
    assert set(got) == destinations
    assert all(abs(got[d] - len(exact[d])) <= 0.03 * len(exact[d]) for d in destinations)


def test_confirmation_assignment_matches_a_sequential_application(spark, sf001):
    from berth.plans import intake_jobs, state_jobs

    t = Tables(spark, sf001)
    loads = {r["seq"]: (r["key"], r["number"]) for r in
             intake_jobs.confirmation_loads(t.page_requests.dropDuplicates(["seq"])).collect()}
    state = {r["uid"]: r for r in state_jobs.current_state(spark, sf001).collect()}
    latest = {}
    for seq, (key, number) in sorted(loads.items()):
        latest[key] = (seq, number)
    want = {}
    for key, (seq, number) in latest.items():
        row = state.get(key)
        confirm_seq, confirmation = seq, number
        if row is not None:
            if row["confirm_seq"] is not None and row["confirm_seq"] > seq:
                confirm_seq, confirmation = row["confirm_seq"], row["confirmation_number"]
            if row["signup_seq"] is not None and row["signup_seq"] > confirm_seq:
                confirm_seq, confirmation = None, None
        want[key] = (confirm_seq, confirmation, row is None)
    got = {r["uid"]: (r["confirm_seq"], r["confirmation_number"], r["created"])
           for r in intake_jobs.assign_confirmations(spark, sf001).collect()}
    assert got == want


def test_components_of_long_chains_and_stars(spark):
    from berth.operators.graph import connected_components

    edges = [(f"p{i}", f"p{i + 1}") for i in range(300)]            # one long chain
    edges += [("hub", f"s{i}") for i in range(200)]                  # one star
    edges += [("x1", "x2"), ("x2", "x1"), ("x3", "x3"), ("y1", "y2")]  # repeats, a self-loop, a pair
    df = spark.createDataFrame(edges, "src string, dst string")
    labels = {r["node"]: r["label"] for r in connected_components(df).collect()}
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    got = sorted(sorted(g) for g in groups.values())
    want = sorted([sorted(f"p{i}" for i in range(301)), sorted(["hub"] + [f"s{i}" for i in range(200)]),
                   ["x1", "x2"], ["y1", "y2"]])
    assert got == want

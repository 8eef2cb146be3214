"""Browser journeys: sign-in sessions, page gating, visits and the booking funnel.

All per-browser ordered logic goes through ``berth.operators.sequence`` so
that a single very busy browser (a monitoring client, a bot) is split
across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berth.functions import url_page, url_query
from berth.functions.time import utc_hour
from berth.operators.sequence import CHUNK, Chunking, carry_first, carry_last, chunking_for, with_chunks

# Pages that send signed-out browsers to the login page.
GATED_PAGES = [
    "index.html", "destination_departure.html", "dates.html", "room.html", "passenger.html", "payment.html",
]

# Steps of the booking flow, in order.
FUNNEL_PAGES = [
    "destination_departure.html", "dates.html", "room.html", "passenger.html", "payment.html", "confirmation.html",
]


def gate_requests(requests: DataFrame, auth: DataFrame, gated_pages: list[str] | None = None,
                  chunking: Chunking | None = None) -> DataFrame:
    """Sign-in state and outcome of every page request (each seq once in both inputs).

    The state is the browser's auth event with the highest seq below the
    request's: an as-of join written as one ordered scan over the union of
    both logs per browser.
    """
    gated = gated_pages or GATED_PAGES
    probes = requests.select(
        "client_id", "seq", "ts", "url", F.lit(0).alias("_is_event"),
        F.lit(None).cast("struct<action:string,uid:string>").alias("_ev"),
    )
    events = auth.select(
        "client_id", "seq", F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("url"),
        F.lit(1).alias("_is_event"), F.struct("action", "uid").alias("_ev"),
    )
    both = probes.unionByName(events)
    chunking = chunking or chunking_for(both, "seq")
    scanned = carry_last(both, ["client_id"], ["seq", "_is_event"], "_ev", "_state", chunking)
    page = url_page(F.col("url"))
    signed_in = F.coalesce(F.col("_state.action") == "sign_in", F.lit(False))
    return (
        scanned.filter(F.col("_is_event") == 0)
        .select(
            "seq", "client_id", "ts", page.alias("page"), signed_in.alias("signed_in"),
            F.when(signed_in, F.col("_state.uid")).alias("uid"),
        )
        .withColumn(
            "outcome",
            F.when(~F.col("page").isin(*gated), "ungated").when(F.col("signed_in"), "allow").otherwise("redirect"),
        )
    )


def auth_sessions(auth: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """One row per sign-in, ended by the same browser's next auth event (each seq once)."""
    ev = auth.select("client_id", "seq", "ts", "action", "uid", F.struct("seq", "ts", "action").alias("_me"))
    chunking = chunking or chunking_for(ev, "seq")
    nxt = carry_first(ev, ["client_id"], ["seq"], "_me", "_next", chunking)
    end_ts = F.col("_next.ts")
    return nxt.filter(F.col("action") == "sign_in").select(
        F.col("seq").alias("start_seq"), "client_id", "uid", F.col("ts").alias("start_ts"),
        F.col("_next.seq").alias("end_seq"), end_ts.alias("end_ts"), F.col("_next.action").alias("ended_by"),
        F.floor((F.unix_micros(end_ts) - F.unix_micros(F.col("ts"))) / 1_000_000).cast("long").alias("duration_seconds"),
    )


def browse_sessions(requests: DataFrame, gap_minutes: int = 30, chunking: Chunking | None = None) -> DataFrame:
    """Visits: runs of a browser's requests with no gap above ``gap_minutes`` (each seq once)."""
    r = requests.select("client_id", "seq", "ts", url_page(F.col("url")).alias("page"))
    chunking = chunking or chunking_for(r, "seq")
    r = carry_last(r, ["client_id"], ["seq"], "ts", "_prev_ts", chunking, inclusive=False)
    starts = F.col("_prev_ts").isNull() | (F.col("ts") > F.col("_prev_ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    r = r.withColumn("_start", F.when(starts, F.col("seq")))
    r = carry_last(r, ["client_id"], ["seq"], "_start", "session_seq", chunking, inclusive=True)
    return r.groupBy("session_seq", "client_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count("*").alias("requests"), F.countDistinct("page").alias("pages"),
    )


def funnel_reach(requests: DataFrame, pages: list[str] | None = None) -> list[DataFrame]:
    """Per step, the browsers that reached it and the seq (and query) of the request that did.

    A browser reaches step k at its first step-k request after the request
    that reached step k-1.  Each step is one aggregation (the minimum over
    a browser's qualifying requests, with a map-side partial step) joined to
    the previous step's one row per browser, so no browser's request list
    is ever gathered in one place.
    """
    steps = pages or FUNNEL_PAGES
    r = requests.select("client_id", "seq", F.col("url"), url_page(F.col("url")).alias("page")).filter(
        F.col("page").isin(*steps)
    )
    reached: list[DataFrame] = []
    prev = None
    for i, page in enumerate(steps, start=1):
        rows = r.filter(F.col("page") == page)
        if prev is not None:
            rows = rows.join(prev.select("client_id", F.col("reach_seq").alias("_after")), "client_id").filter(
                F.col("seq") > F.col("_after")
            )
        first = rows.groupBy("client_id").agg(F.min(F.struct("seq", "url")).alias("_first"))
        cur = first.select("client_id", F.col("_first.seq").alias("reach_seq"),
                           url_query(F.col("_first.url")).alias("query"), F.lit(i).alias("step"))
        reached.append(cur)
        prev = cur
    return reached


def funnel_depths(requests: DataFrame, pages: list[str] | None = None, chunking: Chunking | None = None) -> DataFrame:
    """(client_id, depth, destination): how far each browser got, and the query of the request that took it to step 2.

    The log is read once.  A browser's requests are gathered a chunk of seq at
    a time and reduced to where they lead a browser that enters the chunk at
    each depth; these short lists are then followed in the order of chunks.
    Copies of a request change nothing.
    """
    steps = pages or FUNNEL_PAGES
    step = F.array_position(F.array(*map(F.lit, steps)), url_page(F.col("url"))).cast("int")
    moves = requests.select("client_id", "seq", "url", step.alias("step")).filter("step > 0")
    moves = moves.withColumn("query", F.when(F.col("step") == 2, url_query(F.col("url"))))

    def at(depth: Column, destination: Column) -> Column:
        return F.struct(depth.alias("depth"), destination.alias("destination"))

    def follow(state: Column, move: Column) -> Column:
        return F.when(move["step"] == state["depth"] + 1, at(move["step"], F.coalesce(move["query"], state["destination"]))).otherwise(state)

    def cross(state: Column, chunk: Column) -> Column:
        end = F.get(chunk["ends"], state["depth"])
        return F.when(state["depth"] < len(steps), at(end["depth"], F.coalesce(end["destination"], state["destination"]))).otherwise(state)

    nowhere = F.lit(None).cast("string")
    chunks = with_chunks(moves, "seq", chunking or chunking_for(requests, "seq")).groupBy("client_id", CHUNK).agg(
        F.sort_array(F.collect_list(F.struct("seq", "step", "query"))).alias("moves"))
    ends = F.transform(F.array(*map(F.lit, range(len(steps)))), lambda depth: F.aggregate("moves", at(depth, nowhere), follow))
    walks = chunks.select("client_id", F.struct(CHUNK, ends.alias("ends")).alias("chunk")).groupBy("client_id").agg(
        F.sort_array(F.collect_list("chunk")).alias("chunks"))
    return walks.select("client_id", F.aggregate("chunks", at(F.lit(0), nowhere), cross).alias("end")).select("client_id", "end.*")


def booking_funnel(requests: DataFrame, pages: list[str] | None = None, chunking: Chunking | None = None) -> DataFrame:
    """Browsers reaching each step of the flow in order; one row per step, zeros included."""
    steps = list(enumerate(pages or FUNNEL_PAGES, start=1))
    counts = funnel_depths(requests, pages, chunking).agg(*[F.count(F.when(F.col("depth") >= i, 1)).alias(f"_{i}") for i, _ in steps])
    rows = [F.struct(F.lit(i).alias("step"), F.lit(page).alias("page"), F.col(f"_{i}").alias("clients")) for i, page in steps]
    return counts.select(F.inline(F.array(*rows)))


def funnel_by_destination(requests: DataFrame, pages: list[str] | None = None, chunking: Chunking | None = None) -> DataFrame:
    """The funnel from step 2 on, split by the query of the request that reached step 2."""
    reached = funnel_depths(requests, pages, chunking).filter("depth >= 2")
    return (
        reached.select("destination", F.explode(F.sequence(F.lit(2), F.col("depth"))).alias("step"))
        .groupBy("destination", "step")
        .agg(F.count("*").alias("clients"))
    )


def concurrent_sessions_hourly(sessions: DataFrame, auth: DataFrame) -> DataFrame:
    """Sessions open at some point of each UTC hour, zero hours included.

    Each session adds +1 at its first hour and -1 after its last, and a
    running sum over the hour axis gives the count.  The hour axis has one
    row per hour of the covered time span, independent of data volume, so
    the final running sum is a single small ordered pass.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    marks = sessions.select(F.col("start_ts").alias("t"), F.lit(True).alias("_start")).unionByName(
        auth.select(F.col("ts").alias("t"), F.lit(False).alias("_start"))
    )
    bounds = marks.agg(
        utc_hour(F.min(F.when(F.col("_start"), F.col("t")))).alias("lo"),
        utc_hour(F.max(F.when(~F.col("_start"), F.col("t")))).alias("hi"),
    )
    spine = bounds.filter(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence("lo", "hi", hour)).alias("hour")
    )
    first = utc_hour(F.col("start_ts"))
    last = utc_hour(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    s = sessions.select(first.alias("first"), F.when(F.col("end_ts").isNotNull(), last).alias("last"),
                        F.col("end_ts").isNull().alias("open"))
    s = s.filter(F.col("open") | (F.col("last") >= F.col("first")))
    deltas = s.select(F.col("first").alias("hour"), F.lit(1).alias("d")).unionByName(
        s.filter(~F.col("open")).select((F.col("last") + hour).alias("hour"), F.lit(-1).alias("d"))
    ).groupBy("hour").agg(F.sum("d").alias("d"))
    axis = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(deltas, "hour", "left")
        .select("hour", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(axis).cast("long").alias("sessions"))
    )

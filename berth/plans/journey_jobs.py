"""Jobs over browser activity: gating, sign-in sessions, visits, funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.time import utc_date

from berth.operators import graph, propensity
from berth.operators import journeys as jr
from berth.operators.audiences import audience_overlaps as overlaps
from berth.operators.audiences import daily_audiences
from berth.plans.state_jobs import data_slug
from berth.sources import Tables, new_run_folder


def _once(df: DataFrame) -> DataFrame:
    """Each seq once: copies of a row share their seq (map-side collapsed)."""
    return df.dropDuplicates(["seq"])


def gate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page request was let through, redirected for lack of sign-in, or ungated."""
    t = Tables(spark, root)
    return jr.gate_requests(_once(t.page_requests), _once(t.auth_events)).select(
        "seq", "client_id", "ts", "page", "signed_in", "uid", "outcome")


def auth_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Signed-in intervals: each sign-in lasts until the browser's next auth event."""
    return jr.auth_sessions(_once(Tables(spark, root).auth_events))


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Browsers reaching each booking step in order.

    Copies of a request do not take a browser further, so the log is used
    without de-duplication.
    """
    return jr.booking_funnel(Tables(spark, root).page_requests)


def funnel_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """The booking funnel split by the destination chosen on entering the dates step."""
    return jr.funnel_by_destination(Tables(spark, root).page_requests)


def browse_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits separated by more than 30 minutes without a page load."""
    return jr.browse_sessions(_once(Tables(spark, root).page_requests)).select(
        "session_seq", "client_id", "start_ts", "end_ts", "requests", "pages")


def redirect_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests per page by gate outcome."""
    g = gate_requests(spark, root)
    return g.groupBy(utc_date(F.col("ts")).alias("day"), "page").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("outcome") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("outcome") == "redirect", 1)).alias("redirected"),
        F.count(F.when(F.col("outcome") == "ungated", 1)).alias("ungated"),
    )


def concurrent_sessions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Signed-in sessions open at some point of every hour."""
    auth = _once(Tables(spark, root).auth_events)
    return jr.concurrent_sessions_hourly(jr.auth_sessions(auth), auth)


def account_sharing(spark: SparkSession, root: str, min_clients: int = 3) -> DataFrame:
    """Accounts signed in from at least ``min_clients`` browsers."""
    s = _once(Tables(spark, root).auth_events).filter((F.col("action") == "sign_in") & F.col("uid").isNotNull())
    return (
        s.groupBy("uid")
        .agg(F.countDistinct("client_id").alias("clients"), F.count("*").alias("sign_ins"),
             F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .filter(F.col("clients") >= min_clients)
    )


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct browsers per day (HyperLogLog++, 0.5% relative standard deviation)."""
    r = Tables(spark, root).page_requests
    return r.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("client_id", rsd=0.005).cast("double").alias("visitors"))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed session lengths per day."""
    s = auth_sessions(spark, root).filter(F.col("end_seq").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], 10000)
    return s.groupBy(utc_date(F.col("start_ts")).alias("day")).agg(
        F.count("*").alias("sessions"), q.alias("_q")).select(
        "day", "sessions", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def device_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Browsers and accounts linked by sign-ins, grouped into connected clusters."""
    return graph.device_account_clusters(_once(Tables(spark, root).auth_events))


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Each browser's modelled chance of reaching confirmation, from its first page loads."""
    t = Tables(spark, root)
    return propensity.conversion_propensity(_once(t.page_requests), _once(t.auth_events))


def audience_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Estimated browsers per month that loaded one page of the booking flow and another, or not the other.

    The daily sketches are written to the store; the months are answered from them.
    """
    folder = new_run_folder(spark, "daily_audiences", data_slug(root))
    daily_audiences(Tables(spark, root).page_requests).write.parquet(folder)
    return overlaps(spark.read.parquet(folder), F.trunc("day", "month")).withColumnRenamed("period", "month")

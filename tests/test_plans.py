"""What jobs read: plans of the state views and of appends, and chunks of ordered scans."""

from datetime import date

from pyspark.sql import functions as F

from berth.operators.sequence import chunking_for
from berth.plans import checkout_jobs, intake_jobs, journey_jobs, report_jobs, state_jobs
from berth.sources import job_folder
from berth.sources.logs import append_once, partitions_of


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cart_reads_no_traveller(spark, sf0001):
    plan = _plan(state_jobs.cart_view(spark, sf0001))
    assert "dob" not in plan and "owner" not in plan


def test_change_report_reads_no_names(spark, sf0001):
    plan = _plan(state_jobs.user_state_changes(spark, sf0001))
    assert "dob" not in plan and "last4" not in plan


def test_ordered_scans_read_their_log_once(spark, sf0001):
    for job, log in ((journey_jobs.auth_sessions, "auth_events"), (journey_jobs.browse_sessions, "page_requests"), (journey_jobs.booking_funnel, "page_requests"), (journey_jobs.funnel_by_destination, "page_requests"),
                     (report_jobs.booking_history, "user_writes"), (report_jobs.rebooking_churn, "user_writes")):
        df = job(spark, sf0001)
        df.collect()
        assert _plan(df).split("== Initial Plan ==")[0].count(f"{log}.parquet") == 1


def test_no_ordered_scan_looks_ahead_row_by_row(spark, sf0001):
    """A window to the end of its partition is computed anew for every row: quadratic in the rows of a busy user."""
    for job in (report_jobs.booking_history, report_jobs.rebooking_churn, journey_jobs.auth_sessions):
        assert "unboundedfollowing" not in _plan(job(spark, sf0001)).lower()


def test_message_context_does_not_read_the_write_log_per_fact(spark, sf0001):
    df = checkout_jobs.contact_context(spark, sf0001)
    df.collect()
    assert _plan(df).split("== Initial Plan ==")[0].count("user_writes.parquet") <= 2


def test_append_reads_only_the_days_it_touches(spark, tmp_path):
    path = str(tmp_path / "log")
    kind = "seq long, day date"
    rows = spark.createDataFrame([(n, date(2026, 1, n)) for n in range(1, 10)] + [(10, None)], kind)
    append_once(spark, rows, path, ["seq"], ["day"])
    table = partitions_of(spark.read.schema(rows.schema).parquet(path), rows.filter("seq = 3"), ["day"])
    assert "2026-01-03" in _plan(table).split("PartitionFilters")[1]
    assert [r["seq"] for r in table.collect()] == [3]
    again = append_once(spark, rows.filter("seq > 8"), path, ["seq"], ["day"])
    assert sorted(r["seq"] for r in again.collect()) == list(range(1, 11))


def test_stray_value_does_not_stretch_chunks(spark):
    even = spark.range(10_000).select(F.col("id").alias("seq"))
    stray = even.unionByName(spark.range(10**15, 10**15 + 1).select(F.col("id").alias("seq")))
    assert chunking_for(stray, "seq", 100).width <= 2 * chunking_for(even, "seq", 100).width


def test_signups_reach_the_write_log_beside_delivered_writes(spark, sf0001):
    made = intake_jobs.signup_intake(spark, sf0001)
    intake_jobs.signup_intake(spark, sf0001)
    delivered = intake_jobs.ingest_user_writes(spark, sf0001)
    log = spark.read.parquet(job_folder(spark, "write_log", state_jobs.data_slug(sf0001)))
    by_origin = {r["origin"]: r["count"] for r in log.groupBy("origin").count().collect()}
    assert by_origin == {"signup": made.count(), "delivered": delivered.count()}
    assert "origin" not in delivered.columns

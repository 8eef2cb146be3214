"""Session settings the jobs are written against."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day and hour boundaries, AQE for runtime
# coalescing of small shuffles and for splitting skewed join partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "berth", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    Extra keyword arguments are Spark settings with dots written as
    underscores, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()

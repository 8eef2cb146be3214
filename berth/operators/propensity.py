"""Conversion propensity: the chance a browser reaches the confirmation page.

Features come from each browser's first few page loads only (what the site
knows early in a visit): how many of them hit each step of the booking
flow, how many distinct pages they cover, whether the browser was signed in
by then, and the hour of day it arrived.  The label is whether the browser
ever reached confirmation in flow order.  A logistic regression is trained
on browsers first seen before a cutoff and scores every browser; both steps
are distributed (``pyspark.ml``), and the features are built with the
skew-safe per-key ranking, so one very busy browser does not stall a task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.functions.time import utc_hour_of_day, utc_instant
from berth.operators import journeys as jr
from berth.operators.sequence import chunking_for, rank_within
from berth.sources.store import ensure_checkpoint_dir

EARLY_LOADS = 3
TRAIN_BEFORE = datetime(2026, 7, 1)


def early_features(requests: DataFrame, auth: DataFrame, early_loads: int = EARLY_LOADS) -> DataFrame:
    """One feature row per browser from its first ``early_loads`` requests (each seq once)."""
    r = requests.select("client_id", "seq", "ts", "url")
    chunking = chunking_for(r, "seq")
    ranked = rank_within(r, ["client_id"], ["seq"], "_n", chunking).filter(F.col("_n") <= early_loads)
    gated = jr.gate_requests(ranked.select("client_id", "seq", "ts", "url"), auth, chunking=chunking)
    page = F.col("page")
    aggs = [F.count(F.when(page == p, 1)).cast("double").alias(f"f_step{i}") for i, p in enumerate(jr.FUNNEL_PAGES, 1)]
    feats = gated.groupBy("client_id").agg(
        *aggs,
        F.countDistinct("page").cast("double").alias("f_pages"),
        F.max(F.col("signed_in").cast("double")).alias("f_signed_in"),
        F.min("ts").alias("first_ts"),
    )
    return feats.withColumn("f_hour", utc_hour_of_day(F.col("first_ts")).cast("double"))


def conversion_labels(requests: DataFrame) -> DataFrame:
    """(client_id, label): 1.0 when the browser reached confirmation in flow order."""
    reach = jr.funnel_reach(requests)
    done = reach[-1].select("client_id", F.lit(1.0).alias("label"))
    return requests.select("client_id").distinct().join(done, "client_id", "left").select(
        "client_id", F.coalesce(F.col("label"), F.lit(0.0)).alias("label"))


def conversion_propensity(requests: DataFrame, auth: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Score every browser; the model is fit on browsers first seen before ``train_before``.

    Only what had happened by then labels them for training; ``converted``
    tells the outcome over the whole log.
    """
    past = conversion_labels(requests.filter(F.col("ts") < utc_instant(train_before))).withColumnRenamed("label", "past_label")
    feats = early_features(requests, auth).join(conversion_labels(requests), "client_id").join(past, "client_id", "left")
    cols = [c for c in feats.columns if c.startswith("f_")]
    ensure_checkpoint_dir(requests.sparkSession)
    # Materialised once: the model reads it for every optimiser step and to score.
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats).checkpoint()
    train = data.filter(F.col("first_ts") < utc_instant(train_before))
    model = LogisticRegression(maxIter=25, regParam=0.01, labelCol="past_label").fit(train)
    scored = model.transform(data)
    return scored.select(
        "client_id", "first_ts",
        vector_to_array("probability")[1].alias("score"),
        F.col("label").cast("int").alias("converted"),
        F.when(F.col("first_ts") < utc_instant(train_before), "train").otherwise("scored").alias("sample"),
    )

"""Prepares a text corpus for training, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
passages that repeat across documents are cut, sources are mixed to their
target weights, and what is left is encoded.  Every stage's result is written
to the shared folder and read again by the next one, so a lost executor never
sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm import chunk_dedup, jobs, mixing, simhash, toxicity
from berth.sources.store import ensure_checkpoint_dir, new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = jobs.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, out="_toxicity").filter(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; a group without ids keeps one."""
    ensure_checkpoint_dir(spark)
    marked = simhash.fingerprints(docs.select("doc_id", "text")).select("doc_id", "fingerprint", F.xxhash64("text").alias("hash")).checkpoint()
    groups = marked.join(simhash.component_ids(marked), "fingerprint").filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.groupBy(F.col("group").alias("_group"), F.col("doc_id").alias("_id")).agg(F.min("hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    return docs.join(kept, same).dropDuplicates(["_group"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document holds too."""
    return chunk_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.repeat_taken(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with their number and digests."""
    return jobs.token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Named jobs ``(spark, data_folder) -> DataFrame`` over the training-data tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm import bpe, chunk_dedup, filter_audit, lexical_search, mixing, page_text, simhash, suffix_dedup, toxicity, url_templates, vector_dedup, vector_search

#: Sites that are always or never read, by host and start of the path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url.

    A page's url ends in the id of its document, whose quality label tells
    good pages from bad ones where there is one.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    number = F.expr("try_cast(nullif(regexp_extract(url, '://[^?#]*/([0-9]+)', 1), '') as bigint)")
    labelled = pages.withColumn("_doc", number).join(labels, F.col("_doc") == F.col("doc_id"), "left")
    return url_templates.judge(labelled.select("page_id", "url", "good"), URL_RULES)


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, as digests: of the ids, and of the text decoded from them."""
    return tokenize(_table(spark, folder, "documents"), tokenizer_dir)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row."""
    return token_ids(docs, tokenizer_dir).drop("ids")


def token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids, n_tokens, ids_sha256, decoded_sha256) for every row; the rank file is in ``tokenizer_dir`` or $TOKENIZER_DIR.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode_texts(docs.select("doc_id", "text"), ranks).select("doc_id", "encoded.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page; null and empty pages have an empty text, repeated rows stay."""
    pages = _table(spark, folder, "pages")
    texts = page_text.extract(pages.select("page_id", "url", "html"), page_text.learn(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, among all."""
    return vector_search.nearest(_table(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    docs = chunk_dedup.remove_repeats(_table(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates of its label every vector has, and the group they form."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def in_held_out_fold() -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model from the labelled documents outside the held-out fold."""
    known = labels.select("doc_id", "toxic").filter(~in_held_out_fold())
    return toxicity.learn(docs.select("doc_id", "text").join(known, "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the verdict at the standard threshold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, learn_toxicity(docs, _table(spark, folder, "labels")))
    verdict = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"), "score", verdict.alias("predicted"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes in every order of the filters, per source."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return cut_documents(_table(spark, folder, "documents"))


def cut_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) for every row."""
    texts = suffix_dedup.without_repeats(docs).select(
        "text_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )
    return docs.select("doc_id", suffix_dedup.text_id(F.col("text")).alias("text_id")).join(texts, "text_id").drop("text_id")

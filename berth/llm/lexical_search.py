"""The documents that match each item of a table best by their words.

Scores are sums of term weight times term impact, so a tile of documents is
scored against a tile of items by one dense matrix product over the few terms
that these items hold.  All values are whole numbers: products are summed in
double precision only as far as the sum stays below 2**53, which keeps every
score exact, and equal scores stay equal.  Each task keeps the best documents
of every item it has seen, ties included, until ids can decide.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.sources.store import ensure_checkpoint_dir

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII; A-Z count as a-z.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are cut into terms at once.
PIECE = 1 << 20
#: Documents and items in a tile, and candidates a task holds before it sorts out the best.
DOC_TILE, ITEM_TILE, HELD = 512, 64, 1 << 18
#: Pairs of item and term, about, that are sent to every task; more items than that are searched in turn.
BLOCK_TERMS = 1 << 20
#: An impact is below this, so weights that sum to MAX_WEIGHTS can't reach 2**53.
MAX_IMPACT = 1_000_000
MAX_WEIGHTS = (1 << 53) // MAX_IMPACT
#: Parts in which an item's candidates are ranked before they meet.
PARTS = 64
NO_ID = (1 << 63) - 1


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    plain, counts, at = text.translate(LETTERS), Counter(), 0
    while at < len(plain):
        end = plain.find(b" ", at + PIECE)
        end = len(plain) if end < 0 else end
        counts.update(plain[at:end].split())
        at = end
    return counts


def weight(n_docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def length_norm(length: int, n_docs: int, n_terms: int) -> int:
    """100 for a document of average length; a quarter of it does not depend on the length."""
    return 100 - 75 + 75 * length * n_docs // n_terms


def weight_tiles(weights: np.ndarray) -> list[tuple[slice, list[tuple[np.ndarray, np.ndarray]]]]:
    """Tiles of items, each with the terms it needs and their weights.

    ``weights`` has a row per term and a column per item.  A tile's terms are
    split where a sum of products could reach 2**53; a term too heavy even
    alone gets whole-number weights, which numpy multiplies without rounding.
    """
    tiles = []
    for first in range(0, weights.shape[1], ITEM_TILE):
        items = slice(first, first + ITEM_TILE)
        terms = np.flatnonzero(weights[:, items].any(1))
        parts, begun, total = [], 0, 0
        for i, heaviest in enumerate(weights[terms, items].max(1).tolist() if len(terms) else []):
            if total + heaviest > MAX_WEIGHTS and i > begun:
                parts.append(terms[begun:i])
                begun, total = i, 0
            total += heaviest
        parts.append(terms[begun:])
        tiles.append((items, [(t, w if len(t) and w.max() > MAX_WEIGHTS else w.astype(float)) for t in parts for w in [weights[t, items]]]))
    return tiles


class Best:
    """The ``k`` best documents of every item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least, self.held, self.parts = k, np.ones(n_items, np.int64), 0, []

    def add(self, first_item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of ``docs`` (rows) for the items from ``first_item`` on (columns)."""
        row, column = np.nonzero(scores >= self.least[first_item : first_item + scores.shape[1]])
        if len(row):
            self.parts.append((column + first_item, docs[row], scores[row, column]))
            self.held += len(row)
            if self.held > HELD:
                self.rows()

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, doc, score), best first; of equal scores the smaller ids stay."""
        if not self.parts:
            return (np.zeros(0, np.int64),) * 3
        item, doc, score = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.least[item[last]] = score[last]
        keep = place < self.k
        self.parts, self.held = [(item[keep], doc[keep], score[keep])], int(keep.sum())
        return self.parts[0]


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for every item.

    Equal scores go by ascending id, null ids last.  Each row of ``docs`` is a
    document, repeated ones too; rows of ``items`` with the same id are one
    item, and equal rows count once.  Null texts have no terms.  Items without
    a match give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    words = F.transform(F.regexp_extract_all(item_text, F.lit(f"({TERM})"), F.lit(1)), lambda word: F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    wanted = (
        items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias(item_text)).distinct()
        .select("item_id", F.explode(words).alias("term")).groupBy("item_id", "term").count().checkpoint()
    )
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).cast("binary").alias("text")).filter("text IS NOT NULL")
    blocks = max(1, -(-wanted.count() // BLOCK_TERMS))
    found = None
    for block in range(blocks):
        some = search_block(texts, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
        found = some if found is None else found.unionByName(some)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_block(texts: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``search`` for the items of ``wanted`` (item_id, term, count), few enough to be sent to every task."""
    spark = texts.sparkSession
    rows = wanted.collect()
    items = list(dict.fromkeys(row["item_id"] for row in rows))
    terms = {term.encode(): i for i, term in enumerate(dict.fromkeys(row["term"] for row in rows))}
    vocabulary = spark.sparkContext.broadcast(terms)

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Documents holding each term; under -1 documents with any term, under -2 all their terms."""
        known, holding = vocabulary.value, Counter()
        for batch in batches:
            for value in batch["text"]:
                counts = count_terms(value)
                holding.update([known[term] for term in counts.keys() & known.keys()])
                holding[-1] += bool(counts)
                holding[-2] += counts.total()
        yield pd.DataFrame({"term": list(holding.keys()), "n": list(holding.values())}, dtype="int64")

    counted = texts.select("text").mapInPandas(statistics, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = {row["term"]: row["n"] for row in counted.collect()}
    n_docs, n_terms = seen.get(-1, 0), seen.get(-2, 0)
    weights = np.zeros((len(terms), len(items)), np.int64)
    place = {item: i for i, item in enumerate(items)}
    for row in rows:
        term = terms[row["term"].encode()]
        weights[term, place[row["item_id"]]] = row["count"] * weight(n_docs, seen.get(term, 0))
    tiles = spark.sparkContext.broadcast(weight_tiles(weights))
    n_items = len(items)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, best = vocabulary.value, Best(n_items, k)
        impact = np.zeros((DOC_TILE, len(known)))
        for batch in batches:
            for first in range(0, len(batch), DOC_TILE):
                some = batch.iloc[first : first + DOC_TILE]
                impact[:] = 0
                for row, value in enumerate(some["text"]):
                    counts = count_terms(value)
                    shared = counts.keys() & known.keys()
                    if shared:
                        norm = 8 * length_norm(counts.total(), n_docs, n_terms)
                        tf = np.array([counts[term] for term in shared])
                        impact[row, [known[term] for term in shared]] = 1000 * MAX_IMPACT * tf // (1000 * tf + norm)
                ids = some["doc_id"].to_numpy()
                for columns, parts in tiles.value:
                    scores = sum((impact[: len(ids), t].astype(w.dtype) @ w).astype(np.int64) for t, w in parts)
                    best.add(columns.start, ids, scores)
        yield pd.DataFrame(dict(zip(("item", "doc_id", "score"), best.rows())))

    ranked = texts.mapInPandas(rank, "item long, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    fewer = ranked.withColumn("place", F.row_number().over(Window.partitionBy("item", part).orderBy(*order))).filter(F.col("place") <= k)
    top = fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, item in enumerate(items)], f"item long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

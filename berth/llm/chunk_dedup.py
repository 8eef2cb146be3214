"""Removing passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the bytes before each word decides where chunks end,
so equal passages fall into equal chunks wherever they stand, and an insertion
shifts only the chunks it touches.  Spans of successive chunks, long enough to
be a passage, are compared by digest over all documents.  A span that another
document owns is cut out of a document; the owner keeps it.  Phrases that
recur one by one in different documents are no passage and stay.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from berth.sources.store import ensure_checkpoint_dir

#: Words in the shortest chunk and the longest, and one in how many words after the shortest ends a chunk.
MIN_WORDS, MAX_WORDS, ONE_IN = 3, 32, 4
#: Words in a span of chunks that is compared as a whole.  A passage of 50 words holds about this many in
#: whole chunks: the chunks at its two ends also hold words from outside.
RUN_WORDS = 32
#: Bytes that the rolling hash sees.
WINDOW = 16
GEAR = np.random.default_rng(7).integers(0, 1 << WINDOW, 256).astype(np.uint16)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def chunk_bounds(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Byte offset where each word starts (and the text's end), and the words at which chunks start (and the count)."""
    data = np.frombuffer(text, np.uint8)
    blank = np.r_[True, (data == 32) | ((data >= 9) & (data <= 13))]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    n = len(starts)
    offsets = np.r_[starts, len(text)]
    if not n:
        return offsets, [0]
    gear = np.r_[np.zeros(WINDOW, np.uint16), GEAR[data]]
    rolled = np.zeros(n, np.uint16)
    for back in range(WINDOW):
        rolled += gear[starts + WINDOW - 1 - back] << np.uint16(back)
    cuts, at = [0], 0
    for word in [*np.flatnonzero(rolled < (1 << WINDOW) // ONE_IN).tolist(), n]:
        while word - at > MAX_WORDS:
            at += MAX_WORDS
            cuts.append(at)
        if word - at >= MIN_WORDS or word == n and word > at:
            cuts.append(word)
            at = word
    return offsets, cuts


def spans(cuts: list[int], run_words: int = RUN_WORDS) -> np.ndarray:
    """Rows (first chunk, end chunk): the shortest spans of at least ``run_words`` words from every chunk on, and up to every chunk."""
    cuts = np.array(cuts)
    ends, firsts = np.searchsorted(cuts, cuts + run_words), np.searchsorted(cuts, cuts - run_words, "right") - 1
    every = np.arange(len(cuts))
    both = np.r_[np.c_[every, ends][ends < len(cuts)], np.c_[firsts, every][firsts >= 0]]
    return np.unique(both, axis=0)


def span_digests(text: bytes, run_words: int = RUN_WORDS) -> list[int]:
    """A signed 64-bit digest of each span, white space at its end left out."""
    offsets, cuts = chunk_bounds(text)
    at = offsets[cuts].tolist()
    return [xxh3_64_intdigest(text[at[a] : at[b]].rstrip()) - (1 << 63) for a, b in spans(cuts, run_words).tolist()]


def without_spans(text: bytes, repeated: np.ndarray, run_words: int = RUN_WORDS) -> bytes:
    """``text`` without the spans whose numbers are in ``repeated``."""
    offsets, cuts = chunk_bounds(text)
    kept, at = [], 0
    for first, end in spans(cuts, run_words)[np.sort(repeated)].tolist():
        kept.append(text[at : max(at, offsets[cuts[first]])])
        at = max(at, offsets[cuts[end]])
    return b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from column ``text``; all rows and other columns stay.

    Of the documents that share a span, the one with the smallest id keeps
    it (null ids come last; among equal ids the smallest text digest).  What a
    document repeats within itself stays.  Repeated rows, equal in id and
    text, are one document and stay equal.  Null and empty texts stay as they
    are; a copy of a whole document is left with an empty text.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([span_digests(value, run_words) if value else [] for value in texts])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series(
            [None if found is None else without_spans(value, np.unique(found), run_words).decode("utf-8", "replace") for value, found in zip(texts, repeated)],
            dtype=object,
        )

    owner = F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    placed = docs.filter(F.col(text).isNotNull()).select(owner.alias("doc"), F.posexplode(digests(F.col(text).cast("binary"))).alias("place", "digest")).select(
        "doc.id", "doc.hash", "place", "digest"
    )
    doc = F.struct("id", "hash")
    shared = placed.groupBy("digest").agg(F.min(doc).alias("owner"), F.max(doc).alias("last")).filter("owner < last").select("digest", "owner")
    repeated = placed.join(shared, "digest").filter(doc != F.col("owner")).groupBy("id", "hash").agg(F.collect_list("place").alias("_repeated"))
    found = repeated.select(F.struct("id", "hash").alias("_doc"), "_repeated")
    joined = docs.join(found, owner == F.col("_doc"), "left")
    touched = F.when(F.col("_repeated").isNotNull(), F.col(text).cast("binary"))
    clean = F.coalesce(cut(touched, F.col("_repeated")), docs[text])
    return joined.select(*[clean.alias(c) if c == text else docs[c] for c in docs.columns])

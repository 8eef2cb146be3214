"""Byte strings that occur more than once in a corpus, found by sorting suffixes in blocks.

Two suffixes that share their first ``LENGTH`` bytes are next to each other
once suffixes are sorted.  No task can sort the suffixes of a whole corpus, so
they are dealt into buckets by the smallest hash of the short windows within
their first ``LENGTH`` bytes: equal strings have equal windows and meet in one
bucket.  Neighbouring suffixes mostly have the same smallest hash and travel
together as one piece of text.  Buckets that only one place in the corpus
falls into hold no repeats and go no further, and equal pieces are sent once.

A block of buckets is sorted at a time.  Suffixes are compared by their first
bytes; where these tie, by the ranks of a difference cover: a sparse sample of
positions, ranked beforehand, that holds a pair of positions at the same
distance from any two suffixes.  So no comparison reads far into the text,
however long its repeats are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

#: Bytes that a repeated string has.
LENGTH = 200
#: Bytes in a window, and windows in a string.
WINDOW = 32
WINDOWS = LENGTH - WINDOW + 1
#: Positions hashed at once, and suffixes in a piece at most.
SLICE, PIECE = 1 << 16, 1024
PLACE_BITS = np.uint64(17)
#: Bytes of text sorted at once.
BLOCK = 1 << 20
#: Different pieces of one bucket that are sorted in one task; the suffixes of larger buckets are compared one by one.
MAX_PIECES = 1 << 14
#: Every distance modulo PERIOD lies between two members of COVER.
PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
#: Steps from positions with residues a and b to a pair of sampled ones.
STEPS = np.array([[min(d for d in range(PERIOD) if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(COVER.tolist())) for b in range(PERIOD)] for a in range(PERIOD)])
RUNS = "bucket array<long>, at array<int>, n array<int>, places array<int>"
MARKS = "array<binary>"
SENT = "array<binary>"
CUT = "n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
MIX = np.uint64(0x9E3779B97F4A7C15)


def smallest_hashes(data: np.ndarray) -> np.ndarray:
    """The smallest window hash in each string of ``LENGTH`` bytes; its last bits are the window's first place."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < WINDOW:
        hashes = hashes[:-width] * (MIX + np.uint64(2 * width)) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    least, width = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= WINDOWS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = WINDOWS - width
    return np.minimum(least[: len(least) - rest], least[rest:])


def runs(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of each text's suffixes in one bucket: the bucket, the first suffix, how many, and whether the smallest hash has 1 place or more (2).

    The texts are hashed as one, and runs are cut where a text ends.  Buckets
    are hashes without the bits that hold a position while the smallest hash
    is sought, so equal strings in one run show as two places.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    begins = np.r_[0, ends[:-1]]
    last = np.maximum(ends - LENGTH + 1, begins)
    edges, parts = np.unique(np.r_[begins, last]), []
    for first in range(0, len(data) - LENGTH + 1, SLICE):
        least = smallest_hashes(data[first : first + SLICE + LENGTH - 1])
        bucket = least >> PLACE_BITS
        new = np.r_[True, bucket[1:] != bucket[:-1]]
        moved = np.cumsum(np.r_[False, least[1:] != least[:-1]] & ~new)
        new[::PIECE] = True
        inside = edges[np.searchsorted(edges, first) : np.searchsorted(edges, first + len(least))] - first
        new[inside] = True
        at = np.flatnonzero(new)
        until = np.r_[at[1:], len(least)]
        parts.append(np.array([bucket[at].view(np.int64), at + first, until - at, 1 + (moved[until - 1] > moved[at])]))
    found = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), np.int64)
    text = np.searchsorted(begins, found[1], "right") - 1
    valid = found[1] < last[text]
    found, text = found[:, valid], text[valid]
    found[1] -= begins[text]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
    return [tuple(found[:, i:j]) for i, j in zip(cuts, cuts[1:])]


def in_order(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts whole numbers from 0 up, and the numbers in it.

    Numbers are sorted together with their places where both fit into 63 bits,
    as numpy sorts values several times faster than places.
    """
    bits = len(key).bit_length()
    if len(key) and int(key.max()) >> (63 - bits):
        order = np.argsort(key)
        return order, key[order]
    both = np.sort((key << bits) | np.arange(len(key)))
    return both & ((1 << bits) - 1), both >> bits


def ranked(key: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of whole numbers from 0 up."""
    order, ordered = in_order(key)
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
    return ranks


def first_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every position by the 40 bytes from there."""
    ranks = np.zeros(len(text), np.int64)
    for k in range(5):
        ranks <<= 8
        ranks[: len(text) - k] |= text[k:]
    ranks = ranked(ranks)
    for width in (5, 10, 20):
        ranks = ranked((ranks << len(ranks).bit_length()) | np.r_[ranks[width:], np.zeros(width, np.int64)])
    return ranks


def cover_ranks(first: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rank of the sampled positions among ``wanted`` by at least ``LENGTH`` bytes from there; others keep 0.

    From the ranks by the first 40 bytes on, each round joins a position's
    rank with that of a sampled position some periods further.
    """
    at = np.flatnonzero(wanted & np.isin(np.arange(len(wanted)) % PERIOD, COVER))
    ranks, known = np.zeros(len(first), np.int64), 40
    ranks[at] = first[at]
    while known < LENGTH:
        step = known // PERIOD * PERIOD
        ranks[at] = ranked((ranks[at] << len(ranks).bit_length()) | ranks[np.minimum(at + step, len(ranks) - 1)])
        known += step
    return ranks


def sort_suffixes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the suffixes that begin there, by ``LENGTH`` bytes at least, and ``first_ranks``.

    Suffixes with the same first bytes are split around one of them, by the
    ranks at the sampled positions that it and each other suffix have in common.
    """
    first = first_ranks(text)
    order, group = in_order(first[starts])
    order = starts[order]
    open_at = np.flatnonzero(np.bincount(group)[group] > 1)
    read = np.zeros(len(text) + 1, np.int64)
    np.add.at(read, order[open_at], 1)
    np.add.at(read, np.minimum(order[open_at] + LENGTH + PERIOD, len(text)), -1)
    ranks = cover_ranks(first, np.cumsum(read)[:-1] > 0)
    while len(open_at):
        suffix, tied = order[open_at], group[open_at]
        new = np.flatnonzero(np.r_[True, tied[1:] != tied[:-1]])
        sizes = np.diff(np.r_[new, len(tied)])
        pivot = np.repeat(suffix[new + sizes // 2], sizes)
        step = STEPS[suffix % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[suffix + step] - ranks[pivot + step])
        key = np.repeat(np.arange(len(new)) * 4, sizes) + side + 1
        place, key = in_order(key)
        order[open_at] = suffix[place]
        parts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[parts, len(key)])
        group[open_at] = np.repeat(open_at[parts], sizes)
        open_at = open_at[np.repeat((key[parts] % 4 != 1) & (sizes > 1), sizes)]
    return order, first


def repeated_in(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, which of its suffixes share ``LENGTH`` bytes with another suffix of any piece."""
    text = np.frombuffer(b"".join(pieces) + bytes(PERIOD), np.uint8)
    ends = np.cumsum([len(piece) for piece in pieces])
    counts = np.array([len(piece) - LENGTH + 1 for piece in pieces])
    begins = np.r_[0, ends[:-1]]
    firsts = np.r_[0, np.cumsum(counts)[:-1]]
    starts = np.repeat(begins - firsts, counts) + np.arange(counts.sum())
    order, first = sort_suffixes(text, starts)
    same = np.arange(len(order) - 1)
    for k in range(0, LENGTH, 40):
        same = same[first[order[same] + k] == first[order[same + 1] + k]]
    repeated = np.zeros(len(text), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [repeated[a : a + n] for a, n in zip(begins.tolist(), counts.tolist())]


def stretches(flags: np.ndarray) -> list[int]:
    """Start and end of every run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.r_[False, flags, False])).tolist()


def sort_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(piece, found) for pieces in bucket order: the stretches of repeated suffixes in each; a block ends where a bucket does.

    A piece that occurs as a ``whole`` elsewhere is one stretch.
    """

    def solve(rows: list[tuple]) -> pd.DataFrame:
        flags = repeated_in([row[2] for row in rows]) if rows else []
        found = [(row[1], stretches(flag | row[3])) for row, flag in zip(rows, flags)]
        return pd.DataFrame([row for row in found if row[1]], columns=["piece", "found"], dtype=object)

    held, size = [], 0
    for batch in batches:
        for row in zip(batch["bucket"], batch["piece"], batch["bytes"], batch["whole"]):
            if size > BLOCK and row[0] != held[-1][0]:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    yield solve(held)


def union(spans: np.ndarray) -> np.ndarray:
    """Rows (start, end) merged where they touch or overlap."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    return np.c_[spans[new, 0], np.r_[reach[new[1:] - 1], reach[-1]]]


def pack(texts: pd.Series) -> pd.Series:
    """Texts compressed for their way through the shuffle."""
    codec = zstandard.ZstdCompressor(3)
    return pd.Series([codec.compress(text) for text in texts], dtype=object)


def unpack(texts: pd.Series) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, texts)


def runs_of(texts: pd.Series) -> pd.DataFrame:
    """``runs`` of each compressed text."""
    plain = list(unpack(texts))
    return pd.DataFrame(runs(plain) if plain else [], columns=["bucket", "at", "n", "places"], dtype=object)


def pieces_of(texts: pd.Series, at: pd.Series, n: pd.Series) -> pd.Series:
    """The bytes of ``n`` suffixes from ``at`` on in each compressed text, up to the end of their last string."""
    return pd.Series([[text[a : a + m + LENGTH - 1] for a, m in zip(first.tolist(), some.tolist())] for text, first, some in zip(unpack(texts), at, n)], dtype=object)


def digests_of(texts: pd.Series, at: pd.Series, n: pd.Series) -> pd.Series:
    """128-bit digests of the same bytes."""
    return pieces_of(texts, at, n).map(lambda some: [xxh3_128_digest(piece) for piece in some])


def cut(texts: pd.Series, copies: pd.Series, found: pd.Series) -> pd.DataFrame:
    """Each text's size, its repeated stretches, and what is left of it."""
    out = []
    for text, n, spans in zip(unpack(texts), copies, found):
        whole = n > 1 and len(text) >= LENGTH
        gone = [(0, len(text))] if whole else [] if spans is None else union(np.array([(span["start"], span["end"]) for span in spans])).tolist()
        edges = [0, *(edge for span in gone for edge in span), len(text)]
        out.append((len(text), gone, b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])))
    return pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])


def text_id(text: Column) -> Column:
    """A 128-bit digest of a text's bytes, never null; a null text counts as empty."""
    return F.coalesce(F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary"))), F.lit(b""))


def repeated_suffixes(pieces: DataFrame) -> DataFrame:
    """(piece, found): stretches of repeated suffixes in the different pieces (bucket, piece, crowded, whole, bytes).

    A crowded bucket is too large for one task.  Its suffixes are compared by
    the digest of their first ``LENGTH`` bytes, which Spark can spread over
    any number of tasks.
    """
    usual = pieces.filter("NOT crowded").select("bucket", "piece", "whole", "bytes").repartition("bucket").sortWithinPartitions("bucket")
    suffix = F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH))
    string = F.unhex(F.md5(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH))))
    each = pieces.filter("crowded").select("piece", "bytes", suffix.alias("at")).select("piece", "at", string.alias("string"))
    twice = each.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    everywhere = pieces.filter("crowded AND whole").select("piece", F.array(F.lit(0), F.length("bytes") - LENGTH + 1).alias("found"))
    crowded = each.join(twice, "string").groupBy("piece").agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("found"))
    return usual.mapInPandas(sort_blocks, "piece binary, found array<int>").unionByName(crowded).unionByName(everywhere)


def without_repeats(docs: DataFrame, text: str = "text", max_pieces: int = MAX_PIECES) -> DataFrame:
    """(text_id, n_bytes, spans, kept) for every different text in ``docs``.

    ``spans`` are the stretches covered by strings of ``LENGTH`` bytes that
    start anywhere else too, in the same document or another, and ``kept`` is
    the rest.  ``text_id`` is that of the function of this name.  Texts are
    UTF-8 bytes and a null text is empty; repeated rows repeat their strings.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(text_id(F.col(text)).alias("text_id"), F.pandas_udf(pack, "binary")(raw).alias("packed")).groupBy("text_id").agg(F.first("packed").alias("packed"))
    copies = docs.groupBy(text_id(F.col(text)).alias("text_id")).agg(F.count("*").alias("copies"))

    found = texts.select("text_id", F.pandas_udf(runs_of, RUNS)("packed").alias("runs"))
    placed = found.select("text_id", F.inline(F.arrays_zip("runs.bucket", "runs.at", "runs.n", "runs.places")))
    shared = placed.groupBy("bucket").agg(F.sum("places").alias("places")).filter("places > 1").select("bucket")
    run = F.struct("bucket", "at", "n")
    wanted = texts.join(placed.join(shared, "bucket").groupBy("text_id").agg(F.collect_list(run).alias("wanted")), "text_id")

    digests = F.pandas_udf(digests_of, MARKS)("packed", "wanted.at", "wanted.n")
    marks = wanted.select("text_id", F.inline(F.arrays_zip("wanted", digests.alias("piece")))).select("text_id", "wanted.*", "piece")
    kinds = marks.groupBy("bucket", "piece").agg(F.count("*").alias("places"), F.min(F.struct("text_id", "at", "n")).alias("first"))
    # The last two conditions always hold.  They make both uses of ``kinds`` read the same columns, so Spark computes it once.
    crowded = (F.count("*") > max_pieces) & (F.sum("places") > 0) & F.max("first").isNotNull()
    sized = kinds.join(kinds.groupBy("bucket").agg(crowded.alias("crowded")), "bucket")
    chosen = sized.groupBy("first.text_id").agg(F.collect_list(F.struct("bucket", "piece", "crowded", (F.col("places") > 1).alias("whole"), "first.at", "first.n")).alias("chosen"))
    some = texts.join(chosen, "text_id").select(F.inline(F.arrays_zip("chosen", F.pandas_udf(pieces_of, SENT)("packed", "chosen.at", "chosen.n").alias("bytes"))))
    repeated = repeated_suffixes(some.select("chosen.bucket", "chosen.piece", "chosen.crowded", "chosen.whole", "bytes"))

    pairs = F.transform(F.sequence(F.lit(0), F.size("found") - 2, F.lit(2)), lambda i: F.struct(
        (F.col("at") + F.get("found", i)).alias("start"), (F.col("at") + F.get("found", i + 1) + LENGTH - 1).alias("end")))
    spans = marks.select("text_id", "piece", "at").join(repeated, "piece").select("text_id", F.explode(pairs).alias("span"))
    gone = spans.groupBy("text_id").agg(F.collect_list("span").alias("found"))
    whole = texts.join(copies, "text_id").join(gone, "text_id", "left")
    return whole.select("text_id", F.pandas_udf(cut, CUT)("packed", "copies", "found").alias("cut")).select("text_id", "cut.*")

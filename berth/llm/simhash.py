"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles, and documents
whose fingerprints differ in few bits belong together, directly or through
others.  Equal fingerprints are one point.  Points that differ in at most
``radius`` bits agree on at least one of ``radius + 1`` bands of bits, so only
points with an equal band value are compared.  A band value's points are cut
into tiles in order of their population count; tile pairs whose counts differ
by more than the radius are skipped, and the others are compared exactly with
an exclusive-or and a bit count.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from berth.operators.graph import connected_components
from berth.sources.store import ensure_checkpoint_dir

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Points per tile.
TILE = 2048
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; zero for a text without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add every row's fingerprint as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(value, width) if value else 0 for value in texts], dtype="int64")

    return docs.withColumn(out, of(F.col(text).cast("binary")))


def join_near(points: np.ndarray, others: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the same points as all pairs within the radius do, at most one per point and merge."""
    every = np.concatenate([points, others])
    label = np.arange(len(every))
    links = []
    for i in range(0, len(points), 256):
        near = np.bitwise_count(points[i : i + 256, None] ^ others[None, :]) <= radius
        for row in np.flatnonzero(near.any(1)).tolist():
            mine = label[i + row]
            found = np.flatnonzero(near[row]) + len(points)
            apart = found[label[found] != mine]
            if len(apart):
                roots, first = np.unique(label[apart], return_index=True)
                links += [(int(points[i + row]), int(every[j])) for j in apart[first] if every[j] != points[i + row]]
                label[np.isin(label, roots)] = mine
    return links


def near_links(points: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (src, dst) between distinct fingerprints in column ``fingerprint``.

    They connect exactly what all pairs within ``radius`` bits would connect.
    Band values are as short as keeps a tile full, so the number of groups
    follows the number of points.
    """
    bands = radius + 1
    width = min(64 // bands, max(0, math.ceil(math.log2(max(1, points.count() / tile)))))
    key = [
        F.shiftleft(F.lit(band).cast("long"), 32) + F.shiftrightunsigned("fingerprint", band * (64 // bands)).bitwiseAND((1 << width) - 1)
        for band in range(bands)
    ]
    placed = points.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*key)).alias("band"))
    order = Window.partitionBy("band").orderBy("ones")
    counts = placed.groupBy("band", "ones").count().withColumn("below", F.sum("count").over(order) - F.col("count"))
    spread = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    tile_of = F.floor((F.col("below") + spread * F.col("count")) / tile)
    tiles = (
        counts.select("band", "ones", F.explode(F.sequence(F.floor(F.col("below") / tile), F.floor((F.col("below") + F.col("count")) / tile))).alias("tile"))
        .groupBy("band", "tile")
        .agg(F.min("ones").alias("low"), F.max("ones").alias("high"))
    )
    right = tiles.select("band", F.col("tile").alias("other"), F.col("low").alias("low2"))
    pairs = tiles.join(right, "band").filter((F.col("tile") <= F.col("other")) & (F.col("low2") - F.col("high") <= radius))
    sides = pairs.select(
        "band", F.explode(F.array(F.struct(F.col("tile"), F.lit(0).alias("side")), F.struct(F.col("other").alias("tile"), F.lit(1).alias("side")))).alias("at"), "tile", "other"
    ).select("band", F.col("at.tile").alias("mine"), "at.side", "tile", "other")
    rows = placed.join(counts.select("band", "ones", "below", "count"), ["band", "ones"]).select("band", "fingerprint", tile_of.alias("mine"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values, side = group["fingerprint"].to_numpy(), group["side"].to_numpy()
        return pd.DataFrame(join_near(values[side == 0], values[side == 1], radius), columns=["src", "dst"], dtype="int64")

    return rows.join(sides, ["band", "mine"]).groupBy("band", "tile", "other").applyInPandas(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; component_id is the smallest doc_id reachable.

    Null ids stay null and are not chosen as component_id unless a group has
    no other; repeated rows stay; texts without words share fingerprint zero
    and so one group.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), width).select("doc_id", "fingerprint").checkpoint()
    return marked.join(component_ids(marked, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def component_ids(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, component_id, group) for the rows (doc_id, fingerprint) of all documents.

    ``group`` is the component's smallest fingerprint: never null, and no two components share it.
    """
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(near_links(points.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    grouped = points.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    components = grouped.groupBy("label").agg(F.min("first").alias("component_id"), F.min("fingerprint").alias("group"))
    return grouped.join(components, "label").select("fingerprint", "component_id", "group")

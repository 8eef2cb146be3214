"""Near-duplicate vectors by NN-descent.

Vectors with one label are compared by cosine.  Each cell of vectors gets a
neighbour graph: random-projection trees propose the first neighbours, and
neighbours of neighbours replace worse ones until little changes.  A vector
whose whole list lies above the threshold may have more such neighbours than
the list holds, so its list grows to the cell.  An audit compares a sample of
vectors with all others; while links are missing, more trees and rounds
follow, and in the end every vector is compared.  Vectors of one label in
different cells are all compared, a pair of cells at a time.  The links above
the threshold give the groups, in which links are then counted exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.llm.vectors import matrix, usable
from berth.operators.graph import connected_components
from berth.sources.store import ensure_checkpoint_dir

THRESHOLD = 0.93
#: Vectors per cell, about; labels with more have several cells.
CELL = 16_384
#: Neighbours per vector, vectors in a tree's leaf, trees, and rounds at most.
NEIGHBOURS, LEAF, TREES, ROUNDS = 16, 48, 6, 8
#: Vectors audited per cell, the share of their links that must be there, and attempts before all are compared.
AUDITED, AUDIT_RECALL, ATTEMPTS = 256, 0.999, 3
#: Vectors whose links are counted together.
TILE = 4096


class NeighbourGraph:
    """The best neighbours found so far of unit vectors, refined in place."""

    def __init__(self, points: np.ndarray, seed: int) -> None:
        self.points = points
        self.random = np.random.default_rng(seed)
        k = min(NEIGHBOURS, len(points) - 1)
        self.ids = np.full((len(points), k), -1)
        self.near = np.full((len(points), k), -2.0, np.float32)

    def offer(self, at: np.ndarray, candidates: np.ndarray) -> int:
        """Keep the best of each point's neighbours and candidates; returns how many entries are new."""
        changed, k = 0, self.ids.shape[1]
        for i in range(0, len(at), 512):
            rows, some = at[i : i + 512], np.sort(candidates[i : i + 512], axis=1)
            some[:, 1:][some[:, 1:] == some[:, :-1]] = -1
            some[(some == rows[:, None]) | (some[:, :, None] == self.ids[rows][:, None, :]).any(2)] = -1
            near = np.where(some >= 0, np.matmul(self.points[some], self.points[rows][:, :, None])[:, :, 0], -2.0)
            ids, near = np.c_[self.ids[rows], some], np.c_[self.near[rows], near]
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            changed += int((best >= k).sum())
            self.ids[rows], self.near[rows] = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
        return changed

    def plant(self, trees: int) -> None:
        """Offer everyone in a leaf to each other, for each of some random-projection trees."""
        for _ in range(trees):
            depth = max(0, math.ceil(math.log2(len(self.points) / LEAF)))
            order = np.arange(len(self.points))[None, :]
            for _ in range(depth):
                halves = []
                for part in order:
                    side = self.points[part] @ self.random.standard_normal(self.points.shape[1]).astype(np.float32)
                    ranked = part[np.argsort(np.where(part >= 0, side, np.inf))]
                    ranked = np.r_[ranked, np.full(len(ranked) % 2, -1)]
                    halves += np.split(ranked, 2)
                order = np.stack(halves)
            for leaf in order:
                leaf = leaf[leaf >= 0]
                self.offer(leaf, np.tile(leaf, (len(leaf), 1)))

    def descend(self, rounds: int) -> None:
        """Offer every point its neighbours' neighbours, and points that list it, until few entries change."""
        n, k = self.ids.shape
        for _ in range(rounds):
            source, target = np.repeat(np.arange(n), k), self.ids.ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.lexsort((self.random.random(len(target)), target))
            source, target = source[order], target[order]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            both = np.c_[self.ids, np.full((n, k), -1)]
            both[target[place < k], k + place[place < k]] = source[place < k]
            step = np.where(both[:, : k + k // 2, None] >= 0, both[both[:, : k + k // 2]][:, :, :k], -1).reshape(n, -1)
            if self.offer(np.arange(n), np.c_[both[:, k:], step]) < 0.002 * n * k:
                break


def cell_links(vectors: np.ndarray, threshold: float, seed: int = 3) -> list[tuple[int, int]]:
    """Links between rows whose cosine reaches the threshold; they join the same groups as all such links."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    points, n = unit.astype(np.float32), len(unit)
    if n < 2:
        return []
    label, links = np.arange(n), []

    def join(row: int, others: np.ndarray) -> None:
        apart = others[label[others] != label[row]]
        if len(apart):
            roots, first = np.unique(label[apart], return_index=True)
            links.extend((row, int(other)) for other in apart[first])
            label[np.isin(label, roots)] = label[row]

    def compare(rows: np.ndarray) -> tuple[int, int]:
        """Join rows with all their links; returns how many of those stood in other groups, and how many there are."""
        missing = total = 0
        for i in range(0, len(rows), 256):
            some = rows[i : i + 256]
            near = unit[some] @ unit.T >= threshold
            near[np.arange(len(some)), some] = False
            for row, found in zip(some[near.any(1)].tolist(), near[near.any(1)]):
                others = np.flatnonzero(found)
                missing += int((label[others] != label[row]).sum())
                total += len(others)
                join(row, others)
        return missing, total

    graph = NeighbourGraph(points, seed)
    for attempt in range(ATTEMPTS):
        graph.plant(TREES << attempt)
        graph.descend(ROUNDS)
        close = (graph.near >= threshold - 1e-4) & (graph.ids >= 0)
        for row in np.flatnonzero(close.any(1)).tolist():
            others = graph.ids[row][close[row]]
            join(row, others[unit[others] @ unit[row] >= threshold])
        compare(np.flatnonzero(close.all(1)))
        missing, total = compare(graph.random.choice(n, min(n, AUDITED), replace=False))
        if missing <= (1 - AUDIT_RECALL) * total:
            return links
    compare(np.arange(n))
    return links


def digest(*columns: str) -> Column:
    """128 bits in hex, from two hashes with different starts."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(start), *columns)), 16, "0") for start in (1, 2)])


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Rows link when their labels are equal and their cosine reaches the
    threshold.  Rows without a label or a usable vector have no links and are
    their own component; repeated rows link with each other like any equal
    vectors.  ``kept`` marks the smallest id of each component.  Ids need not
    be unique or set: vectors are told apart by a digest, every row stays one
    row, and a component without any id has none.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull()
    distinct = rows.filter(takes_part).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    points = distinct.withColumn("point", digest("label", "vector")).withColumn("dims", F.size("vector")).checkpoint()
    linked = connected_components(_cells(points).applyInPandas(lambda cell: _linked(cell, threshold), "src string, dst string")).select(
        F.col("node").alias("point"), F.col("label").alias("root")
    )
    grouped = points.join(linked, "point").checkpoint()
    counts = _count_links(grouped, threshold)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component"))
    result = (
        points.join(counts, "point", "left")
        .join(grouped.select("point", "root").join(smallest, "root"), "point", "left")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component")).alias("component_id"))
    )
    alone = rows.filter(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.filter(takes_part).join(result, ["label", "vector"]).select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def cross_links(vectors: np.ndarray, others: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links (row of ``vectors``, row of ``others``) that join the same groups as all such links, from comparing every pair."""
    unit, other = (side / np.linalg.norm(side, axis=1)[:, None] for side in (vectors, others))
    n, links = len(unit), []
    label = np.arange(n + len(other))
    for i in range(0, n, 256):
        near = unit[i : i + 256] @ other.T >= threshold
        for row in np.flatnonzero(near.any(1)).tolist():
            found = np.flatnonzero(near[row])
            apart = found[label[n + found] != label[i + row]]
            if len(apart):
                roots, first = np.unique(label[n + apart], return_index=True)
                links.extend((i + row, int(j)) for j in apart[first])
                label[np.isin(label, roots)] = label[i + row]
    return links


def _linked(cells: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a cell, or between two cells."""
    ids, second = cells["point"].to_numpy(), (cells["cell"] != cells["low"]).to_numpy()
    vectors = matrix(cells["vector"])
    if cells["low"].iloc[0] == cells["high"].iloc[0]:
        left, right, links = ids, ids, cell_links(vectors, threshold)
    else:
        left, right, links = ids[~second], ids[second], cross_links(vectors[~second], vectors[second], threshold)
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"src": left[ends[:, 0]], "dst": right[ends[:, 1]]}, dtype=object)


def _cells(points: DataFrame):
    """Points grouped into cells of one label and vector length, and into pairs of such cells.

    A label too large for one cell is dealt out by a hash.  Each of its cells
    also meets every other one, each pair in a group of its own, so no two
    vectors of a label stay uncompared.
    """
    sizes = points.groupBy("label", "dims").agg(F.ceil(F.count("*") / CELL).alias("cells"))
    placed = points.join(sizes, ["label", "dims"]).withColumn("cell", F.pmod(F.xxhash64("point"), F.col("cells")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
    return met.withColumn("low", F.least("cell", "other")).withColumn("high", F.greatest("cell", "other")).groupBy("label", "dims", "low", "high")


def _count_links(grouped: DataFrame, threshold: float) -> DataFrame:
    """(point, others): rows of other points that each linked point links with.

    Groups are packed into bins of about a tile; a group larger than a tile is
    cut into tiles and every pair of its tiles is compared in a task of its own.
    """
    sizes = grouped.groupBy("root").count().withColumn("tiles", F.ceil(F.col("count") / TILE))
    bins = max(1, math.ceil(grouped.count() / TILE))
    bin_ = F.when(F.col("tiles") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bins)).cast("string"))
    placed = grouped.join(sizes.select("root", "tiles"), "root").withColumn("bin", bin_).withColumn("tile", F.pmod(F.xxhash64("point"), F.col("tiles")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    mine = placed.withColumn("with", others).withColumn("counted", F.lit(True))
    theirs = placed.withColumn("with", F.col("tile")).withColumn("tile", others).withColumn("counted", F.lit(False))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        unit = matrix(group["vector"])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        mine = group["counted"].to_numpy()
        left, right = np.flatnonzero(mine), np.flatnonzero(~mine)
        copies, ids = group["copies"].to_numpy(), group["point"].factorize()[0]
        total = np.concatenate([((unit[some] @ unit[right].T >= threshold) & (ids[some, None] != ids[right])) @ copies[right] for some in np.array_split(left, len(left) // 512 + 1)])
        return pd.DataFrame({"point": group["point"].to_numpy()[left], "others": total})

    each = mine.unionByName(theirs).groupBy("label", "dims", "bin", "tile", "with").applyInPandas(count, "point string, others long")
    return each.groupBy("point").agg(F.sum("others").alias("others"))

"""Approximate nearest neighbours by largest inner product, on robust-pruned graphs.

Vectors are dealt to shards, and every shard gets a directed graph: greedy
searches on the graph so far propose neighbours for each vector, and relaxed
distance pruning keeps near ones that lie in different directions.  A query
walks each shard's graph with a beam of the best vectors seen.  An extra
coordinate gives all vectors of a shard one length, so the largest inner
product is also the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.llm.vectors import matrix, usable
from berth.operators.dimensions import broadcast_if_small
from berth.sources.store import ensure_checkpoint_dir

SHARD = 4_000
#: Edges per vector, beam while building and searching, and pruning passes with their relaxation.
DEGREE, BUILD_BEAM, BEAM = 32, 64, 160
PASSES = (1.0, 1.2, 1.2)
#: Vectors expanded per step, entry points, and searches run together.
EXPAND, ENTRIES, BATCH = 4, 16, 256
#: Queries that meet a shard in one task.
QUERY_BLOCK = 20_000


def lifted(x: np.ndarray) -> np.ndarray:
    """Vectors with a coordinate added that makes all as long as the longest, scaled to length one."""
    squares = (x * x).sum(1)
    top = max(float(squares.max()), 1e-300)
    return (np.c_[x, np.sqrt(np.maximum(top - squares, 0))] / math.sqrt(top)).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and similarities of the best ``width`` points each query meets, best first; -1 where there are fewer."""
    n, q = len(points), len(queries)
    rows = np.arange(q)[:, None]
    entries = np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64)
    best = np.full((q, width + graph.shape[1] * EXPAND), -1)
    near = np.full(best.shape, -np.inf, np.float32)
    done = np.zeros(best.shape, bool)
    m = min(len(entries), width)
    best[:, :m], near[:, :m] = entries[:m], queries @ points[entries[:m]].T
    seen = np.zeros((q, n + 1), bool)
    seen[:, entries[:m]] = True
    seen[:, n] = True
    while True:
        order = np.argsort(-near, axis=1)[:, :width]
        best[:, :width], near[:, :width], done[:, :width] = best[rows, order], near[rows, order], done[rows, order]
        open_ = ~done[:, :width] & (best[:, :width] >= 0)
        if not open_.any():
            return best[:, :width], near[:, :width]
        chosen = np.argsort(~open_, axis=1, kind="stable")[:, :EXPAND]
        picked = np.where(open_[rows, chosen], best[rows, chosen], n)
        done[rows, chosen] = True
        found = np.sort(np.r_[graph, np.full((1, graph.shape[1]), -1)][picked].reshape(q, -1), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[found < 0] = n
        fresh = ~seen[rows, found]
        seen[rows, found] = True
        similar = np.matmul(points[np.minimum(found, n - 1)], queries[:, :, None])[:, :, 0]
        best[:, width:] = np.where(fresh, found, -1)
        near[:, width:] = np.where(fresh, similar, -np.inf)
        done[:, width:] = False


def prune(points: np.ndarray, at: np.ndarray, candidates: np.ndarray, relax: float) -> np.ndarray:
    """Edges for the points ``at``: each nearest candidate stays and removes those it is closer to than the point is."""
    rows = np.arange(len(at))
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == at[:, None]] = -1
    places = points[candidates]
    similar = np.where(candidates >= 0, np.matmul(places, points[at][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-similar, axis=1)
    candidates, similar, places = candidates[rows[:, None], order], similar[rows[:, None], order], places[rows[:, None], order]
    away = 2 - 2 * similar
    left, ruled_out = candidates >= 0, np.zeros(candidates.shape, bool)
    edges = np.full((len(at), DEGREE), -1)
    for i in range(DEGREE):
        useful = left & ~ruled_out
        pick = np.where(useful.any(1), useful.argmax(1), left.argmax(1))
        edges[:, i] = np.where(left[rows, pick], candidates[rows, pick], -1)
        left[rows, pick] = False
        between = 2 - 2 * np.matmul(places, places[rows, pick][:, :, None])[:, :, 0]
        ruled_out |= relax * relax * between <= away
    return edges


def build_graph(points: np.ndarray, seed: int = 5) -> np.ndarray:
    """Up to DEGREE edges per point, -1 where there are fewer."""
    n = len(points)
    graph = np.random.default_rng(seed).integers(0, n, (n, DEGREE))
    batches = [np.arange(i, min(n, i + BATCH)) for i in range(0, n, BATCH)]
    for relax in PASSES:
        found = [prune(points, at, np.c_[beam_search(points, graph, points[at], BUILD_BEAM)[0], graph[at]], relax) for at in batches]
        ahead = np.concatenate(found)
        back = _incoming(points, ahead)
        graph = np.concatenate([prune(points, at, np.c_[ahead[at], back[at]], relax) for at in batches])
    return graph


def _incoming(points: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """The nearest 2 x DEGREE points with an edge to each point."""
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", points[source], points[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((len(graph), 2 * DEGREE), -1)
    kept = place < back.shape[1]
    back[target[kept], place[kept]] = source[kept]
    return back


def points_of(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector), one row per id with a usable vector.

    Repeated rows count once, and of different vectors under one id the
    smallest counts.  Rows without an id take no part.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, neighbours: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(shard, node, edges, vector, members) for every distinct usable vector.

    ``members`` holds the smallest ids of the rows with that vector, one more
    than ``neighbours``, which is all that any answer can need.
    """
    rows = points_of(vectors, vec_id, vector)
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = rows.withColumn("_n", first).filter(F.col("_n") <= neighbours + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    shards = max(1, math.ceil(rows.count() / SHARD))
    dealt = members.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("members", key=lambda m: m.str[0], ignore_index=True)
        return group.assign(node=np.arange(len(group)), edges=list(build_graph(lifted(matrix(group["vector"])))))

    kind = dealt.schema["vector"].dataType.simpleString()
    return dealt.groupBy("shard", F.size("vector")).applyInPandas(
        lambda group: index(group)[["shard", "node", "edges", "vector", "members"]], f"shard int, node long, edges array<long>, vector {kind}, members array<long>"
    )


def search(index: DataFrame, queries: DataFrame, neighbours: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for every query, itself left out.

    ``score`` is the inner product in double precision; ties go to the smaller
    id.  Queries without a usable vector have no rows, and vectors of another
    length than the query's are no candidates.
    """
    asked = points_of(queries, vec_id, vector).toDF("query_id", "query")
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    shards = index.select(F.col("shard").alias("at_shard"), F.size("vector").alias("at_dims")).distinct()
    each = asked.join(broadcast_if_small(shards), F.size("query") == F.col("at_dims")).withColumn("at_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    held = index.withColumn("dims", F.size("vector")).withColumn("block", F.explode(F.array(*map(F.lit, range(blocks)))))

    def answer(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(points) and len(asked):
            points = points.sort_values("node", ignore_index=True)
            exact, graph = matrix(points["vector"]), np.stack(points["edges"].to_numpy())
            members, ids, wanted = points["members"].tolist(), asked["query_id"].tolist(), matrix(asked["query"])
            places = lifted(exact)
            scaled = np.c_[wanted / np.linalg.norm(wanted, axis=1)[:, None], np.zeros(len(wanted))].astype(np.float32)
            for i in range(0, len(ids), BATCH):
                found, _ = beam_search(places, graph, scaled[i : i + BATCH], min(BEAM, len(places)))
                for query_id, query, near in zip(ids[i : i + BATCH], wanted[i : i + BATCH], found):
                    near = near[near >= 0]
                    scores = exact[near] @ query
                    last = np.sort(scores)[-min(len(scores), neighbours + 1)]
                    hits = [(query_id, m, s) for k, s in zip(near.tolist(), scores.tolist()) if s >= last for m in members[k] if m != query_id]
                    rows += sorted(hits, key=lambda hit: (-hit[2], hit[1]))[:neighbours]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = held.groupBy("shard", "dims", "block").cogroup(each.groupBy("at_shard", "at_dims", "at_block")).applyInPandas(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, every: int = 20, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` nearest rows of each row whose vec_id is divisible by ``every``, among all rows.

    An empty table, or one without usable vectors, gives an empty result.
    Repeated rows are one query and one neighbour; see ``points_of``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    index = build_index(vectors, neighbours).checkpoint()
    return search(index, vectors.filter(F.col("vec_id") % every == 0), neighbours)

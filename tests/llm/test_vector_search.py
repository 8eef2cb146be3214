"""Nearest neighbours over several shards, with repeated rows and odd ids."""

import numpy as np

from berth.llm import vector_search


def test_repeated_rows_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 300)
    random = np.random.default_rng(8)
    vectors = random.normal(size=(1_500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(0, rows[0][1]), (20, rows[20][1]), (20, rows[20][1]), (7, rows[7][1]), (None, rows[3][1]), (2000, None), (2020, [0.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for row in vector_search.nearest(df).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"]))
    assert set(got) == set(range(0, 1_500, 20))
    hits = 0
    for query, found in got.items():
        assert [rank for rank, _ in found] == list(range(1, 21)) and len({vec_id for _, vec_id in found} - {query}) == 20
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {vec_id for _, vec_id in found})
    assert hits >= 0.97 * 20 * len(got)

"""Near-duplicate vectors whose ids are missing, repeated or shared, against a comparison of all pairs."""

import numpy as np

from berth.llm import vector_dedup


def test_every_row_stays_whatever_its_id(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 12))
    rows = []
    for i in range(240):
        vector = centres[i % 40] + random.normal(size=12) * (0.05 if i % 3 else 0.4)
        rows.append((None if i % 17 == 0 else i // 2 if i % 11 == 0 else i, "ab"[i % 2] if i % 29 else None, vector.tolist()))
    rows += [rows[5], rows[5], (None, "a", rows[40][2]), (900, "a", None), (901, "a", [0.0] * 12)]
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        return i if parent[i] == i else root(parent[i])

    usable = [i for i, (_, label, vector) in enumerate(rows) if label and vector and any(vector)]
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][2]), np.array(rows[j][2])
            if i != j and rows[i][1] == rows[j][1] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                parent[root(i)] = root(j)
    smallest = {}
    for i, (vec_id, _, _) in enumerate(rows):
        smallest.setdefault(root(i), []).extend([] if vec_id is None else [vec_id])
    want = [(vec_id, links[i], min(smallest[root(i)], default=None)) for i, (vec_id, _, _) in enumerate(rows)]
    df = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    got = [(r["vec_id"], r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

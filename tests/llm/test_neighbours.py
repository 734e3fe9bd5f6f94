"""Nearest neighbours against brute force."""

import numpy as np

from cirrus.llm import jobs, neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute(rows, queries, k=10):
    out = {}
    for q in queries:
        own = np.array(rows[q], np.float64)
        ids = np.array([i for i in rows if i != q and len(rows[i]) == len(own)])
        d = np.sqrt(((np.array([rows[i] for i in ids], np.float64) - own) ** 2).sum(axis=1)) if len(ids) else ids
        out[q] = [(int(ids[i]), float(d[i])) for i in np.lexsort((ids, d))[:k]]
    return out


def recall(spark, df, is_query, rows, queries, **kw):
    got = {}
    for r in neighbours.nearest_neighbours(df, is_query, **kw).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute(rows, queries)
    assert set(got) <= set(want)
    for q, found in got.items():
        assert len(found) == len(want[q]) and found == sorted(found, key=lambda x: (x[1], x[0]))
    return np.mean([len(set(want[q]) & set(got.get(q, []))) / len(want[q]) for q in want if want[q]])


def test_recall_over_shards_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 24)) * 3
    rows = {i: (centres[i % 6] + rng.standard_normal(24)).astype(np.float32).tolist() for i in range(1200)}
    for i in range(300, 420):
        rows[i] = rows[300]  # more equal vectors than neighbours asked for
    rows |= {2000: [1.0, 2.0], 2001: [1.5, 2.0], 2100: [7.0]}
    odd = [(3000, None), (3100, []), (3200, [0.0] * 24), (3300, [float("nan")] * 24), (3400, [None] * 24),
           (3500, [float("inf")] + [0.0] * 23), (None, rows[0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd]], SCHEMA)
    queries = [i for i in rows if i % 100 == 0]
    got = recall(spark, df, "vec_id % 100 = 0", rows, queries, shard_rows=400, query_rows=8)
    assert got >= 0.97
    assert neighbours.nearest_neighbours(df.limit(0), "vec_id % 100 = 0").count() == 0


def test_job_recall(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = {r.vec_id: list(r.embedding) for r in spark.read.parquet(f"{d}/embeddings.parquet").collect()}
    got = {}
    for r in jobs.nearest_vectors(spark, d).collect():
        got.setdefault(r.query_id, set()).add((r.vec_id, r.score))
    want = brute(rows, [i for i in rows if i % 100 == 0])
    assert np.mean([len(set(want[q]) & got[q]) / 10 for q in want]) >= 0.95

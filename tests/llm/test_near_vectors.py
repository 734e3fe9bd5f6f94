"""Near-duplicate embeddings against all pairs."""

import numpy as np

from cirrus.llm import jobs, near_vectors


def brute(rows, least=0.93):
    """{key: (links, smallest key reachable)} over rows (key, vector, label)."""
    usable = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) and label is not None
              and k is not None for k, v, label in rows]
    links, parent = [0] * len(rows), list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a, x) in enumerate(rows):
        for j in range(i):
            _, b, y = rows[j]
            if usable[i] and usable[j] and x == y and len(a) == len(b):
                a64, b64 = np.array(a, float), np.array(b, float)
                if a64 @ b64 / np.sqrt((a64 @ a64) * (b64 @ b64)) >= least:
                    links[i] += 1
                    links[j] += 1
                    parent[root(max(root(i), root(j), key=lambda r: rows[r][0]))] = root(
                        min(root(i), root(j), key=lambda r: rows[r][0]))
    return {k: (links[i], rows[root(i)][0]) for i, (k, _, _) in enumerate(rows)}


def found(df, **kw):
    out = {}
    for r in near_vectors.link_vectors(df, **kw).collect():
        assert r.vec_id not in out and r.kept == (r.vec_id == r.component_id)
        out[r.vec_id] = (r.n_links, r.component_id)
    return out


def test_equals_all_pairs_over_shards(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i * i % 40] + rng.standard_normal(16) * (i % 5) / 10).astype(np.float32).tolist(),
             [0, 0, 1, None][i % 4]) for i in range(600)]
    rows += [(1000 + i, rows[4][1], 0) for i in range(60)]  # equal vectors
    rows += [(1100, None, 0), (1101, [], 0), (1102, [0.0] * 16, 0), (1103, [float("nan")] * 16, 1), (1104, [None] * 16, 1),
             (1105, [1.0, 1.0], 0), (1106, [2.0, 2.0], 0), (1107, [1e-30] * 16, 1), (1108, [1e30] * 16, 1)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, links int")
    assert found(df, shard_rows=100) == brute(rows)
    assert found(df.limit(0)) == {}


def test_job_finds_the_links(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = [(r.vec_id, list(r.embedding), r.label) for r in spark.read.parquet(f"{d}/embeddings.parquet").collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in jobs.vector_components(spark, d).collect()}
    assert got == brute(rows)


def test_graph_recall_in_a_dense_group():
    rng = np.random.default_rng(9)
    base = rng.standard_normal(32)
    vectors = np.concatenate([base + 0.15 * rng.standard_normal((700, 32)), rng.standard_normal((1500, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, _ = near_vectors.search_shard(vectors, vectors, 0.93)
    assert len(left) >= 0.99 * (unit @ unit.T >= 0.93).sum()

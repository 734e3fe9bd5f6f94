"""Mixing: targets by hand, budgets against brute force, and the mix's promises."""

import itertools

import numpy as np
import pytest

from cirrus.llm import jobs, mixing


def targets(spark, totals, **kw):
    rows = [("=" + s if s is not None else "", s, n) for s, n in totals.items()]
    df = spark.createDataFrame(rows, "source_key string, source string, source_size long")
    kw = {"weights": (5, 2, 1), "share": 1.0, "most": 3} | kw
    return {r.source_key: r.target for r in mixing.source_targets(df, **kw).collect()}


def test_targets_share_by_weight_and_stop_at_the_limit(spark):
    assert targets(spark, {"a": 500, "b": 200, "c": 100}) == pytest.approx({"=a": 500, "=b": 200, "=c": 100})
    # a would get 625 of 1000 but stops at 30; b and c share 970 by 2 to 1, and b stops at 600.
    got = targets(spark, {"a": 10, "b": 200, "c": 790})
    assert got == pytest.approx({"=a": 30, "=b": 600, "=c": 370})
    # Null comes last and the weights repeat: a 5, b 2, c 1, null 5.
    got = targets(spark, {None: 1000, "a": 1000, "b": 1000, "c": 1000})
    assert got == pytest.approx({"=a": 4000 * 5 / 13, "=b": 4000 * 2 / 13, "=c": 4000 / 13, "": 4000 * 5 / 13})
    assert targets(spark, {"a": 0, "b": 0}) == {"=a": 0, "=b": 0}


def test_budget_is_met_as_well_as_brute_force_can():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.choice(np.arange(1, 60), 4, replace=False)
        counts = rng.integers(1, 4, 4)
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_counts(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        floor = np.floor(counts * budget / (sizes * counts).sum()).astype(int)
        best = min(abs(sum(n * s for n, s in zip(c, sizes, strict=True)) - budget)
                   for c in itertools.product(*[range(f, n + 1) for f, n in zip(floor, counts, strict=True)]))
        missed = abs(int((taken * sizes).sum()) - budget)
        assert missed == best
    sizes, counts = np.arange(1, 5000), np.full(4999, 40)
    assert abs((mixing.fit_counts(sizes, counts, 123_456_789) * sizes).sum() - 123_456_789) == 0


def test_long_documents_come_as_near_as_any_choice():
    for sizes, budget, words in (([200_000], 180_000, 200_000), ([300_000, 1_000_000], 1_250_000, 1_300_000),
                                 ([400_000, 500_000, 600_000], 900_000, 900_000)):
        assert (mixing.fit_counts(np.array(sizes), np.ones(len(sizes), int), budget) * sizes).sum() == words
    rng = np.random.default_rng(4)
    for _ in range(100):
        sizes = rng.choice(np.arange(20_000, 900_000), 7, replace=False)
        budget = int(rng.integers(1, sizes.sum()))
        best = min(abs(sum(c) - budget) for c in itertools.product(*[(0, s) for s in sizes]))
        assert abs((mixing.fit_counts(sizes, np.ones(7, int), budget) * sizes).sum() - budget) == best
    sizes = np.sort(rng.choice(np.arange(70_000, 900_000), 2_000, replace=False))
    assert abs((mixing.fit_counts(sizes, np.ones(2_000, int), 321_098_765) * sizes).sum() - 321_098_765) < 10


def test_mix_reaches_targets_and_agrees_with_itself(spark):
    rows = [(i, " ".join(["w"] * (i * 7 % 50 + 1)), "abc"[min(2, i % 7)]) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", None), (5002, "one two", None), (5002, "one two", None), (None, "x", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("x", "y")
    out = [tuple(r) for r in mixing.mix_sources(df).collect()]
    assert len(out) == len(rows)
    assert sorted(out, key=repr) == sorted(map(tuple, mixing.mix_sources(df.repartition(5)).collect()), key=repr)
    taken, target = {}, {}
    for _, text, source, size, _, goal, copies in out:
        assert size == len((text or "").split()) and 0 <= copies <= 3
        taken[source] = taken.get(source, 0) + size * copies
        target[source] = goal
    for source, words in taken.items():
        assert abs(words - target[source]) <= 2, source
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_job_mixes_all_documents(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = jobs.source_mix(spark, d).collect()
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    assert len(rows) == len(sources)
    taken, target = {}, {}
    for r in rows:
        taken[sources[r.doc_id]] = taken.get(sources[r.doc_id], 0) + r.taken
        target[sources[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= max(30, 0.001 * target[s]) for s in taken), (taken, target)

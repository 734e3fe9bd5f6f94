"""N-gram Jaccard join against all pairs compared one by one."""

import random
import re

import numpy as np
import pytest

from cirrus.llm import jobs, ngram_join
from cirrus.llm.sharing import sharing_rows


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    """(key, set size, smallest key reachable) by comparing all pairs."""
    sets = [(k, shingles(t)) for k, t in rows]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (k, _) in enumerate(sets):
        if k is not None:
            smallest[root(i)] = min(k, smallest.get(root(i), k))
    return sorted(((k, len(s), smallest.get(root(i))) for i, (k, s) in enumerate(sets)), key=repr)


def joined(df):
    out = ngram_join.link_documents(df).collect()
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in out), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)  # shared by many unlike documents
    rows = []
    for base in range(40):
        text = rng.choices(words, k=rng.choice([6, 12, 40, 90]))
        if base % 3 == 0:
            text = text[:12] + passage
        for _ in range(rng.choice([1, 2, 6, 12])):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy) if rng.random() < 0.8 else "\n".join(copy).upper()))
    rows += [(9000 + i, t) for i, t in enumerate([None, "", " \t", "one", "One", "one two", "x " * 50_000, "X " * 60_000])]
    rows += [rows[3], (rows[3][0], "another text under the same key is a row of its own"), (None, rows[3][1])]
    df = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, class string")
    assert joined(df.repartition(6)) == brute(rows)


def test_frequent_shingles_keep_all_links():
    """With every shingle frequent, only combinations of shingles are signatures."""
    rng = random.Random(8)
    for n in (2, 3, 4, 5, 8, 15, 16, 17, 31, 40, 64, 100, 170, 300, 700):
        for _ in range(30):
            m = rng.randint(-(-3 * n // 4), n)
            both = min(n, m, rng.randint(-(-3 * (n + m) // 7), n))
            ids = np.array(rng.sample(range(1, 2**60), n + m - both), np.uint64)
            made = [ngram_join.signatures(s, (s % np.uint64(7)).astype(np.int64), -1.0, 75)
                    for s in (np.sort(ids[:n]), np.sort(ids[n - both:]))]
            if 100 * both >= 75 * (n + m - both) and n + m > 2 * both:
                _, i, j = np.intersect1d(made[0][0], made[1][0], return_indices=True)
                left = np.minimum(n - made[0][1][i], m - made[1][1][j])
                assert (175 * left >= 75 * (n + m)).any(), (n, m, both)


def test_groups_span_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = [(s, i) for s, n in enumerate([1, 2, 1, 7, 3, 1, 1, 10, 2]) for i in range(n)]
        df = spark.createDataFrame(rows, "signature long, n long").coalesce(1)
        got = sorted(map(tuple, sharing_rows(df, ["n"]).collect()))
        assert got == [(s, i, 0) for s, i in rows if s not in (0, 2, 5, 6)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_and_job(spark, data_root):
    assert ngram_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    d = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{d}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.ngram_components(spark, d).collect()), key=repr) == brute(rows)


def test_keeping_one_of_each_leaves_other_columns_alone(spark):
    text = "a b c d e f g h"
    rows = [(1, text, 5, "x"), (1, text, 5, "x"), (2, text, 6, "y"), (None, "own words only here", 7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_hash int, key string")
    got = ngram_join.keep_one_of_each(df)
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([rows[0], rows[3]], key=repr)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2  # one for the texts, one for the kept keys

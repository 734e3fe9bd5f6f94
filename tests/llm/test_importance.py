"""Importance resampling against a plain count of all features. All texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

from cirrus.llm import importance, jobs


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plainly(docs, target):
    found = {k: features(t) for k, t in docs}
    corpus = Counter(b for _, f in found.values() for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((n + 1) * (t + 10000)))) for b, n in corpus.items()}
    out = {}
    for k, (_, f) in found.items():
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[k] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k, (w, _) in found.items() if len(w) >= 20), key=lambda k: (-out[k][2], k))
    for i, k in enumerate(able[:len(able) * 5 // 100]):
        out[k][3] = i + 1
    return out


def same(rows, want):
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows} == want


def test_equals_plain_counts(spark, data_root):
    d = f"{data_root}/odd"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{d}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{d}/benchmark.parquet").collect()]
    want = plainly(docs, target)
    assert sum(v[3] is not None for v in want.values()) > 1
    same(jobs.importance_draw(spark, d).collect(), want)


def test_long_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(importance, "_BLOCK", 7)
    docs = [(1, None), (2, ""), (3, "One"), (4, "a b"), (5, "Zoë, b\x00c 12_3 ÉA ж x " * 9), (6, "the cat " * 5000),
            (7, "x" * 300_000 + " y"), *[(i, f"the cat sat {i} " * 8) for i in range(10, 60)]]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    target = spark.createDataFrame([("the cat sat",), (None,)], "text string")
    same(importance.draw_by_importance(df, target).collect(), plainly(docs, ["the cat sat"]))


def test_empty_tables_and_clashing_columns(spark):
    df = spark.createDataFrame([(i, "w " * 30, i, "k") for i in range(40)], "doc_id long, text string, score long, key string")
    none = df.where("doc_id < 0")
    assert importance.draw_by_importance(none, df).count() == 0
    got = importance.draw_by_importance(df, none).collect()
    assert len(got) == 40 and sorted(r.rank for r in got if r.rank) == [1, 2]

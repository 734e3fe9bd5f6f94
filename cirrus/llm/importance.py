"""Drawing documents that resemble a target text, by importance resampling on hashed word runs.

Features are all runs of one to three words, each hashed to a bucket by CRC-32. A bucket gains as much as
it is more common in the target than in the corpus, and a document weighs the sum of its features' gains.
Adding Gumbel noise to the weights and taking the highest scores draws documents with probabilities in
proportion to their weights, without replacement.

Word frequencies have a short head and a long tail. The CRC-32 state of a run is that of the run before
its last word, carried on over this word. For frequent words and frequent pairs the states are computed
once and broadcast; words and pairs outside the head, and all runs of three, are hashed where they are met.
Both give the same exact value, so the head decides only the speed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import append_columns, parts, settle
from cirrus.llm.hashing import text_buffers
from cirrus.llm.ranking import number_rows

BUCKETS = 10_000
#: A word or pair is frequent if at least one in so many is it; so each head has at most this many entries.
HEAD = 1 << 15
#: Words that are hashed at a time.
_BLOCK = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte bounds of all words of the texts, and for each text the number of its first word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[offsets[0]:offsets[-1]] = _IN_WORD[data[offsets[0]:offsets[-1]]]
    before = np.append(False, inside[:-1])
    text_begins = np.zeros(len(inside), bool)
    text_begins[offsets] = True
    starts = np.flatnonzero(inside & (~before | text_begins))
    ends = np.flatnonzero(before & (~inside | text_begins))
    return starts, ends, np.searchsorted(starts, offsets)


def _coded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The words in lower case, as numbers into an array of the distinct ones."""
    lengths = ends - starts
    bounds = np.append(0, np.cumsum(lengths))
    letters = _LOWER[data[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Blocks of words with up to two words before them, for runs that reach into the block.

    Gives the number of those two, the words' codes, the distinct words, each word's text, and how many
    words of its text come before it.
    """
    data, offsets = text_buffers(texts)
    starts, ends, bounds = _words(data, offsets)
    for at in range(0, len(starts), _BLOCK):
        begin = max(0, at - 2)
        codes, distinct = _coded(data, starts[begin:at + _BLOCK], ends[begin:at + _BLOCK])
        number = np.arange(begin, begin + len(codes))
        text = np.searchsorted(bounds, number, "right") - 1
        yield at - begin, codes, distinct, text, number - bounds[text]


def _frequent_runs(df: DataFrame, text: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """CRC-32 states of frequent words and of frequent pairs of them, from counts over all texts.

    What is frequent in the corpus is frequent in some block of it. So each block sends only what is frequent
    there, and what is still frequent in the sum of these counts is kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                for skip, codes, distinct, _, place in _blocks(part.column(0)):
                    second = np.flatnonzero(place > 0)
                    second = second[second >= max(skip, 1)]
                    pairs = codes[second - 1].astype(np.int64) * len(distinct) + codes[second]
                    total = len(codes) - skip
                    words, seen = np.unique(codes[skip:], return_counts=True)
                    pairs, pairs_seen = np.unique(pairs, return_counts=True)
                    often, pairs_often = seen * HEAD >= total, pairs_seen * HEAD >= total
                    names = distinct.to_pylist()
                    found = [names[w] for w in words[often]]
                    found += [names[p // len(names)] + b" " + names[p % len(names)] for p in pairs[pairs_often].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([*found, None], pa.binary()),
                         pa.array([*seen[often].tolist(), *pairs_seen[pairs_often].tolist(), total], pa.int64())],
                        names=["run", "n"])

    counts = settle(df.select(text).mapInArrow(count, "run binary, n bigint").groupBy("run").agg(F.sum("n").alias("n")),
                    "frequent-runs")
    total = counts.where("run is null").first()
    if total is None:
        return {}, {}
    head = [bytes(r.run) for r in counts.where(F.col("run").isNotNull() & (F.col("n") * HEAD >= total.n)).collect()]
    words = {r: zlib.crc32(r) for r in head if b" " not in r}
    return words, {r: zlib.crc32(r) for r in head if b" " in r}


class Buckets:
    """Finds the buckets of all features of a batch of texts, with the states of the frequent ones at hand."""

    def __init__(self, head: tuple[dict[bytes, int], dict[bytes, int]]):
        self.words, self.pairs = head
        self.number = {w: i for i, w in enumerate(self.words)}
        split = [p.split(b" ") for p in self.pairs]
        known = [(self.number[a] * len(self.words) + self.number[b], s)
                 for (a, b), s in zip(split, self.pairs.values(), strict=True) if a in self.number and b in self.number]
        self.pair_keys, self.pair_states = np.array(sorted(known), np.int64).reshape(-1, 2).T

    def _pair_states(self, codes: np.ndarray, states: np.ndarray, names: list[bytes], spaced: list[bytes]) -> np.ndarray:
        """State of each word together with the one before it (the first has none: 0)."""
        out = np.zeros(len(codes), np.int64)
        number = np.array([self.number.get(w, -1) for w in names], np.int64)[codes]
        keys = np.where((number[:-1] >= 0) & (number[1:] >= 0), number[:-1] * len(self.words) + number[1:], -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), max(len(self.pair_keys) - 1, 0))
        known = self.pair_keys[at] == keys if len(self.pair_keys) else np.zeros(len(keys), bool)
        out[1:][known] = self.pair_states[at[known]]
        tail = np.flatnonzero(~known) + 1
        out[tail] = _carried(spaced, codes[tail], states[codes[tail - 1]])
        return out

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(text, bucket) of every feature, a block at a time."""
        for skip, codes, distinct, text, place in _blocks(texts):
            names = distinct.to_pylist()
            spaced = [b" " + w for w in names]
            states = np.array([self.words.get(w) or zlib.crc32(w) for w in names], np.int64)
            pairs = self._pair_states(codes, states, names, spaced)
            third = np.flatnonzero(place >= 2)
            third = third[third >= max(skip, 2)]
            new = np.arange(skip, len(codes))
            second = new[place[new] >= 1]
            triples = _carried(spaced, codes[third], pairs[third - 1])
            yield (np.concatenate([text[new], text[second], text[third]]),
                   np.concatenate([states[codes[new]], pairs[second], triples]) % BUCKETS)


def _carried(spaced: list[bytes], codes: np.ndarray, states: np.ndarray) -> np.ndarray:
    """CRC-32 states after one word more."""
    words = map(spaced.__getitem__, codes.tolist())
    return np.fromiter(map(zlib.crc32, words, states.tolist()), np.int64, len(codes))


def _bucket_totals(df: DataFrame, text: str, make: Callable[[], Buckets]) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = make(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in parts(batch):
                for _, found in buckets.of(part.column(0)):
                    total += np.bincount(found, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in df.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target over corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw_by_importance(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42,
                       percent: int = 5, least_words: int = 20) -> DataFrame:
    """One row per document: its key, ``n_features``, ``weight``, ``score`` and ``rank``, which is null if it isn't drawn.

    ``target`` has texts in a column of the same name. Words are runs of ASCII letters (case is ignored), digits and all
    characters beyond ASCII. Of the N documents with ``least_words`` or more, the ``percent * N / 100``
    (rounded down) with the highest scores are drawn, ties to the smaller key, and ranked from 1. The noise is a function of
    ``seed`` and key, so reruns agree, and rows with equal keys and texts get equal scores and ranks next to each
    other. A null text has no features and weighs 0. If either table is empty, its bucket shares are all alike. Other
    columns aren't used: texts stay where they are, for the caller to join the drawn ones by key.
    """
    spark = df.sparkSession
    head = spark.sparkContext.broadcast(_frequent_runs(df, text))

    def make() -> Buckets:
        return Buckets(head.value)

    gains = spark.sparkContext.broadcast(bucket_gains(_bucket_totals(df, text, make), _bucket_totals(target, text, make)))

    def build():
        buckets = make()

        def weigh(texts: pa.Array) -> list:
            features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for owner, found in buckets.of(texts):
                features += np.bincount(owner, minlength=len(texts))
                weight += np.bincount(owner, gains.value[found], len(texts)).astype(np.int64)
            return [features, weight]
        return weigh

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    weighed = append_columns(rows, ["text"], "n_features bigint, weight bigint", build).drop("text")
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8),
               16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = settle(weighed.withColumn("score", F.col("weight") + noise), "importance")
    # n words make 3n - 3 features, if there are two or more.
    enough = F.col("n_features") >= (3 * least_words - 3 if least_words > 1 else least_words)
    ranked = number_rows(scored.where(enough), F.col("score").desc(), F.col("key").asc_nulls_last(), name="rank")
    drawn = F.col("rank") <= ranked.count() * percent // 100
    out = ranked.withColumn("rank", F.when(drawn, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    return out.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")

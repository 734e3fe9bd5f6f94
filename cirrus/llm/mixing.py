"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a share of the word budget by its weight. Where the share is more than a
few copies of all the source has, it stops there and the others share the excess by weight.
The documents of a source are then chosen by length alone: whole passes over the source first, a
proportional part of each length next, and a bounded-knapsack table over the exact lengths for
the words that remain. Where long documents leave more than the table covers, or a gap, a bounded set of reachable
sums finds the lengths that come nearest. Which documents of a length are chosen follows from a seeded hash, so
reruns agree.

Only the counts per source and length come together in one task, never documents: their number
is bounded by the longest document. Documents of one source and length are ranked in 4096 hash
buckets, so that a length shared by a large part of the rows is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.batches import set_aside, settle

#: A word: a run of characters other than space, tab, line and page breaks.
WORD = r"[^\x20\x09-\x0D]+"
#: Words of a source's budget that the knapsack table covers.
TABLE_WORDS = 1 << 14
#: Sums of long documents that are followed at a time, and how many of the longest the sums have room for.
MOST_SUMS, LONGEST_FREE = 1 << 12, 12

_PLAN = "source_key string, size long, extra long, passes long, source_size long, target double"


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source from ``source_key``, ``source`` and ``source_size``.

    Sources in code point order, null last, get the weights in turn. The level of words per
    weight is found from running sums in the order in which sources reach their limit. The
    window holds one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    limited = (totals.withColumn("n", F.row_number().over(by_name) - 1).withColumn("weight", pick)
               .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    everything = Window.partitionBy(F.lit(0))
    reached = everything.orderBy(F.col("limit") / F.col("weight"), "n")
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    free = F.col("level") * F.col("weight") < F.col("limit")
    return (limited.withColumn("level", level)
            .withColumn("level", F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), "n", "level")))
                        .over(everything)["level"])
            .select("source_key", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: float, table_words: int = TABLE_WORDS) -> np.ndarray:
    """How many documents of each distinct size to take so that their words come near ``budget``."""
    total = float((sizes * counts).sum())
    if total <= 0 or budget <= 0:
        return np.zeros(len(sizes), np.int64)
    least = np.minimum(counts, (counts * budget // total).astype(np.int64))
    rest = int(round(budget - float((sizes * least).sum())))
    taken = _fit_table(sizes, counts, least.copy(), rest, table_words)
    if rest <= table_words:
        return taken

    def missed(found: np.ndarray) -> int:
        return abs(rest - int(((found - least) * sizes).sum()))

    unit = int(np.gcd.reduce(sizes[counts > least]))
    nearest = min(rest % unit, -rest % unit) if unit else rest  # no choice comes nearer
    if missed(taken) > nearest:
        taken = min(taken, _fit_sums(sizes, counts, least.copy(), rest, nearest), key=missed)
    return taken


def _fit_table(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, rest: int, table_words: int) -> np.ndarray:
    """``taken`` and about ``rest`` words more: long documents first, then the best choice of those that are left."""
    order = np.argsort(-sizes, kind="stable")
    for i in order:  # long documents first, down to what the table covers
        if rest <= table_words or sizes[i] == 0:
            break
        n = min(int(counts[i] - taken[i]), (rest - table_words // 2) // int(sizes[i]))
        taken[i] += max(n, 0)
        rest -= max(n, 0) * int(sizes[i])
    rest = max(rest, 0)
    free = [i for i in order[::-1] if counts[i] > taken[i] and sizes[i] > 0]
    if not free or rest > 4 * table_words:  # nothing is left to choose from, or only longer documents
        return taken
    most = 2 * rest  # anything larger misses by more than taking nothing
    window, reach, steps = (1 << most + 1) - 1, 1, []  # bit w is set when w words can be made
    for i in free:
        left, bundle = min(int(counts[i] - taken[i]), most // int(sizes[i])), 1
        while left > 0 and not reach >> rest & 1:
            n = min(bundle, left)
            steps.append((i, n, reach))
            reach |= reach << int(sizes[i]) * n & window
            left, bundle = left - n, bundle * 2
    under = (reach & ((1 << rest + 1) - 1)).bit_length() - 1
    over = reach >> rest
    above = rest + (over & -over).bit_length() - 1 if over else under
    made = above if above - rest < rest - under else under
    for i, n, earlier in reversed(steps):
        if not earlier >> made & 1:
            taken[i] += n
            made -= int(sizes[i]) * n
    return taken


def _fit_sums(sizes: np.ndarray, counts: np.ndarray, taken: np.ndarray, rest: int, nearest: int) -> np.ndarray:
    """``taken`` and about ``rest`` words more, from the sums that documents of any length can make.

    Up to MOST_SUMS sums are all followed; of more, the best and one in each of as many equal ranges. The search
    ends when a sum is ``nearest`` words off.
    """
    order = [i for i in np.argsort(-sizes, kind="stable") if counts[i] > taken[i] and sizes[i] > 0]
    room = LONGEST_FREE * int(sizes[order[0]]) if order else 0
    for i in order:
        n = max(0, min(int(counts[i] - taken[i]), (rest - room) // int(sizes[i])))
        taken[i] += n
        rest -= n * int(sizes[i])
    most = 2 * rest  # anything larger misses by more than taking nothing
    sums, steps = np.zeros(1, np.int64), []
    for i in order:
        left, bundle = min(int(counts[i] - taken[i]), most // int(sizes[i])), 1
        while left > 0 and np.abs(sums - rest).min() > nearest:
            n = min(bundle, left)
            steps.append((i, n, sums))
            more = sums + n * int(sizes[i])
            sums = np.union1d(sums, more[more <= most])
            if len(sums) > MOST_SUMS:
                kept = np.diff(sums // (most // MOST_SUMS + 1), prepend=-1) > 0
                kept[np.abs(sums - rest).argmin()] = True
                sums = sums[kept]
            left, bundle = left - n, bundle * 2
    made = int(sums[np.abs(sums - rest).argmin()])
    for i, n, earlier in reversed(steps):
        if made not in earlier:
            taken[i] += n
            made -= int(sizes[i]) * n
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    rows = rows.sort_values("size")
    passes = int(target // size) if size else 0
    rows["passes"] = passes
    rows["extra"] = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), target - passes * size)
    return rows[["source_key", "size", "extra", "passes", "source_size", "target"]]


def mix_sources(df: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: int = 3,
                key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """``df`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes a row.

    ``size`` counts the words of a text (a null text has none), ``source_size`` and ``target``
    are words of the row's source. A source's target is at most ``most`` times its size, and so
    is what one document gives. Null is a source of its own. Documents without words are in no
    mix beyond whole passes. Equal rows are documents of their own. Columns of ``df`` with the
    names of new ones are replaced; an empty table stays empty.
    """
    added = ["size", "source_size", "target", "copies"]
    given, names = set_aside(df)
    key, text, source = names[key], names[text], names[source]
    word_hash = F.xxhash64(F.lit(seed), F.col(key))
    rows = given.withColumns({
        "size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"),
        "source_key": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "seeded": word_hash, "bucket": F.shiftrightunsigned(word_hash, 52), "content": F.xxhash64(text)})
    counts = settle(rows.groupBy("source_key", "size", "bucket").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    totals = (counts.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
              .withColumn("source", F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)"))))
    plan = (counts.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
            .join(source_targets(totals, weights, share, most), "source_key")
            .groupBy("source_key").applyInPandas(_plan, _PLAN))
    earlier = (Window.partitionBy("source_key", "size").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
              .join(plan, ["source_key", "size"]))
    inside = Window.partitionBy("source_key", "size", "bucket").orderBy("seeded", key, "content")
    ranked = rows.withColumn("rank", F.row_number().over(inside))
    copies = F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return (ranked.join(starts, ["source_key", "size", "bucket"]).withColumn("copies", copies)
            .select(*[F.col(n).alias(c) for c, n in names.items() if c.lower() not in added], *added))

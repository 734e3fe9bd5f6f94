"""Near-duplicate documents: a Jaccard join on word n-grams by token-combination prefixes.

Two documents link when their sets of distinct n-word shingles overlap by the threshold. The
join finds every such pair without comparing all:

1. Documents with equal sets form one class, and each class is joined as one member.
2. All shingles have one order, rarest first by bounded corpus counts. If two sets overlap enough, the
   first ``n - ceil(t * n) + 1`` shingles of each share one. Rare shingles of this prefix are
   signatures by themselves.
3. Where a prefix reaches frequent shingles, which thousands of unlike documents may share, a
   single one says little. Such a prefix is extended by ``m`` shingles: the two sets then share more
   than ``m`` frequent ones, and with the frequent shingles dealt into ``m`` slots two of them meet
   in one slot. Pairs of frequent shingles within a slot are the signatures.
4. Members that share a signature are first compared with one of them, their leader. Where that
   leaves them in different components, all pairs across the components are compared whose size
   and place in the order allow a link. No link between components is lost, and a large group of
   near copies costs about one comparison per member instead of all pairs.

Candidates are verified on the shingles of their whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm import sketch
from cirrus.llm.batches import append_columns, discard, settle, shuffles_removed
from cirrus.llm.hashing import distinct_sets, hash_shingles, hash_words, mix, text_buffers
from cirrus.llm.sharing import sharing_rows
from cirrus.operators.components import component_labels

#: Occurrences beyond which one shared shingle says too little about two texts.
FREQUENT = 10_000
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a batch of texts and the offsets of each text."""
    return hash_shingles(*hash_words(*text_buffers(texts)), width)


def signatures(found: np.ndarray, counts: np.ndarray, frequent: float, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of one set of shingle hashes, and the place of each.

    ``counts`` are the corpus counts of ``found``; those above ``frequent`` are frequent. For two
    sets that overlap enough, one common signature at places i and j has all common shingles
    but none of the first i of one set and the first j of the other.
    """
    n = len(found)
    order = np.lexsort((found, counts))
    found, common = found[order], counts[order] > frequent
    prefix = n - -(-percent * n // 100) + 1
    single = np.flatnonzero(~common[:prefix])
    if n < 2 or len(single) == prefix:
        return found[single], single
    made, places = [found[single]], [single]
    # The smaller set of a pair settles how many slots both use.
    for level in range(int(-(-percent * n // 100)).bit_length(), n.bit_length() + 1):
        slots = max(1, (1 << level) >> 5)
        at = np.flatnonzero(common[:prefix + slots])
        slot = mix(found[at]) % np.uint64(slots)
        by_slot = np.argsort(slot, kind="stable")
        at, slot = at[by_slot], slot[by_slot]
        for step in range(1, len(at)):
            same = slot[step:] == slot[:-step]
            if not same.any():
                break
            one, two = at[:-step][same], at[step:][same]
            made.append(mix(found[one] * _FIRST + found[two] * _SECOND + np.uint64(level)))
            places.append(np.maximum(one - slots + 1, 0))  # fewer than `slots` common ones come before it
    return np.concatenate(made), np.concatenate(places)


def _members(df: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per row: key, text_hash, n_shingles, class id (null without words) and signatures."""
    counts = sketch.corpus_counts(df, text, lambda texts: text_shingles(texts, width)[0])
    frequent = FREQUENT + 2.0 * counts.sum() / sketch.COUNTERS  # most counters hold less than twice the mean
    shared = df.sparkSession.sparkContext.broadcast(counts.astype(np.uint32))

    def build():
        def sign(texts: pa.Array) -> list:
            values, bounds = text_shingles(texts, width)
            sizes, classes, lists, places = [], [], [], []
            for found in distinct_sets(values, bounds):
                sizes.append(len(found))
                if len(found):
                    whole = mix(np.array([(mix(found) * _FIRST).sum() + np.uint64(len(found))], np.uint64))
                    classes.append(int(whole.view(np.int64)[0]))
                    signed = signatures(found, shared.value[sketch.slots(found)], frequent, percent)
                    lists.append(signed[0])
                    places.append(signed[1])
                else:
                    classes.append(None)
                    lists.append(found)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]), pa.int32())
            flat, at = (np.concatenate([np.empty(0, np.int64), *(x.view(np.int64) for x in xs)]) for xs in (lists, places))
            return [pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(flat)),
                    pa.ListArray.from_arrays(offsets, pa.array(at, pa.int32()))]
        return sign

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    return append_columns(rows, ["text"], "n_shingles bigint, class bigint, signatures array<bigint>, places array<int>",
                          build).drop("text")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (src, dst) of classes whose texts overlap enough."""
    def build():
        def overlap(a: pa.Array, b: pa.Array) -> list:
            left, right = (distinct_sets(*text_shingles(x, width)) for x in (a, b))
            out = []
            for x, y in zip(left, right, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= percent * (len(x) + len(y) - both))
            return [pa.array(out, pa.bool_())]
        return overlap

    joined = (pairs.join(texts.select(F.col("class").alias("src"), F.col("text").alias("a")), "src")
              .join(texts.select(F.col("class").alias("dst"), F.col("text").alias("b")), "dst"))
    return append_columns(joined, ["a", "b"], "linked boolean", build).where("linked").select("src", "dst")


def link_documents(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                   percent: int = 75) -> DataFrame:
    """One row per row of ``df``: its ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts link when ``100 * intersection >= percent * union`` of their distinct shingles of
    ``width`` words. A text with fewer words is one shingle; one without words is empty and links
    with nothing. ``component_id`` is the smallest key reachable by links, its own included.
    ``kept`` marks one row of each component: the one with that key, and of rows with equal keys
    the one with the smallest ``text_hash``; rows that repeat key and text are all marked. Rows with a null key are linked like others, but give no id to
    their component. Other columns of ``df`` are left out.
    """
    signed_members = settle(_members(df, key, text, width, percent), "ngram-signatures")
    members = settle(signed_members.drop("signatures", "places"), "ngram-members")
    classes = signed_members.where("class is not null").groupBy("class")
    signed = F.first(F.struct("signatures", "places")).alias("signed")
    rows = (classes.agg(F.min("n_shingles").alias("n"), signed)
            .select("class", "n", F.explode(F.arrays_zip("signed.signatures", "signed.places")).alias("s"))
            .select(F.col("s.signatures").alias("signature"), "class",
                    (F.shiftleft("n", 32) + F.col("s.places")).alias("size_place")))
    sharing = settle(sharing_rows(rows, ["class"]).select(
        "signature", "class", F.shiftright("size_place", 32).alias("n"),
        F.col("size_place").bitwiseAND(2**32 - 1).alias("place")), "ngram-sharing")
    discard(signed_members)
    classes = members.where("class is not null").groupBy("class")
    first = classes.agg(F.min(F.struct(F.col("key").isNull(), "key", "text_hash")).alias("first")).select(
        "class", "first.key", "first.text_hash")

    # All common shingles lie behind the first common one, in either set.
    may_link = F.expr(f"(100 + {percent}) * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)")
    needed = sharing.select("class").distinct().join(first, "class")
    source = df.select(F.col(key).alias("k"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    texts = settle(source.join(needed, F.col("k").eqNullSafe(F.col("key")) & (F.col("h") == F.col("text_hash")))
                   .select("class", "text").dropDuplicates(["class"]), "ngram-texts")

    # A text with few changes of its own shares the most signatures: the best leader of its copies.
    ranked = sharing.join(sharing.groupBy("class").agg(F.count(F.lit(1)).alias("shared")), "class")
    leaders = ranked.groupBy("signature").agg(F.max(F.struct("shared", "class", "n", "place")).alias("leader"))
    led = (sharing.alias("a").join(leaders.select("signature", "leader.*").alias("b"), "signature")
           .where(F.col("a.class") != F.col("b.class")).where(may_link)
           .select(F.col("a.class").alias("src"), F.col("b.class").alias("dst")).distinct())
    links = settle(_verified(led, texts, width, percent), "ngram-links")
    with shuffles_removed(df.sparkSession):
        labels = component_labels(links)
    labelled = sharing.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    mixed = (labelled.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a <> b").select("signature"))
    rest = labelled.join(mixed, "signature")
    across = (rest.alias("a").join(rest.alias("b"), "signature")
              .where(F.col("a.component") < F.col("b.component")).where(may_link)
              .select(F.col("a.class").alias("src"), F.col("b.class").alias("dst")).distinct())
    more = settle(_verified(across, texts, width, percent), "ngram-links")
    discard(texts)
    with shuffles_removed(df.sparkSession):
        labels = component_labels(links.unionByName(more)).withColumnRenamed("node", "class")

    whole = first.join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))
    heads = whole.groupBy("component").agg(F.min(F.struct(F.col("key").isNull(), "key", "text_hash")).alias("head"))
    ids = whole.join(heads, "component").select("class", F.col("head.key").alias("component_id"),
                                                F.col("head.text_hash").alias("head_hash"))
    found = members.join(ids, "class", "left")
    alone = F.col("class").isNull()
    return found.select(
        F.col("key").alias(key), "text_hash", "n_shingles",
        F.when(alone, F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("key").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("head_hash")))
         ).alias("kept"))


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                     percent: int = 75) -> DataFrame:
    """``df`` with one document of each group of near duplicates, as ``link_documents`` finds them.

    That is the one with the smallest key. Of rows that repeat key and text one stays. Documents
    without words are like no other and all stay.
    """
    # Keys without nulls, so that the join leaves the texts where dropping repeated rows needs them.
    named = [F.col(key).isNull().alias("keyless"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key")]
    kept = settle(link_documents(df, key, text, width, percent).where("kept").select(
        *named, F.col("text_hash").alias("hash")).distinct(), "ngram-kept")
    rows = df.select(F.struct(*df.columns).alias("row"), *named, F.xxhash64(text).alias("hash"))
    same = ["keyless", "key", "hash"]
    return rows.join(kept, same).dropDuplicates(same).select(*[F.col("row")[c].alias(c) for c in df.columns])

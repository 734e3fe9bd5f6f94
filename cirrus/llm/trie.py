"""The prefix trie of conversations: which openings they share, and how many words a shared prefix cache would save.

A node is a distinct sequence of first turns. Each has an entering and a leaving arc, and the arcs form one
tour around the tree (Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm", 1985). Ranking this
list by pointer jumping gives every arc its position, in as many rounds as the number of arcs has binary digits,
whatever the tree's shape. With running sums along the tour, what a subtree holds is the difference between
the sums at its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.batches import settle
from cirrus.llm.ranking import number_rows

#: Arcs whose running sums are taken together, and conversation ids that are joined to one string at a time.
_STRETCH = 1 << 16
_PIECE = 1 << 12


def _key(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns: key of the node, its parent, words, and whether it ends there.

    The key combines digests of all turns with their places, as a running exclusive or, so that a conversation
    of any length is streamed.
    """
    zero = F.lit(0).cast("long")
    inside = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = (turns.where("depth is null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("depth", F.row_number().over(inside).cast("long"))
            .withColumn("last", F.lead(F.lit(False), 1, True).over(inside)))
    digest = F.sha2(F.concat_ws("\n", "depth", F.length("role"), "role", "text"), 256)
    rows = rows.select("conv_id", "turn", "role", "text", "depth", "last",
                       *[F.conv(F.substring(digest, at, 15), 16, 10).cast("long").alias(n) for n, at in (("a", 1), ("b", 16))])
    a, b = (F.bit_xor(c).over(inside.rowsBetween(Window.unboundedPreceding, 0)) for c in "ab")
    rows = rows.select("conv_id", "depth", "last", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                       "a", "b", a.alias("all_a"), b.alias("all_b"))
    own = rows.select("conv_id", "last", "words", _key(F.col("depth"), F.col("all_a"), F.col("all_b")).alias("key"),
                      _key(F.col("depth") - 1, F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b"))).alias("parent"))
    roots = turns.groupBy("conv_id").agg(F.min(F.col("depth").isNotNull()).alias("last"))
    return own.unionByName(roots.select("conv_id", "last", zero.alias("words"), _key(zero, zero, zero).alias("key"),
                                        F.lit(None).cast(own.schema["parent"].dataType).alias("parent")))


def _ends(prefixes: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the ids of the conversations that end at a node.

    Ids are joined a bounded range at a time, and the pieces are streamed through the digest in order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for k, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if k != key:
                    if key is not None:
                        keys.append(key)
                        digests.append(running.hexdigest())
                    key, running = k, hashlib.sha256()
                    running.update(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())],
                                             names=["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field(0).type), pa.array([running.hexdigest()])],
                                             names=["key", "ends_sha256"])

    pieces = (prefixes.where("last").groupBy("key", F.floor(F.col("conv_id") / _PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")
            .mapInArrow(digest, f"key {prefixes.schema['key'].dataType.simpleString()}, ends_sha256 string"))


def rank_list(arcs: DataFrame) -> DataFrame:
    """(id, rank): how many elements of a linked list precede each one. ``arcs`` has ``id`` and ``next``, null for the last.

    In each round every element jumps twice as far as in the last and adds up what it passed.
    """
    state = settle(arcs.select("id", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("after")), "tour")
    while state.where("next is not null").limit(1).count():
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("beyond"), F.col("after").alias("further"))
        state = settle(state.where("next is not null").join(ahead, "next")
                       .select("id", F.col("beyond").alias("next"), (F.col("after") + F.col("further")).alias("after"))
                       .unionByName(state.where("next is null")), "tour")
    total = state.agg(F.max("after").alias("most"))
    return state.join(F.broadcast(total)).select("id", (F.col("most") - F.col("after")).alias("rank"))


def _sums_before(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the given columns summed over all rows of smaller ``rank``; ranks are 0, 1, 2 and so on."""
    rows = rows.withColumn("stretch", F.floor(F.col("rank") / _STRETCH))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("stretch").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("stretch").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in columns])
    others = [c for c in rows.columns if c not in columns]
    return (rows.select(*others, *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(c) for c in columns]).join(sums, "stretch")
            .select(*[c for c in others if c != "stretch"], *[(F.col(c) + F.col(f"{c}_earlier")).alias(c) for c in columns]))


def _tour(nodes: DataFrame) -> DataFrame:
    """Arcs of the tour: node n is entered by arc 2n and left by arc 2n + 1. Siblings are numbered one after the other."""
    n, first, last = F.col("node"), F.col("first_child"), F.col("last_child")
    enter = nodes.select((2 * n).alias("id"), F.coalesce(2 * first, 2 * n + 1).alias("next"))
    upward = nodes.where("last_child is not null").select((2 * last + 1).alias("id"), (2 * n + 1).alias("next")).unionByName(
        nodes.where("parent is null").select((2 * n + 1).alias("id"), F.lit(None).cast("long").alias("next")))
    onward = nodes.select((2 * n + 1).alias("id"), (2 * n + 2).alias("next")).join(upward, "id", "left_anti")
    return enter.unionByName(upward).unionByName(onward)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, those without one first, and
    equal numbers by role and text; repeated rows are turns of their own. A null role or text is empty. Rows
    with a null ``conv_id`` are left out. ``conversations`` may name, by ``conv_id``, conversations without turns. Other columns are not
    used; without conversations there are no nodes. A node is named by its ``conv_id``, the smallest that starts with it, and its ``depth``:

    - ``parent_conv_id``: the same for the sequence without its last turn (null for the root)
    - ``n_convs``: conversations that start with the sequence; ``n_children``: different turns that follow it
    - ``n_leaves``: sequences in its subtree, itself included, that nothing follows
    - ``saved_tokens``: words that needn't be processed again if every turn in the subtree is processed once
      for all conversations that share it; words are parted by ASCII white space
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending and joined by commas
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text", F.lit(None).cast("int").alias("depth"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).alias("depth")).distinct(),
                                allowMissingColumns=True)
    prefixes = settle(_prefixes(rows), "prefixes")
    nodes = prefixes.groupBy("key").agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                        F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"))
    nodes = settle(number_rows(nodes, F.col("parent"), F.col("conv_id"), name="node"), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child"), F.max("node").alias("last_child"))
    nodes = settle(nodes.join(children, "key", "left"), "linked-nodes")
    ranks = rank_list(_tour(nodes))

    enters = F.col("id") % 2 == 0
    found = ranks.select("rank", F.floor(F.col("id") / 2).alias("node"), F.when(enters, -1).otherwise(1).alias("sign"))
    values = nodes.select("node", F.col("first_child").isNull().cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    arcs = found.join(values, "node").select("rank", "node", "sign", *[
        F.when(F.col("sign") < 0, F.col(c)).otherwise(0).alias(c) for c in ("leaves", "saved")])
    subtrees = _sums_before(arcs, ["leaves", "saved"]).groupBy("node").agg(
        F.sum(F.col("sign") * F.col("leaves")).alias("n_leaves"), F.sum(F.col("sign") * F.col("saved")).alias("saved_tokens"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(subtrees, "node").join(_ends(prefixes), "key", "left")
            .select("conv_id", F.col("key")["depth"].alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

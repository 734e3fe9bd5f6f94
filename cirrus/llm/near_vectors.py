"""Near-duplicate embeddings: small-world graphs per shard, verified cosines, united components.

Equal vectors of one label are joined as one with a weight. The vectors of a label are dealt
into shards, and each shard gets a hierarchical navigable small-world graph. Every vector searches
every shard of its label with a beam. The beam is widened for searches that it is too narrow for, and
for all when an audit against exact comparisons of some searches misses links. Links are
verified by their cosine.

A task reports each vector with its number of links and one other vector of its local component,
so a dense group of near copies gives one row per member, not one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import settle
from cirrus.llm.vectors import matrix, usable
from cirrus.operators.components import component_labels

#: Links kept per vector and layer, vectors inserted or searched together, nodes expanded at once.
LINKS, BATCH, STEP = 12, 512, 4
BEAM, AUDITED, AUDIT_RECALL = 32, 64, 0.995
#: Single precision guides the search; pairs this close to the threshold are verified as well.
SLACK = 1e-4


class SmallWorld:
    """A layered proximity graph over unit vectors. Layers hold ever fewer of the vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        n = len(vectors)
        heights = np.floor(-np.log(np.random.default_rng(seed).random(n) + 1e-300) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-heights, kind="stable")  # the upper layers are filled first
        self.vectors, heights = vectors[self.order], heights[self.order]
        self.layers = [np.full((n, 2 * LINKS if h == 0 else LINKS), -1) for h in range(heights[0] + 1 if n else 1)]
        at = 1
        while at < n:
            new = np.arange(at, min(n, at + min(at, BATCH)))
            queries = self.vectors[new]
            among = queries @ queries.T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, :LINKS]
            entry = np.zeros((len(new), 1), int)
            for h in range(len(self.layers) - 1, -1, -1):
                ids, sims = self._beam(self.layers[h], queries, entry, BEAM)
                entry = ids[:, :STEP]
                own = np.flatnonzero(heights[new] >= h)
                beside = np.where(heights[new[near[own]]] >= h, new[near[own]], -1)
                ids = np.concatenate([ids[own], beside], axis=1)
                sims = np.concatenate([sims[own], np.take_along_axis(among[own], near[own], axis=1)], axis=1)
                if len(own):
                    self._connect(self.layers[h], new[own], ids, np.where(ids >= 0, sims, -np.inf))
            at = int(new[-1]) + 1

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, the nearest that are no nearer to one already chosen."""
        rank = np.argsort(-sims, axis=1, kind="stable")[:, :3 * most]
        ids, sims = np.take_along_axis(ids, rank, axis=1), np.take_along_axis(sims, rank, axis=1)
        candidates = self.vectors[ids]
        between = candidates @ candidates.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            rival = np.where(chosen, between[:, c], -np.inf).max(axis=1)
            chosen[:, c] = (sims[:, c] > rival) & (sims[:, c] > -np.inf) & (chosen.sum(axis=1) < most)
        # Free places go to the nearest that are left.
        score = np.where(sims > -np.inf, sims + 4.0 * chosen, -np.inf)
        rank = np.argsort(-score, axis=1, kind="stable")[:, :most]
        picked = np.where(np.take_along_axis(score, rank, axis=1) > -np.inf, np.take_along_axis(ids, rank, axis=1), -1)
        return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)

    def _connect(self, layer: np.ndarray, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        links = self._diverse(ids, sims, LINKS)
        layer[new, :LINKS] = links
        # Backward links, pruned by the same rule where a vector has no place left.
        source, target = np.repeat(new, LINKS), links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        touched, begin, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(begin, count)
        width = layer.shape[1]
        for low in range(0, int(count.max(initial=0)), width):
            now = (place >= low) & (place < low + width)
            rows = np.searchsorted(touched, target[now])
            added = np.full((len(touched), width), -1)
            added[rows, place[now] - low] = source[now]
            added[(added[:, :, None] == layer[touched][:, None, :]).any(axis=2)] = -1
            for part in range(0, len(touched), BATCH):
                t = touched[part:part + BATCH]
                both = np.concatenate([layer[t], added[part:part + BATCH]], axis=1)
                near = np.einsum("rmd,rd->rm", self.vectors[both], self.vectors[t])
                layer[t] = self._diverse(both, np.where(both >= 0, near, -np.inf), width)

    def _beam(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, nearest first; -1 where there are fewer."""
        b = len(queries)
        row = np.arange(b)[:, None]
        seen = np.zeros((b, len(layer) + 1), bool)  # the last column stands for "none"
        seen[row, entry] = seen[:, -1] = True
        ids = np.full((b, max(beam, STEP)), -1)
        ids[:, :entry.shape[1]] = entry
        sims = np.where(ids >= 0, np.einsum("rmd,rd->rm", self.vectors[ids], queries), -np.inf)
        open_ = ids >= 0
        while True:
            live = np.flatnonzero(open_.any(axis=1))
            if not len(live):
                order = np.argsort(-sims, axis=1, kind="stable")
                return np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
            r = live[:, None]
            best = np.argsort(np.where(open_[live], -sims[live], np.inf), axis=1)[:, :STEP]
            nodes = np.where(open_[r, best], ids[r, best], -1)
            open_[r, best] = False
            near = np.where(nodes[:, :, None] >= 0, layer[nodes], -1).reshape(len(live), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            fresh = ~seen[r, near]
            seen[r, near] = True
            near = np.where(fresh, near, -1)
            found = np.where(fresh, np.einsum("rmd,rd->rm", self.vectors[near], queries[live]), -np.inf)
            all_ids, all_sims = np.concatenate([ids[live], near], axis=1), np.concatenate([sims[live], found], axis=1)
            all_open = np.concatenate([open_[live], fresh], axis=1)
            keep = np.argpartition(-all_sims, ids.shape[1] - 1, axis=1)[:, :ids.shape[1]]
            ids[live], sims[live] = (np.take_along_axis(x, keep, axis=1) for x in (all_ids, all_sims))
            open_[live] = np.take_along_axis(all_open, keep, axis=1) & (ids[live] >= 0)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query row, vector row) of all pairs found with a cosine of at least ``least``."""
        left, right = [], []
        for at in range(0, len(queries), BATCH):
            todo = np.arange(at, min(len(queries), at + BATCH))
            width = min(beam, len(self.vectors))
            while len(todo):
                entry = np.zeros((len(todo), 1), int)
                for layer in self.layers[:0:-1]:
                    entry = self._beam(layer, queries[todo], entry, STEP)[0][:, :STEP]
                ids, sims = self._beam(self.layers[0], queries[todo], entry, width)
                linked = sims >= least
                full = linked.all(axis=1) & (width < len(self.vectors))
                rows, columns = np.nonzero(linked & ~full[:, None])
                left.append(todo[rows])
                right.append(self.order[ids[rows, columns]])
                todo, width = todo[full], min(4 * width, len(self.vectors))
        return np.concatenate([np.empty(0, int), *left]), np.concatenate([np.empty(0, int), *right])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def search_shard(vectors: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, vector row) with a cosine of at least ``least``.

    The beam is widened until exact comparisons of some queries find no more than the graph.
    """
    indexed, asking = (x / np.sqrt((x * x).sum(axis=1, keepdims=True)) for x in (vectors, queries))
    graph, asking, beam = SmallWorld(indexed.astype(np.float32)), asking.astype(np.float32), BEAM
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true = int((asking[audited] @ indexed.astype(np.float32).T >= least - SLACK).sum())
    while True:
        left, right = graph.within(asking, least - SLACK, beam)
        if beam >= len(vectors) or np.isin(left, audited).sum() >= AUDIT_RECALL * true:
            break
        beam *= 2
    close = [cosines(queries[left[i:i + 65536]], vectors[right[i:i + 65536]]) >= least
                   for i in range(0, len(left), 65536)]
    linked = np.concatenate([np.empty(0, bool), *close])
    return left[linked], right[linked]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches by the given pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def link_vectors(df: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", shard_rows: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``df``.

    Vectors link when their labels are equal and not null and their cosine in double precision is
    at least ``least``. Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and neither do vectors of different lengths. ``component_id`` is the smallest key reachable by links, the
    row's own included, and ``kept`` marks the row that has it. A repeated row counts as one more
    vector. Rows with a null key have no links.
    """
    rows = usable(df, key, vector, F.col(label).alias("label")).where("label is not null")
    own = settle(rows.select("id", "label", "dims", F.xxhash64("vector").alias("h"), "vector"), "vector-rows")
    distinct = own.groupBy("label", "dims", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"))
    shards = own.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = (distinct.join(shards, ["label", "dims"])
             .withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.col("shards")))
             # Each pair of shards meets once, the later one searching the earlier.
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))))
    dealt = dealt.select("label", "dims", "id", "weight", "vector", "shard",
                         F.least("shard", "with").alias("low"), F.greatest("shard", "with").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        ids, weight, shard = (table[c].to_numpy() for c in ("id", "weight", "shard"))
        vectors = matrix(table["vector"])
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        indexed, asking = np.flatnonzero(shard == low), np.flatnonzero(shard == high)
        left = right = np.empty(0, int)
        if len(indexed) and len(asking):
            left, right = search_shard(vectors[indexed], vectors[asking], least)
            left, right = asking[left], indexed[right]
            if low == high:  # either of two vectors may have found the other
                pairs = np.unique(np.sort(np.column_stack([left, right])[left != right], axis=1), axis=0)
                left, right = pairs.T
        links = np.bincount(left, weight[right], len(ids)) + np.bincount(right, weight[left], len(ids))
        linked = np.flatnonzero(links)
        return pa.table([ids[linked], links[linked].astype(np.int64), ids[_roots(len(ids), left, right)[linked]]],
                        names=["id", "links", "other"])

    found = settle(dealt.groupBy("label", "dims", "low", "high").applyInArrow(
        link, "id bigint, links bigint, other bigint"), "vector-links")
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.select("label", "vector", F.col("id").alias("first"), "weight")
              .join(totals.withColumnRenamed("id", "first"), "first", "left")
              .join(labels.withColumnRenamed("node", "first"), "first", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    linked = own.join(groups, ["label", "vector"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = df.select(F.col(key).alias("k")).join(linked, F.col("k") == F.col("id"), "left")
    component: Column = F.coalesce("component_id", F.col("k").cast("long"))
    return out.select(F.col("k").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("k") == component, F.lit(True)).alias("kept"))

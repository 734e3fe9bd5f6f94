"""Approximate nearest neighbours by counting collisions of random projections.

The vectors are dealt into shards. In a shard, every random direction has one array of the
vectors' projections, sorted. A query opens a window around its own projection in each array and
widens all windows step by step (virtual rehashing: wider buckets without new tables). A vector
that lies in enough windows is verified by its true distance. A query is done when as many
neighbours as wanted lie within the radius that the windows stand for, or when every vector of
the shard has been reached; nothing is cut off.

A vector within the radius lies in each window with a probability of 68 %, so it fails the threshold of
33 out of 64 windows about once in five hundred cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.vectors import matrix, usable

DIRECTIONS, THRESHOLD, GROWTH = 64, 33, 1.3


class CollisionIndex:
    """Sorted projections of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = (self.vectors @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        # First radius: what the closest of a few thousand vectors are apart in one direction.
        self.start = max(float(np.median(self.sorted[:, -1] - self.sorted[:, 0])) / 16, 1e-12)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, except those with id ``own``."""
        centre, n = query @ self.directions, len(self.ids)
        low = np.array([np.searchsorted(row, c) for row, c in zip(self.sorted, centre, strict=True)])
        high, hits = low.copy(), np.zeros(n, np.int64)
        distance, seen, radius = np.full(n, np.inf), np.zeros(n, bool), self.start
        others = self.ids != own
        while True:
            fresh = []
            for d in range(DIRECTIONS):
                row = self.sorted[d]
                a, b = np.searchsorted(row, centre[d] - radius), np.searchsorted(row, centre[d] + radius, "right")
                a, b = min(a, low[d]), max(b, high[d])
                fresh += [self.order[d, a:low[d]], self.order[d, high[d]:b]]
                low[d], high[d] = a, b
            hits += np.bincount(np.concatenate(fresh), minlength=n)
            new = np.flatnonzero((hits >= THRESHOLD) & ~seen)
            seen[new] = True
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            found = others & seen
            if (found & (distance <= radius)).sum() >= k or seen.all():
                at = np.flatnonzero(found)
                at = at[np.lexsort((self.ids[at], distance[at]))[:k]]
                return self.ids[at], distance[at]
            radius *= GROWTH


def nearest_neighbours(df: DataFrame, is_query: str, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                       shard_rows: int = 8192, query_rows: int = 32768) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for every row where ``is_query`` holds.

    Candidates are all rows but those with the query's own key. ``score`` is the Euclidean
    distance of the stored vectors in double precision; equal distances go by the smaller key.
    Rows with a null key, and vectors that are null, empty, zero or hold null or non-finite
    components, take no part. Vectors of different lengths are not compared. A repeated row is a
    candidate as often as it occurs, and a query repeated with its key counts once.

    Queries meet the shards in blocks: each shard of about ``shard_rows`` vectors is indexed once for
    each block of about ``query_rows`` queries, so no task holds more than one shard and one block.
    """
    rows = usable(df, key, vector, F.expr(is_query).alias("asks"))
    queries = rows.where("asks").dropDuplicates(["id"])
    sizes = {r.dims: (r.n, r.q) for r in rows.groupBy("dims").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).collect()}
    spark = df.sparkSession
    dealt = spark.createDataFrame([(d, max(1, -(-n // shard_rows)), max(1, -(-q // query_rows)))
                                   for d, (n, q) in sizes.items()], "dims int, shards long, blocks long")
    hashed = F.xxhash64("id")

    def every(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    indexed = (rows.join(F.broadcast(dealt), "dims").withColumn("shard", F.pmod(hashed, "shards"))
               .withColumn("block", every("blocks")))
    asked = (queries.join(F.broadcast(dealt), "dims").withColumn("block", F.pmod(hashed, "blocks"))
             .withColumn("shard", every("shards")).select("dims", "shard", "block", "id", "vector"))
    asked = asked.toDF(*asked.columns)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            index = CollisionIndex(left["id"].to_numpy(), matrix(left["vector"]))
            for own, query in zip(right["id"].to_numpy(), matrix(right["vector"]), strict=True):
                ids, distances = index.search(own, query, k)
                out.append((np.full(len(ids), own), ids, distances))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    keys = "dims", "shard", "block"
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Connected components over an edge table.

Alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). Every round is a pair of combining aggregates and joins
over the edge list, and ends when a round changes no edge; every node then points to the
smallest node of its component. A node with very many neighbours is first reduced to one row
per map task, and the joins are ordinary shuffle joins that adaptive execution may split.
Each round is checkpointed to the shared folder, which keeps the plan short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Order-free summary of an edge set, to see whether a round changed it."""
    h = F.xxhash64("hi", "lo")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type, in any direction and with
    any repeats; rows with a null end or two equal ends link nothing. ``component`` is the
    smallest node reachable. Nodes without links are left out.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
         .distinct().checkpoint())
    before = _state(e)
    while True:
        both = e.unionByName(e.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        hub = both.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        large = (e.join(hub, e["lo"] == hub["u"])
                 .select("hi", F.least("m", "lo").alias("lo")).distinct())
        first = large.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        small = (large.join(first, large["hi"] == first["u"]).where(F.col("lo") != F.col("m"))
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        e = small.unionByName(first.select(F.col("u").alias("hi"), F.col("m").alias("lo"))) \
            .distinct().checkpoint()
        after = _state(e)
        if after == before:
            return e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = after

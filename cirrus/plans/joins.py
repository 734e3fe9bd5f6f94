"""Join helpers that broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str],
                   broadcast_limit: int, how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension read from storage.

    The dimension is broadcast only when its row count (a metadata read for a Parquet
    table) is within ``broadcast_limit``; beyond that the join is left to a shuffle join,
    with adaptive execution free to split skewed keys.
    """
    small = dim.count() <= broadcast_limit
    return fact.join(F.broadcast(dim) if small else dim, on, how)

"""Numbers and running sums over a whole sorted table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.batches import settle

_OFFSET = (1 << 33) - 1


def sort_across(df: DataFrame, *order: Column) -> DataFrame:
    """``df``, stored in the given order, with ``slice`` (ascending with the order) and ``place`` within the slice, from 1."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.monotonically_increasing_id()
    return settle(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn("at", at)
                  .select(*df.columns, F.shiftright("at", 33).alias("slice"),
                          (F.col("at").bitwiseAND(F.lit(_OFFSET)) + 1).alias("place")), "sorted")


def add_earlier_slices(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the sums of all earlier slices. There are as many slices as shuffle partitions, so they fit one task."""
    slices = rows.groupBy("slice").agg(*[c.alias(name) for name, c in sums.items()])
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(slices.select(
        "slice", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums])), "slice")


def number_rows(df: DataFrame, *order: Column, name: str) -> DataFrame:
    """``df`` with the number of each row in the given order, from 1."""
    rows = add_earlier_slices(sort_across(df, *order), {"earlier": F.count(F.lit(1))})
    return rows.withColumn(name, F.col("earlier") + F.col("place")).select(*df.columns, name)

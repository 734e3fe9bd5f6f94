"""A persistent latest-per-day table, and marts that follow it.

Both are logs that only grow, written and read by plain Spark jobs:

* A ``LatestTable`` holds the best rows of each merged batch. Readers take the best row of each station-day
  over all of them. So merging costs no more than the batch, whatever the table's size, and merging again changes
  nothing.
* A ``GroupTable`` holds the rows computed for whole groups, such as a station-month. Readers take each
  group's newest rows, so a group is corrected without touching the others.

After every ``FOLD_AFTER`` merges the current rows are written as one batch that stands for all before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.calendar import month_label
from cirrus.operators.staging import rename_to_staged
from cirrus.operators.versions import DAY_KEY, latest_per_day, version_struct
from cirrus.plans.storage import ObservationLog
from cirrus.schemas import RAW_ALL_COLUMNS, RAW_SCHEMA

FOLD_AFTER = 50


def match_groups(rows: DataFrame, groups: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Rows of the given groups, null keys matching nulls; ``by`` gives the groups' columns as values in ``rows``."""
    tagged = rows.select("*", *[value.alias(f"_group_{name}") for name, value in by.items()])
    same = [tagged[f"_group_{name}"].eqNullSafe(groups[name]) for name in by]
    return tagged.join(groups, same, "left_semi").select(*rows.columns)


def station_month() -> dict[str, Column]:
    return {"station_id": F.col("station_id"), "year_month": month_label("date")}


def station() -> dict[str, Column]:
    return {"station_id": F.col("station_id")}


class LatestTable:
    """The winning raw row of every station-day, whole, so that later batches can be ranked against it."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.log = ObservationLog(spark, table_dir, RAW_SCHEMA)

    def read(self) -> DataFrame:
        return latest_per_day(self.log.read()).select(*RAW_ALL_COLUMNS)

    def read_staged(self) -> DataFrame:
        """The table with staged column names, as the staged relation defines them."""
        return rename_to_staged(self.read())

    def merge(self, batch: DataFrame) -> None:
        """Merge raw rows: each station-day keeps the better of its stored and new versions."""
        self.log.append(latest_per_day(batch).select(*RAW_ALL_COLUMNS))
        self.fold()

    def fold(self) -> None:
        """Write the current rows as one batch once there are many."""
        if len(self.log.commits()) > FOLD_AFTER:
            self.log.append(self.read(), whole=True)

    def merge_in_turn(self, batches: DataFrame, batch_col: str, order: list) -> None:
        """Merge many batches, told apart by ``batch_col``, one after the other in the given order.

        One job finds the best rows of all batches; each batch then takes effect by itself, and a run stopped
        midway leaves the table as the batches before made it.
        """
        best = (batches.groupBy(batch_col, *DAY_KEY).agg(F.max(version_struct()).alias("v"))
                .select(batch_col, "station_id", *[F.col(f"v.{c}").alias(c) for c in RAW_ALL_COLUMNS if c != "station_id"]))
        self.log.append_ordered(best, batch_col, order)


class GroupTable:
    """Rows computed per group; ``by`` are the group's columns, which come first in ``schema``."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: T.StructType, by: list[str]):
        self.schema, self.by = schema, by
        self.others = T.StructType([f for f in schema if f.name not in by])
        self.log = ObservationLog(spark, table_dir, T.StructType(
            [schema[c] for c in by] + [T.StructField("change", T.LongType()), T.StructField("rows", T.ArrayType(self.others))]))

    def _newest(self) -> DataFrame:
        return self.log.read().groupBy(*self.by).agg(F.max("change").alias("change"), F.max_by("rows", "change").alias("rows"))

    def read(self) -> DataFrame:
        return self._newest().select(*self.by, F.inline("rows")).select(*self.schema.fieldNames())

    def replace(self, groups: DataFrame, rows: DataFrame) -> None:
        """Let ``rows`` take the place of all stored rows of ``groups``; a group may be left without any."""
        change = self.log.read().agg(F.coalesce(F.max("change"), F.lit(-1)) + 1).first()[0]
        row = F.struct(*self.others.fieldNames())
        told = groups.select(*self.by, F.lit(None).cast(self.others).alias("row")).unionByName(rows.select(*self.by, row.alias("row")))
        self.log.append(told.groupBy(*self.by).agg(F.collect_list("row").alias("rows"))
                        .select(*self.by, F.lit(change).cast("long").alias("change"), "rows"))
        if len(self.log.commits()) > FOLD_AFTER:
            self.log.append(self._newest(), whole=True)


def merge_and_follow(latest: LatestTable, batch: DataFrame, by: dict[str, Column],
                     marts: list[tuple[GroupTable, Callable[[DataFrame], DataFrame]]]) -> None:
    """Merge one raw batch and bring the derived tables up to date.

    Only groups whose winning rows change are computed again; ``by`` gives a group's columns as values in a raw
    row. ``marts`` pairs each derived table with the function that computes its rows from staged rows.
    The latest-per-day table takes its new rows last: a run stopped before finds the same changes
    when it is repeated, and a run repeated after that finds none.
    """
    log = latest.log
    # Stored in whole months of a station, so that each task that reads the rows sums them up before it sends them on.
    # The best rows are chosen within the same parts, so the batch is shuffled once.
    months = batch.withColumn("month", F.trunc("date", "month")).repartition("station_id", "month")
    folder = log.prepare(latest_per_day(months, "month").select(*RAW_ALL_COLUMNS))
    if folder is None:
        return
    new = batch.sparkSession.read.schema(RAW_SCHEMA).parquet(folder)
    if log.commits():
        touched = new.select(*[value.alias(name) for name, value in by.items()]).distinct()
        stored = match_groups(log.read(), touched, by)
        # Dealt out by group once: a group's days are ranked, compared and kept or left in the same task.
        days = (new.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False)))
                .withColumns(by).repartition(*by).groupBy(*dict.fromkeys([*by, *DAY_KEY]))
                .agg(F.max(version_struct()).alias("best"), F.max(F.when(~F.col("is_new"), version_struct())).alias("old")))
        better = F.col("old").isNull() | (F.col("best") > F.col("old"))
        changed = (days.withColumn("changed", F.max(better).over(Window.partitionBy(*by))).where("changed")
                   .select(*dict.fromkeys([*by, "station_id"]), *[F.col(f"best.{c}").alias(c) for c in RAW_ALL_COLUMNS if c != "station_id"])
                   .persist())
    else:
        changed = new.withColumns(by)
    groups = changed.select(*by).distinct()
    for table, build in marts:
        table.replace(groups, build(rename_to_staged(changed)))
    changed.unpersist()
    log.commit(folder)
    latest.fold()

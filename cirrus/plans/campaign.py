"""A backfill campaign: runs repeated for all stations until nothing older can be had.

The stored log is the only state. Each run takes its start from the log and appends its rows in
one commit, so a stopped campaign goes on from there; the report is computed from the log as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.operators import backfill
from cirrus.plans.storage import ObservationLog


def _first_day(start: Column, floor: Column, max_days: int) -> Column:
    """The oldest day that a run beginning on ``start`` requests."""
    return F.greatest(F.date_sub(start, max_days - 1), floor)


def run_campaign(spark: SparkSession, answers: DataFrame, state: str, floor=backfill.FLOOR,
                 max_days: int = backfill.MAX_DAYS) -> DataFrame:
    """Rebuild the history that ``answers`` (one staged row per station-day) can give.

    A station's first run starts on its newest day, each later one on the day before its oldest
    logged day. A run requests at most ``max_days`` days, none before ``floor``. A run that gets
    nothing is a station's last. One row per station and run.
    """
    floor = F.to_date(backfill.instant(floor))
    answers = answers.where(F.col("weather_date").isNotNull())
    newest = answers.groupBy("station_id").agg(F.max("weather_date").alias("start_date"))
    log = ObservationLog(spark, f"{state}/log", T.StructType(answers.schema.fields + [T.StructField("run_no", T.IntegerType())]))
    run_no, written = len(log.commits()) + 1, 1
    while written:
        if run_no == 1:
            starts = newest
        else:
            starts = (log.read().groupBy("station_id")
                      .agg(F.date_sub(F.min("weather_date"), 1).alias("start_date"), F.max("run_no").alias("last"))
                      .where(F.col("last") == run_no - 1).drop("last"))
        asked = starts.select(F.col("station_id").alias("asked_id"), "start_date")
        day = F.col("weather_date")
        batch = answers.join(asked, (F.col("station_id") == F.col("asked_id")) & (day <= F.col("start_date"))
                             & (day >= _first_day(F.col("start_date"), floor, max_days)))
        written = log.append_once(batch.select(*answers.columns, F.lit(run_no).alias("run_no")), f"run-{run_no:05d}")
        run_no += 1
    return campaign_report(log.read(), newest, floor, max_days)


def campaign_report(logged: DataFrame, newest: DataFrame, floor: Column, max_days: int) -> DataFrame:
    """What each run requested and got; the run that ended a station's campaign got nothing."""
    runs = (logged.groupBy("station_id", "run_no")
            .agg(F.count(F.lit(1)).alias("rows_appended"), F.min("weather_date").alias("oldest_date")))
    last = (newest.join(runs.groupBy("station_id").agg(F.max("run_no").alias("last"), F.min("oldest_date").alias("oldest_date")),
                        "station_id", "left")
            .select("station_id", (F.coalesce("last", F.lit(0)) + 1).alias("run_no"),
                    F.lit(0).cast("long").alias("rows_appended"), "oldest_date"))
    in_order = Window.partitionBy("station_id").orderBy("run_no")
    start = F.coalesce(F.date_sub(F.lag("oldest_date").over(in_order), 1), F.col("newest"))
    return (runs.unionByName(last).join(newest.withColumnRenamed("start_date", "newest"), "station_id")
            .withColumn("start_date", start).where(F.col("start_date") >= floor)
            .select("station_id", F.col("run_no").cast("int"), "start_date",
                    (F.datediff("start_date", _first_day(F.col("start_date"), floor, max_days)) + 1)
                    .cast("long").alias("days_requested"), "rows_appended", "oldest_date"))

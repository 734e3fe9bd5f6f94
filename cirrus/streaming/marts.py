"""Marts kept current while observations stream in, in any order and with late rows.

Each micro-batch is merged into a latest-per-day table (the best version of every station-day so
far). The derived rows of the groups whose days changed are recomputed from it and replace the
stored ones:

* monthly statistics and condition counts per station-month;
* rain spells per station (a late wet day can join two spells, a better dry version can
  split one).

Nothing is dropped for lateness and no watermark is needed. All tables and the checkpoint lie in
one state folder; a later run on the same folder continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from cirrus.operators import climate, marts, staging
from cirrus.plans import merge
from cirrus.plans.merge import GroupTable, LatestTable
from cirrus.schemas import RAW_SCHEMA
from cirrus.streaming.common import file_stream, run_available

STATS_DDL = ("station_id bigint, year_month string, avg_temperature_c double, avg_humidity double, "
             "avg_pressure double, avg_cloudiness double, avg_windspeed double, avg_rain_mm double, "
             "total_rain_mm double, avg_snow_mm double, total_snow_mm double")
COUNTS_DDL = "station_id bigint, year_month string, weather_condition string, occurrence_count bigint"
SPELLS_DDL = ("station_id bigint, start_date date, end_date date, days bigint, total_rain_mm double, "
              "max_rain_mm double")


def derived_table(spark: SparkSession, root: str, ddl: str, by: dict[str, Column]) -> GroupTable:
    return GroupTable(spark, root, T.StructType.fromDDL(ddl), list(by))


def month_tables(spark: SparkSession, state: str) -> tuple[LatestTable, GroupTable, GroupTable]:
    """Latest rows, monthly statistics and condition counts below ``state``."""
    months = merge.station_month()
    return (LatestTable(spark, f"{state}/latest"), derived_table(spark, f"{state}/monthly", STATS_DDL, months),
            derived_table(spark, f"{state}/conditions", COUNTS_DDL, months))


def monthly_stats(staged: DataFrame) -> DataFrame:
    return marts.monthly_stats(staging.enrich(staged))


def condition_counts(staged: DataFrame) -> DataFrame:
    return marts.condition_counts(staging.enrich(staged))


def keep_latest_per_day(spark: SparkSession, raw_path: str, state: str) -> LatestTable:
    """Merge every micro-batch into the latest-per-day table."""
    table = LatestTable(spark, f"{state}/latest")
    run_available(file_stream(spark, raw_path, RAW_SCHEMA),
                  lambda batch, _: table.merge(batch), f"{state}/checkpoint", "latest_per_day")
    return table


def keep_month_marts(spark: SparkSession, raw_path: str, state: str) -> tuple[GroupTable, GroupTable]:
    """Maintain monthly statistics and condition counts."""
    latest, stats, counts = month_tables(spark, state)
    follow = [(stats, monthly_stats), (counts, condition_counts)]
    run_available(file_stream(spark, raw_path, RAW_SCHEMA),
                  lambda batch, _: merge.merge_and_follow(latest, batch, merge.station_month(), follow),
                  f"{state}/checkpoint", "month_marts")
    return stats, counts


def keep_rain_spells(spark: SparkSession, raw_path: str, state: str) -> GroupTable:
    """Maintain the rain spells of each station."""
    latest = LatestTable(spark, f"{state}/latest")
    spells = derived_table(spark, f"{state}/spells", SPELLS_DDL, merge.station())
    run_available(file_stream(spark, raw_path, RAW_SCHEMA),
                  lambda batch, _: merge.merge_and_follow(latest, batch, merge.station(), [(spells, climate.rain_spells)]),
                  f"{state}/checkpoint", "rain_spells")
    return spells

"""The monthly report as it stood on many past dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label
from cirrus.operators.marts import _MEASURES_SQL, measure_aggregates
from cirrus.operators.staging import rename_to_staged
from cirrus.operators.versions import _ORDER_SQL, DAY_KEY, version_struct
from cirrus.schemas import RAW_COLUMNS

def _month() -> Column:
    return F.expr("interval 1 month")


def _next_report(instant: Column) -> Column:
    """The first start of a month at or after an instant."""
    month = F.date_trunc("month", instant)
    return F.when(month == instant, instant).otherwise(month + _month())


def monthly_reports_as_of(raw: DataFrame) -> DataFrame:
    """Monthly statistics at the start of every month since loading began, over the rows loaded until then.

    A version of a station-day enters the first report after its load and stays until a better one
    does. A station's month is computed once for each report in which one of its days changes, from the versions valid
    then, and its row is repeated until the next change. So the work follows the changes, not the number of reports.
    Rows without a load time were there from the start.
    """
    bounds = raw.agg(_next_report(F.min("ingested_at")).alias("first_report"), _next_report(F.max("ingested_at")).alias("last_report"))
    loaded = raw.join(F.broadcast(bounds)).where("first_report is not null")
    since = F.coalesce(_next_report(F.col("ingested_at")), "first_report").alias("since")
    best = loaded.groupBy(*DAY_KEY, since, "last_report").agg(F.max(version_struct()).alias("v"))
    days = rename_to_staged(best.select(
        "station_id", "date", "since", "last_report", *[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS if c != "date"])
        .withColumn("until", F.lead("since").over(Window.partitionBy(*DAY_KEY).orderBy("since"))), "since", "until", "last_report")
    days = days.withColumn("year_month", month_label("weather_date"))

    group = ["station_id", "year_month"]
    changes = (days.select(*group, "since", "last_report").distinct()
               .withColumn("next", F.lead("since").over(Window.partitionBy(*group).orderBy("since")))
               .select(F.col("station_id").alias("s"), F.col("year_month").alias("m"), F.col("since").alias("changed"), "next", "last_report"))
    valid = days.drop("last_report").join(changes, (F.col("station_id") == F.col("s")) & F.col("year_month").eqNullSafe(F.col("m"))
                                          & (F.col("since") <= F.col("changed"))
                                          & (F.col("until").isNull() | (F.col("until") > F.col("changed"))))
    reports = valid.groupBy(*group, "changed", "next", "last_report").agg(*measure_aggregates())
    dates = F.sequence("changed", F.coalesce(F.col("next") - _month(), "last_report"), _month())
    return reports.withColumn("as_of", F.explode(dates)).select(
        "as_of", *[c for c in reports.columns if c not in ("changed", "next", "last_report")])


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
MONTHLY_REPORTS_AS_OF_SQL = f"""
WITH bounds AS (
  SELECT min(ingested_at)::TIMESTAMP AS a, max(ingested_at)::TIMESTAMP AS b FROM weather_raw
), instants AS (
  SELECT unnest(generate_series(date_trunc('month', a - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH,
                                date_trunc('month', b - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of FROM bounds
), staged AS (
  SELECT as_of, station_id, date AS weather_date, temp AS temp_celsius, humidity, pressure, cloudiness, wind_speed,
         rain_1h AS rain_mm, snow_1h AS snow_mm
  FROM weather_raw JOIN instants ON ingested_at IS NULL OR ingested_at::TIMESTAMP <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, station_id, date ORDER BY {_ORDER_SQL}) = 1
)
SELECT as_of, station_id, strftime(weather_date, '%Y-%m') AS year_month,
  {_MEASURES_SQL}
FROM staged GROUP BY 1, 2, 3
"""

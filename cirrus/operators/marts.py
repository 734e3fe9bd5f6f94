"""Grouped marts: monthly and seasonal statistics, condition and wind frequencies.

Each is one hash aggregate over the enriched series with partial aggregation before the
shuffle; rounding is applied after aggregation (half away from zero), and the total snow
is left unrounded. Output is sorted newest period first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label
from cirrus.functions.numeric import rounded_aggregate
from cirrus.schemas import MEASURES


def measure_aggregates():
    """The nine measures, in output order, as aggregate columns."""
    out = []
    for name, agg, col, rounded in MEASURES:
        fn = F.avg if agg == "avg" else F.sum
        value = rounded_aggregate(fn, col) if rounded else fn(col).cast("double")
        out.append(value.alias(name))
    return out


def monthly_stats(enriched: DataFrame) -> DataFrame:
    """Nine measures per station and ``yyyy-MM`` month, newest month first (nulls last)."""
    return (enriched
            .groupBy("station_id", month_label("weather_date").alias("year_month"))
            .agg(*measure_aggregates())
            .orderBy(F.col("year_month").desc_nulls_last()))


def seasonal_stats(enriched: DataFrame) -> DataFrame:
    """Nine measures per station, calendar year (column ``year_month``) and season.

    December joins the January and February of its own calendar year.
    """
    return (enriched
            .groupBy("station_id", F.year("weather_date").cast("long").alias("year_month"), "season")
            .agg(*measure_aggregates())
            .orderBy(F.col("year_month").desc_nulls_last()))


def condition_counts(enriched: DataFrame) -> DataFrame:
    """Days per station, month and condition as stored; most frequent first within a month."""
    return (enriched
            .groupBy("station_id", month_label("weather_date").alias("year_month"),
                     "weather_condition")
            .agg(F.count(F.lit(1)).cast("long").alias("occurrence_count"))
            .orderBy(F.col("year_month").desc_nulls_last(), F.col("occurrence_count").desc()))


def wind_counts(enriched: DataFrame) -> DataFrame:
    """Days per station, month and compass sector, ``unknown`` included."""
    return (enriched
            .groupBy("station_id", month_label("weather_date").alias("year_month"),
                     "wind_direction_category")
            .agg(F.count(F.lit(1)).cast("long").alias("occurrence_count"))
            .orderBy(F.col("year_month").desc_nulls_last()))


# Reference SQL (DuckDB dialect). Rounding goes through DECIMAL so that ties round half
# away from zero on the shortest decimal form of the double, as Spark's round does.
def _r2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,10)), 2) AS DOUBLE)"


_MEASURES_SQL = ",\n  ".join([
    _r2("avg(temp_celsius)") + " AS avg_temperature_c",
    _r2("avg(humidity)") + " AS avg_humidity",
    _r2("avg(pressure)") + " AS avg_pressure",
    _r2("avg(cloudiness)") + " AS avg_cloudiness",
    _r2("avg(wind_speed)") + " AS avg_windspeed",
    _r2("avg(rain_mm)") + " AS avg_rain_mm",
    _r2("sum(rain_mm)") + " AS total_rain_mm",
    _r2("avg(snow_mm)") + " AS avg_snow_mm",
    "sum(snow_mm) AS total_snow_mm",
])


def _over_staged(body: str) -> str:
    from cirrus.operators.staging import STAGED_OBSERVATIONS_SQL
    return f"WITH staged AS ({STAGED_OBSERVATIONS_SQL})\n{body}"


MONTHLY_STATS_SQL = _over_staged(f"""
SELECT station_id, strftime(weather_date, '%Y-%m') AS year_month,
  {_MEASURES_SQL}
FROM staged GROUP BY 1, 2 ORDER BY year_month DESC NULLS LAST
""")

# Over the relation ``enriched``: enriched observations.
SEASONAL_STATS_SQL = f"""
SELECT station_id, CAST(year(weather_date) AS BIGINT) AS year_month, season,
  {_MEASURES_SQL}
FROM enriched GROUP BY 1, 2, 3 ORDER BY year_month DESC NULLS LAST
"""

CONDITION_COUNTS_SQL = _over_staged("""
SELECT station_id, strftime(weather_date, '%Y-%m') AS year_month, weather_condition,
       count(*) AS occurrence_count
FROM staged GROUP BY 1, 2, 3 ORDER BY year_month DESC NULLS LAST, occurrence_count DESC
""")

# Over the relation ``enriched``: enriched observations.
WIND_COUNTS_SQL = """
SELECT station_id, strftime(weather_date, '%Y-%m') AS year_month, wind_direction_category,
       count(*) AS occurrence_count
FROM enriched GROUP BY 1, 2, 3 ORDER BY year_month DESC NULLS LAST
"""

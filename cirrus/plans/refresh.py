"""Materialised marts: the source tests, then all seven tables rebuilt from one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import marts, quality, rolling, staging
from cirrus.plans.storage import publish_version, read_current

# Stored table name -> the relation it holds, in dependency order.
MART_TABLES = [
    "stg_weather_data", "int_winddirection_season", "monthly_stats", "seasonal_stats",
    "weathercondition_permonth", "winddirectioncount_permonth", "rolling_avg",
]


def refresh_marts(spark: SparkSession, raw: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Run the source tests, then rebuild the seven tables in dependency order.

    Test failures are reported, not fatal. Staging is written first and every later
    table is built from the stored staging table, so all seven reflect one snapshot of
    the log. It is stored station by station, so that each task that reads it sums up whole months
    before it sends them on. Each table is replaced in one step (new version, then pointer). The test
    results are stored beside them as ``source_tests``.
    Returns (source test results, per-table row counts).
    """
    publish_version(spark, quality.source_tests(raw), f"{warehouse}/source_tests")
    counts = []
    _, n = publish_version(spark, staging.staged_observations(raw).repartition("station_id"), f"{warehouse}/stg_weather_data")
    counts.append(("stg_weather_data", n))
    staged = read_current(spark, f"{warehouse}/stg_weather_data")
    _, n = publish_version(spark, staging.enrich(staged), f"{warehouse}/int_winddirection_season")
    counts.append(("int_winddirection_season", n))
    enriched = read_current(spark, f"{warehouse}/int_winddirection_season")
    builders = {
        "monthly_stats": marts.monthly_stats,
        "seasonal_stats": marts.seasonal_stats,
        "weathercondition_permonth": marts.condition_counts,
        "winddirectioncount_permonth": marts.wind_counts,
        "rolling_avg": rolling.rolling_means,
    }
    for name, build in builders.items():
        _, n = publish_version(spark, build(enriched), f"{warehouse}/{name}")
        counts.append((name, n))
    return (read_current(spark, f"{warehouse}/source_tests"),
            spark.createDataFrame(counts, "table_name string, rows bigint"))

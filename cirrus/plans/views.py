"""The seven relations published as session views in three layers for SQL access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import marts, rolling, staging

# View name -> layer, in dependency order.
VIEW_LAYERS = [
    ("staging_stg_weather_data", "staging"),
    ("intermediate_int_winddirection_season", "intermediate"),
    ("mart_monthly_stats", "mart"),
    ("mart_seasonal_stats", "mart"),
    ("mart_weathercondition_permonth", "mart"),
    ("mart_winddirectioncount_permonth", "mart"),
    ("mart_rolling_avg", "mart"),
]


def build_relations(raw: DataFrame) -> dict[str, DataFrame]:
    """The seven relations from one raw snapshot, each built on the one before it."""
    staged = staging.staged_observations(raw)
    enriched = staging.enrich(staged)
    return {
        "staging_stg_weather_data": staged,
        "intermediate_int_winddirection_season": enriched,
        "mart_monthly_stats": marts.monthly_stats(enriched),
        "mart_seasonal_stats": marts.seasonal_stats(enriched),
        "mart_weathercondition_permonth": marts.condition_counts(enriched),
        "mart_winddirectioncount_permonth": marts.wind_counts(enriched),
        "mart_rolling_avg": rolling.rolling_means(enriched),
    }


def publish_views(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """(Re)publish the seven views over ``raw`` and list them.

    Call again after each append: the views are lazy plans, and a fresh read of the log
    lists the newly committed files.
    """
    relations = build_relations(raw)
    listing = []
    for name, layer in VIEW_LAYERS:
        relations[name].createOrReplaceTempView(name)
        listing.append((name, layer, list(relations[name].columns)))
    return spark.createDataFrame(listing, "view_name string, layer string, columns array<string>")

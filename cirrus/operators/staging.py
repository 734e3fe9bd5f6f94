"""Staged and enriched daily series.

Staged: the latest whole row of every station-day, with the columns renamed to the
staged names. Enriched: staged plus the compass sector of the wind and the season.

Every operator downstream of staging works on at most one row per station-day. The
stored span is bounded by the calendar (1993 onwards, about 12.5 thousand days), so a
station's staged series stays small however many raw rows back it; per-station windows
over staged rows cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.calendar import meteorological_season
from cirrus.functions.compass import wind_sector
from cirrus.operators.versions import latest_per_day
from cirrus.schemas import STAGED_RENAMES


def rename_to_staged(latest: DataFrame, *kept: str) -> DataFrame:
    """Rename winning raw rows to the staged columns; ``dns_rank`` is always 1. Columns named in ``kept`` stay.

    The rename comes after the dedup aggregate, so a caller's filter on
    ``weather_date`` is rewritten to ``date`` and pushed into the Parquet scan.
    """
    return latest.select(
        "station_id",
        *[F.col(raw).alias(staged) for raw, staged in STAGED_RENAMES],
        F.lit(1).cast("long").alias("dns_rank"), *kept,
    )


def staged_observations(raw: DataFrame) -> DataFrame:
    """Latest whole row per (station_id, date), renamed; null date is one group per station."""
    return rename_to_staged(latest_per_day(raw))


def enrich(staged: DataFrame) -> DataFrame:
    """Add ``wind_direction_category`` and ``season`` to staged rows."""
    return staged.withColumns({
        "wind_direction_category": wind_sector("wind_direction_in_degrees"),
        "season": meteorological_season("weather_date"),
    })


def enriched_observations(raw: DataFrame) -> DataFrame:
    return enrich(staged_observations(raw))


def dated(staged: DataFrame) -> DataFrame:
    """Staged rows with a known date."""
    return staged.where(F.col("weather_date").isNotNull())


# Reference SQL (DuckDB dialect) for the staged relation, used by the
# tests to check the Spark plans against an independent engine over the same tables.
_RANK_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in
    ["ingested_at", "date", "timestamp", "temp", "humidity", "pressure", "cloudiness",
     "wind_speed", "wind_deg", "rain_1h", "snow_1h", "weather_main", "weather_description"])

STAGED_OBSERVATIONS_SQL = f"""
SELECT station_id, date AS weather_date, temp AS temp_celsius, humidity, pressure, cloudiness,
       wind_speed, wind_deg AS wind_direction_in_degrees, rain_1h AS rain_mm, snow_1h AS snow_mm,
       weather_main AS weather_condition, weather_description, CAST(1 AS BIGINT) AS dns_rank
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY {_RANK_ORDER_SQL}) AS rn
      FROM weather_raw)
WHERE rn = 1
"""

"""Versions of a station-day in the append-only log.

A station-day can be stored several times: a run executed twice (later ``ingested_at``,
sometimes revised values), a retried load (the whole row repeated) or a re-sent message.
The newest whole row wins. Ties on ``ingested_at`` are broken by the remaining columns
in schema order, each descending with nulls last, so the winner is deterministic.

Skew: the high-frequency mast can hold a large share of all rows, with many rows per
day. Picking the winner is therefore a combining aggregate (``max`` over a struct whose
field order is the ranking order), which collapses every hot day to one row per map task
before the shuffle instead of sorting all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.schemas import RAW_ALL_COLUMNS, RAW_COLUMNS

DAY_KEY = ["station_id", "date"]
# Ranking order: newest load first, then every other column, all descending.
RANK_ORDER = ["ingested_at"] + [c for c in RAW_COLUMNS if c != "ingested_at"]


def version_struct(prefix: str = "") -> Column:
    """Struct whose natural ordering is the version ranking (larger = better).

    Spark orders null struct fields below any value, so ``max`` gives "descending,
    nulls last" on every field, and strings compare by code point (UTF-8 bytes).
    """
    return F.struct(*[F.col(prefix + c).alias(c) for c in RANK_ORDER])


def latest_per_day(raw: DataFrame, *dealt_by: str) -> DataFrame:
    """The winning raw row of every (station_id, date), null date being one group.

    ``dealt_by`` names columns that follow from the date and that the rows are already partitioned by
    (with the station), so that they needn't be shuffled again.

    Returns the 14 raw columns. One combining aggregate: partial ``max`` per map task,
    then one row per key crosses the shuffle.
    """
    best = raw.groupBy(*DAY_KEY, *dealt_by).agg(F.max(version_struct()).alias("v"))
    # ``date`` is taken from the grouping key, so a caller's date filter is pushed
    # through the aggregate into the Parquet scan.
    return best.select("station_id", "date",
                       *[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS if c != "date"])


def distinct_versions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies``: how often each exact row is stored.

    Rows are equal when all 14 columns are equal, nulls equal to nulls. A combining
    aggregate, so a row retried many times collapses before the shuffle.
    """
    return raw.groupBy(*RAW_ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def daily_version_rank(raw: DataFrame) -> DataFrame:
    """Every raw row with ``dns_rank``: 1, 2, 3 ... within its station-day, best first.

    Rows are ranked within the hour they were loaded in, and the number of rows that the station-day
    has from later hours is added. So a station-day with very many versions (such as all rows of a
    station without a date) is sorted by many tasks, and only its hourly counts meet in one.
    Exact repeats are collapsed first, ranked once, and expanded again into consecutive ranks.
    """
    hour = F.date_trunc("hour", "ingested_at")
    newest_hour = Window.partitionBy(*DAY_KEY).orderBy(F.col("load_hour").desc_nulls_last())
    before = Window.unboundedPreceding, -1
    later = (raw.groupBy(*DAY_KEY, hour.alias("load_hour")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.col("station_id").alias("s"), F.col("date").alias("d"), F.col("load_hour").alias("h"),
                     F.coalesce(F.sum("rows").over(newest_hour.rowsBetween(*before)), F.lit(0)).alias("later_rows")))
    best = (Window.partitionBy(*DAY_KEY, "load_hour")
            .orderBy(*[F.col(c).desc_nulls_last() for c in RANK_ORDER]))
    ranked = (distinct_versions(raw).withColumn("load_hour", hour)
              .withColumn("ahead", F.coalesce(F.sum("copies").over(best.rowsBetween(*before)), F.lit(0)))
              .join(later, F.col("station_id").eqNullSafe(F.col("s")) & F.col("date").eqNullSafe(F.col("d"))
                    & F.col("load_hour").eqNullSafe(F.col("h"))))
    first = F.col("later_rows") + F.col("ahead") + 1
    return (ranked.withColumn("dns_rank", F.explode(F.sequence(first, first + F.col("copies") - 1)))
            .select(*RAW_ALL_COLUMNS, F.col("dns_rank").cast("long")))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows stored at least twice, with ``copies``."""
    return distinct_versions(raw).where(F.col("copies") >= 2)


def compact(raw: DataFrame) -> DataFrame:
    """Each distinct row once; every differing version is kept."""
    return raw.select(*RAW_ALL_COLUMNS).distinct()


MEASURED_COLUMNS = [c for c in RAW_COLUMNS if c not in ("date", "ingested_at")]


def version_changes(raw: DataFrame) -> DataFrame:
    """Station-days (non-null date) with at least two distinct rows, and what changed.

    ``changed_columns`` lists the measured columns where the winner and the runner-up
    (the best row not identical to the winner) differ, nulls equal to nulls.
    """
    versions = distinct_versions(raw.where(F.col("date").isNotNull())).drop("copies")
    counts = versions.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("versions"))
    w = Window.partitionBy(*DAY_KEY).orderBy(*[F.col(c).desc_nulls_last() for c in RANK_ORDER])
    # rank <= 2 lets Spark apply a partial top-2 per group before the shuffle.
    top2 = versions.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    pair = (top2.groupBy(*DAY_KEY)
            .agg(F.max(F.when(F.col("rn") == 1, F.struct(*MEASURED_COLUMNS))).alias("win"),
                 F.max(F.when(F.col("rn") == 2, F.struct(*MEASURED_COLUMNS))).alias("run")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"win.{c}").eqNullSafe(F.col(f"run.{c}")), F.lit(c)) for c in MEASURED_COLUMNS
    ]))
    return (pair.join(counts, DAY_KEY)
            .where(F.col("versions") >= 2)
            .select("station_id", "date", F.col("versions").cast("long"),
                    changed.alias("changed_columns")))


def observation_history(raw: DataFrame) -> DataFrame:
    """Validity periods of each station-day's values, so that any past state can be read back.

    The current version at an instant is the best row loaded until then (rows of unknown load time
    count as the earliest). A period lasts as long as its values stay the same; it starts at the load
    that brought them and ends where the next one starts (null while current). Only the best row of
    each load is ever current, so all others are gone before the window orders a day's loads.
    """
    values = [c for c in RAW_COLUMNS if c not in ("date", "ingested_at")]
    loads = raw.groupBy(*DAY_KEY, "ingested_at").agg(F.max(F.struct(*values)).alias("v"))
    in_order = Window.partitionBy(*DAY_KEY).orderBy(F.col("ingested_at").asc_nulls_first())
    first = F.row_number().over(in_order) == 1
    starts = (loads.withColumn("starts", first | ~F.col("v").eqNullSafe(F.lag("v").over(in_order)))
              .where("starts"))
    return starts.select(*DAY_KEY, F.col("ingested_at").alias("valid_from"),
                         F.lead("ingested_at").over(in_order).alias("valid_to"),
                         *[F.col(f"v.{c}").alias(c) for c in values])


def instants_per_day(raw: DataFrame) -> DataFrame:
    """Per station-day: rows, distinct instants, distinct loads and exact repeats."""
    versions = distinct_versions(raw)
    return (versions.groupBy(*DAY_KEY)
            .agg(F.sum("copies").alias("rows"),
                 F.count_distinct("timestamp").alias("instants"),
                 F.count_distinct("ingested_at").alias("loads"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .select("station_id", "date", F.col("rows").cast("long"),
                    F.col("instants").cast("long"), F.col("loads").cast("long"),
                    (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats")))


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in RANK_ORDER)
_ALL_SQL = ", ".join(RAW_ALL_COLUMNS)

DAILY_VERSION_RANK_SQL = f"""
SELECT {_ALL_SQL},
       CAST(row_number() OVER (PARTITION BY station_id, date ORDER BY {_ORDER_SQL}) AS BIGINT) AS dns_rank
FROM weather_raw
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL_SQL}, count(*) AS copies FROM weather_raw GROUP BY ALL HAVING count(*) >= 2
"""

RAW_COMPACTION_SQL = f"SELECT DISTINCT {_ALL_SQL} FROM weather_raw"

INSTANTS_PER_DAY_SQL = f"""
WITH d AS (SELECT {_ALL_SQL}, count(*) AS copies FROM weather_raw GROUP BY ALL)
SELECT station_id, date, CAST(sum(copies) AS BIGINT) AS rows,
       count(DISTINCT timestamp) AS instants, count(DISTINCT ingested_at) AS loads,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats
FROM d GROUP BY station_id, date
"""

_VALUES = [c for c in RAW_COLUMNS if c not in ("date", "ingested_at")]
OBSERVATION_HISTORY_SQL = f"""
WITH best AS (
  SELECT {_ALL_SQL} FROM weather_raw
  QUALIFY row_number() OVER (PARTITION BY station_id, date, ingested_at ORDER BY {_ORDER_SQL}) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALUES)} AS starts
  FROM best WINDOW w AS (PARTITION BY station_id, date ORDER BY ingested_at NULLS FIRST)
)
SELECT station_id, date, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY station_id, date ORDER BY ingested_at NULLS FIRST) AS valid_to,
       {", ".join(_VALUES)}
FROM marked WHERE starts
"""

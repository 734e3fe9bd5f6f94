"""Trailing means over each station's staged series.

Row frames (``rolling_means``) count rows: they reach across missing days and the first
rows of a station use shorter frames. Calendar frames (``calendar_rolling_means``) count
days, so missing days shrink the window. Both partition by station; the staged series of
a station has at most one row per calendar day, which bounds every window partition.
Both frames of a measure are computed in one ``select`` so Spark sorts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.calendar import days_since_epoch
from cirrus.functions.numeric import EXACT, exact, round2
from cirrus.schemas import ROLLING_MEASURES


def _sum_kept_apart(col: str, n: int) -> Column:
    """Sum of the readings in ``_unfit`` that belong to the last ``n`` rows."""
    return F.aggregate("_unfit", F.lit(0.0), lambda total, reading: total + F.when(
        reading["_row"] > F.col("_row") - n, F.coalesce(reading[col], F.lit(0.0))).otherwise(0.0))


def rolling_means(enriched: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Trailing ``short``-row and ``long``-row means of seven measures, per station.

    Rows are ordered by date ascending with the null-date row first. Each frame mean is
    a difference of running decimal sums and counts (``lag(n)``), so the cost per row is
    constant whatever the frame length and the sums are exact. Readings that no decimal holds would
    spoil all later sums, so they are kept apart and added, as doubles, only to the frames that hold them. The humidity
    and snow means are unrounded; the others are rounded to 2 places, half away from zero.
    """
    order = Window.partitionBy("station_id").orderBy(F.col("weather_date").asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unfit = [F.when(exact(col).isNull(), F.col(col).cast("double")).alias(col) for _, col, _ in ROLLING_MEASURES]
    kept_apart = F.when(F.coalesce(*unfit).isNotNull(), F.struct(F.col("_row"), *unfit))
    sums = {}
    for suffix, col, _ in ROLLING_MEASURES:
        sums[f"_s_{suffix}"] = F.coalesce(F.sum(exact(col)).over(running), F.lit(0).cast(EXACT))
        sums[f"_c_{suffix}"] = F.count(col).over(running)
    acc = enriched.withColumn("_row", F.row_number().over(order)).select(
        "station_id", "weather_date", "_row",
        F.collect_list(kept_apart).over(order.rowsBetween(1 - max(short, long), 0)).alias("_unfit"),
        *[v.alias(k) for k, v in sums.items()])
    cols = []
    for suffix, col, rounded in ROLLING_MEASURES:
        s_, c_ = F.col(f"_s_{suffix}"), F.col(f"_c_{suffix}")
        for n in (short, long):
            total = s_ - F.coalesce(F.lag(s_, n).over(order), F.lit(0).cast(EXACT))
            count = c_ - F.coalesce(F.lag(c_, n).over(order), F.lit(0))
            whole = (total.cast("double") + _sum_kept_apart(col, n)) / count
            mean = F.when(count > 0, F.when(F.size("_unfit") == 0, round2(total / count) if rounded else (total / count).cast("double"))
                          .otherwise(F.round(whole, 2) if rounded else whole))
            cols.append(mean.alias(f"rolling_{n}day_avg_{suffix}"))
    return acc.select("station_id", "weather_date", *cols)


def calendar_rolling_means(staged: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Means over the staged rows dated d-(n-1) .. d of the same station, unrounded."""
    day = days_since_epoch("weather_date")
    order = Window.partitionBy("station_id").orderBy(day)
    w_short = order.rangeBetween(-(short - 1), Window.currentRow)
    w_long = order.rangeBetween(-(long - 1), Window.currentRow)
    cols = []
    for suffix, col, _ in ROLLING_MEASURES:
        cols.append(F.avg(col).over(w_short).cast("double").alias(f"avg_{short}d_{suffix}"))
        cols.append(F.avg(col).over(w_long).cast("double").alias(f"avg_{long}d_{suffix}"))
    return (staged.where(F.col("weather_date").isNotNull())
            .select("station_id", "weather_date", *cols))


def _r2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,10)), 2) AS DOUBLE)"


def _rolling_sql() -> str:
    from cirrus.operators.staging import STAGED_OBSERVATIONS_SQL
    cols = []
    for suffix, col, rounded in ROLLING_MEASURES:
        for n in (7, 30):
            frame = (f"avg({col}) OVER (PARTITION BY station_id ORDER BY weather_date ASC NULLS FIRST "
                     f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")
            cols.append(f"{_r2(frame) if rounded else frame} AS rolling_{n}day_avg_{suffix}")
    return (f"WITH staged AS ({STAGED_OBSERVATIONS_SQL})\n"
            f"SELECT station_id, weather_date,\n  " + ",\n  ".join(cols) + "\nFROM staged")


def _calendar_sql() -> str:
    from cirrus.operators.staging import STAGED_OBSERVATIONS_SQL
    cols = []
    for suffix, col, _ in ROLLING_MEASURES:
        for n in (7, 30):
            cols.append(f"avg({col}) OVER (PARTITION BY station_id ORDER BY weather_date "
                        f"RANGE BETWEEN INTERVAL {n - 1} DAY PRECEDING AND CURRENT ROW) AS avg_{n}d_{suffix}")
    return (f"WITH staged AS ({STAGED_OBSERVATIONS_SQL})\n"
            f"SELECT station_id, weather_date,\n  " + ",\n  ".join(cols) +
            "\nFROM staged WHERE weather_date IS NOT NULL")


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
ROLLING_MEANS_SQL = _rolling_sql()
CALENDAR_ROLLING_MEANS_SQL = _calendar_sql()

"""Backfill planning: resume cursor, day calendar, progress and the batch to append.

A backfill walks backwards one day at a time from a cursor: UTC midnight of the day
before a station's oldest stored date, or "now minus one day" (time of day kept) for a
station with no stored date. A run attempts at most ``max_days`` days and never goes
before the floor (inclusive). The cursor is derived from stored data alone, so an
interrupted backfill resumes where the log ends; gaps inside history are never revisited.

Everything is per station: the oldest date is a combining aggregate, the calendar an
``explode`` of at most ``max_days`` instants per station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.calendar import utc_date
from cirrus.sources.responses import flatten, parse_responses

FLOOR = dt.datetime(1993, 1, 1, tzinfo=dt.timezone.utc)
MAX_DAYS = 900
# Run clock used when a run is not given one.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def instant(value) -> Column:
    """A run clock or floor (datetime or ISO text) as a timestamp literal."""
    return F.lit(value).cast("timestamp")


def oldest_stored_date(raw: DataFrame) -> DataFrame:
    """Per station in the log: the smallest non-null date and the number of rows."""
    return raw.groupBy("station_id").agg(F.min("date").alias("oldest_date"),
                                         F.count(F.lit(1)).cast("long").alias("rows"))


def backfill_cursor(stations: DataFrame, raw: DataFrame, now) -> DataFrame:
    """Per station in the fetch list: oldest stored date and the next run's start."""
    oldest = raw.groupBy("station_id").agg(F.min("date").alias("oldest_date"))
    start = F.coalesce(F.col("oldest_date").cast("timestamp"), instant(now)) - F.expr("INTERVAL 1 DAY")
    return (stations.select("station_id").join(oldest, "station_id", "left")
            .select("station_id", "oldest_date", start.alias("start_ts")))


def days_planned(start_ts: Column, floor, max_days: int) -> Column:
    """Instants from ``start_ts`` back to the floor (inclusive), capped at ``max_days``."""
    span = F.floor((F.unix_seconds(start_ts) - F.unix_seconds(instant(floor))) / 86400) + 1
    return F.when(start_ts >= instant(floor), F.least(span, F.lit(max_days))).otherwise(0)


def backfill_calendar(cursor: DataFrame, floor=FLOOR, max_days: int = MAX_DAYS) -> DataFrame:
    """One row per station and day index k: the instant start_ts minus k days.

    Stations whose start is before the floor are filtered out before ``sequence`` runs.
    """
    n = days_planned(F.col("start_ts"), floor, max_days)
    return (cursor.withColumn("_n", n).where(F.col("_n") > 0)
            .withColumn("day_index", F.explode(F.sequence(F.lit(0), F.col("_n").cast("int") - 1)))
            .select("station_id", F.col("day_index").cast("int"),
                    (F.col("start_ts") - F.make_dt_interval(days=F.col("day_index"))).alias("target_ts")))


def backfill_progress(cursor: DataFrame, floor=FLOOR, max_days: int = MAX_DAYS) -> DataFrame:
    """Per station: cursor date, days left down to the floor, runs still needed."""
    floor_date = F.to_date(instant(floor))
    cursor_date = utc_date("start_ts")
    left = F.when(cursor_date >= floor_date, F.datediff(cursor_date, floor_date) + 1).otherwise(0)
    return (cursor.select("station_id", "oldest_date", cursor_date.alias("cursor_date"),
                          left.cast("long").alias("days_to_floor"))
            .withColumn("runs_needed", F.ceil(F.col("days_to_floor") / F.lit(max_days)).cast("long")))


def planned_days(calendar: DataFrame) -> DataFrame:
    return calendar.select("station_id", utc_date("target_ts").alias("date"))


def _for_days(responses: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Responses for (or, with "left_anti", not for) the given station-days, before any body is parsed."""
    return responses.withColumn("date", utc_date("target_ts")).join(days, ["station_id", "date"], how).drop("date")


def planned_responses(calendar: DataFrame, responses: DataFrame) -> DataFrame:
    """The landed responses for the planned station-days, parsed.

    Responses match a planned instant on station and UTC date (the requested hour
    varies between first and resumed runs).
    """
    return parse_responses(_for_days(responses, planned_days(calendar)))


def accepted_rows(parsed: DataFrame, now) -> DataFrame:
    """Per station-day the row of the latest accepted response: latest ``received_at``, then highest id."""
    from cirrus.schemas import RAW_COLUMNS
    planned = flatten(parsed, now, keep=["received_at"])
    best = (planned.groupBy("station_id", "date")
            .agg(F.max(F.struct("received_at", "response_id",
                                *[c for c in RAW_COLUMNS if c != "date"])).alias("b")))
    return best.select("station_id", "date",
                       *[F.col(f"b.{c}").alias(c) for c in RAW_COLUMNS if c != "date"])


def backfill_batch(calendar: DataFrame, responses: DataFrame, now) -> DataFrame:
    """The rows one run appends: one per planned station-day with an accepted response."""
    return accepted_rows(planned_responses(calendar, responses), now)


def backfill_report(cursor: DataFrame, parsed: DataFrame, floor=FLOOR, max_days: int = MAX_DAYS) -> DataFrame:
    """Per station: start, days planned, days with an accepted response, rejected, missing.

    ``parsed`` holds the run's ``planned_responses``.
    """
    matched = (parsed.groupBy("station_id", utc_date("target_ts").alias("date"))
               .agg(F.max(F.col("reason").isNull()).alias("any_accepted")))
    per_station = (matched.groupBy("station_id")
                   .agg(F.count_if("any_accepted").alias("rows_appended"),
                        F.count_if(~F.col("any_accepted")).alias("days_rejected"),
                        F.count(F.lit(1)).alias("days_matched")))
    planned = days_planned(F.col("start_ts"), floor, max_days).cast("long")
    return (cursor.join(per_station, "station_id", "left")
            .select("station_id", "start_ts", planned.alias("days_planned"),
                    F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended"),
                    F.coalesce("days_rejected", F.lit(0)).cast("long").alias("days_rejected"),
                    (planned - F.coalesce("days_matched", F.lit(0))).cast("long").alias("days_missing")))


def retry_candidates(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Requested station-days with no accepted response and no stored observation."""
    stored = raw.where(F.col("date").isNotNull()).select("station_id", "date").distinct()
    parsed = parse_responses(_for_days(responses, stored, "left_anti")).select(
        "station_id", utc_date("target_ts").alias("target_date"), "received_at",
        "response_id", "http_status", "reason")
    per_day = (parsed.groupBy("station_id", "target_date")
               .agg(F.count(F.lit(1)).cast("long").alias("attempts"),
                    F.count_if(F.col("reason").isNull()).alias("_accepted"),
                    F.max(F.struct("received_at", "response_id", "http_status", "reason")).alias("_last")))
    return (per_day.where(F.col("_accepted") == 0)
            .select("station_id", "target_date", "attempts",
                    F.col("_last.http_status").alias("last_status"),
                    F.col("_last.reason").alias("last_reason")))


# Reference SQL (DuckDB dialect) with the default clock, floor and cap, used by the tests.
_NOW_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_FLOOR_SQL = "TIMESTAMPTZ '1993-01-01 00:00:00+00'"

OLDEST_STORED_DATE_SQL = """
SELECT station_id, min(date) AS oldest_date, count(*) AS rows FROM weather_raw GROUP BY station_id
"""

BACKFILL_CURSOR_SQL = f"""
SELECT s.station_id, o.oldest_date,
       coalesce(CAST(o.oldest_date AS TIMESTAMPTZ), {_NOW_SQL}) - INTERVAL 1 DAY AS start_ts
FROM stations s LEFT JOIN (SELECT station_id, min(date) AS oldest_date FROM weather_raw GROUP BY 1) o
  USING (station_id)
"""

BACKFILL_CALENDAR_SQL = f"""
WITH c AS ({BACKFILL_CURSOR_SQL}),
k AS (SELECT station_id, start_ts, CAST(unnest(range(0, {MAX_DAYS})) AS INTEGER) AS day_index FROM c)
SELECT station_id, day_index, start_ts - to_days(day_index) AS target_ts
FROM k WHERE start_ts - to_days(day_index) >= {_FLOOR_SQL}
"""

BACKFILL_PROGRESS_SQL = f"""
WITH c AS ({BACKFILL_CURSOR_SQL})
SELECT station_id, oldest_date, CAST(start_ts AS DATE) AS cursor_date,
       CAST(greatest(CAST(start_ts AS DATE) - DATE '1993-01-01' + 1, 0) AS BIGINT) AS days_to_floor,
       CAST(ceil(greatest(CAST(start_ts AS DATE) - DATE '1993-01-01' + 1, 0) / {MAX_DAYS}) AS BIGINT) AS runs_needed
FROM c
"""

"""Coverage of each station's stored history: spans, gaps and dense daily series.

Gaps are found from the distinct stored dates of a station with one ``lead`` window:
consecutive stored dates more than one day apart bound a gap. Only missing days are
ever generated (``sequence`` over a gap), never a full calendar joined back to the data,
and each window partition holds at most one row per calendar day of one station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label



def stored_dates(raw: DataFrame) -> DataFrame:
    """Distinct non-null (station_id, date) pairs; a combining aggregate."""
    return raw.where(F.col("date").isNotNull()).select("station_id", "date").distinct()


def gap_spans(raw: DataFrame) -> DataFrame:
    """Maximal runs of missing days inside each station's stored span."""
    nxt = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    return (stored_dates(raw).withColumn("_next", nxt)
            .where(F.datediff("_next", "date") > 1)
            .select("station_id", F.date_add("date", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    (F.datediff("_next", "date") - 1).cast("long").alias("days")))


def missing_days(raw: DataFrame) -> DataFrame:
    """Every calendar day inside a station's span without a stored row."""
    return gap_spans(raw).select(
        "station_id",
        F.explode(F.sequence("gap_start", "gap_end")).alias("missing_date"))


def station_coverage(raw: DataFrame) -> DataFrame:
    """Per station: span, stored days, missing days, raw rows and null-date rows.

    Two combining aggregates: first per station-day (collapsing a hot day's rows),
    then per station over at most one row per day.
    """
    per_day = raw.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("n"))
    agg = per_day.groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("date").cast("long").alias("staged_days"),
        F.sum("n").cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("null_date_rows"))
    missing = (F.datediff("last_date", "first_date") + 1 - F.col("staged_days")).cast("long")
    return agg.select("station_id", "first_date", "last_date", "staged_days",
                      missing.alias("missing_days"), "raw_rows", "null_date_rows")


def monthly_completeness(raw: DataFrame) -> DataFrame:
    """Share of calendar days stored, per station and month of its span (empty months too)."""
    dates = stored_dates(raw)
    per_month = (dates.groupBy("station_id", F.trunc("date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("stored_days")))
    nxt = F.lead("month").over(Window.partitionBy("station_id").orderBy("month"))
    # Each stored month emits itself and the empty months up to the next stored month.
    filled = (per_month.withColumn("_next", nxt)
              .withColumn("_span_end", F.coalesce(F.add_months("_next", -1), F.col("month")))
              .select("station_id", "stored_days", "month",
                      F.explode(F.sequence("month", "_span_end", F.expr("INTERVAL 1 MONTH"))).alias("m")))
    days_in_month = F.dayofmonth(F.last_day("m")).cast("long")
    stored = F.when(F.col("m") == F.col("month"), F.col("stored_days")).otherwise(0).cast("long")
    return filled.select("station_id", month_label("m").alias("year_month"),
                         days_in_month.alias("days_in_month"), stored.alias("stored_days"),
                         (stored / days_in_month).cast("double").alias("completeness"))


FILLED_COLUMNS = ["temp_celsius", "humidity", "pressure", "cloudiness", "wind_speed",
                  "wind_direction_in_degrees", "rain_mm", "snow_mm", "weather_condition"]


def daily_series_filled(staged: DataFrame) -> DataFrame:
    """A row for every calendar day of each station's staged span; gaps as empty rows."""
    s = staged.where(F.col("weather_date").isNotNull())
    nxt = F.lead("weather_date").over(Window.partitionBy("station_id").orderBy("weather_date"))
    spread = (s.withColumn("_next", nxt)
              .withColumn("_last", F.coalesce(F.date_sub("_next", 1), F.col("weather_date")))
              .withColumn("day", F.explode(F.sequence("weather_date", "_last"))))
    present = F.col("day") == F.col("weather_date")
    return spread.select(
        "station_id", F.col("day").alias("weather_date"), present.alias("present"),
        *[F.when(present, F.col(c)).alias(c) for c in FILLED_COLUMNS])


def gap_interpolation(staged: DataFrame) -> DataFrame:
    """Daily temperatures with straight-line interpolation between known days.

    Known days have a date and a temperature. Each known day emits itself and the days
    up to the next known day, interpolated from the two ends.
    """
    known = staged.where(F.col("weather_date").isNotNull() & F.col("temp_celsius").isNotNull())
    w = Window.partitionBy("station_id").orderBy("weather_date")
    spread = (known.select("station_id", F.col("weather_date").alias("a"), F.col("temp_celsius").alias("ta"),
                           F.lead("weather_date").over(w).alias("b"),
                           F.lead("temp_celsius").over(w).alias("tb"))
              .withColumn("_last", F.coalesce(F.date_sub("b", 1), F.col("a")))
              .withColumn("d", F.explode(F.sequence("a", "_last"))))
    on_known = F.col("d") == F.col("a")
    value = F.when(on_known, F.col("ta")).otherwise(
        F.col("ta") + (F.col("tb") - F.col("ta")) * F.datediff("d", "a") / F.datediff("b", "a"))
    return spread.select("station_id", F.col("d").alias("weather_date"),
                         value.cast("double").alias("temp_celsius"), (~on_known).alias("interpolated"))


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
def _staged_cte() -> str:
    from cirrus.operators.staging import STAGED_OBSERVATIONS_SQL
    return f"WITH staged AS ({STAGED_OBSERVATIONS_SQL})\n"


STATION_COVERAGE_SQL = """
SELECT station_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS staged_days,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days,
       count(*) AS raw_rows, count(*) FILTER (WHERE date IS NULL) AS null_date_rows
FROM weather_raw GROUP BY station_id
"""

MISSING_DAYS_SQL = """
WITH span AS (SELECT station_id, min(date) AS a, max(date) AS b FROM weather_raw
              WHERE date IS NOT NULL GROUP BY station_id),
cal AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT station_id, d AS missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM weather_raw r WHERE r.station_id = cal.station_id AND r.date = cal.d)
"""

GAP_SPANS_SQL = """
WITH d AS (SELECT DISTINCT station_id, date FROM weather_raw WHERE date IS NOT NULL),
n AS (SELECT station_id, date, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS nxt FROM d)
SELECT station_id, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS BIGINT) AS days
FROM n WHERE nxt - date > 1
"""

MONTHLY_COMPLETENESS_SQL = """
WITH d AS (SELECT DISTINCT station_id, date FROM weather_raw WHERE date IS NOT NULL),
span AS (SELECT station_id, date_trunc('month', min(date)) AS a, date_trunc('month', max(date)) AS b
         FROM d GROUP BY station_id),
months AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
stored AS (SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS m, count(*) AS n FROM d GROUP BY 1, 2)
SELECT months.station_id, strftime(months.m, '%Y-%m') AS year_month,
       CAST(day(last_day(months.m)) AS BIGINT) AS days_in_month,
       CAST(coalesce(n, 0) AS BIGINT) AS stored_days,
       coalesce(n, 0) / day(last_day(months.m)) AS completeness
FROM months LEFT JOIN stored USING (station_id, m)
"""

DAILY_SERIES_FILLED_SQL = _staged_cte() + """
, s AS (SELECT * FROM staged WHERE weather_date IS NOT NULL),
span AS (SELECT station_id, min(weather_date) AS a, max(weather_date) AS b FROM s GROUP BY station_id),
cal AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT cal.station_id, cal.d AS weather_date, s.weather_date IS NOT NULL AS present,
       s.temp_celsius, s.humidity, s.pressure, s.cloudiness, s.wind_speed, s.wind_direction_in_degrees,
       s.rain_mm, s.snow_mm, s.weather_condition
FROM cal LEFT JOIN s ON s.station_id = cal.station_id AND s.weather_date = cal.d
"""

GAP_INTERPOLATION_SQL = _staged_cte() + """
, k AS (SELECT station_id, weather_date AS d, temp_celsius AS t FROM staged
        WHERE weather_date IS NOT NULL AND temp_celsius IS NOT NULL),
span AS (SELECT station_id, min(d) AS a, max(d) AS b FROM k GROUP BY station_id),
cal AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
j AS (
  SELECT cal.station_id, cal.d, k.t,
         (SELECT max(k2.d) FROM k k2 WHERE k2.station_id = cal.station_id AND k2.d <= cal.d) AS pa,
         (SELECT min(k2.d) FROM k k2 WHERE k2.station_id = cal.station_id AND k2.d >= cal.d) AS pb
  FROM cal LEFT JOIN k ON k.station_id = cal.station_id AND k.d = cal.d)
SELECT j.station_id, j.d AS weather_date,
       CASE WHEN j.t IS NOT NULL THEN j.t
            ELSE ka.t + (kb.t - ka.t) * (j.d - j.pa) / (j.pb - j.pa) END AS temp_celsius,
       j.t IS NULL AS interpolated
FROM j LEFT JOIN k ka ON ka.station_id = j.station_id AND ka.d = j.pa
       LEFT JOIN k kb ON kb.station_id = j.station_id AND kb.d = j.pb
"""

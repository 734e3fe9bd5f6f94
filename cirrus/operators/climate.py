"""Climate analytics over the staged daily series.

All of these read the staged series (at most one row per station-day), so windows
partitioned by station, or by station and calendar month, hold a calendar-bounded number
of rows. Grouped results use combining aggregates; joins to the station list go through
a size check before anything is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.calendar import days_since_epoch, month_label
from cirrus.functions.text import normalize_label


def _dated(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("weather_date").isNotNull())


def climatology_normals(staged: DataFrame) -> DataFrame:
    """Long-term means per station and calendar month over all stored years."""
    return (_dated(staged)
            .groupBy("station_id", F.month("weather_date").alias("month"))
            .agg(F.avg("temp_celsius").cast("double").alias("avg_temp_c"),
                 F.avg("rain_mm").cast("double").alias("avg_rain_mm"),
                 F.count(F.lit(1)).cast("long").alias("days"),
                 F.count_distinct(F.year("weather_date")).cast("long").alias("years")))


def temperature_anomalies(staged: DataFrame) -> DataFrame:
    """Each day's temperature minus its station's mean for that calendar month."""
    rows = _dated(staged).where(F.col("temp_celsius").isNotNull())
    w = Window.partitionBy("station_id", F.month("weather_date"))
    normal = F.avg("temp_celsius").over(w)
    return (rows.select("station_id", "weather_date", "temp_celsius", normal.alias("normal_temp"))
            .withColumn("anomaly", F.col("temp_celsius") - F.col("normal_temp")))


def temperature_trends(staged: DataFrame) -> DataFrame:
    """Warming per decade of each station: the median slope between all pairs of its years.

    A year counts with its mean anomaly, so it hardly matters which months are missing. A
    station has one value per calendar year, which bounds the pairs.
    """
    yearly = (temperature_anomalies(staged).groupBy("station_id", F.year("weather_date").alias("y"))
              .agg(F.avg("anomaly").alias("v")))
    years = F.sort_array(F.collect_list(F.struct("y", "v")))
    slopes = F.flatten(F.transform("all", lambda a: F.transform(
        F.filter("all", lambda b: b["y"] > a["y"]), lambda b: (b["v"] - a["v"]) / (b["y"] - a["y"]))))
    middle = F.size("slopes")
    median = (F.get("slopes", F.floor((middle - 1) / 2).cast("int")) + F.get("slopes", F.floor(middle / 2).cast("int"))) / 2
    return (yearly.groupBy("station_id").agg(years.alias("all")).withColumn("slopes", F.sort_array(slopes))
            .select("station_id", F.size("all").cast("long").alias("years"), F.get("all", F.lit(0))["y"].alias("first_year"),
                    F.element_at("all", -1)["y"].alias("last_year"),
                    F.when(middle > 0, median * 10).alias("trend_c_per_decade")))


def station_daily_extremes(staged: DataFrame) -> DataFrame:
    """The warmest and the coldest stored day of each station and month; the earliest of equal ones."""
    rows = _dated(staged).where(F.col("temp_celsius").isNotNull())
    by_date = -F.datediff("weather_date", F.lit("1970-01-01").cast("date"))
    top = F.max(F.struct("temp_celsius", by_date, "weather_date"))
    low = F.min(F.struct("temp_celsius", "weather_date"))
    return (rows.groupBy("station_id", month_label("weather_date").alias("year_month"))
            .agg(top.alias("top"), low.alias("low"))
            .select("station_id", "year_month", F.col("top.weather_date").alias("warmest_date"),
                    F.col("top.temp_celsius").alias("max_temp_c"), F.col("low.weather_date").alias("coldest_date"),
                    F.col("low.temp_celsius").alias("min_temp_c")))


def year_over_year_monthly(staged: DataFrame) -> DataFrame:
    """Monthly mean temperature against the same month one year earlier."""
    monthly = (_dated(staged)
               .groupBy("station_id", F.trunc("weather_date", "month").alias("m"))
               .agg(F.avg("temp_celsius").cast("double").alias("avg_temp_c")))
    w = Window.partitionBy("station_id", F.month("m")).orderBy("m")
    prev_m, prev_v = F.lag("m").over(w), F.lag("avg_temp_c").over(w)
    prev = F.when(F.add_months(prev_m, 12) == F.col("m"), prev_v)
    return (monthly.select("station_id", "m", "avg_temp_c", prev.alias("prev_year_avg_temp_c"))
            .select("station_id", month_label("m").alias("year_month"), "avg_temp_c",
                    "prev_year_avg_temp_c",
                    (F.col("avg_temp_c") - F.col("prev_year_avg_temp_c")).alias("change")))


def wind_rose(enriched: DataFrame) -> DataFrame:
    """Days, share and mean speed per station, season and compass sector."""
    counts = (_dated(enriched)
              .groupBy("station_id", "season", "wind_direction_category")
              .agg(F.count(F.lit(1)).cast("long").alias("days"),
                   F.avg("wind_speed").cast("double").alias("avg_wind_speed")))
    total = F.sum("days").over(Window.partitionBy("station_id", "season"))
    return counts.select("station_id", "season", "wind_direction_category", "days",
                         (F.col("days") / total).cast("double").alias("share"), "avg_wind_speed")


def condition_transitions(staged: DataFrame) -> DataFrame:
    """Counts of condition pairs on consecutive calendar days of one station."""
    w = Window.partitionBy("station_id").orderBy("weather_date")
    pairs = (_dated(staged)
             .select("station_id", "weather_date", F.col("weather_condition").alias("from_condition"),
                     F.lead("weather_date").over(w).alias("_next"),
                     F.lead("weather_condition").over(w).alias("to_condition"))
             .where(F.datediff("_next", "weather_date") == 1))
    return (pairs.groupBy("station_id", "from_condition", "to_condition")
            .agg(F.count(F.lit(1)).cast("long").alias("transitions")))


def condition_vocabulary(raw: DataFrame) -> DataFrame:
    """Normalised (condition, description) labels with their raw rows and spellings.

    First the distinct stored spellings with their row counts (combining aggregate),
    then one row per normalised label; nulls count as a spelling like any other value.
    """
    spellings = raw.groupBy("weather_main", "weather_description").agg(F.count(F.lit(1)).alias("n"))
    return (spellings
            .select(normalize_label("weather_main").alias("main_norm"),
                    normalize_label("weather_description", collapse_inner=True).alias("description_norm"),
                    "n")
            .groupBy("main_norm", "description_norm")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("spellings")))


def top_wettest_days(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest one-hour rain readings per station (ties: earlier date first).

    ``row_number <= k`` lets Spark keep only the top ``k`` per station in each task
    before the shuffle.
    """
    w = (Window.partitionBy("station_id")
         .orderBy(F.col("rain_mm").desc(), F.col("weather_date").asc_nulls_last()))
    return (staged.where(F.col("rain_mm").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("station_id", F.col("rank").cast("int"), "weather_date", "rain_mm"))


def rain_spells(staged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet calendar days (rain_mm > 0) per station.

    Among wet days, the day number minus the row number is constant along a run
    (gaps-and-islands), so one window and one aggregate find every spell.
    """
    wet = _dated(staged).where(F.col("rain_mm") > 0)
    w = Window.partitionBy("station_id").orderBy("weather_date")
    island = days_since_epoch("weather_date") - F.row_number().over(w)
    return (wet.withColumn("_island", island)
            .groupBy("station_id", "_island")
            .agg(F.min("weather_date").alias("start_date"), F.max("weather_date").alias("end_date"),
                 F.count(F.lit(1)).cast("long").alias("days"),
                 F.sum("rain_mm").cast("double").alias("total_rain_mm"),
                 F.max("rain_mm").cast("double").alias("max_rain_mm"))
            .drop("_island"))


def approx_temperature_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile temperature per station and month.

    ``percentile_approx`` returns stored values with rank error at most 1/accuracy.
    """
    q = F.percentile_approx("temp_celsius", [0.1, 0.5, 0.9], accuracy)
    return (_dated(staged).where(F.col("temp_celsius").isNotNull())
            .groupBy("station_id", month_label("weather_date").alias("year_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
            .select("station_id", "year_month", "n",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_days(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct stored dates per station (HyperLogLog++ sketch per station)."""
    return (raw.groupBy("station_id")
            .agg(F.approx_count_distinct("date", rsd).cast("double").alias("approx_days")))


def country_monthly_stats(staged: DataFrame, stations: DataFrame,
                          broadcast_limit: int = 2_000_000) -> DataFrame:
    """Monthly summary per country over all its stations; every station-day weighs the same.

    First per station and month (combining), then per country and month; the station
    list is broadcast only when its row count is within ``broadcast_limit``.
    """
    from cirrus.plans.joins import join_dimension
    per_station = (_dated(staged)
                   .groupBy("station_id", month_label("weather_date").alias("year_month"))
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum("temp_celsius").alias("t_sum"), F.count("temp_celsius").alias("t_n"),
                        F.sum("rain_mm").alias("r_sum")))
    dims = stations.select("station_id", "country_code")
    joined = join_dimension(per_station, dims, "station_id", broadcast_limit)
    return (joined.groupBy("country_code", "year_month")
            .agg(F.count(F.lit(1)).cast("long").alias("stations"),
                 F.sum("n").cast("long").alias("station_days"),
                 F.try_divide(F.sum("t_sum"), F.sum("t_n")).cast("double").alias("avg_temperature_c"),
                 F.sum("r_sum").cast("double").alias("total_rain_mm")))


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
def _staged_sql(body: str) -> str:
    from cirrus.operators.staging import STAGED_OBSERVATIONS_SQL
    return f"WITH staged AS ({STAGED_OBSERVATIONS_SQL})\n{body}"


CLIMATOLOGY_NORMALS_SQL = _staged_sql("""
SELECT station_id, CAST(month(weather_date) AS INTEGER) AS month, avg(temp_celsius) AS avg_temp_c,
       avg(rain_mm) AS avg_rain_mm, count(*) AS days, count(DISTINCT year(weather_date)) AS years
FROM staged WHERE weather_date IS NOT NULL GROUP BY 1, 2
""")

TEMPERATURE_ANOMALIES_SQL = _staged_sql("""
SELECT station_id, weather_date, temp_celsius,
       avg(temp_celsius) OVER (PARTITION BY station_id, month(weather_date)) AS normal_temp,
       temp_celsius - avg(temp_celsius) OVER (PARTITION BY station_id, month(weather_date)) AS anomaly
FROM staged WHERE weather_date IS NOT NULL AND temp_celsius IS NOT NULL
""")

YEAR_OVER_YEAR_MONTHLY_SQL = _staged_sql("""
, m AS (SELECT station_id, CAST(date_trunc('month', weather_date) AS DATE) AS m, avg(temp_celsius) AS v
        FROM staged WHERE weather_date IS NOT NULL GROUP BY 1, 2)
SELECT a.station_id, strftime(a.m, '%Y-%m') AS year_month, a.v AS avg_temp_c,
       b.v AS prev_year_avg_temp_c, a.v - b.v AS change
FROM m a LEFT JOIN m b ON b.station_id = a.station_id AND b.m = a.m - INTERVAL 1 YEAR
""")

# Over the relation ``enriched``: enriched observations.
WIND_ROSE_SQL = """
WITH c AS (SELECT station_id, season, wind_direction_category, count(*) AS days, avg(wind_speed) AS s
        FROM enriched WHERE weather_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT station_id, season, wind_direction_category, days,
       days / sum(days) OVER (PARTITION BY station_id, season) AS share, s AS avg_wind_speed
FROM c
"""

CONDITION_TRANSITIONS_SQL = _staged_sql("""
SELECT a.station_id, a.weather_condition AS from_condition, b.weather_condition AS to_condition,
       count(*) AS transitions
FROM staged a JOIN staged b ON b.station_id = a.station_id AND b.weather_date = a.weather_date + 1
GROUP BY ALL
""")

# Unicode white space (the White_Space property) as an RE2 character class.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CONDITION_VOCABULARY_SQL = f"""
WITH s AS (SELECT weather_main, weather_description, count(*) AS n FROM weather_raw GROUP BY ALL)
SELECT lower(regexp_replace(weather_main, '^{_WS}+|{_WS}+$', '', 'g')) AS main_norm,
       regexp_replace(lower(regexp_replace(weather_description, '^{_WS}+|{_WS}+$', '', 'g')),
                      '{_WS}+', ' ', 'g') AS description_norm,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS spellings
FROM s GROUP BY 1, 2
"""

TOP_WETTEST_DAYS_SQL = _staged_sql("""
SELECT * FROM (
  SELECT station_id,
         CAST(row_number() OVER (PARTITION BY station_id
                                 ORDER BY rain_mm DESC, weather_date ASC NULLS LAST) AS INTEGER) AS rank,
         weather_date, rain_mm
  FROM staged WHERE rain_mm IS NOT NULL) WHERE rank <= 10
""")

RAIN_SPELLS_SQL = _staged_sql("""
, w AS (SELECT station_id, weather_date, rain_mm,
               weather_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY weather_date) AS INTEGER) AS g
        FROM staged WHERE weather_date IS NOT NULL AND rain_mm > 0)
SELECT station_id, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*) AS days,
       sum(rain_mm) AS total_rain_mm, max(rain_mm) AS max_rain_mm
FROM w GROUP BY station_id, g
""")

COUNTRY_MONTHLY_STATS_SQL = _staged_sql("""
SELECT st.country_code, strftime(s.weather_date, '%Y-%m') AS year_month,
       count(DISTINCT s.station_id) AS stations, count(*) AS station_days,
       avg(s.temp_celsius) AS avg_temperature_c, sum(s.rain_mm) AS total_rain_mm
FROM staged s JOIN stations st ON st.station_id = s.station_id
WHERE s.weather_date IS NOT NULL GROUP BY 1, 2
""")

STATION_DAILY_EXTREMES_SQL = _staged_sql("""
SELECT station_id, strftime(weather_date, '%Y-%m') AS year_month,
       first(weather_date ORDER BY temp_celsius DESC, weather_date) AS warmest_date, max(temp_celsius) AS max_temp_c,
       first(weather_date ORDER BY temp_celsius, weather_date) AS coldest_date, min(temp_celsius) AS min_temp_c
FROM staged WHERE weather_date IS NOT NULL AND temp_celsius IS NOT NULL GROUP BY 1, 2
""")

TEMPERATURE_TRENDS_SQL = _staged_sql("""
, anomalies AS (
  SELECT station_id, year(weather_date) AS y,
         temp_celsius - avg(temp_celsius) OVER (PARTITION BY station_id, month(weather_date)) AS anomaly
  FROM staged WHERE weather_date IS NOT NULL AND temp_celsius IS NOT NULL),
yearly AS (SELECT station_id, y, avg(anomaly) AS v FROM anomalies GROUP BY 1, 2),
slopes AS (SELECT a.station_id, median((b.v - a.v) / (b.y - a.y)) * 10 AS trend
           FROM yearly a JOIN yearly b ON a.station_id = b.station_id AND a.y < b.y GROUP BY 1)
SELECT station_id, count(*) AS years, CAST(min(y) AS INT) AS first_year, CAST(max(y) AS INT) AS last_year,
       any_value(trend) AS trend_c_per_decade
FROM yearly LEFT JOIN slopes USING (station_id) GROUP BY 1
""")

"""How many stations saw each weather condition in any span of years, from small stored summaries.

A summary is a sketch of the stations that saw one condition in one calendar month. Its size is bounded whatever the
number of stations, and sketches can be united, so any span is answered without going back to the observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.functions.text import normalize_label
from cirrus.plans.storage import publish_version, read_current

#: Binary logarithm of a sketch's registers: 16 KB at most, and a standard error of 0.8 %.
SKETCH_BITS = 14


def store_summaries(spark: SparkSession, staged: DataFrame, table_dir: str) -> None:
    """Publish one sketch of stations for each calendar month and condition."""
    seen = staged.where("weather_date is not null and weather_condition is not null")
    publish_version(spark, seen.groupBy(
        F.trunc("weather_date", "month").alias("month"), normalize_label("weather_condition").alias("condition"))
        .agg(F.hll_sketch_agg("station_id", F.lit(SKETCH_BITS)).alias("stations")), table_dir)


def condition_spread(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated stations per condition for every span of whole years, from the stored summaries alone."""
    yearly = read_current(spark, table_dir).groupBy("condition", F.year("month").alias("year")).agg(
        F.hll_union_agg("stations").alias("stations"))
    span = yearly.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    years = F.explode(F.sequence("first_year", "last_year"))
    # A row for every year, as a span may end in one without the condition.
    every = (yearly.select("condition").distinct().join(F.broadcast(span)).select("condition", "first_year", years.alias("year"))
             .join(yearly, ["condition", "year"], "left"))
    spans = every.withColumn("from_year", F.explode(F.sequence("first_year", "year")))
    growing = Window.partitionBy("condition", "from_year").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    united = spans.select("from_year", F.col("year").alias("to_year"), "condition",
                          F.max(F.col("stations").isNotNull()).over(growing).alias("seen"),
                          F.hll_union_agg("stations").over(growing).alias("stations"))
    return united.where("seen").select("from_year", "to_year", "condition", F.hll_sketch_estimate("stations").alias("stations"))

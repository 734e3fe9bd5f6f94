"""Rain readings expected once in many years, from the yearly maxima of each station."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _skewness(k: np.ndarray) -> np.ndarray:
    """Third L-moment ratio of the extreme-value distribution with shape ``k``, which falls as ``k`` grows."""
    near = np.abs(k) < 1e-9
    k = np.where(near, 1.0, k)
    return np.where(near, 2 * math.log(3) / math.log(2) - 3, 2 * -np.expm1(-k * math.log(3)) / -np.expm1(-k * math.log(2)) - 3)


def extreme_levels(l1: np.ndarray, l2: np.ndarray, l3: np.ndarray, years: tuple[int, ...]) -> np.ndarray:
    """Values exceeded once in so many years, one column each, by the distribution with these three L-moments."""
    low, high = np.full(len(l1), -1 + 1e-12), np.full(len(l1), 500.0)
    for _ in range(80):
        middle = (low + high) / 2
        above = _skewness(middle) > l3 / l2
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    out = np.empty((len(l1), len(years)))
    for i, k in enumerate((low + high) / 2):
        for j, n in enumerate(years):
            y = -math.log(1 - 1 / n)
            if abs(k) < 1e-7:
                scale = l2[i] / math.log(2)
                out[i, j] = l1[i] + scale * (-math.log(y) - np.euler_gamma)
            else:
                # The scale times gamma(1 + k) / k, so that a large k doesn't overflow.
                part = l2[i] / -math.expm1(-k * math.log(2))
                out[i, j] = l1[i] + part * (1 - math.exp(k * math.log(y) - math.lgamma(1 + k)))
    return out


def rain_return_levels(staged: DataFrame, year: int = 365, least_years: int = 5) -> DataFrame:
    """Per station, the one-hour rain readings that it exceeds once in 10 and once in 50 years.

    Counted back from the newest reading, every ``year`` readings form a year, whatever the gaps between them; the
    incomplete oldest one is left out. The generalised extreme-value distribution is fitted to the yearly maxima by
    their first three L-moments. The levels are null with fewer than ``least_years`` years, if all maxima but at
    most one are equal, or if a reading isn't finite.
    """
    newest_first = Window.partitionBy("station_id").orderBy(F.col("weather_date").desc())
    readings = (staged.where("weather_date is not null and rain_mm is not null")
                .select("station_id", "rain_mm", F.floor((F.row_number().over(newest_first) - 1) / year).alias("year")))
    years = readings.groupBy("station_id", "year").agg(F.max("rain_mm").alias("most"), F.count(F.lit(1)).alias("n"))
    years = years.withColumn("most", F.when(F.col("n") == year, F.col("most")))
    upward = Window.partitionBy("station_id").orderBy(F.col("most").asc_nulls_last())
    place, most = F.col("place"), F.col("most")
    moments = (years.withColumn("place", F.row_number().over(upward) - 1).groupBy("station_id").agg(
        F.count("most").alias("years"), F.max("most").alias("highest_mm"), F.min("most").alias("least"),
        F.avg("most").alias("b0"), F.sum(place * most).alias("s1"), F.sum(place * (place - 1) * most).alias("s2"),
        F.max(F.when(place == 1, most)).alias("second"),
        F.get(F.sort_array(F.collect_list("most"), False), F.lit(1)).alias("second_highest")))
    n = F.col("years")
    b1, b2 = F.col("s1") / (n * (n - 1)), F.col("s2") / (n * (n - 1) * (n - 2))
    alike = (F.col("second") == F.col("highest_mm")) | (F.col("least") == F.col("second_highest"))
    finite = F.abs("b0") < float("inf")
    able = (n >= least_years) & ~alike & finite & ~F.isnan("b0")

    @F.pandas_udf("level_10y_mm double, level_50y_mm double")
    def levels(l1: pd.Series, l2: pd.Series, l3: pd.Series) -> pd.DataFrame:
        known = l1.notna().to_numpy()
        out = np.full((len(l1), 2), np.nan)  # returned as null
        out[known] = extreme_levels(*(x.to_numpy(float)[known] for x in (l1, l2, l3)), (10, 50))
        return pd.DataFrame(out, columns=["level_10y_mm", "level_50y_mm"])

    fitted = moments.withColumn("levels", levels(
        F.when(able, F.col("b0")), F.when(able, 2 * b1 - F.col("b0")), F.when(able, 6 * b2 - 6 * b1 + F.col("b0"))))
    return fitted.select("station_id", "years", "highest_mm", "levels.*")

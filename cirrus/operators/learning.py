"""Models learned from the staged series with Spark ML (training is distributed).

* ``condition_classifier``: predicts the normalised condition of a day from its
  measurements (random forest; missing readings become a sentinel plus a flag).
* ``temperature_forecast``: predicts a day's temperature from the seven days before it
  and the time of year (linear regression).
* ``station_clusters``: groups stations by the shape of their monthly climate
  (k-means over twelve monthly mean temperatures and rain amounts).

Older days train, recent days are scored; the split date is a parameter.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.calendar import days_since_epoch
from cirrus.functions.text import normalize_label

SPLIT = dt.date(2020, 1, 1)
CLASSIFIER_FEATURES = ["temp_celsius", "humidity", "pressure", "cloudiness", "wind_speed",
                       "rain_mm", "snow_mm"]
_MISSING = -999.0


def _features(df: DataFrame, cols: list[str]) -> DataFrame:
    out = {}
    for c in cols:
        out[f"f_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(_MISSING))
        out[f"m_{c}"] = F.col(c).isNull().cast("double")
    return df.withColumns(out)


def condition_classifier(staged: DataFrame, split=SPLIT, trees: int = 40, depth: int = 10,
                         seed: int = 7) -> DataFrame:
    """Predicted normalised condition for every staged day on or after ``split``."""
    rows = _features(staged.withColumn("label_text", normalize_label("weather_condition")),
                     CLASSIFIER_FEATURES)
    split_lit = F.lit(split).cast("date")
    train = rows.where((F.col("weather_date") < split_lit) & F.col("label_text").isNotNull())
    score = rows.where(F.col("weather_date") >= split_lit)
    cols = [f"f_{c}" for c in CLASSIFIER_FEATURES] + [f"m_{c}" for c in CLASSIFIER_FEATURES]
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip")
    model = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=cols, outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features",
                               labelCol="label"),
    ]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(score.withColumn("label_text", F.lit(labels[0])))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels)
    return to_text.transform(scored).select("station_id", "weather_date", "predicted_condition")


def forecast_rows(staged: DataFrame, lags: int = 7) -> DataFrame:
    """Rows whose station has a temperature on each of the ``lags`` days before them."""
    dated = staged.where(F.col("weather_date").isNotNull())
    day = days_since_epoch("weather_date")
    w = Window.partitionBy("station_id").orderBy(day)
    prior = w.rangeBetween(-lags, -1)
    out = dated.withColumn("_n_prior", F.count("temp_celsius").over(prior))
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag_{k}", F.lag("temp_celsius", k).over(w))
    doy = 2 * 3.141592653589793 * F.dayofyear("weather_date") / F.lit(365.25)
    return (out.where(F.col("_n_prior") == lags)
            .withColumns({"doy_sin": F.sin(doy), "doy_cos": F.cos(doy)}))


def temperature_forecast(staged: DataFrame, split=SPLIT, lags: int = 7, penalty: float = 10.0) -> DataFrame:
    """Predicted temperature for every forecastable day on or after ``split``.

    The forecast is the mean of the seven days before and a ridge correction fitted to what that
    mean missed on older days. One combining aggregate gives the normal equations; without older
    days they are zero, and so is the correction. With at most one staged row per day, seven temperatures in the seven
    days before d are exactly the seven previous rows, so the lags are plain ``lag`` windows.
    """
    # Readings outside -80..60 degC are sensor faults; they enter only up to those bounds.
    before = [F.greatest(F.least(F.col(f"lag_{k}"), F.lit(60.0)), F.lit(-80.0)) for k in range(1, lags + 1)]
    mean = sum(before[1:], before[0]) / lags
    features = [*[x - mean for x in before[:-1]], F.col("doy_sin"), F.col("doy_cos"), mean / 10, F.lit(1.0)]
    rows = forecast_rows(staged, lags).withColumns(
        {"_mean": mean, **{f"_x{i}": x for i, x in enumerate(features)}})
    older = rows.where((F.col("weather_date") < F.lit(split).cast("date")) & F.col("temp_celsius").between(-80, 60))
    n = len(features)
    columns = [F.col(f"_x{i}") for i in range(n)] + [F.col("temp_celsius") - F.col("_mean")]
    sums = older.agg(*[F.coalesce(F.sum(columns[i] * columns[j]), F.lit(0.0)) for i in range(n)
                       for j in range(i, n + 1)]).first()
    products = np.zeros((n, n + 1))
    products[[i for i in range(n) for _ in range(i, n + 1)], [j for i in range(n) for j in range(i, n + 1)]] = sums
    square = np.triu(products[:, :n]) + np.triu(products[:, :n], 1).T + penalty * np.eye(n)
    weights = np.linalg.solve(square, products[:, n])
    correction = sum((F.lit(float(w)) * F.col(f"_x{i}") for i, w in enumerate(weights)), F.lit(0.0))
    return (rows.where(F.col("weather_date") >= F.lit(split).cast("date"))
            .select("station_id", "weather_date", (F.col("_mean") + correction).alias("predicted_temp")))


def station_clusters(staged: DataFrame, stations: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Climate type per station: k-means over its monthly mean temperature and rain.

    Months without data take the station's overall mean, so every profile is complete.
    """
    dated = staged.where(F.col("weather_date").isNotNull())
    monthly = (dated.groupBy("station_id", F.month("weather_date").alias("m"))
               .agg(F.avg("temp_celsius").alias("t"), F.avg("rain_mm").alias("r")))
    overall = dated.groupBy("station_id").agg(F.avg("temp_celsius").alias("t_all"),
                                              F.avg("rain_mm").alias("r_all"))
    wide = (monthly.groupBy("station_id").pivot("m", list(range(1, 13)))
            .agg(F.first("t").alias("t"), F.first("r").alias("r"))
            .join(overall, "station_id"))
    cols = []
    for m in range(1, 13):
        wide = wide.withColumn(f"t{m}", F.coalesce(F.col(f"{m}_t"), F.col("t_all"), F.lit(0.0)))
        wide = wide.withColumn(f"r{m}", F.coalesce(F.col(f"{m}_r"), F.col("r_all"), F.lit(0.0)))
        cols += [f"t{m}", f"r{m}"]
    known = wide.join(stations.select("station_id"), "station_id", "left_semi")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(known)
    return (model.transform(known)
            .select("station_id", F.col("cluster").cast("int").alias("cluster"),
                    *[F.col(f"t{m}").alias(f"avg_temp_m{m:02d}") for m in range(1, 13)]))

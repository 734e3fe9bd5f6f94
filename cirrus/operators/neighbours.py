"""Temperatures against what the nearest stations reported on the same day.

Which stations report changes from day to day, but where they stand does not. So each station's nearest others are listed
once, and a day's reports are looked up in those lists, one calendar month in a task's hands at a time. Only where too few stations of a
list report on a day are all reports of that day searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.calendar import month_label
from cirrus.functions.geo import EARTH_RADIUS_KM, unit_vector
from cirrus.operators.climate import temperature_anomalies
from cirrus.operators.coverage import gap_interpolation

#: Length of each station's list of nearest stations, itself included.
LISTED = 32
#: Distances, and days looked up, that are held in memory at once.
_DISTANCES, _LOOKUPS = 1 << 21, 1 << 15
_DAY = ["station_id", "weather_date"]


def nearest_points(points: np.ndarray, spots: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` points nearest to each spot, nearest first, and their squared chords.

    Points and spots lie on the unit sphere; of equally distant points the earlier comes first. Unknown positions are as far as can be.
    """
    count = min(count, len(points))
    places, chords = np.zeros((len(spots), count), np.int32), np.zeros((len(spots), count))
    step = max(1, _DISTANCES // max(1, len(points)))
    for at in range(0, len(spots) if count else 0, step):
        away = sum((spots[at:at + step, None, i] - points[None, :, i]) ** 2 for i in range(3))
        away[np.isnan(away)] = 4.0
        edges = np.partition(away, count - 1, axis=1)[:, count - 1]
        for i, (row, edge) in enumerate(zip(away, edges, strict=True), at):
            close = np.flatnonzero(row <= edge)
            places[i] = close[np.argsort(row[close], kind="stable")][:count]
            chords[i] = row[places[i]]
    return places, chords


def _station_lists(stations: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all stations in order, their points, and the list of nearest stations of each with squared chords."""
    spark = stations.sparkSession
    known = (stations.where("station_id is not null").groupBy("station_id").agg(F.min(F.struct("lat", "lon")).alias("at"))
             .select("station_id", *[c.alias(n) for n, c in zip("xyz", unit_vector(F.col("at.lat"), F.col("at.lon")), strict=True)])
             .toPandas().sort_values("station_id"))
    points = known[["x", "y", "z"]].to_numpy(float)
    shared = spark.sparkContext.broadcast(points)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, chords = nearest_points(shared.value, shared.value[batch.column("id").to_numpy()], LISTED)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(places), pa.list_(pa.int32())),
                                              pa.array(list(chords), pa.list_(pa.float64()))], ["id", "places", "chords"])

    lists = spark.range(len(points)).mapInArrow(search, "id long, places array<int>, chords array<double>").toPandas().sort_values("id")
    wide = len(points), min(LISTED, len(points))
    return (known["station_id"].to_numpy(np.int64), points, np.array(lists["places"].tolist(), np.int32).reshape(wide),
            np.array(lists["chords"].tolist(), float).reshape(wide))


def nearest_reports(days: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """What the ``k`` nearest other stations that report on a day say on average.

    ``days`` has distinct ``station_id``, ``weather_date`` with an ``anomaly``, null if the station reports none, and whether the
    day is ``asked`` for. Returns (station_id, weather_date, anomaly, neighbour_anomaly, neighbours, farthest_km) for each asked day.
    Equal distances go by station id. A task holds one calendar month, at most 31 reports of each station.
    """
    shared = days.sparkSession.sparkContext.broadcast(_station_lists(stations))

    def look_up(table: pa.Table) -> pa.Table:
        ids, points, lists, chords = shared.value
        station = table.column("station_id").fill_null(0).to_numpy()
        place = np.searchsorted(ids, station)
        known = table.column("station_id").is_valid().to_numpy() & np.isin(station, ids)
        day = table.column("weather_date").cast(pa.int32()).to_numpy()
        day = day - day.min()
        reports = known & table.column("anomaly").is_valid().to_numpy()
        have = np.zeros((day.max() + 1, len(ids)), bool)
        value = np.zeros(have.shape)
        have[day[reports], place[reports]] = True
        value[day[reports], place[reports]] = table.column("anomaly").fill_null(0.0).to_numpy()[reports]
        asked = table.column("asked").to_numpy()
        number, mean, far = np.zeros(len(day), np.int32), np.zeros(len(day)), np.zeros(len(day))

        def choose(rows: np.ndarray, others: np.ndarray, away: np.ndarray) -> None:
            at = day[rows, None]
            use = have[at, others] & (others != place[rows, None])
            use &= np.cumsum(use, axis=1) <= k
            number[rows] = use.sum(axis=1)
            mean[rows] = np.where(use, value[at, others], 0).sum(axis=1) / np.maximum(number[rows], 1)
            far[rows] = np.where(use, away, 0).max(axis=1, initial=0)

        rows = np.flatnonzero(asked & known)
        for at in range(0, len(rows), _LOOKUPS):
            part = rows[at:at + _LOOKUPS]
            choose(part, lists[place[part]], chords[place[part]])
        few = rows[number[rows] < k] if len(ids) > LISTED else rows[:0]
        for d in np.unique(day[few]):
            part, present = few[day[few] == d], np.flatnonzero(have[d])
            spots, spot = np.unique(points[place[part]], axis=0, return_inverse=True)
            others, away = nearest_points(points[present], spots, k + 1)
            choose(part, present[others[spot.ravel()]] if len(present) else others[spot.ravel()], away[spot.ravel()])
        none = number[asked] == 0
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(far[asked]) / 2))
        return pa.table([*[table.column(c).filter(pa.array(asked)) for c in (*_DAY, "anomaly")], pa.array(mean[asked], mask=none),
                         pa.array(number[asked]), pa.array(km, mask=none)],
                        [*_DAY, "anomaly", "neighbour_anomaly", "neighbours", "farthest_km"])

    return (days.select(*_DAY, "anomaly", "asked").groupBy(F.trunc("weather_date", "month"))
            .applyInArrow(look_up, "station_id bigint, weather_date date, anomaly double, neighbour_anomaly double, neighbours int, farthest_km double"))


def neighbour_infill(staged: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Missing daily temperatures, estimated as the station's normal plus the mean anomaly of its nearest neighbours.

    One row for each day between a station's known days that has no temperature. The estimate is null where the
    station has no normal for that month, or no other station an anomaly for that day.
    """
    gaps = gap_interpolation(staged).where("interpolated")
    anomalies = temperature_anomalies(staged)
    normals = (anomalies.groupBy("station_id", F.month("weather_date").alias("month"))
               .agg(F.first("normal_temp").alias("normal_temp")))
    days = (gaps.select(*_DAY, F.lit(None).cast("double").alias("anomaly"), F.lit(True).alias("asked"))
            .unionByName(anomalies.select(*_DAY, "anomaly", F.lit(False).alias("asked"))))
    return (nearest_reports(days, stations, k).withColumn("month", F.month("weather_date")).join(normals, ["station_id", "month"], "left")
            .select(*_DAY, (F.col("normal_temp") + F.col("neighbour_anomaly")).alias("temp_celsius"), "neighbours", "farthest_km"))


def cut_into_periods(values: np.ndarray) -> list[int]:
    """Where the periods of a series begin, by the least sum of squared differences from period means plus a penalty each.

    The penalty is 2 s ln(n), with s half the mean squared difference between successive values. Of equal sums the one with
    the fewest periods wins.
    """
    n = len(values)
    if n < 2:
        return [0]
    x = values - values.mean()
    penalty = np.mean(np.diff(x) ** 2) * math.log(n)
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (x, x * x))
    slack = 1e-12 * max(squares[-1], 1e-300)
    total, periods, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start), 0)
        cost = total[:end] + spread + penalty
        best = np.flatnonzero(cost <= cost.min() + slack)
        begin[end] = best[np.argmin(periods[best])]
        total[end], periods[end] = cost[begin[end]], periods[begin[end]] + 1
    cuts, at = [], n
    while at:
        at = int(begin[at])
        cuts.append(at)
    return cuts[::-1]


def sensor_breaks(staged: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Periods of months between which a station's temperatures shift against its neighbours.

    A month's value is the median difference between the station's anomalies and those of its nearest neighbours. A
    station has at most one value per calendar month, so its series is cut in one small task.
    """
    own = temperature_anomalies(staged).withColumn("asked", F.lit(True))
    months = (nearest_reports(own, stations, k).where("neighbours > 0")
              .groupBy("station_id", month_label("weather_date").alias("month"))
              .agg(F.median(F.col("anomaly") - F.col("neighbour_anomaly")).alias("value")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        begins = cut_into_periods(rows["value"].to_numpy())
        ends = [*begins[1:], len(rows)]
        levels = [rows["value"][a:b].mean() for a, b in zip(begins, ends, strict=True)]
        return pd.DataFrame({
            "station_id": rows["station_id"][0], "first_month": rows["month"][begins].to_numpy(),
            "last_month": [rows["month"][b - 1] for b in ends], "months": np.diff([*begins, len(rows)]),
            "level_c": levels, "step_c": pd.array([None, *np.diff(levels)], "Float64")})

    return months.groupBy("station_id").applyInPandas(
        cut, "station_id bigint, first_month string, last_month string, months bigint, level_c double, step_c double")

"""Nearest reporting stations, breaks against them, and spans from summaries, each against a plain version."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cirrus import jobs
from cirrus.functions.geo import EARTH_RADIUS_KM
from cirrus.operators.neighbours import LISTED, cut_into_periods, nearest_reports


def _km(a, b):
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def _near(spark, folder):
    """A function that gives (mean anomaly, number, farthest) of the five nearest reports for a station and day."""
    places = {r.station_id: r for r in jobs.read_stations(spark, folder).collect()}
    days = defaultdict(dict)
    for r in jobs.temperature_anomalies(spark, folder).collect():
        if r.station_id in places:
            days[r.weather_date][r.station_id] = r.anomaly
    away = {(a, b): _km(places[a], places[b]) for a, b in itertools.permutations(places, 2)}

    def near(station, day):
        if station not in places:
            return None, 0, None
        best = sorted((round(away[station, s], 6), s) for s in days[day] if s != station)[:5]
        return (np.mean([days[day][s] for _, s in best]), len(best), best[-1][0]) if best else (None, 0, None)
    return near


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_infill(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    near = _near(spark, folder)
    normal = {(r.station_id, r.weather_date.month): r.normal_temp for r in jobs.temperature_anomalies(spark, folder).collect()}
    rows = jobs.neighbour_infill(spark, folder).collect()
    gaps = {(r.station_id, r.weather_date) for r in jobs.gap_interpolation(spark, folder).where("interpolated").collect()}
    assert len(rows) == len(gaps) and {(r.station_id, r.weather_date) for r in rows} == gaps
    for r in rows:
        anomaly, n, far = near(r.station_id, r.weather_date)
        own = normal.get((r.station_id, r.weather_date.month))
        assert r.neighbours == n and r.farthest_km == (far if far is None else pytest.approx(far, abs=2e-3))
        assert r.temp_celsius == (None if own is None or anomaly is None else pytest.approx(own + anomaly, abs=1e-9))


def test_breaks(spark, data_root):
    folder = f"{data_root}/sf0.001"
    near = _near(spark, folder)
    months = defaultdict(lambda: defaultdict(list))
    for r in jobs.temperature_anomalies(spark, folder).collect():
        anomaly = near(r.station_id, r.weather_date)[0]
        if anomaly is not None:
            months[r.station_id][f"{r.weather_date:%Y-%m}"].append(r.anomaly - anomaly)
    want = {}
    for station, values in months.items():
        names = sorted(values)
        series = np.array([np.median(values[m]) for m in names])
        cuts = [*cut_into_periods(series), len(series)]
        for a, b in itertools.pairwise(cuts):
            want[station, names[a]] = names[b - 1], b - a, series[a:b].mean()
    got = {(r.station_id, r.first_month): r for r in jobs.sensor_breaks(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (last, n, level) in want.items():
        r = got[key]
        assert (r.last_month, r.months) == (last, n) and r.level_c == pytest.approx(level, abs=1e-9)
        assert (r.step_c is None) == (key[1] == min(months[key[0]]))


def test_many_stations_at_one_place(spark):
    """Work grows with the stations, not with the pairs of those that stand close; days on which a whole list is silent are answered too."""
    near, days = 3000, [dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    stations = spark.range(near + 10).selectExpr("id as station_id", f"if(id < {near}, 50D, 50D + (id - {near} + 1) / 10) as lat", "8D as lon")
    reports = spark.range(near + 10).selectExpr("id as station_id", "explode(array(date'2020-01-01', date'2020-01-02')) as weather_date")
    silent = (F.col("weather_date") == days[1]) & (F.col("station_id") < near)
    rows = nearest_reports(reports.select("*", F.when(~silent, F.col("station_id").cast("double")).alias("anomaly"),
                                          F.lit(True).alias("asked")), stations).collect()
    assert near > LISTED and len(rows) == 2 * (near + 10)
    got = {(r.station_id, r.weather_date): r for r in rows}
    assert got[0, days[0]].neighbour_anomaly == 3 and got[7, days[0]].neighbour_anomaly == 2
    assert got[near - 1, days[0]].farthest_km == 0
    for station in (0, near - 1):
        r = got[station, days[1]]
        assert (r.neighbours, r.neighbour_anomaly) == (5, near + 2)
        assert r.farthest_km == pytest.approx(math.radians(0.5) * EARTH_RADIUS_KM, abs=1e-3)
    assert got[near, days[1]].neighbour_anomaly == near + 3


def test_cuts_are_the_best_of_all():
    random = np.random.default_rng(4)
    for n in range(1, 11):
        x = random.normal(size=n) + 3 * (np.arange(n) > n // 2)
        penalty = np.mean(np.diff(x) ** 2) * math.log(n) if n > 1 else 0

        def total(cuts, x=x, penalty=penalty):
            return sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(x, cuts))
        best = min((total(c), len(c), c) for m in range(n) for c in itertools.combinations(range(1, n), m))
        assert cut_into_periods(x) == [0, *best[2]]
    assert cut_into_periods(np.ones(9)) == [0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spans_from_summaries(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    seen = defaultdict(set)
    for r in jobs.staged_observations(spark, folder).collect():
        if r.weather_date and r.weather_condition is not None:
            seen[r.weather_date.year, r.weather_condition.strip().lower()].add(r.station_id)
    years = {y for y, _ in seen}
    want = {}
    for a in range(min(years), max(years) + 1):
        for b in range(a, max(years) + 1):
            for c in {c for _, c in seen}:
                stations = set().union(*(seen.get((y, c), ()) for y in range(a, b + 1)))
                if stations:
                    want[a, b, c] = len(stations)
    got = {(r.from_year, r.to_year, r.condition): r.stations for r in jobs.condition_spread(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())

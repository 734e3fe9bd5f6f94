"""Approximate, learned and graph queries, checked against exact or brute-force answers."""

import itertools
import math

from pyspark.sql import functions as F

from cirrus import jobs
from cirrus.functions.text import normalize_label
from cirrus.operators import staging
from cirrus.sources.tables import read_raw, read_stations


def test_approx_distinct_days_within_two_percent(spark, sf):
    raw = read_raw(spark, sf)
    exact = {r.station_id: r.n for r in raw.groupBy("station_id")
             .agg(F.count_distinct("date").alias("n")).collect()}
    for r in jobs.approx_distinct_days(spark, sf).collect():
        n = exact[r.station_id]
        assert (r.approx_days == 0) if n == 0 else abs(r.approx_days - n) <= 0.02 * n


def test_column_profile_bounds(spark, sf):
    raw = read_raw(spark, sf)
    total = raw.count()
    for r in jobs.raw_column_profile(spark, sf).collect():
        exact = raw.where(F.col(r.column_name).isNotNull()).select(r.column_name).distinct().count()
        assert r.nulls + r.non_nulls == total
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(spark, sf):
    staged = staging.staged_observations(read_raw(spark, sf))
    values = {}
    for r in staged.where("weather_date is not null and temp_celsius is not null").select(
            "station_id", F.date_format("weather_date", "yyyy-MM").alias("m"), "temp_celsius").collect():
        values.setdefault((r.station_id, r.m), []).append(r.temp_celsius)
    for r in jobs.approx_temperature_quantiles(spark, sf).collect():
        vs = values[(r.station_id, r.year_month)]
        assert r.n == len(vs)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * len(vs)
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)


def test_station_networks_match_brute_force(spark, data_root):
    d = f"{data_root}/sf0.1"
    st = [(r.station_id, r.lat, r.lon) for r in read_stations(spark, d).collect()]

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    parent = {s[0]: s[0] for s in st}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(st, 2):
        if km(a, b) <= 25:
            parent[find(a[0])] = find(b[0])
    groups = {}
    for s in st:
        groups.setdefault(find(s[0]), []).append(s[0])
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r.station_id: (r.network_id, r.network_size) for r in jobs.station_networks(spark, d).collect()}
    assert got == expected


def test_condition_classifier_accuracy(spark, sf):
    staged = staging.staged_observations(read_raw(spark, sf))
    pred = jobs.condition_classifier(spark, sf)
    truth = staged.select("station_id", "weather_date", normalize_label("weather_condition").alias("label"))
    scored = pred.join(truth, ["station_id", "weather_date"]).where("label is not null")
    acc = scored.agg(F.avg((F.col("label") == F.col("predicted_condition")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert pred.where(F.col("weather_date") < "2020-01-01").count() == 0


def test_temperature_forecast_error(spark, sf):
    staged = staging.staged_observations(read_raw(spark, sf))
    pred = jobs.temperature_forecast(spark, sf)
    scored = pred.join(staged, ["station_id", "weather_date"]).where(F.col("temp_celsius").between(-80, 60))
    mae = scored.agg(F.avg(F.abs(F.col("temp_celsius") - F.col("predicted_temp")))).first()[0]
    assert mae <= 2.5

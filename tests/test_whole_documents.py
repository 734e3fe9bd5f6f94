"""Whole JSON documents, deep documents, long chains of stations, forecasts without a past, null dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cirrus import jobs
from cirrus.functions.jsonpath import json_kind, parse_whole_json
from cirrus.operators import learning, marts, networks, staging
from cirrus.plans import merge
from cirrus.session import work_folder
from cirrus.sources.responses import body_fields
from cirrus.sources.tables import read_raw, read_stations
from cirrus.streaming import marts as streamed
from tests.compare import diff_rows


def test_only_whole_documents_parse(spark):
    cases = [('{"a":1}', "object"), (' {"a":1}\n', "object"), ("[1]", "array"), ('{"a":1} xyz', None), ('{"a":1}{"b":2}', None),
             ('{"a":1}]', None), ('{"a":1},2', None), ('{"a":1', None), ("", None), (None, None), ('1,"end of text"', None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string").select("t", json_kind(parse_whole_json(F.col("t"))))
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(cases, key=repr)


def test_fields_at_any_depth():
    deep = '{"a":' * 300 + '[12345678901234567890, 1.0, null, {"b": true}]' + "}" * 300
    path = ".".join(["a"] * 300)
    found = body_fields(deep)
    assert found[path + "[]", "integer"] == found[path + "[]", "number"] == found[path + "[].b", "boolean"] == 1
    assert sum(found.values()) == 306
    assert not body_fields('{"a":1} x') and not body_fields("[1]") and not body_fields(None)


def test_long_chain_is_one_network(spark):
    rows = [(i, 10.0 + i * 0.2, 20.0) for i in range(150)] + [(900, -50.0, 0.0)]
    got = {r.station_id: (r.network_id, r.network_size) for r in networks.station_networks(
        spark.createDataFrame(rows, "station_id long, lat double, lon double")).collect()}
    assert got == {i: (0, 150) for i in range(150)} | {900: (900, 1)}


def test_network_medians_leave_out_the_own_reading(spark, sf):
    staged = staging.staged_observations(read_raw(spark, sf))
    network = {r.station_id: r.network_id for r in networks.station_networks(read_stations(spark, sf)).collect()}
    days = {}
    for r in staged.where("weather_date is not null and temp_celsius is not null").collect():
        if r.station_id in network:
            days.setdefault((network[r.station_id], r.weather_date), {})[r.station_id] = r.temp_celsius
    rows = jobs.network_temperature_check(spark, sf).collect()
    assert len(rows) == sum(map(len, days.values()))
    for r in rows:
        others = sorted(t for s, t in days[r.network_id, r.weather_date].items() if s != r.station_id)
        n = len(others)
        assert r.other_stations == n
        assert r.median_others_c == (pytest.approx((others[(n - 1) // 2] + others[n // 2]) / 2) if n else None)


def test_forecast_without_older_days_is_the_mean(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(i), float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "station_id long, weather_date date, temp_celsius double")
    assert learning.temperature_forecast(df).collect()[0].predicted_temp == pytest.approx(3.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("year", [2024, 2025, 2026])
def test_refresh_equals_rebuild_with_null_dates(spark, data_root, folder, year):
    raw = read_raw(spark, f"{data_root}/{folder}")
    before = raw.where(F.col("ingested_at") < F.lit(f"{year}-06-01").cast("timestamp"))
    after = raw.exceptAll(before)
    latest, stats, _ = streamed.month_tables(spark, work_folder(spark, "refresh-test"))
    for batch in (before, after):
        merge.merge_and_follow(latest, batch, merge.station_month(), [(stats, streamed.monthly_stats)])
    want = marts.monthly_stats(staging.enriched_observations(raw))
    assert diff_rows(map(tuple, want.collect()), map(tuple, stats.read().collect())) == ([], [])

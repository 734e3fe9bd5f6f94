"""Jobs on a few made-up rows whose answers are worked out by hand."""

import datetime as dt
import tempfile

from cirrus.operators import backfill, versions
from cirrus.plans import refresh, views
from cirrus.plans.storage import read_current
from cirrus.schemas import RAW_SCHEMA, RESPONSE_SCHEMA
from cirrus.sources import responses

GOOD = '{"data": [{"temp": 1.5, "weather": [{"main": "Rain", "description": "light rain"}]}]}'
DAY = dt.datetime(2024, 1, 1, 9)


def _raw(spark, *rows):
    """Rows of (station, day of January or None, temperature, load time)."""
    return spark.createDataFrame(
        [(s, None if d is None else dt.date(2024, 1, d), 1704067200, t, 80, 1010, 50, 4.0, 90, 0.5, 0.0, "Rain", "rain", at)
         for s, d, t, at in rows], RAW_SCHEMA)


def _landed(spark):
    """Station 1: refused twice on day 1, accepted on day 2. Station 2: no answer on day 1."""
    later = DAY + dt.timedelta(days=1)
    return spark.createDataFrame([
        (10, 1, DAY, 429, None, DAY), (11, 1, DAY, 200, '{"data": []}', later), (12, 1, later, 200, GOOD, later),
        (13, 1, later, 500, None, DAY), (14, 2, DAY, None, None, None)], RESPONSE_SCHEMA)


def test_version_changes_names_what_the_newest_row_revised(spark):
    raw = _raw(spark, (1, 1, 2.0, dt.datetime(2024, 2, 1)), (1, 1, 2.5, dt.datetime(2024, 2, 2)),
               (1, 1, 2.5, dt.datetime(2024, 2, 2)), (1, 2, 3.0, DAY), (1, None, 3.0, DAY), (1, None, 4.0, DAY))
    assert [tuple(r) for r in versions.version_changes(raw).collect()] == [(1, dt.date(2024, 1, 1), 2, ["temp"])]


def test_ranks_run_on_over_load_hours(spark):
    """One station's rows without a date, loaded in five hours, one row twice and one without a load time."""
    loads = [DAY + dt.timedelta(minutes=20 * i) for i in range(13)]
    raw = _raw(spark, *[(1, None, float(i), at) for i, at in enumerate(loads)], (1, None, 0.0, loads[0]), (1, None, 9.0, None))
    got = {(r.dns_rank, r.temp, r.ingested_at) for r in versions.daily_version_rank(raw).collect()}
    ordered = [(float(i), loads[i]) for i in range(12, -1, -1)] + [(0.0, loads[0]), (9.0, None)]
    assert got == {(rank, *row) for rank, row in enumerate(ordered, 1)}


def test_refused_responses_are_counted_by_reason(spark):
    got = {(r.station_id, r.reason, r.responses, r.days) for r in responses.reject_reason_counts(_landed(spark)).collect()}
    assert got == {(1, "http_error", 2, 2), (1, "no_data", 1, 1), (2, "no_response", 1, 1)}


def test_retries_are_days_neither_answered_nor_stored(spark):
    landed = _landed(spark)
    found = backfill.retry_candidates(landed, _raw(spark, (2, 2, 1.0, DAY)))
    day = dt.date(2024, 1, 1)
    assert {tuple(r) for r in found.collect()} == {(1, day, 2, 200, "no_data"), (2, day, 1, None, "no_response")}
    assert [r.station_id for r in backfill.retry_candidates(landed, _raw(spark, (2, 1, 1.0, DAY))).collect()] == [1]


def test_marts_are_stored_with_the_source_tests(spark):
    raw = _raw(spark, (1, 1, 2.0, DAY), (1, 1, 2.5, dt.datetime(2024, 2, 2)), (1, 2, 3.0, DAY))
    warehouse = tempfile.mkdtemp(prefix="marts-")
    tests, counts = refresh.refresh_marts(spark, raw, warehouse)
    assert {r.table_name: r.rows for r in counts.collect()} == {
        "stg_weather_data": 2, "int_winddirection_season": 2, "monthly_stats": 1, "seasonal_stats": 1,
        "weathercondition_permonth": 1, "winddirectioncount_permonth": 1, "rolling_avg": 2}
    assert tests.count() == read_current(spark, f"{warehouse}/source_tests").count() > 0
    assert read_current(spark, f"{warehouse}/monthly_stats").first().avg_temperature_c == 2.75


def test_views_can_be_queried_by_name(spark):
    listing = views.publish_views(spark, _raw(spark, (1, 1, 2.0, DAY), (1, 1, 2.5, dt.datetime(2024, 2, 2))))
    assert listing.count() == 7
    assert spark.sql("select temp_celsius from staging_stg_weather_data").collect() == [(2.5,)]

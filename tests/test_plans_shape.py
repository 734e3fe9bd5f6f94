"""Physical plan properties: pushdown, pruning, no single-partition windows, no Python UDFs."""

import pytest
from pyspark.sql import functions as F

from cirrus import jobs, session
from cirrus.session import SHUFFLE_SETTING, SPLIT_SETTING


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf):
    staged = jobs.staged_observations(spark, sf).where(F.col("weather_date") >= "2020-01-01")
    plan = _plan(staged)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_projection_prunes_scan_columns(spark, sf):
    plan = _plan(jobs.oldest_stored_date(spark, sf))
    assert "ReadSchema: struct<station_id:bigint,date:date>" in plan


@pytest.mark.parametrize("name", ["rolling_means", "calendar_rolling_means", "rain_spells",
                                  "gap_spans", "daily_version_rank", "condition_transitions"])
def test_windows_are_partitioned(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["monthly_stats", "rolling_means", "flatten_responses",
                                  "pending_batch_check", "backfill_batch", "station_coverage"])
def test_no_python_udfs(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "EvalPython" not in plan


def test_tasks_read_small_parts_of_the_log(spark, sf):
    """Aggregates over the log hold all rows that a task reads; a session's own setting stays."""
    spark.conf.unset(SPLIT_SETTING)
    jobs.exact_duplicate_rows(spark, sf)
    assert spark.conf.get(SPLIT_SETTING) == "16777216b"
    spark.conf.set(SPLIT_SETTING, "32m")
    jobs.exact_duplicate_rows(spark, sf)
    assert spark.conf.get(SPLIT_SETTING) == "32m"
    spark.conf.unset(SPLIT_SETTING)


@pytest.mark.parametrize("name", ["enriched_observations", "approx_temperature_quantiles",
                                  "condition_spread", "gap_interpolation", "daily_series_filled",
                                  "calendar_rolling_means"])
def test_larger_tables_are_shuffled_in_more_parts(spark, data_root, monkeypatch, name):
    """What a task holds after a shuffle then doesn't grow with the log; a higher number stays."""
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(session, "PART_BYTES", 4_000)
    try:
        plan = _plan(getattr(jobs, name)(spark, folder))
        parts = int(spark.conf.get(SHUFFLE_SETTING))
        assert parts > 8 and f", {parts})" in plan
        monkeypatch.setattr(session, "PART_BYTES", 8_000)
        jobs.raw_scan(spark, folder)
        assert int(spark.conf.get(SHUFFLE_SETTING)) == parts
    finally:
        spark.conf.unset(SHUFFLE_SETTING)
        spark.conf.unset(SPLIT_SETTING)


def test_runs_are_counted_without_expanding_their_dates(spark, sf):
    """A run may hold a whole history, so its dates are not turned back into rows."""
    plan = _plan(jobs.load_runs(spark, sf))
    assert "Generate explode(dates" not in plan and "Join" not in plan

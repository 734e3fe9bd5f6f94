"""Every query with a reference SQL statement, checked against DuckDB on the same tables.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys).
"""

import pytest

from cirrus import jobs
from cirrus.operators import backfill, climate, coverage, marts, quality, rolling, staging, versions
from cirrus.sources import responses
from tests.compare import assert_same_rows

CASES = {
    "raw_scan": "SELECT * FROM weather_raw",
    "response_scan": responses.RESPONSE_SCAN_SQL,
    "response_status_summary": responses.RESPONSE_STATUS_SUMMARY_SQL,
    "daily_version_rank": versions.DAILY_VERSION_RANK_SQL,
    "exact_duplicate_rows": versions.EXACT_DUPLICATE_ROWS_SQL,
    "observation_history": versions.OBSERVATION_HISTORY_SQL,
    "instants_per_day": versions.INSTANTS_PER_DAY_SQL,
    "raw_compaction": versions.RAW_COMPACTION_SQL,
    "staged_observations": staging.STAGED_OBSERVATIONS_SQL,
    "staged_export": staging.STAGED_OBSERVATIONS_SQL,
    "monthly_stats": marts.MONTHLY_STATS_SQL,
    "seasonal_stats": marts.SEASONAL_STATS_SQL,
    "condition_counts": marts.CONDITION_COUNTS_SQL,
    "wind_counts": marts.WIND_COUNTS_SQL,
    "rolling_means": rolling.ROLLING_MEANS_SQL,
    "calendar_rolling_means": rolling.CALENDAR_ROLLING_MEANS_SQL,
    "not_null_violations": quality.NOT_NULL_VIOLATIONS_SQL,
    "unique_violations": quality.UNIQUE_VIOLATIONS_SQL,
    "source_tests": quality.SOURCE_TESTS_SQL,
    "station_coverage": coverage.STATION_COVERAGE_SQL,
    "missing_days": coverage.MISSING_DAYS_SQL,
    "gap_spans": coverage.GAP_SPANS_SQL,
    "monthly_completeness": coverage.MONTHLY_COMPLETENESS_SQL,
    "daily_series_filled": coverage.DAILY_SERIES_FILLED_SQL,
    "gap_interpolation": coverage.GAP_INTERPOLATION_SQL,
    "climatology_normals": climate.CLIMATOLOGY_NORMALS_SQL,
    "temperature_anomalies": climate.TEMPERATURE_ANOMALIES_SQL,
    "temperature_trends": climate.TEMPERATURE_TRENDS_SQL,
    "station_daily_extremes": climate.STATION_DAILY_EXTREMES_SQL,
    "year_over_year_monthly": climate.YEAR_OVER_YEAR_MONTHLY_SQL,
    "wind_rose": climate.WIND_ROSE_SQL,
    "condition_transitions": climate.CONDITION_TRANSITIONS_SQL,
    "condition_vocabulary": climate.CONDITION_VOCABULARY_SQL,
    "top_wettest_days": climate.TOP_WETTEST_DAYS_SQL,
    "rain_spells": climate.RAIN_SPELLS_SQL,
    "country_monthly_stats": climate.COUNTRY_MONTHLY_STATS_SQL,
    "oldest_stored_date": backfill.OLDEST_STORED_DATE_SQL,
    "backfill_cursor": backfill.BACKFILL_CURSOR_SQL,
    "backfill_calendar": backfill.BACKFILL_CALENDAR_SQL,
    "backfill_progress": backfill.BACKFILL_PROGRESS_SQL,
    "streaming_latest_per_day": staging.STAGED_OBSERVATIONS_SQL,
    "streaming_monthly_stats": marts.MONTHLY_STATS_SQL,
    "streaming_condition_counts": marts.CONDITION_COUNTS_SQL,
    "streaming_rain_spells": climate.RAIN_SPELLS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir,
                     enriched=jobs.enriched_observations(spark, data_dir))

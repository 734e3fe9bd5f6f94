"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every function reads the tables it needs with their declared schemas, composes the
operators of the package into one lazy plan and returns the result DataFrame; nothing is
collected. Jobs that keep state (appends, merges, exports, streams) write below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.calendar import utc_date
from cirrus.operators import (
    backfill, climate, coverage, learning, loads, marts, neighbours, networks, quality, reports, return_levels, rolling,
    staging, versions,
)
from cirrus.sources import records, responses
from cirrus.plans import campaign, export, loading, refresh, spread, views
from cirrus.plans.storage import ObservationLog
from cirrus.schemas import RAW_SCHEMA, STAGED_COLUMNS
from cirrus.session import work_folder
from cirrus.sources.tables import (
    landing_glob, read_pending, read_raw, read_responses, read_stations, table_path,
)
from cirrus.streaming import ingest
from cirrus.streaming import marts as streamed

# Run clock used when a job is not given one: the instant the jobs treat as "now".
DEFAULT_NOW = backfill.DEFAULT_NOW


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.enriched_observations(read_raw(spark, data_dir))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_observations(read_raw(spark, data_dir))


def _staged_once(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The staged rows, or some of their columns, stored for a job that reads them several times."""
    return loading.stored(spark, _staged(spark, data_dir).select(*columns or "*"), f"{work_folder(spark, name)}/staged")


def _cursor(spark: SparkSession, data_dir: str, now) -> DataFrame:
    return backfill.backfill_cursor(read_stations(spark, data_dir), read_raw(spark, data_dir), now)


# --- scans -------------------------------------------------------------------------

def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the observation log, as declared."""
    return read_raw(spark, data_dir)


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response with the UTC date of its requested instant."""
    r = read_responses(spark, data_dir)
    return r.select("response_id", "station_id", "target_ts",
                    utc_date("target_ts").alias("target_date"),
                    "http_status", "body", "received_at")


# --- staging and versions ----------------------------------------------------------

def daily_version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.daily_version_rank(read_raw(spark, data_dir))


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_observations(read_raw(spark, data_dir))


def enriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.exact_duplicate_rows(read_raw(spark, data_dir))


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.version_changes(read_raw(spark, data_dir))


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state a station-day has had, with the period it was the current one."""
    return versions.observation_history(read_raw(spark, data_dir))


def instants_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.instants_per_day(read_raw(spark, data_dir))


# --- marts -------------------------------------------------------------------------

def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_stats(_enriched(spark, data_dir))


def seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.seasonal_stats(_enriched(spark, data_dir))


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.condition_counts(_enriched(spark, data_dir))


def wind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.wind_counts(_enriched(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_means(_enriched(spark, data_dir))


def calendar_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.calendar_rolling_means(staging.staged_observations(read_raw(spark, data_dir)))


# --- checks ------------------------------------------------------------------------

def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_violations(read_raw(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_violations(read_raw(spark, data_dir))


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_tests(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_column_profile(read_raw(spark, data_dir))


# --- responses and records ---------------------------------------------------------

def flatten_responses(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Accepted landed responses as typed observation rows, keyed by response."""
    return responses.flatten_responses(read_responses(spark, data_dir), now)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.rejected_responses(read_responses(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.reject_reason_counts(read_responses(spark, data_dir))


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.response_status_summary(read_responses(spark, data_dir))


def body_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.body_field_profile(read_responses(spark, data_dir))


def pending_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.pending_batch_check(read_pending(spark, data_dir))


# --- backfill ----------------------------------------------------------------------

def oldest_stored_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.oldest_stored_date(read_raw(spark, data_dir))


def backfill_cursor(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return _cursor(spark, data_dir, now)


def backfill_calendar(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return backfill.backfill_calendar(_cursor(spark, data_dir, now))


def backfill_progress(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return backfill.backfill_progress(_cursor(spark, data_dir, now))


def backfill_batch(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    calendar = backfill.backfill_calendar(_cursor(spark, data_dir, now))
    return backfill.backfill_batch(calendar, read_responses(spark, data_dir), now)


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.retry_candidates(read_responses(spark, data_dir), read_raw(spark, data_dir))


# --- coverage ----------------------------------------------------------------------

def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.station_coverage(read_raw(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.missing_days(read_raw(spark, data_dir))


def gap_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.gap_spans(read_raw(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.monthly_completeness(read_raw(spark, data_dir))


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.daily_series_filled(_staged(spark, data_dir))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.gap_interpolation(_staged(spark, data_dir))


# --- climate -----------------------------------------------------------------------

def climatology_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.climatology_normals(_staged(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_anomalies(_staged(spark, data_dir))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_trends(_staged(spark, data_dir))


def station_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.station_daily_extremes(_staged(spark, data_dir))


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.year_over_year_monthly(_staged(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wind_rose(_enriched(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.condition_transitions(_staged(spark, data_dir))


def condition_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.condition_vocabulary(read_raw(spark, data_dir))


def top_wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.top_wettest_days(_staged(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.rain_spells(_staged(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.approx_temperature_quantiles(_staged(spark, data_dir))


def approx_distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.approx_distinct_days(read_raw(spark, data_dir))


def country_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_monthly_stats(_staged(spark, data_dir), read_stations(spark, data_dir))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.station_networks(read_stations(spark, data_dir))


def network_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.network_temperature_check(_staged(spark, data_dir), read_stations(spark, data_dir))


def condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.condition_classifier(_staged(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.temperature_forecast(_staged_once(
        spark, data_dir, "temperature_forecast", "station_id", "weather_date", "temp_celsius"))


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged_once(spark, data_dir, "station_clusters", "station_id", "weather_date", "temp_celsius", "rain_mm")
    return learning.station_clusters(staged, read_stations(spark, data_dir))


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_runs(read_raw(spark, data_dir))


def monthly_reports_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_reports_as_of(read_raw(spark, data_dir))


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_levels.rain_return_levels(_staged(spark, data_dir))


def neighbour_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    known = _staged_once(spark, data_dir, "neighbour_infill", "station_id", "weather_date", "temp_celsius")
    return neighbours.neighbour_infill(known, read_stations(spark, data_dir))


def sensor_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.sensor_breaks(_staged(spark, data_dir), read_stations(spark, data_dir))


# --- plans that write --------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str, work: str) -> ObservationLog:
    """The observation log: the stored table plus batches committed by this library."""
    return ObservationLog(spark, f"{work}/weather_raw", RAW_SCHEMA,
                          base_paths=[table_path(data_dir, "weather_raw")])


def typed_json_load(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load every fully valid landed file into the log; returns the loaded typed rows.

    A second call on the same ``state`` folder loads only files that have landed since.
    """
    state = state or work_folder(spark, "typed_json_load")
    result = loading.load_pending_files(spark, read_pending(spark, data_dir), _log(spark, data_dir, state),
                                        f"{state}/runs/{uuid.uuid4().hex[:12]}")
    return result.rows


def backfill_run(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, state: str | None = None) -> DataFrame:
    """One backfill run for every station, appended to the log; per-station report.

    A second run on the same ``state`` folder continues where the first one ended.
    """
    state = state or work_folder(spark, "backfill_run")
    return loading.run_backfill(spark, read_stations(spark, data_dir), _log(spark, data_dir, state),
                                read_responses(spark, data_dir), state, now).report


def load_and_report(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, state: str | None = None) -> DataFrame:
    """All landed responses and record files appended to the log; monthly statistics of the new log."""
    state = state or work_folder(spark, "load_and_report")
    log = _log(spark, data_dir, state)
    loading.load_landed(spark, read_responses(spark, data_dir), read_pending(spark, data_dir), log, state, now)
    return marts.monthly_stats(staging.enriched_observations(log.read()))


def backfill_campaign(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Backfill runs repeated until nothing older can be had, with the staged days as the service's answers."""
    return campaign.run_campaign(spark, _staged_once(spark, data_dir, "backfill_campaign"),
                                 state or work_folder(spark, "backfill_campaign"))


def condition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that saw each condition in every span of years, answered from monthly summaries stored first."""
    summaries = f"{work_folder(spark, 'condition_spread')}/summaries"
    spread.store_summaries(spark, _staged(spark, data_dir), summaries)
    return spread.condition_spread(spark, summaries)


def layered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven views over the log and list them."""
    return views.publish_views(spark, read_raw(spark, data_dir))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source tests, then the seven tables rebuilt from one snapshot; row counts."""
    work = work_folder(spark, "refresh_marts")
    _, counts = refresh.refresh_marts(spark, read_raw(spark, data_dir), f"{work}/warehouse")
    return counts


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rewritten without exact repeats, published as a new version."""
    work = work_folder(spark, "raw_compaction")
    return export.compact_log(spark, read_raw(spark, data_dir), f"{work}/weather_raw")


def staged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows exported by station and year, read back from the folder."""
    work = work_folder(spark, "staged_export")
    staged = _staged(spark, data_dir)
    export.export_staged(staged, f"{work}/staged")
    return export.read_export(spark, f"{work}/staged", staged.schema).select(*STAGED_COLUMNS)


# --- streams -----------------------------------------------------------------------

# Each stream keeps its tables and its checkpoint in ``state``, by default a new folder. A later
# call with the same folder reads only what has landed since.

def _ingest(spark: SparkSession, data_dir: str, work: str):
    log = ingest.response_log(spark, f"{work}/weather_raw")
    quarantine = loading.quarantine_log(spark, f"{work}/quarantine")
    ingest.ingest_responses(spark, landing_glob(data_dir, "responses"), log, quarantine,
                            f"{work}/checkpoint")
    return log, quarantine


def streaming_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Responses streamed into the log; returns the appended observation rows."""
    log, _ = _ingest(spark, data_dir, state or work_folder(spark, "streaming_ingest"))
    return log.read()


def streaming_rejects(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Responses streamed through the quarantine; returns the refused ones."""
    _, quarantine = _ingest(spark, data_dir, state or work_folder(spark, "streaming_rejects"))
    return quarantine.read().select("response_id", "station_id", "target_ts", "http_status", "reason")


def streaming_pending_load(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Record files streamed into the log, all or nothing per file; loaded rows."""
    state = state or work_folder(spark, "streaming_pending_load")
    log = ingest.response_log(spark, f"{state}/weather_raw")
    loaded = ingest.ddl_log(spark, f"{state}/loaded", ingest.LOADED_DDL)
    refused = ingest.ddl_log(spark, f"{state}/refused", ingest.REFUSED_DDL)
    ingest.load_record_files(spark, landing_glob(data_dir, "pending_records"), log, loaded, refused,
                             f"{state}/checkpoint")
    return loaded.read()


def streaming_latest_per_day(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The log streamed into a latest-per-day table; returns it with staged names."""
    table = streamed.keep_latest_per_day(spark, landing_glob(data_dir, "weather_raw"),
                                         state or work_folder(spark, "streaming_latest_per_day"))
    return table.read_staged()


def streaming_monthly_stats(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    stats, _ = streamed.keep_month_marts(spark, landing_glob(data_dir, "weather_raw"),
                                         state or work_folder(spark, "streaming_monthly_stats"))
    return stats.read().orderBy(F.col("year_month").desc_nulls_last())


def streaming_condition_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    _, counts = streamed.keep_month_marts(spark, landing_glob(data_dir, "weather_raw"),
                                          state or work_folder(spark, "streaming_condition_counts"))
    return counts.read()


def streaming_rain_spells(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return streamed.keep_rain_spells(spark, landing_glob(data_dir, "weather_raw"),
                                     state or work_folder(spark, "streaming_rain_spells")).read()


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]

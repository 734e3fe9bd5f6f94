"""Loading plans: typed JSON files and backfill runs appended to the observation log."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import backfill, quality
from cirrus.plans.storage import ObservationLog
from cirrus.schemas import RAW_ALL_COLUMNS
from cirrus.sources.records import load_records
from cirrus.sources.responses import flatten, parse_responses


QUARANTINE_DDL = ("response_id bigint, station_id bigint, target_ts timestamp, "
                  "http_status int, reason string, body string, received_at timestamp")


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that all later steps see the same rows."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class LoadResult:
    rows: DataFrame          # what was loaded (read back from the committed batch)
    report: DataFrame        # per-file or per-station report
    rows_written: int        # rows the append actually committed


#: Logged rows name the record file or response they came from, so that it isn't loaded again.
ORIGIN_DDL = "batch_id bigint, response_id bigint"
ORIGIN = ("batch_id", "response_id")


def not_loaded(landed: DataFrame, log: ObservationLog, key: str) -> DataFrame:
    """Landings that no row of the log came from; ``key`` is one of ``ORIGIN``."""
    known = log.read(ORIGIN_DDL).where(F.col(key).isNotNull()).select(key).distinct()
    return landed.join(known, key, "left_anti").select(*landed.columns)


def load_pending_files(spark: SparkSession, records: DataFrame, log: ObservationLog,
                       work_dir: str) -> LoadResult:
    """Validate landed record files that the log doesn't hold yet, append every loadable one in one commit.

    Files holding any invalid line load nothing and are reported with their first invalid
    line. The typed rows and the report are stored in ``work_dir``.
    """
    rows, verdict = load_records(not_loaded(records, log, "batch_id"))
    typed = stored(spark, rows, f"{work_dir}/typed")
    report = stored(spark, verdict, f"{work_dir}/files")
    written = log.append(typed.select(*RAW_ALL_COLUMNS, "batch_id"), extra=("batch_id",))
    return LoadResult(typed, report, written)


def quarantine_log(spark: SparkSession, root: str) -> ObservationLog:
    """Refused responses, whole, with the reason."""
    return ObservationLog(spark, root, spark.createDataFrame([], QUARANTINE_DDL).schema)


def refused_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "station_id", "target_ts", "http_status", "reason", "body", "received_at")


def quarantine_new(parsed: DataFrame, quarantine: ObservationLog) -> None:
    """Store the refused responses that are not in quarantine yet, so repeating a run adds none twice."""
    known = quarantine.read().select("response_id").distinct()
    quarantine.append(refused_responses(parsed).join(known, "response_id", "left_anti")
                      .select(*quarantine.schema.fieldNames()))


def run_backfill(spark: SparkSession, stations: DataFrame, log: ObservationLog,
                 responses: DataFrame, state: str, now,
                 floor=backfill.FLOOR, max_days: int = backfill.MAX_DAYS) -> LoadResult:
    """One backfill run for every station.

    Plans each station's days from the log alone, takes the landed responses for them,
    quarantines the refused ones with their reason, appends the accepted rows to the log
    in one commit (an empty batch commits nothing) and reports per station. The log, the
    quarantine and the reports lie below ``state``: the next run there continues further back.
    A run stopped before its commit leaves the log unchanged and can be repeated.
    """
    run = f"{state}/runs/{uuid.uuid4().hex[:12]}"
    cursor = stored(spark, backfill.backfill_cursor(stations, log.read(), now), f"{run}/cursor")
    parsed = backfill.planned_responses(backfill.backfill_calendar(cursor, floor, max_days), responses).persist()
    report = stored(spark, backfill.backfill_report(cursor, parsed, floor, max_days), f"{run}/report")
    batch = stored(spark, backfill.accepted_rows(parsed, now).select(*RAW_ALL_COLUMNS), f"{run}/rows")
    quarantine_new(parsed, quarantine_log(spark, f"{state}/quarantine"))
    parsed.unpersist()
    written = log.append(batch)
    return LoadResult(batch, report, written)


def load_landed(spark: SparkSession, responses: DataFrame, records: DataFrame, log: ObservationLog,
                state: str, now) -> LoadResult:
    """Append what has landed since the last call, accepted responses and valid record files, in one commit.

    Refused responses go to the quarantine below ``state``; the verdict on each record file, the
    rows written per source and the source tests of the new log are stored below it as well.
    The report gives the rows per source.
    """
    run = f"{state}/runs/{uuid.uuid4().hex[:12]}"
    parsed = parse_responses(not_loaded(responses, log, "response_id")).persist()
    rows, verdict = load_records(not_loaded(records, log, "batch_id"))
    landed = (flatten(parsed, now).select(*RAW_ALL_COLUMNS, "response_id", F.lit("responses").alias("source"))
              .unionByName(rows.select(*RAW_ALL_COLUMNS, "batch_id", F.lit("record files").alias("source")),
                           allowMissingColumns=True))
    batch = stored(spark, landed, f"{run}/rows")
    stored(spark, verdict, f"{run}/files")
    quarantine_new(parsed, quarantine_log(spark, f"{state}/quarantine"))
    parsed.unpersist()
    written = log.append(batch.select(*RAW_ALL_COLUMNS, *ORIGIN), extra=ORIGIN)
    report = stored(spark, batch.groupBy("source").agg(F.count(F.lit(1)).alias("rows_written")), f"{run}/sources")
    stored(spark, quality.source_tests(log.read()), f"{run}/source_tests")
    return LoadResult(batch, report, written)

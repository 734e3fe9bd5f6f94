"""Landed responses and record files, ingested continuously.

* ``ingest_responses``: accepted responses are flattened and appended to the observation
  log; refused ones go to a quarantine table with their reason and body.
* ``load_record_files``: landed files of flat records, all or nothing per file.

Each epoch commits under its own id, so a replayed epoch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.plans.loading import refused_responses
from cirrus.plans.storage import ObservationLog
from cirrus.schemas import PENDING_SCHEMA, RAW_ALL_COLUMNS, RAW_SCHEMA, RESPONSE_SCHEMA
from cirrus.sources.records import load_records
from cirrus.sources.responses import flatten, parse_responses
from cirrus.streaming.common import file_stream, run_available

def ingest_responses(spark: SparkSession, responses_path: str, log: ObservationLog,
                     quarantine: ObservationLog, checkpoint: str) -> None:
    """Flatten and append accepted responses; quarantine refused ones; resumable."""
    def handle(batch: DataFrame, epoch: str) -> None:
        parsed = parse_responses(batch).persist()
        rows = flatten(parsed, F.current_timestamp()).select(*RAW_ALL_COLUMNS)
        log.append_once(rows, epoch)
        quarantine.append_once(refused_responses(parsed), epoch)
        parsed.unpersist()

    run_available(file_stream(spark, responses_path, RESPONSE_SCHEMA), handle, checkpoint,
                  "ingest_responses")


def response_log(spark: SparkSession, root: str) -> ObservationLog:
    return ObservationLog(spark, root, RAW_SCHEMA)


LOADED_DDL = ("batch_id bigint, line_no int, station_id bigint, date date, timestamp bigint, "
              "temp double, humidity bigint, pressure bigint, cloudiness bigint, wind_speed double, "
              "wind_deg bigint, rain_1h double, snow_1h double, weather_main string, "
              "weather_description string, ingested_at timestamp")
REFUSED_DDL = ("batch_id bigint, station_id bigint, lines bigint, invalid_lines bigint, "
               "first_invalid_line int, reason string, loadable boolean")


def load_record_files(spark: SparkSession, records_path: str, log: ObservationLog,
                      loaded: ObservationLog, refused: ObservationLog, checkpoint: str) -> None:
    """Load each arriving file once: valid files to the log, refused files reported.

    A file arrives whole, so all of its lines are in one micro-batch and the
    per-file verdict is taken inside the epoch.
    """
    def handle(batch: DataFrame, epoch: str) -> None:
        rows, verdict = load_records(batch)
        rows = rows.persist()
        loaded.append_once(rows, epoch)
        log.append_once(rows.select(*RAW_ALL_COLUMNS), epoch)
        refused.append_once(verdict.where(~F.col("loadable")), epoch)
        rows.unpersist()

    run_available(file_stream(spark, records_path, PENDING_SCHEMA), handle, checkpoint,
                  "load_record_files")


def ddl_log(spark: SparkSession, root: str, ddl: str) -> ObservationLog:
    return ObservationLog(spark, root, spark.createDataFrame([], ddl).schema)

"""Shared stream plumbing: file sources and the run loop."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cirrus.session import read_in_small_parts, use_utc


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, read with the declared schema."""
    read_in_small_parts(use_utc(spark))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, str], None],
                  checkpoint: str, name: str) -> None:
    """Process everything available now through ``handle`` and stop.

    The checkpoint records finished epochs and source offsets, so running again later
    picks up only files that arrived since. ``handle`` gets each micro-batch with an id that
    is the same when the epoch is replayed after a stop, and differs from those of any other
    checkpoint. It must do no harm when repeated.
    """
    query_id: Future[str] = Future()

    def handle_epoch(batch: DataFrame, epoch: int) -> None:
        handle(batch, f"{query_id.result()}-{epoch:010d}")

    query = (stream.writeStream.queryName(name)
             .foreachBatch(handle_epoch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query_id.set_result(str(query.id))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")

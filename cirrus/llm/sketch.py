"""Bounded counts of hashed items over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import parts, shuffles_removed

#: Counters of the table, whatever the size of the corpus: four megabytes for each task and the driver.
COUNTERS = 1 << 20
_CHUNK = 1 << 14


def slots(hashes: np.ndarray) -> np.ndarray:
    """The counter that each hash belongs to."""
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def corpus_counts(df: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Occurrences per counter of all items that ``hashes`` finds in ``column``.

    Every row is counted. Items share counters, so an item's own count is at most its counter's.
    Tasks send their tables in chunks, which are added up in passing; the sum has a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in parts(batch):
                total += np.bincount(slots(hashes(part.column(0))), minlength=COUNTERS)
        yield from _chunks(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(data.as_buffer(), np.uint32)
                sums[chunk] = sums.get(chunk, 0) + values.astype(np.int64)
        for chunk, values in sums.items():
            yield _row(chunk, values)

    kind = "chunk int, counts binary"
    table = np.zeros(COUNTERS, np.int64)
    summed = df.select(F.col(column)).mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind)
    with shuffles_removed(df.sparkSession):
        rows = summed.collect()
    for row in rows:
        table[row.chunk * _CHUNK:(row.chunk + 1) * _CHUNK] = np.frombuffer(row.counts, np.uint32)
    return table


def _row(chunk: int, values: np.ndarray) -> pa.RecordBatch:
    data = np.minimum(values, 2**32 - 1).astype(np.uint32).tobytes()
    return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([data], pa.binary())],
                                      names=["chunk", "counts"])


def _chunks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, COUNTERS, _CHUNK):
        if total[at:at + _CHUNK].any():
            yield _row(at // _CHUNK, total[at:at + _CHUNK])

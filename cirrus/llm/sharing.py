"""Groups of rows that share a signature, found in one sorted pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sharing_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows whose ``signature`` at least one other row has, each with the group's first row.

    All columns are long and hold no nulls; ``signature`` is the first. Within a signature rows are sorted by ``order``,
    and the columns of the first are added as ``first_<name>``. Rows are streamed, so a group of
    any size needs no more memory than a batch.
    """
    names = rows.columns
    added = [f"first_{c}" for c in names[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, len(names)), np.int64)  # the last row: whether one follows isn't known yet
        first, joined = held, False  # first row of its group, and whether another came before it

        def made(own: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
            columns = [*own.T, *firsts[:, 1:].T]
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                              names=names + added)

        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            table = np.concatenate([held, new])
            if len(table) == 0:
                continue
            same = table[1:, 0] == table[:-1, 0]
            begins = np.append(True, ~same)
            firsts = table[np.maximum.accumulate(np.where(begins, np.arange(len(table)), 0))]
            if len(held):
                firsts[:len(table) if same.all() else int(np.argmin(same)) + 1] = first
            keep = np.append(same, False)
            keep[1:] |= same
            keep[0] |= joined and len(held) > 0
            last = keep[-1]
            keep[-1] = False
            if keep.any():
                yield made(table[keep], firsts[keep])
            held, first, joined = table[-1:], firsts[-1:], bool(last)
        if len(held) and joined:
            yield made(held, first)

    kind = ", ".join(f"`{c}` bigint" for c in names + added)
    return rows.repartition("signature").sortWithinPartitions("signature", *order).mapInArrow(run, kind)

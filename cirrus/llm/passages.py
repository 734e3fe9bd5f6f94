"""Removing passages that repeat earlier ones, by rolling hashes of every window of words.

Every run of ``width`` words gets a Rabin-Karp hash: a polynomial over the hashes of its words, taken as a
difference of running sums, so that a window costs the same whatever its width. Spark brings equal windows
together; all but the earliest are repeats. The repeats of a document merge into maximal intervals of words,
which are cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import append_columns, parts, settle
from cirrus.llm.hashing import hash_words, mix, text_buffers, word_starts

_LAST = 2**63 - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each run of ``width`` words within one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = bounds[:-1][text] + start
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64))
    return mix((sums[first + width] - sums[first]) * _powers(_INVERSE, len(words))[first]), text, start


def _repeats(doc: np.ndarray, start: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which rows have another place than the first of their group; ``begins`` marks the groups' first rows."""
    first = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
    return (doc != doc[first]) | (start != start[first])


def _covering(places: np.ndarray, doc: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """As few of the given windows as cover the same words: of each run of neighbours every ``width``-th and the last.

    ``places`` are ascending positions in ``doc`` and ``start``, which hold each text's windows in order.
    """
    begins = np.append(True, (np.diff(start[places]) != 1) | (np.diff(doc[places]) != 0))[:len(places)]
    at = np.arange(len(places))
    since = at - np.maximum.accumulate(np.where(begins, at, 0))
    return places[(since % width == 0) | np.append(begins[1:], True)[:len(places)]]


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """One row for each window, with its hash as signature.

    Where a few megabytes of text hold equal windows, all but the earliest are known to be repeats. So that a passage
    found everywhere doesn't fill one task later, these go by their document instead, with ``-1 - start``, and only as
    many of them as cover the same words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                hashes, text, start = window_hashes(*hash_words(*text_buffers(part.column(1)), cased=True), width)
                doc = part.column(0).to_numpy(zero_copy_only=False)[text]
                if len(doc) and np.any(doc[1:] < doc[:-1]):
                    order = np.argsort(doc, kind="stable")
                    hashes, doc, start = hashes[order], doc[order], start[order]
                order = np.argsort(hashes, kind="stable")
                sorted_hashes = hashes[order]
                begins = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[:len(order)]
                known = np.sort(order[_repeats(doc[order], start[order], begins)])
                kept = np.ones(len(order), bool)
                kept[known] = False
                known = _covering(known, doc, start, width)
                kept[known] = True
                hashes[known] = mix(doc[known].view(np.uint64))
                start[known] = -1 - start[known]
                hashes, doc, start = hashes[kept], doc[kept], start[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(hashes.view(np.int64)), pa.array(start.astype(np.int32))],
                    names=["doc", "signature", "start"])
    # Neighbouring windows differ in signature and start only; side by side, the two compress best.
    return docs.mapInArrow(run, "doc bigint, signature bigint, start int")


def _later(windows: DataFrame) -> DataFrame:
    """(doc, start) of every window that an equal one precedes. Rows are streamed in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = [np.empty(0, np.int64)] * 3  # the first window of the last group seen
        for batch in batches:
            doc, signature, start = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            known = start < 0
            signature, doc_new, start_new = (
                np.append(f, c[~known]) for f, c in zip(first, (signature, doc, start), strict=True))
            begins = np.append(True, signature[1:] != signature[:-1])[:len(signature)]
            use = _repeats(doc_new, start_new, begins)
            if len(begins):
                at = np.flatnonzero(begins)[-1:]
                first = [signature[at], doc_new[at], start_new[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(doc_new[use], doc[known])),
                 pa.array(np.append(start_new[use], -1 - start[known]).astype(np.int32))], names=["doc", "start"])
    return (windows.repartition("signature").sortWithinPartitions("signature", "doc", "start")
            .mapInArrow(run, "doc bigint, start int"))


def _intervals(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the maximal intervals that the windows cover, and the words after their ends."""
    starts = np.unique(starts)
    gaps = np.flatnonzero(np.diff(starts) > width)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + width


def drop_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """``df`` without the passages that repeat earlier ones; adds ``n_words`` and ``passages``.

    A word goes if a run of ``width`` words that covers it also starts earlier: in a text with a smaller
    whole-number ``key`` (null last), or earlier in the same text. Runs are judged on the texts as given, not
    on what is left of them. Words are parted by ASCII white space and compared as they are. ``passages`` holds
    the removed intervals as (first, end) word numbers from 0, the end not included; each is cut out with
    the white space after it. ``n_words`` counts the words before. Texts of fewer than ``width`` words stay as they are; a
    null text stays null, with 0 words. Rows with equal keys are one text where their words agree, so repeated
    rows stay alike. Other columns pass through, but for those named like the two new ones.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(_LAST))
    windows = _windows(df.select(place.alias("doc"), F.col(text).alias("text")), width)
    repeats = settle(_later(windows).groupBy("doc").agg(F.collect_set("start").alias("starts")), "repeated-windows")
    kept = [c for c in df.columns if c.lower() not in ("n_words", "passages")]
    rows = df.select(F.struct(*kept).alias("row"), F.col(text).alias("text"), place.alias("doc"))

    def build():
        def cut(texts: pa.Array, repeated: pa.Array) -> list:
            data, offsets = text_buffers(texts)
            words = word_starts(data, offsets)
            bounds = np.searchsorted(words, offsets)
            out, spans = texts.to_pylist(), []
            for i, starts in enumerate(repeated):
                found = []
                if starts.is_valid:
                    first, end = _intervals(starts.values.to_numpy(), width)
                    own = np.append(words[bounds[i]:bounds[i + 1]], offsets[i + 1])
                    edges = np.concatenate([[offsets[i]], np.column_stack([own[first], own[end]]).ravel(), [offsets[i + 1]]])
                    out[i] = b"".join(data[a:b].tobytes() for a, b in edges.reshape(-1, 2)).decode()
                    found = [{"first": a, "end": b} for a, b in zip(first.tolist(), end.tolist(), strict=True)]
                spans.append(found)
            return [pa.array(out, pa.string()), pa.array(np.diff(bounds)),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))]
        return cut

    made = append_columns(rows.join(repeats, "doc", "left"), ["text", "starts"],
                          "text string, n_words bigint, passages array<struct<first: int, end: int>>", build)
    return made.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in kept],
                       "n_words", "passages")

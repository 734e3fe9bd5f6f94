"""Removing lines that repeat earlier ones, by an exact set-similarity join.

A line's tokens are its word shingles. All tokens have one order, rarest first by bounded corpus
counts. If two lines are similar enough, the first ``n - ceil(t * n) + 1`` tokens of each share
one (prefix filter); the sizes of the sets and the places of the common token bound how much they
can share (length and positional filter); and what remains is verified on the lines themselves.

Lines that share a token are first compared with the earliest of them, which settles copies and
near copies at one comparison each. Only lines that this leaves are compared with all other
earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm import sketch
from cirrus.llm.batches import append_columns, parts, set_aside, settle
from cirrus.llm.hashing import hash_shingles, hash_words, mix, text_buffers
from cirrus.llm.sharing import sharing_rows

_PLACE = "doc bigint, line bigint"
_LAST = 2**63 - 1


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte bounds of all lines, and for each line its text and its number there from 0."""
    breaks = np.flatnonzero(data[offsets[0]:offsets[-1]] == 10) + offsets[0]
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, owner))
    owner, starts = owner[order], starts[order]
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return np.append(starts, offsets[-1]), owner, number


def _token_order(line: np.ndarray, count: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Order of tokens by line, count and hash.

    Line, count and as much of the hash as there is room for are sorted as one number, which takes a fraction
    of the time. Should unlike tokens agree in it, all three are compared.
    """
    if not len(tokens):
        return np.empty(0, np.int64)
    high = 64 - int(line.max()).bit_length()
    low = high - int(count.max()).bit_length()
    if 0 < low < 64:
        packed = tokens >> np.uint64(64 - low) | count.astype(np.uint64) << np.uint64(low)
        if high < 64:
            packed |= line.astype(np.uint64) << np.uint64(high)
        order = np.argsort(packed)
        packed, sorted_tokens = packed[order], tokens[order]
        if not ((packed[1:] == packed[:-1]) & (sorted_tokens[1:] != sorted_tokens[:-1])).any():
            return order
    return np.lexsort((tokens, count, line))


def _distinct_tokens(line: np.ndarray, tokens: np.ndarray,
                     counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's distinct tokens in order, the line of each, and the lines of those left out as repeats."""
    order = _token_order(line, np.zeros(len(tokens), np.uint32) if counts is None else counts[sketch.slots(tokens)], tokens)
    tokens, line = tokens[order], line[order]
    fresh = np.ones(len(tokens), bool)
    fresh[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    return tokens[fresh], line[fresh], line[~fresh]


class Lines:
    """The lines of a batch of texts as token sets; ``counts`` order the tokens."""

    def __init__(self, texts: pa.Array, width: int, counts: np.ndarray | None = None):
        self.data, offsets = text_buffers(texts)
        self.starts, self.text, self.number = _line_starts(self.data, offsets)
        words, bounds = hash_words(self.data, self.starts)
        tokens, ends = hash_shingles(words, bounds, width)
        line = np.repeat(np.arange(len(self.text)), np.diff(ends))
        self.tokens, self.line, _ = _distinct_tokens(line, tokens, counts)
        self.size = np.bincount(self.line, minlength=len(self.text))
        self.first = np.concatenate([[0], np.cumsum(self.size)])
        #: A value that equal token sets share.
        total = np.zeros(len(self.text), np.uint64)
        full = np.flatnonzero(self.size)
        if len(full):
            total[full] = np.add.reduceat(mix(self.tokens), self.first[:-1][full])
        self.kind = mix(total + self.size.astype(np.uint64)).view(np.int64)


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                      names=[x.split()[0] for x in names.split(", ")])


def _over_lines(docs: DataFrame, schema: str, width: int, make, counts=None) -> DataFrame:
    """Rows that ``make(lines, doc, seen)`` returns for each part of the texts; ``seen`` lasts for the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            for part in parts(batch):
                lines = Lines(part.column(1), width, counts and counts.value)
                yield _batch(schema, *make(lines, part.column(0).to_numpy(zero_copy_only=False)[lines.text], seen))
    return docs.mapInArrow(run, schema)


def _prefixes(percent: int):
    """Prefix tokens of each line that comes before all equal ones that the task has met, and for every line
    one row with what equal token sets share, its size set to -1.

    Texts come in any order, so the earliest line of a token set may follow its copies; it always gives its tokens.
    """
    def make(lines: Lines, doc: np.ndarray, seen: dict[int, int]) -> list[np.ndarray]:
        new = np.zeros(len(doc), bool)
        every = np.flatnonzero(lines.size)
        for i, kind, d, n in zip(*[x.tolist() for x in (every, lines.kind[every], doc[every], lines.number[every])], strict=True):
            at = (d << 32) + n
            if kind not in seen or at < seen[kind]:
                seen[kind] = at
                new[i] = True
        place = np.arange(len(lines.line)) - lines.first[lines.line]
        size = lines.size[lines.line]
        use = new[lines.line] & (place < size + (-percent * size // 100) + 1)
        line = np.append(lines.line[use], every)
        return [np.append(lines.tokens[use].view(np.int64), lines.kind[every]), doc[line], lines.number[line],
                np.append((size[use] << 32) + place[use], np.full(len(every), -1))]
    return make


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, line, text) of the wanted places, picked in one pass over the texts."""
    def places(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
        return mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + line.astype(np.uint64))

    # A bounded table of places drops most other lines before the join drops the rest.
    keyed = wanted.select(F.struct("doc", "line").alias("place"))
    table = sketch.corpus_counts(keyed, "place", lambda p: places(*(x.to_numpy(zero_copy_only=False) for x in p.flatten())))
    marked = docs.sparkSession.sparkContext.broadcast(table > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                data, offsets = text_buffers(part.column(1))
                starts, text, number = _line_starts(data, offsets)
                doc = part.column(0).to_numpy(zero_copy_only=False)[text]
                at = np.flatnonzero(marked.value[sketch.slots(places(doc, number))])
                found = pa.array([data[starts[i]:starts[i + 1]].tobytes().rstrip(b"\n").decode() for i in at], pa.string())
                yield _batch(f"{_PLACE}, text string", doc[at], number[at], found)
    return docs.mapInArrow(run, f"{_PLACE}, text string").join(wanted, ["doc", "line"])


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The later places (doc, line) of the pairs whose lines are similar enough."""
    def build():
        def distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            tokens, ends = hash_shingles(*hash_words(*text_buffers(texts)), width)
            return _distinct_tokens(np.repeat(np.arange(len(texts)), np.diff(ends)), tokens)[:2]

        def compare(a: pa.Array, b: pa.Array) -> list:
            (left, left_pair), (right, right_pair) = distinct(a), distinct(b)
            # Of the distinct tokens of both lines, those that come twice are shared.
            _, union, both = _distinct_tokens(np.append(left_pair, right_pair), np.append(left, right))
            union, both = (np.bincount(x, minlength=len(a)) for x in (union, both))
            return [pa.array(100 * both >= percent * union, pa.bool_())]
        return compare

    joined = (pairs.join(texts.withColumnRenamed("text", "a"), ["doc", "line"])
              .join(texts.toDF("first_doc", "first_line", "b"), ["first_doc", "first_line"]))
    return append_columns(joined, ["a", "b"], "similar boolean", build).where("similar").select("doc", "line").distinct()


def _removed_lines(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc, lines): numbers of the lines that repeat an earlier one."""
    counts = docs.sparkSession.sparkContext.broadcast(sketch.corpus_counts(
        docs, "text", lambda texts: hash_shingles(*_words_of_lines(texts), width)[0]).astype(np.uint32))
    rows = _over_lines(docs, f"signature bigint, {_PLACE}, size_place bigint", width, _prefixes(percent), counts)
    sharing = settle(sharing_rows(rows, ["doc", "line"]), "line-sharing")

    def may_link(a: str, b: str) -> str:
        n, m = (f"shiftright({x}, 32)" for x in (a, b))
        left = f"least({n} - ({a} & 4294967295), {m} - ({b} & 4294967295))"
        return f"{100 + percent} * {left} >= {percent} * ({n} + {m})"

    later = "(doc <> first_doc or line <> first_line)"
    copies = settle(sharing.where("size_place = -1").where(later).select("doc", "line"), "line-copies")
    # The first line with a token is never a copy, as the line that it copies has all its tokens.
    others = settle(sharing.where("size_place >= 0").join(copies, ["doc", "line"], "left_anti"), "line-others")
    texts = settle(_line_texts(docs, others.select("doc", "line").distinct()), "line-texts")
    led = (others.where(later).where(may_link("size_place", "first_size_place"))
           .select("doc", "line", "first_doc", "first_line").distinct())
    repeats = settle(_similar(led, texts, width, percent), "line-repeats")
    earlier = others.where(later).select(
        "signature", F.col("doc").alias("d"), F.col("line").alias("l"), F.col("size_place").alias("s"))
    rest = (others.where(later).join(repeats, ["doc", "line"], "left_anti").join(earlier, "signature")
            .where("d < doc or d = doc and l < line").where(may_link("size_place", "s"))
            .select("doc", "line", F.col("d").alias("first_doc"), F.col("l").alias("first_line")).distinct())
    repeats = repeats.unionByName(_similar(rest, texts, width, percent))
    return copies.unionByName(repeats).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def _words_of_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffers(texts)
    return hash_words(data, _line_starts(data, offsets)[0])


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``df`` without the lines that repeat an earlier one, and with their number in ``lines_dropped``.

    A line repeats another if ``100 * intersection >= percent * union`` of their distinct shingles
    of ``width`` words. Earlier means a smaller whole-number ``key`` (null last), or a smaller line number of one
    text; whether the earlier line is itself dropped makes no difference. A line of fewer than ``width`` words,
    such as a closing or a paragraph in a script without spaces, has its whole word sequence as its one shingle, so it
    repeats lines of the same words. Lines without words stay. A null text stays null. Rows with equal keys are
    treated as one text where their lines agree in number, so repeated rows stay alike. Other columns pass through.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(_LAST))
    docs = df.select(place.alias("doc"), F.col(text).alias("text"))
    removed = _removed_lines(docs, width, percent)
    given, names = set_aside(df)
    joined = given.withColumn("doc", F.coalesce(F.col(names[key]).cast("long"), F.lit(_LAST))).join(
        removed.withColumnRenamed("lines", "repeated"), "doc", "left")

    def build():
        def drop(texts: pa.Array, repeated: pa.Array) -> list:
            out, dropped = [], []
            for t, lines in zip(texts.to_pylist(), repeated.to_pylist(), strict=True):
                if t is not None and lines:
                    whole, gone = t.split("\n"), set(lines)
                    left = [x for i, x in enumerate(whole) if i not in gone]
                    t, lines = "\n".join(left), range(len(whole) - len(left))
                out.append(t)
                dropped.append(len(lines or ()))
            return [pa.array(out, pa.string()), pa.array(dropped, pa.int64())]
        return drop

    made = append_columns(joined, [names[text], "repeated"], f"{names[text]} string, lines_dropped bigint", build)
    return made.select(*[F.col(n).alias(c) for c, n in names.items() if c.lower() != "lines_dropped"], "lines_dropped")

"""Finding credentials in texts, weighed by the cost of guessing them.

Three plain patterns give the base spans: values assigned to a credential's name, access keys by
their prefix, and long hexadecimal strings. Values that stand in looser credential contexts
(``pwd``, ``passphrase``, ``bearer``, a password inside an address, ...) are spans as well, in their
whole length, if they are hard to guess and no other span holds all of them.

The guess cost of a value is the least number of bits over all ways to cut it into common words,
dates, repeats, keyboard walks and brute-force characters, found by dynamic programming. The
common words are counted over the whole corpus.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import append_columns, settle

#: Base kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
#: Runs of at least the wanted length; a shorter run can't hold a longer match.
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{12,}"), re.compile(r"[0-9a-f]{32,}")
_LOOSE_NAMES = (b"pwd", b"passphrase", b"passcode", b"credential", b"private_key", b"access_key", b"bearer", b"://")
_LOOSE = re.compile(r"""(?:(?:pwd|passphrase|passcode|credentials?|private_key|access_key)["']?\s*[:=]\s*["']?"""
                    r"""|bearer\s+|://[^\s/:@"']+:)([^\s"'<>,;@]{8,})""", re.IGNORECASE | re.ASCII)

_KEYS = {key: (row, column + row / 2) for row, keys in enumerate(
    ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")) for column, key in enumerate(keys)}
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d", re.ASCII)
#: Longest cut considered as one word; longer values are weighed piece by piece.
WORD_CHARS, VALUE_CHARS = 24, 128


def _character_bits(c: str) -> float:
    return math.log2(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def _next_to(a: str, b: str) -> bool:
    """Whether two keys touch on a keyboard, or two letters or digits follow each other."""
    if a in _KEYS and b in _KEYS:
        (r, x), (s, y) = _KEYS[a], _KEYS[b]
        if a != b and abs(r - s) <= 1 and abs(x - y) <= 1:
            return True
    return abs(ord(a) - ord(b)) == 1 and a.isalnum() and b.isalnum()


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Base-2 logarithm of the guesses needed for ``value``, by its cheapest segmentation.

    ``ranks`` numbers common words from 1, the most frequent first. Values longer than
    VALUE_CHARS are the sum over their parts; equal parts, as long repeats have, are weighed once.
    """
    if len(value) > VALUE_CHARS:
        pieces = [value[i:i + VALUE_CHARS] for i in range(0, len(value), VALUE_CHARS)]
        bits = {piece: guess_bits(piece, ranks) for piece in set(pieces)}
        return sum(bits[piece] for piece in pieces)
    low, n = value.lower(), len(value)
    if len(low) != n:
        low = value
    best = [0.0] + [math.inf] * n
    for start in range(n):
        base = best[start]

        def reach(end: int, bits: float, base: float = base) -> None:
            best[end] = min(best[end], base + bits)

        reach(start + 1, _character_bits(value[start]))
        for end in range(start + 3, min(n, start + WORD_CHARS) + 1):
            if rank := ranks.get(low[start:end]):
                capitals = sum(a != b for a, b in zip(value[start:end], low[start:end], strict=True))
                reach(end, 1 + math.log2(rank + 1) + min(capitals, 2))
        end = start + 1
        while end < n and _next_to(low[end - 1], low[end]):
            end += 1
            if end - start >= 3:
                reach(end, math.log2(len(_KEYS)) + 1.5 * math.log2(end - start) + 1)
        for unit in range(1, min(8, (n - start) // 2) + 1):
            part, times = value[start:start + unit], 1
            if value.startswith(part, start + unit):
                once = sum(map(_character_bits, part))
                while value.startswith(part, start + times * unit):
                    times += 1
                    reach(start + times * unit, once + math.log2(times))
        if date := _DATE.match(value, start):
            reach(date.end(), math.log2(365 * 100) if len(date[0]) > 4 else math.log2(100))
    return best[n]


def find_spans(text: str, ranks: dict[str, int], least_bits: float) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, bits) of all secrets in ``text``, by start and then by kind.

    Places count characters, the end is exclusive. ``bits`` weighs the credential's value.
    """
    found, low = [], text.encode("utf-8", "replace").lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span(), guess_bits(m[2], ranks)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), guess_bits(m[0], ranks)) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), guess_bits(m[0], ranks)) for m in _HEX.finditer(text)]
    if any(name in low for name in _LOOSE_NAMES):
        for m in _LOOSE.finditer(text):
            if not any(a <= m.start(1) and m.end(1) <= b for _, a, b, _ in found):
                bits = guess_bits(m[1], ranks)
                if bits >= least_bits:
                    found.append(("guess", *m.span(1), bits))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def common_words(df: DataFrame, text: str = "text", size: int = 20_000) -> dict[str, int]:
    """The ``size`` most frequent words of 3 to 24 letters a-z in all texts, numbered from 1.

    Counted over the whole table; only this list of bounded length reaches the driver.
    """
    words = df.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word"))
    top = (words.where(F.length("word").between(3, WORD_CHARS)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(size))
    # Stored first: collecting a sorted limit would send as many words from every task.
    stored = settle(top, "common-words").orderBy(F.desc("count"), "word")
    return {r.word: i + 1 for i, r in enumerate(stored.collect())}


def scan_secrets(df: DataFrame, text: str = "text", least_bits: float = 45.0) -> DataFrame:
    """``df`` with ``secrets``, an array of (kind, start, end, bits) over each whole text.

    ``least_bits`` decides only about values in loose contexts. A null or empty text has no
    secrets (an empty array). Repeated rows are scanned each for itself. A column ``secrets`` of
    ``df`` is replaced; all others pass through.
    """
    ranks = df.sparkSession.sparkContext.broadcast(common_words(df, text))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())])

    def build():
        def scan(texts: pa.Array) -> list:
            spans = [[dict(zip(("kind", "start", "end", "bits"), s, strict=True))
                      for s in find_spans(t, ranks.value, least_bits)] if t else [] for t in texts.to_pylist()]
            return [pa.array(spans, pa.list_(kind))]
        return scan

    return append_columns(df, [text], "secrets array<struct<kind: string, start: bigint, end: bigint, bits: double>>",
                          build)

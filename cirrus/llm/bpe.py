"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

The encoding of a text is a value that can be joined. A long text is halved until its parts are
short, the parts are encoded by tiktoken, and neighbours are joined by encoding again only a
window around the cut. The window grows on both sides until it ends where a match of the split
pattern always ends, whatever stands around it: after a character that is followed by plain
white space, or after a letter that is followed by a punctuation mark. What lies outside such a
window is matched and encoded alike with and without the other half, so its tokens stay.
Decoding looks up the bytes of each token and concatenates them up the same kind of tree.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from cirrus.llm.batches import append_columns

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text, and tokens of an encoding, that are handled without halving.
LEAF = 1 << 13

#: Places at which a match of the split pattern ends in every context.
_EDGE = regex.compile(r"(?<=[^\s\x1C-\x1F])(?=[ \t\r\n])"
                      r"|(?<=[A-Za-zÀ-Öぁ-ゖ一-龥])(?=[,.;:!?、。，])")


class Codec:
    """Encodes and decodes by the ranks of a .tiktoken file, given as its bytes."""

    def __init__(self, rank_file: bytes, leaf: int = LEAF):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        self._leaf = leaf
        self._bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes_of[rank] = token

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; strings that look like special tokens are ordinary text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        short = self._encoding.encode_ordinary
        if end - start <= self._leaf:
            return short(text[start:end])
        cut = (start + end) // 2
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        low, high = _edge_before(text, start, cut), _edge_after(text, cut, end)
        kept = len(left) - len(short(text[low:cut]))
        return left[:kept] + short(text[low:high]) + right[len(short(text[cut:high])):]

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self._leaf:
            return b"".join([self._bytes_of[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _edge_before(text: str, start: int, cut: int) -> int:
    """The last stable place before ``cut``, or ``start``."""
    reach = 64
    while True:
        low = max(start, cut - reach)
        found = [m.start() for m in _EDGE.finditer(text, low, cut) if low < m.start() < cut]
        if found or low == start:
            return found[-1] if found else start
        reach *= 4


def _edge_after(text: str, cut: int, end: int) -> int:
    """The first stable place after ``cut``, or ``end``."""
    found = _EDGE.search(text, cut + 1, end)
    return found.start() if found else end


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of each whole ``text`` in an array column ``ids``.

    ``rank_file`` is the path of a .tiktoken file, read once by the driver; such a file holds a
    fixed vocabulary of a few hundred kilobytes. A null or empty text has no tokens (an empty
    array). Repeated rows are encoded each for itself. A column that has the name of the new one
    is replaced; all others pass through unchanged.
    """
    ranks = df.sparkSession.sparkContext.broadcast(_read(rank_file))

    def build():
        codec = _codec(ranks.value)

        def encode(texts: pa.Array) -> list:
            found = [codec.encode(t) if t else [] for t in texts.to_pylist()]
            return [_lists(found)]
        return encode

    return append_columns(df, [text], f"`{ids}` array<int>", build)


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each array of token ids stands for, in a column ``decoded``.

    A null or empty array gives empty bytes. For ids made by ``encode_texts`` the bytes are the
    text's UTF-8 form.
    """
    ranks = df.sparkSession.sparkContext.broadcast(_read(rank_file))

    def build():
        codec = _codec(ranks.value)

        def decode(arrays: pa.ListArray) -> list:
            values, offsets = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
            return [pa.array([codec.decode(values[a:b].tolist()) if valid else b""
                              for a, b, valid in zip(offsets[:-1], offsets[1:], arrays.is_valid().to_pylist(),
                                                     strict=True)], pa.binary())]
        return decode

    return append_columns(df, [ids], f"`{decoded}` binary", build)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _lists(found: list[list[int]]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    values = np.fromiter((i for x in found for i in x), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

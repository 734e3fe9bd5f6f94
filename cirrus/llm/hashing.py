"""Vectorised word and shingle hashes of whole texts, and bounded counts of them.

The functions here work on one Arrow batch inside a Spark task. A word is a maximal run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage return, with the
letters A-Z lowered unless case counts. Its 64-bit hash is a random value for each byte, weighted by the
byte's place in the word and summed, so that one pass of array arithmetic hashes every word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEED = 20240229
#: Bytes that are hashed together; longer texts are cut between two words.
BLOCK_BYTES = 1 << 17

_rng = np.random.default_rng(SEED)
_CASED_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE = _CASED_VALUE.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE = _rng.integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOT = _rng.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CASED_VALUE[_SPACE] = _BYTE_VALUE[_SPACE] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _hash_block(data: np.ndarray, breaks: np.ndarray, byte_value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and word starts of a byte block; ``breaks`` are places where a text begins."""
    word = (data != 32) & (data - np.uint8(9) > 4)  # comparing is faster than looking each byte up
    first = word.copy()
    first[1:] &= ~word[:-1]
    breaks = breaks[breaks < len(data)]
    first[breaks] = word[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    lengths = np.flatnonzero(last) - starts + 1
    # The white space after a word counts as part of it here; its bytes have the value 0.
    number = starts - starts[0]
    place = np.arange(len(data) - starts[0]) - np.repeat(number, np.diff(np.append(starts, len(data))))
    values = byte_value[data[starts[0]:]] * _PLACE[place & (len(_PLACE) - 1)]
    if lengths.max() > len(_PLACE):  # a weight for each further stretch of a long word, so that no two places weigh the same
        far = np.flatnonzero(place >= len(_PLACE))
        values[far] *= mix((place[far] // len(_PLACE)).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(values, number) + lengths.astype(np.uint64)), starts


def _cuts(data: np.ndarray, start: int, end: int) -> list[int]:
    """Ends of blocks of about BLOCK_BYTES, each at white space unless one word is longer."""
    cuts, at = [], start
    while end - at > BLOCK_BYTES:
        stop = at + BLOCK_BYTES
        while stop < end:
            spaces = np.flatnonzero(_SPACE[data[stop:stop + BLOCK_BYTES]])
            if len(spaces):
                stop += int(spaces[0])
                break
            stop = min(end, stop + BLOCK_BYTES)
        cuts.append(stop)
        at = stop
    return [*cuts, end]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its texts (a null is empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the words of the given ranges begin."""
    begin, end = int(offsets[0]), int(offsets[-1])
    first = ~_SPACE[data[begin:end]]
    after = np.append(True, ~first[:-1])  # after white space or at the start of a range
    inner = offsets[offsets < end] - begin
    after[inner] = True
    return np.flatnonzero(first & after[:len(first)]) + begin


def hash_words(data: np.ndarray, offsets: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the given byte ranges, and the offsets of each range's words.

    ``offsets`` are ascending byte positions; range i runs from ``offsets[i]`` to
    ``offsets[i + 1]``. With ``cased``, words that differ in the case of a letter differ.
    """
    byte_value = _CASED_VALUE if cased else _BYTE_VALUE
    hashes, starts, i = [], [], 0
    while i < len(offsets) - 1:
        begin = int(offsets[i])
        j = max(i + 1, int(np.searchsorted(offsets, begin + BLOCK_BYTES, "right")) - 1)
        at = begin
        for stop in _cuts(data, begin, int(offsets[j])):
            h, s = _hash_block(data[at:stop], offsets[i:j] - at if at == begin else np.empty(0, np.int64),
                               byte_value)
            hashes.append(h)
            starts.append(s + at)
            at = stop
        i = j
    h = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    s = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return h, np.searchsorted(s, offsets)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and their offsets.

    A text with fewer words, but at least one, has the whole sequence as its only shingle.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)]).astype(np.int64)
    first = np.repeat(bounds[:-1] - out[:-1], made) + np.arange(out[-1])
    padded = np.append(words, np.zeros(width, np.uint64))
    total = sum(padded[k:k + len(words)] * _SLOT[k] for k in range(width))[first]
    # Texts with too few words must not take in those of the next one.
    few = np.flatnonzero((counts > 0) & (counts < width))
    total[out[few]] = sum(np.where(counts[few] > k, padded[bounds[few] + k], np.uint64(0)) * _SLOT[k] for k in range(width))
    return mix(total), out


def distinct_sets(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct values of each text."""
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        v = np.sort(values[a:b])
        yield v[np.append(True, v[1:] != v[:-1])] if len(v) else v

"""Words and word shingles of whole text batches, as flat numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters (space,
tab, line feed, vertical tab, form feed, carriage return). Those bytes never occur
inside a multi-byte UTF-8 character, so words are found on the encoded text without
decoding it, and one call handles all texts of an Arrow batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)
#: Text whose words are hashed at a time; the steps in between take many times its size.
_HASHED_BYTES = 1 << 19


class Words(NamedTuple):
    """first[i]:first[i + 1] are the words of text i; hashes are their 64-bit hashes."""

    first: np.ndarray
    hashes: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (all output bits depend on all input bits)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; sorting whole numbers is much faster than hashing them."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, dtype=np.uint64)
    if count:
        powers[0] = 1
    return np.multiply.accumulate(powers)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]  # a text's first byte starts a word even behind another text's word
    starts = np.flatnonzero(starts)
    ends = inside[:-1] & ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hashed_words(column: pa.Array, lower: bool = True) -> Words:
    """64-bit hashes of all words of a string column, A-Z in lower case if asked."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return Words(first, np.zeros(0, np.uint64))
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    powers = _powers(int((ends - starts).max()))
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _HASHED_BYTES)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        # Lay the bytes of each word out from power 0, so equal words sum to equal values.
        part, lengths = data[starts[a]:ends[b - 1]], ends[a:b] - starts[a:b]
        begin = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
        hashes[a:b] = np.add.reduceat(values[part[~_SPACE[part]]] * powers[place], begin)
    return Words(first, mix(hashes))


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's set of shingles of `size` words, as sorted distinct 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words, or null, has an empty set.
    """
    first, hashes = hashed_words(column)
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        sums[:len(hashes) - k] += hashes[k:] * np.uint64(2 * k + 3) ** np.uint64(9)
    sums = mix(sums)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(distinct(sums[a:b - size + 1]))
        elif b > a:
            odd = np.uint64(b - a)
            for h in hashes[a:b]:
                odd = mix(np.array([odd ^ h]))[0]
            out.append(np.array([odd]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

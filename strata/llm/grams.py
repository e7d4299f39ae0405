"""Character n-grams of whole text batches, hashed to feature numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.words import distinct, text_bytes

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20


def hashed_grams(column: pa.Array, orders: range, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order n: the text number and feature of every run of n bytes, A-Z in lower case.

    Features are n-gram hashes of `bits` bits. Runs don't reach over the end of a text.
    """
    data, offsets = text_bytes(column)
    data = _FOLD[data]
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    codes = data.astype(np.uint64)
    for n in range(2, orders.stop):
        if len(codes) < 2:
            return
        codes = codes[:-1] | data[n - 1:].astype(np.uint64) << np.uint64(8 * (n - 1))
        if n >= orders.start:
            inside = owner[:len(codes)] == owner[n - 1:]
            features = (codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)
            yield owner[:len(codes)][inside], (features[inside] >> np.uint64(64 - bits)).astype(np.int32)


def presence(column: pa.Array, orders: range, bits: int, chosen: np.ndarray, count: int) -> np.ndarray:
    """A 0/1 matrix of texts by chosen features; chosen maps each hash to a column or -1."""
    found = np.zeros((len(column), count), dtype=np.uint8)
    for owner, features in hashed_grams(column, orders, bits):
        columns = chosen[features]
        hit = columns >= 0
        found[owner[hit], columns[hit]] = 1
    return found


def distinct_grams(column: pa.Array, orders: range, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every feature that a text has, once each."""
    pairs = [distinct(owner.astype(np.int64) << bits | features)
             for owner, features in hashed_grams(column, orders, bits)]
    pairs = distinct(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return pairs >> bits, pairs & ((1 << bits) - 1)


def in_slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 22,
              most_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that one slice has most_bytes of text or a single row, which bounds memory."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = min(max(start + 1, int(np.searchsorted(ends, before + most_bytes))), start + most_rows)
            yield batch.slice(start, stop - start)
            start = stop

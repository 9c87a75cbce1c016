"""Small numpy helpers for arrays of variable-length runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Offset of each run, and the total at the end: one entry more than ``lengths``."""
    starts = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=starts[1:])
    return starts


def take_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``pool[starts[i] : starts[i] + lengths[i]]``, one after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    if not len(ends) or not ends[-1]:
        return pool[:0]
    place = np.repeat(starts - (ends - lengths), lengths)
    place += np.arange(len(place))
    return pool[place]


def text_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``limit`` bytes of text, so that working arrays stay small.

    A single longer text makes a slice of its own. An empty batch gives nothing.
    """
    if not batch.num_rows:
        return
    sizes = batch.column(column).cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null as empty) and the offsets between them, from 0."""
    texts = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]

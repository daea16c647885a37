"""Slices of Arrow batches and lists of unequal length held in flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time. One longer text is a slice of its own.
SLICE_BYTES = 6_000_000


def slices(batches: Iterable[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that column ``text`` of a slice has about ``size`` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def take_lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lists ``values[start : start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts when lists of these lengths lie one after the other, and the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

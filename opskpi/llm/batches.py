"""Reading columns of text inside tasks, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a step works on at a time.
SLICE_BYTES = 4_000_000


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A binary array in runs of about ``most`` bytes; a longer text stands alone."""
    runs = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(texts)]
    yield from (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def batch_slices(batches: Iterable[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut like :func:`text_slices` cuts their column ``text``."""
    for batch in batches:
        start = 0
        for run in text_slices(batch.column(text), most):
            yield batch.slice(start, len(run))
            start += len(run)


def bytes_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, nulls as empty, and the offset before each text and after the last."""
    filled = pc.fill_null(texts, b"")
    ends = np.frombuffer(filled.buffers()[1], np.int32)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def count_by_text(data: np.ndarray, ends: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each text, its bytes for which the 256-entry table ``counted`` is 1."""
    sums = np.concatenate([[0], np.cumsum(counted[data], dtype=np.int64)])
    return np.diff(sums[ends])

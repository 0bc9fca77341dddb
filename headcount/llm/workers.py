"""Helpers for Python workers: size-bounded batch slicing and output file naming."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headcount.sources.tasks import Batches, release_memory

_SLICE_BYTES = 4 << 20


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def value_spans(values: pa.Array) -> Iterator[slice]:
    """Group whole strings into slices of a few megabytes, to bound memory regardless of batch size."""
    return split_by_size(pc.binary_length(values).fill_null(0).to_numpy(), _SLICE_BYTES)


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches into non-empty slices that each hold a few megabytes of ``column``."""
    for batch in batches:
        for span in value_spans(batch[column]):
            yield batch[span]
        release_memory()


def attempt_file_name(shard: int, suffix: str) -> str:
    """Return a file name that is unique to this task attempt.

    A job lists the files from successful attempts in a manifest table that Spark commits, so
    orphaned files from a lost executor are never read.
    """
    return f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}{suffix}"

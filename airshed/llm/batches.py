"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Target input bytes per batch. A task's working memory is a small multiple of this.
BATCH_BYTES = 4 << 20


class WorkerSingleton(Generic[Built]):
    """An object built lazily once per Python worker from broadcast arguments, e.g. a vocabulary."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, which is cached for later tasks in the same stage."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def balanced_spans(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into balanced contiguous spans of at most ``target_size`` plus one item."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    split_points = np.linspace(0, total, -(-total // target_size) + 1)[1:-1]
    return pairwise(
        sorted({0, *(np.searchsorted(ends, split_points) + 1).tolist(), len(sizes)})
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``BATCH_BYTES`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in balanced_spans(sizes, BATCH_BYTES):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into binary values at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return (data, offsets) for non-null string or binary values; inverts :func:`split_bytes`."""
    values = values.cast(pa.large_binary())
    item_size = np.dtype(dtype).itemsize
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // item_size


def join_bytes(values: pa.Array, group_offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate the values between each pair of consecutive indexes in ``group_offsets``."""
    data, offsets = flatten_bytes(values)
    return split_bytes(data, offsets[group_offsets])

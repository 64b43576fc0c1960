"""Helpers for running Python UDFs on Arrow batches with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20

T = TypeVar("T")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, and each value's offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at ``offsets``, which are measured in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_balanced_ranges(
    offsets: np.ndarray, target_size: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Split items into index ranges of roughly equal total size, each at most ``target_size`` plus one item."""
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)[1:-1]
    return pairwise(
        np.unique(
            [0, *np.searchsorted(offsets, split_points), len(offsets) - 1]
        ).tolist()
    )


def make_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on a few megabytes of non-null string or binary values at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, stop in split_balanced_ranges(get_bytes_and_offsets(values)[1]):
                yield batch_fn(values[start:stop])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create

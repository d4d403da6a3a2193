"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

_ROW_OVERHEAD = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB unless a limit is already configured. Does not affect results.

    By default, a text batch takes 64 MB, and the JVM and the Python worker each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `target_size` bytes (strings) or elements (lists), never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD)
        // target_size
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of the strings within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at the given offsets into a binary array. Inverse of `utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and suffix to each string, treating null as an empty string."""
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts.fill_null(""), suffix, separator)


class WorkerCache(Generic[Built]):
    """An object built once per Python worker from broadcast file contents and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], Built], content: bytes
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"content": content})

    def get(self) -> Built:
        """Return this worker's cached object, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]

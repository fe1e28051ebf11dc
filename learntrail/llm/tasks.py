"""Utilities for Spark tasks: broadcast models and Arrow text batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from learntrail.operators.batches import configure_malloc, runs

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
SLICE_BYTES = 2 << 20


class BroadcastModel:
    """Broadcasts a model and its code with cloudpickle. A plain broadcast would require executors to import the code."""

    def __init__(self, spark: SparkSession, model: object):
        self.broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(model)}
        )

    def load(self):
        """Return the model. Each worker process deserializes it once and reuses it across successive tasks."""
        cache = self.broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["pickled"])
        return cache["model"]


@contextmanager
def small_footprint() -> Iterator[None]:
    """Use the system allocator so Arrow and NumPy can reuse each other's freed memory, and release it on exit."""
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    configure_malloc()
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def map_large_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on large rows such as full texts, limiting memory use in workers that later stages reuse.

    Several copies of each batch are held off-heap, so this sets the session's maximum Arrow batch size in bytes unless
    it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with small_footprint():
            yield from func(batches)

    return df.mapInArrow(apply_and_release_memory, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``budget`` bytes of text to bound task memory use."""
    configure_malloc()
    for batch in batches:
        for row_slice in runs(
            np.cumsum(byte_lengths(batch.column(text_col))) // budget
        ):
            yield batch[row_slice]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len + 1`` offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_python_list(texts: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Returns all words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().dictionary_encode(), words.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute ``log(sum(exp(values)))`` along an axis, which must contain at least one finite value."""
    max_values = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis)) + max_values.squeeze(axis)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    return np.exp(scores - log_sum_exp(scores, 1)[:, None])

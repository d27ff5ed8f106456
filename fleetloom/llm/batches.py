"""Helpers for processing Arrow batches in bounded-size chunks within Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20

_BATCH_BYTES = 4 * SLICE_BYTES
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured, and return ``df`` unchanged.

    The default suits narrow rows. With full documents, both the JVM and the Python workers would
    retain buffers many times larger than the slice being processed.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to ``target_bytes`` of ``column``, plus at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = lengths_to_offsets(lengths)[:-1] // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow would otherwise hold its peak memory indefinitely.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows without splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            combined = pa.concat_batches([*pending, batch.slice(start, target_rows)])
            keys = combined[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )

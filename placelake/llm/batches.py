"""Helpers for running NumPy code on size-bounded slices of a table, plus array utilities shared by the operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_PREFILTER_SIZE = 1 << 22


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each smaller than ``slice_bytes`` excluding its last text.

    Unused memory in the Arrow pools is released after the last slice. Python workers are reused across tasks and
    would otherwise retain the peak allocation of every operator they have run.
    """
    slice_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )
    for start, stop in pairwise([*np.flatnonzero(is_run_start(slice_ids)), len(texts)]):
        yield slice(start, stop)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows with about ``slice_bytes`` of ``text`` and return its output columns."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)

    return df.mapInArrow(compute_slices, schema)


def to_utf8_buffer(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, each followed by ``terminator``, and their boundary offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(terminator.join([*encoded, b""]), np.uint8)
    return data, counts_to_offsets([len(text) + len(terminator) for text in encoded])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return the bytes of each segment as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def lookup_hashes(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in ``sorted_hashes``, or -1. A prefilter skips the binary search for most misses."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[sorted_hashes & (_PREFILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_PREFILTER_SIZE - 1)])
    positions = np.searchsorted(sorted_hashes, hashes[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    indices = np.full(len(hashes), -1)
    indices[candidates] = np.where(
        sorted_hashes[positions] == hashes[candidates], positions, -1
    )
    return indices

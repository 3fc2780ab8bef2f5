"""Running NumPy code on Arrow batches inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Working arrays are tens of times larger than their input, and fastest while they fit the cache.
_SLICE_BYTES = 1 << 19


def apply_batch_udf(
    kernel: Callable[..., pa.Array],
    returns: str,
    *inputs: Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """The column that ``kernel`` computes, row for row, from slices of the ``inputs``."""

    def results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_slices(*batch.flatten(), slice_bytes=slice_bytes):
                yield kernel(*arrays)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from results(batches)
        # A worker outlives its task, and would hold on to the most that it has ever needed.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # The mark only keeps the optimiser from evaluating the kernel again for a later filter.
    return arrow_udf(run, returns).asNondeterministic()(
        struct(*[column.alias(f"input{place}") for place, column in enumerate(inputs)])
    )


def iter_slices(
    *arrays: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut equally long arrays into runs of whole rows; only a single long row exceeds the size."""
    weights = np.full(len(arrays[0]), 64)
    for array in arrays:
        if pa.types.is_list(array.type):
            weights += 4 * np.diff(array.offsets)
        elif array.type in (pa.string(), pa.large_string()):
            weights += np.diff(to_byte_buffer(array)[1])
    cuts = np.flatnonzero(
        run_start_mask(counts_to_offsets(weights)[:-1] // slice_bytes)
    )
    for start, end in pairwise([*cuts, len(weights)]):
        yield [array[start:end] for array in arrays]


def to_struct_array(**fields) -> pa.StructArray:
    """Arrays or lists as the fields of one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, end to end, and the offsets between them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, counts: np.ndarray) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(lists), width)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of some consecutive runs."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def reduce_runs(how: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``how`` over each run between ``offsets``, which span all values; 0 for an empty run."""
    filled = offsets[:-1] < offsets[1:]
    reduced = how.reduceat(values, offsets[:-1][filled])
    result = np.zeros(len(filled), reduced.dtype)
    result[filled] = reduced
    return result

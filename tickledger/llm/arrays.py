"""NumPy and Arrow helpers for functions that run inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixer. Each seed gives an unrelated hash."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's run, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into one binary value, so Spark shuffles it as a single row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_runs(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by `pack_runs` into one flat array."""
    combined = column.combine_chunks()
    single_list = pa.ListArray.from_arrays([0, len(combined)], combined)
    return np.frombuffer(
        pc.binary_join(single_list, pa.scalar(b"", combined.type))[0].as_buffer(), dtype
    )


def packed_lengths(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the number of elements in each row of a column produced by `pack_runs`."""
    return pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize


def batch_texts(
    texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 4096
) -> Iterator[list]:
    """Yield binary texts in batches of about `max_bytes` and at most `max_rows`.

    Nulls become empty bytes. A text is never split across batches.
    """
    texts = texts.fill_null(b"")
    byte_buckets = np.cumsum(pc.binary_length(texts).to_numpy()) // max_bytes
    offsets = find_run_offsets(byte_buckets + np.arange(len(texts)) // max_rows)
    for start, end in zip(offsets, offsets[1:]):
        yield texts[start:end].to_pylist()


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding them to `dimensions`."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix

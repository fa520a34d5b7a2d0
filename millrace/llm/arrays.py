"""NumPy and Arrow helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_runs(bounds: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each run into a binary value. Spark copies binary values in bulk but reads lists element by element."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets that delimit each list."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def pad_runs(
    values: np.ndarray, bounds: np.ndarray, fill_value: float = 0, min_width: int = 0
) -> np.ndarray:
    """Build a matrix with one row per run, right-padded to the longest run and to at least `min_width`."""
    lengths = np.diff(bounds)
    matrix = np.full(
        (len(lengths), lengths.max(initial=min_width)), fill_value, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Build a matrix with one row per list, right-padding short lists with zeros."""
    return pad_runs(*flatten_lists(lists), min_width=min_width)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def chained(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    return splitmix64(first * 0x9E3779B97F4A7C15 + second)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

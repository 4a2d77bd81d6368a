"""Executor-side NumPy helpers for hashing, runs of equal keys and ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the odd increment and the two finaliser multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of an unsigned integer matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return mix64(hashes)


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view with one window per row; empty if there are fewer than ``width`` values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end offset of each row's run of equal keys."""
    offsets = run_offsets(*keys)
    return np.repeat(offsets[1:], np.diff(offsets))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. An item over the limit gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    Nodes are numbered ``0 .. n_nodes - 1``; ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def pack_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column where row ``i`` holds the raw bytes of the next ``lengths[i]`` values."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    data = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, offsets, data])


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a column built by :func:`pack_binary_column`."""
    rows = column.to_pylist()
    byte_lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return (
        np.frombuffer(b"".join(rows), dtype),
        byte_lengths // np.dtype(dtype).itemsize,
    )


def padded(values: np.ndarray, lengths: np.ndarray, width: int = 0) -> np.ndarray:
    """Convert variable-length rows to a zero-padded matrix with at least ``width`` columns."""
    width = max(width, lengths.max(initial=0))
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_padded_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of numeric lists to a zero-padded matrix (see :func:`padded`)."""
    return padded(column.flatten().to_numpy(), column.value_lengths().to_numpy())

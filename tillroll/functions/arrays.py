"""NumPy helpers for expanding short lists and aggregating them map-side, before the shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Approximate number of entries a task expands at a time.
CHUNK_ENTRIES = 1 << 20


def chunks(costs: np.ndarray, chunk_size: int | None = None) -> Iterator[slice]:
    """Return consecutive slices that each cost about ``chunk_size`` (default ``CHUNK_ENTRIES``)."""
    starts = np.flatnonzero(
        np.diff(start_offsets(costs) // (chunk_size or CHUNK_ENTRIES), prepend=-1)
    )
    return map(slice, starts, [*starts[1:], len(costs)])


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in a flattened array (exclusive prefix sum of lengths)."""
    return np.cumsum(lengths) - lengths


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def sum_by_key(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum integer values by non-negative key and return the sorted unique keys and their sums."""
    keys, values = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
    if keys.max(initial=0) <= len(keys):
        key_counts = np.bincount(keys)
        sums = np.zeros_like(key_counts)
        unique_keys = np.flatnonzero(key_counts)
        np.add.at(sums, keys, values)
        return unique_keys, sums[unique_keys]
    order = keys.argsort()
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def count_by_key(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`sum_by_key`, but faster when most values are 1."""
    keys, values = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
    unique_keys, sums = np.unique(keys, return_counts=True)
    weighted_idx = np.flatnonzero(values != 1)
    np.add.at(
        sums, unique_keys.searchsorted(keys[weighted_idx]), values[weighted_idx] - 1
    )
    return unique_keys, sums


def compress_sums(keys: np.ndarray, sums: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their sums using zstd.

    Bytes are grouped by significance (byte shuffle) before compression.
    """
    encoded = np.concatenate([keys[:1], keys[1:] - keys[:-1], sums], dtype="<i8")
    return pa.compress(
        encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def decompress_sums(compressed: bytes, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`compress_sums` into keys and sums."""
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 16 * n_keys, "zstd"), np.uint8
    ).reshape(8, -1)
    deltas, sums = np.stack(list(byte_planes), axis=1).view("<i8").reshape(2, -1)
    return deltas.cumsum(), sums

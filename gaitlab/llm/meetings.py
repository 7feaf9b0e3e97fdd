"""Finding equal fingerprints across chunks of a corpus that each fit into memory.

Every chunk sends the set of its fingerprints, packed and dealt into buckets by value.
A bucket sees which chunks share a fingerprint and tells them. A chunk sends each value
once, so copies inside it, however many, cost nothing, and no task gets more than one
bucket. Positions stay with the chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def keys_of(hashes: np.ndarray, buckets: int, width: int) -> np.ndarray:
    """Bucket and the last width bytes of each fingerprint in one number (buckets < 2**16)."""
    low = np.uint64(8 * width)
    return (((hashes >> low) % np.uint64(buckets)) << low) | (hashes & np.uint64((1 << 8 * width) - 1))


def packed(keys: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """The last width bytes of keys as one binary value for each stretch between bounds."""
    data = np.ascontiguousarray(keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width])
    offsets = (bounds * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def dealt(keys: np.ndarray, buckets: int, width: int) -> pa.Array:
    """Sorted keys, packed into one value per bucket."""
    return packed(keys, np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(8 * width)), width)


def unpacked(column: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """The numbers in each packed value; null is none."""
    values = []
    for value in column:
        data = np.frombuffer(value.as_buffer() or b"", np.uint8).reshape(-1, width)
        wide = np.zeros((len(data), 8), np.uint8)
        wide[:, :width] = data
        values.append(wide.view("<u8").ravel())
    return values


def received(replies: pa.Table, column: str, width: int) -> np.ndarray:
    """All keys that the buckets told a chunk, sorted."""
    replies = replies.filter(pc.is_valid(replies[column]))
    parts = unpacked(replies[column], width)
    high = replies["bucket"].to_numpy().astype(np.uint64) << np.uint64(8 * width)
    return np.sort(np.concatenate([part | top for part, top in zip(parts, high, strict=True)] or [np.empty(0, np.uint64)]))


def contains(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted found."""
    if not len(found):
        return np.zeros(len(keys), bool)
    return found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys


def met(parts: list[np.ndarray], later: bool = False) -> list[np.ndarray]:
    """For each part (a set of numbers), which of them another part has; with later,
    which of them an earlier part has."""
    together = np.concatenate(parts)
    order = np.argsort(together, kind="stable")
    ordered = together[order]
    again = np.zeros(len(ordered), bool)
    again[1:] = ordered[1:] == ordered[:-1]
    if not later:
        again[:-1] |= again[1:]
    flags = np.empty(len(ordered), bool)
    flags[order] = again
    return np.split(flags, np.cumsum([len(part) for part in parts])[:-1])


def table(chunk: int, buckets: int, **columns: pa.Array) -> pa.Table:
    """One row for each bucket that gets anything from a chunk."""
    out = pa.table({"bucket": np.arange(buckets, dtype=np.int32), "chunk": np.full(buckets, chunk, np.int32), **columns})
    return out.filter(pa.array(np.any([pc.binary_length(c).to_numpy(zero_copy_only=False) > 0 for c in columns.values()], axis=0)))

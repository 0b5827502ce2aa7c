"""Arrow helpers for whole-text work inside ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 8 << 20


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each piece; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, A-Z lower-cased and split at ASCII white space, and the row each word belongs to."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), owner.filter(full).to_numpy().astype(np.int64)


def utf8_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings back to back, and the offsets at which each begins and ends. Nulls count as empty."""
    values = pc.fill_null(values, "")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - offsets[0]


def sum_by_row(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; run i ends before ``ends[i]``. Empty runs sum to zero."""
    starts = np.concatenate(([0], ends[:-1]))
    out = np.zeros(len(ends), values.dtype if values.dtype.kind == "f" else np.int64)
    full = ends > starts
    if full.any():
        out[full] = np.add.reduceat(values, starts[full], dtype=out.dtype)
    return out


_RANDOM = np.random.default_rng(7)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
PLACE_VALUES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash, by order, of each run of ``values``; runs are not empty and each ends where the next starts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    return mixed(np.add.reduceat(values[starts[0] :] * PLACE_VALUES[place & 255], starts - starts[0]))

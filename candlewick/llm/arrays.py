"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain, count

import numpy as np

_SLICE_BATCH_SIZE = 1 << 16


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run in which all keys are constant."""
    size = len(keys[0])
    is_run_start = np.zeros(size, bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=size)


def iter_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
    """Lazily yield `data[start:stop]` for each pair of bounds."""
    batches = (
        slice(i, i + _SLICE_BATCH_SIZE)
        for i in range(0, len(starts), _SLICE_BATCH_SIZE)
    )
    bounds = (
        map(slice, starts[batch].tolist(), stops[batch].tolist()) for batch in batches
    )
    return map(data.__getitem__, chain.from_iterable(bounds))


def byte_ngram_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a sliding-window view of the data with one `dtype` item at each byte offset."""
    size = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(size, dtype, data, strides=1)


def pack_sequences(lengths: np.ndarray, values: np.ndarray) -> list[bytes]:
    """Serialize each sequence to bytes."""
    byte_offsets = lengths_to_offsets(lengths) * values.itemsize
    return list(iter_slices(values.tobytes(), byte_offsets[:-1], byte_offsets[1:]))


def unpack_sequences(
    sequences: Sequence[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `pack_sequences` into sequence lengths and flattened values."""
    values = np.frombuffer(b"".join(sequences), dtype)
    return np.fromiter(map(len, sequences), np.int64) // values.itemsize, values


def first_occurrence_indices(items: Iterable[Hashable]) -> np.ndarray:
    """Return the index of each item's first occurrence."""
    return np.fromiter(map({}.setdefault, items, count()), np.int64)


def duplicate_mask(first_indices: np.ndarray) -> np.ndarray:
    """Flag all items that occur more than once, given the result of `first_occurrence_indices`."""
    return np.bincount(first_indices)[first_indices] > 1

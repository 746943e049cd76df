"""Anchor selection and multikey quicksort for the suffixes of a byte buffer."""

import numpy as np

from candlewick.llm.arrays import (
    byte_ngram_view,
    lengths_to_offsets,
    parent_indices,
    ranges,
)

_KEY_BYTES = 40
_CHUNK_BYTES = 1 << 15
_GOLDEN_RATIO = (
    0x9E3779B97F4A7C15  # 2^64 / golden ratio, the Fibonacci hashing multiplier
)


def find_anchor_changes(
    data: bytes, length: int, lead_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where a sliding `length`-byte window changes anchor, and the new anchors.

    A window's anchor is its minimizer: the position with the smallest hash among those with at
    least `lead_length` bytes left in the window. It depends only on the window's content, so all
    copies have it at the same offset.
    """
    n_candidates = length - lead_length + 1
    ngram_bytes = min(8, 1 << lead_length.bit_length() - 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_anchor = -1
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1]
        min_hashes = byte_ngram_view(chunk, f"<u{ngram_bytes}")[
            : len(chunk) - lead_length + 1
        ].astype(np.uint64)
        min_hashes *= _GOLDEN_RATIO
        min_hashes &= 0xFFFFFFFF << 32
        min_hashes |= np.arange(
            chunk_start, chunk_start + len(min_hashes), dtype=np.uint64
        )
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        minimizers = (min_hashes & 0xFFFFFFFF).view(np.int64)
        changes = np.flatnonzero(
            np.append(minimizers[0] != prev_anchor, minimizers[1:] != minimizers[:-1])
        )
        starts.append(chunk_start + changes)
        anchors.append(minimizers[changes])
        prev_anchor = minimizers[-1]
    return np.concatenate(starts), np.concatenate(anchors)


def multikey_quicksort(
    data: bytes, starts: np.ndarray, length: int, partition_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each partition by their first `length` bytes.

    Returns the sort order and a mask of the sorted suffixes that equal their predecessor. As in
    Bentley and Sedgewick (1997), each partition is split three ways around a pivot key, and the
    equal partition advances to the next key. Here keys are many bytes wide, and each step is
    vectorized across all active partitions.
    """
    key_width = min(_KEY_BYTES, length)
    keys = byte_ngram_view(data, f"S{key_width}")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    ties = np.zeros(len(starts), bool)
    offsets = lengths_to_offsets(partition_sizes)[:-1]
    sizes = partition_sizes
    depths = np.zeros_like(partition_sizes)
    while True:
        is_tied = (sizes > 1) & (depths >= length)
        ties[ranges(offsets[is_tied] + 1, sizes[is_tied] - 1)] = True
        is_active = (sizes > 1) & ~is_tied
        if not is_active.any():
            return order, ties
        offsets = offsets[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        positions = ranges(offsets, sizes)
        partition_ids = parent_indices(sizes)
        key_offsets = np.minimum(depths, length - key_width)
        suffix_keys = keys[starts[order[positions]] + key_offsets[partition_ids]]
        pivots = keys[starts[order[offsets + rng.integers(sizes)]] + key_offsets][
            partition_ids
        ]
        split_ids = 3 * partition_ids + (suffix_keys >= pivots) + (suffix_keys > pivots)
        order[positions] = order[positions[np.argsort(split_ids, kind="stable")]]

        split_sizes = np.bincount(split_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        offsets = (offsets[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        sizes = split_sizes.ravel()
        depths = (depths[:, None] + (0, key_width, 0)).ravel()

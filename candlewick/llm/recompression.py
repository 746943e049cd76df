"""Select an anchor for each window using locally consistent parsing by recompression (Jeż, 2015).

Each round first replaces every run of one symbol with a new symbol. It then partitions the symbols
into left and right sets, and replaces every left-right pair. A symbol's id (`name`) and side are
hashes of its content, so all tasks agree on them without sharing a dictionary.

Each symbol tracks the range of words it depends on: its own, and those that determined its
boundaries. A symbol that depends only on words inside a window is interior to it, and appears at
the same position in every occurrence of that window.

A window's anchor is its longest interior symbol, together with the words it depends on. Symbols
that depend on a third to a half of the window take priority: narrower ones repeat by chance, and
wider ones are shared by only a few windows.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from candlewick.llm.arrays import find_runs
from candlewick.llm.words import Words

_WORD_BATCH_SIZE = 1 << 15
_INDEX_BITS = 28
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Symbols(NamedTuple):
    """A sequence of symbols, each depending on the words in the half-open range [`low`, `high`)."""

    name: np.ndarray
    n_bytes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence id of the window starting at each word."""
    n_words = len(words.starts) - 1
    anchor_hashes = np.zeros(n_words, np.uint64)
    occurrence_ids = np.zeros(n_words, np.int64)
    n_symbols = 0
    for batch_start in range(0, n_words - window + 1, _WORD_BATCH_SIZE):
        starts = words.starts[batch_start : batch_start + _WORD_BATCH_SIZE + window]
        symbols = parse(
            words.data[starts[0] : starts[-1]].split(), np.diff(starts), window
        )
        anchor_indices = _find_window_anchors(symbols, len(starts) - 1, window)
        run_starts, n_windows = find_runs(anchor_indices)
        anchor_symbols = symbols.take(anchor_indices[run_starts])
        context_hashes = _hash_strings(
            words.phrases(
                batch_start + anchor_symbols.low,
                anchor_symbols.high - anchor_symbols.low,
            )
        )
        anchor_hashes[batch_start : batch_start + len(anchor_indices)] = np.repeat(
            _combine_hashes(anchor_symbols.name, context_hashes), n_windows
        )
        occurrence_ids[batch_start : batch_start + len(anchor_indices)] = (
            n_symbols + anchor_indices
        )
        n_symbols += len(symbols.name)
    return anchor_hashes.view(np.int64), occurrence_ids


def parse(words: list[bytes], n_bytes: np.ndarray, window: int) -> Symbols:
    """Return all symbols that are interior to some window, ordered by round, then by position."""

    def is_interior(symbols: Symbols) -> np.ndarray:
        in_bounds = (symbols.low >= 0) & (symbols.high <= len(words))
        return in_bounds & (symbols.high - symbols.low <= window)

    positions = np.arange(len(words), dtype=np.int32)
    current = Symbols(_hash_strings(words), n_bytes, positions, positions + 1)
    levels = [current]
    while is_interior(current).any():
        for compress in (_replace_runs, _replace_pairs):
            current, is_new = compress(current, len(levels))
            levels.append(current.take(np.flatnonzero(is_new & is_interior(current))))
    return Symbols(*map(np.concatenate, zip(*levels)))


def _hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIERS[0] + right
    mixed = (mixed ^ (mixed >> 30)) * _HASH_MULTIPLIERS[1]
    return (mixed ^ (mixed >> 27)) * _HASH_MULTIPLIERS[2]


def _neighbour_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return each left neighbour's `low` and right neighbour's `high`; out of range if absent."""
    sentinel = symbols.high[-1:] + 1
    return np.concatenate((-sentinel, symbols.low[:-1])), np.concatenate(
        (symbols.high[1:], sentinel)
    )


def _replace_runs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    run_starts, lengths = find_runs(symbols.name)
    low, high = _neighbour_bounds(symbols)
    hashes = symbols.name[run_starts]
    is_run = lengths > 1
    hashes[is_run] = _combine_hashes(
        _combine_hashes(hashes[is_run], step), lengths[is_run].astype(np.uint64)
    )
    n_bytes = symbols.n_bytes[run_starts] * lengths
    return (
        Symbols(hashes, n_bytes, low[run_starts], high[run_starts + lengths - 1]),
        is_run,
    )


def _replace_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    is_left = _combine_hashes(symbols.name, step).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    pair_starts = np.flatnonzero(is_pair_start)
    # Whether a left symbol is merged depends on its right neighbour, and vice versa.
    low, high = _neighbour_bounds(symbols)
    low = np.where(is_left, symbols.low, low)
    high = np.where(is_left, high, symbols.high)
    hashes = symbols.name.copy()
    n_bytes = symbols.n_bytes.copy()
    hashes[pair_starts] = _combine_hashes(hashes[pair_starts], hashes[pair_starts + 1])
    n_bytes[pair_starts] += n_bytes[pair_starts + 1]
    keep_indices = np.flatnonzero(~np.roll(is_pair_start, 1))
    return (
        Symbols(hashes, n_bytes, low, high).take(keep_indices),
        is_pair_start[keep_indices],
    )


def _find_window_anchors(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """Find the index of each window's anchor by expanding all windows one word at a time."""
    widths = symbols.high - symbols.low
    priority = np.where(2 * widths > window, 1, 2) * (3 * widths >= window)
    ranks = (priority << 32 | symbols.n_bytes) << _INDEX_BITS | np.arange(len(widths))
    best_ranks = ranks[:n_words]
    for width in range(2, window + 1):
        best_ranks = np.maximum(best_ranks[:-1], best_ranks[1:])
        new_candidates = np.flatnonzero(widths == width)
        np.maximum.at(best_ranks, symbols.low[new_candidates], ranks[new_candidates])
    return best_ranks & (1 << _INDEX_BITS) - 1

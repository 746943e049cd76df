"""Whitespace tokenization of a batch of texts, stored so that any phrase is one byte slice."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from candlewick.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    iter_slices,
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word indices are global across the batch."""

    data: bytes  # all words, each followed by one space
    starts: np.ndarray  # byte offset of each word, followed by len(data)
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> "Words":
        """Split UTF-8 texts on ASCII whitespace."""
        normalized = [b" ".join([*text.split(), b""]) for text in texts]
        data = b"".join(normalized)
        space_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
        starts = np.concatenate(([0], space_positions + 1))
        return cls(
            data,
            starts,
            np.searchsorted(starts, lengths_to_offsets(list(map(len, normalized)))),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every `size`-word window within a text."""
        counts = np.maximum(self.lengths - size + 1, 0)
        return ranges(self.offsets[:-1], counts), parent_indices(counts)

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the space-joined phrase at each starting word index. Lengths must be positive."""
        return iter_slices(
            self.data,
            self.starts[start_indices],
            self.starts[start_indices + lengths] - 1,
        )

"""Vectorized Burkhard-Keller trees (BK-trees) of 64-bit fingerprints, using Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from candlewick.llm.arrays import lengths_to_offsets, ranges

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Forest:
    """BK-trees concatenated into flat arrays, each with its root first.

    Each edge is keyed by the distance between child and parent, and a parent has at most one
    child per distance. `parents` are indices relative to the tree's root, whose distance is 0.
    """

    sizes: np.ndarray
    values: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def grow(cls, sizes: np.ndarray, values: np.ndarray) -> "Forest":
        """Build the trees level by level, inserting each tree's distinct values in order."""
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parents = roots.copy()
        distances = np.zeros(len(values), np.int64)
        pending = np.flatnonzero(roots != np.arange(len(values)))
        while len(pending):
            distances[pending] = hamming_distance(
                values[pending], values[parents[pending]]
            )
            edges = parents[pending] * _NUM_DISTANCES + distances[pending]
            _, first_indices, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices[inverse]]
            pending, children = (
                pending[children != pending],
                children[children != pending],
            )
            parents[pending] = children
        return cls(sizes, values, parents - roots, distances)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, node indices) for matches within `radius`.

        Each query searches only its own tree. By the triangle inequality, a query at distance d
        from a node can only match in subtrees whose edge keys are d - radius to d + radius.
        """
        roots = lengths_to_offsets(self.sizes)[:-1]
        edges = (
            np.repeat(roots, self.sizes) + self.parents
        ) * _NUM_DISTANCES + self.distances
        children = np.argsort(edges)
        edges = edges[children]
        stack = [(np.arange(len(queries)), roots[tree_indices])]
        while stack:
            query_indices, nodes = stack.pop()
            if len(nodes) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
                continue
            distances = hamming_distance(queries[query_indices], self.values[nodes])
            yield query_indices[distances <= radius], nodes[distances <= radius]
            min_key = np.maximum(distances - radius, 1)
            max_key = np.minimum(distances + radius, 64)
            starts = np.searchsorted(edges, nodes * _NUM_DISTANCES + min_key)
            counts = (
                np.searchsorted(edges, nodes * _NUM_DISTANCES + max_key, side="right")
                - starts
            )
            if counts.any():
                stack.append(
                    (np.repeat(query_indices, counts), children[ranges(starts, counts)])
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)

"""Grow all trees of a forest together, one level per pass over the data.

Tasks build histograms by node, feature, bin and target, and Spark sums them per tree. Only each
node's best split is collected to the driver. As in scoring, each block of rows is processed one
tree at a time, which produces the same forest as MLlib in a fraction of the time and memory.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from candlewick.operators.forest_draws import FeatureSubsetSampler, tree_order
from candlewick.operators.forest_samples import BaggedSamples


@dataclass(slots=True)
class Node:
    """A tree node with row counts per class. If split, bins through `last_bin` go left."""

    counts: tuple[float, ...] = ()
    feature: int = 0
    last_bin: int = 0
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def down_to(self, depth: int) -> "Node":
        """Return a copy of this subtree truncated to `depth`."""
        children = self.children if depth else ()
        return replace(
            self, children=tuple(child.down_to(depth - 1) for child in children)
        )


def grow_trees(samples: BaggedSamples, max_depth: int, min_leaf: int) -> list[Node]:
    """Grow trees by splitting for the largest decrease in Gini impurity, and return their roots."""
    roots = [Node() for _ in range(samples.n_trees)]
    sampler = FeatureSubsetSampler(len(samples.thresholds), samples.seed)
    frontier = {tree: [root] for tree, root in reversed(list(enumerate(roots)))}
    routes = defaultdict(list)
    for _ in range(max(max_depth, 1)):
        candidates = {
            tree: sampler.take(len(nodes)) for tree, nodes in frontier.items()
        }
        splits, next_frontier = (
            _find_best_splits(samples, routes, candidates, min_leaf),
            {},
        )
        for tree in reversed(tree_order(samples.spark, frontier)):
            for node, feature, last_bin, gain, left, right in zip(
                frontier[tree], *splits[tree]
            ):
                node.counts = (left[0] + right[0], left[1] + right[1])
                if gain > 0 and max_depth:
                    node.feature, node.last_bin, node.gain = feature, last_bin, gain
                    node.children = (Node(tuple(left)), Node(tuple(right)))
            next_frontier[tree], level_routes = _expand_level(frontier[tree])
            routes[tree].append(level_routes)
        frontier = {tree: nodes for tree, nodes in next_frontier.items() if nodes}
        if not frontier:
            break
    return roots


def _expand_level(nodes: list[Node]) -> tuple[list[Node], tuple[np.ndarray, ...]]:
    """Return the impure children, and each node's split feature, last bin and child indices.

    Node indices within a level start at 1. Index 0 is reserved for rows that have reached a leaf.
    """
    child_indices = np.zeros((len(nodes) + 1, 2), np.intp)
    impure_children = []
    for node_idx, node in reversed(list(enumerate(nodes, 1))):
        for side, child in reversed(list(enumerate(node.children))):
            if all(child.counts):
                impure_children.append(child)
                child_indices[node_idx, side] = len(impure_children)
    feature, last_bin = np.array(
        [(node.feature, node.last_bin) for node in (Node(), *nodes)]
    ).T
    return impure_children, (feature.copy(), last_bin.astype(np.uint8), child_indices)


def _find_best_splits(
    samples: BaggedSamples,
    routes: dict[int, list],
    candidates: dict[int, np.ndarray],
    min_leaf: int,
) -> dict[int, list[list]]:
    """Return each tree's best frontier splits: features, last bins, gains, left and right counts."""
    broadcast = samples.spark.sparkContext.broadcast((routes, candidates))
    take = partial(np.ndarray.take, mode="wrap")
    n_bins = 1 + max(map(len, samples.thresholds))
    stride = 2 * n_bins

    def build_histograms(
        blocks: Iterable[tuple[np.ndarray, ...]],
    ) -> Iterable[tuple[int, np.ndarray]]:
        tree_routes, features = broadcast.value
        histograms = {
            t: np.zeros((*f.T.shape, n_bins, 2), np.int32) for t, f in features.items()
        }
        for bins, target, bag_counts in blocks:
            n_rows, cells = len(target), 2 * bins + target
            for tree, histogram in histograms.items():
                rows = np.flatnonzero(bag_counts[tree] > 0)
                weights = take(bag_counts[tree], rows).astype(float)
                node_idx = np.ones(len(rows), np.intp)
                for feature, last_bin, child_indices in tree_routes.get(tree, ()):
                    flat_idx = take(feature * n_rows, node_idx)
                    flat_idx += rows
                    goes_right = take(bins, flat_idx) > take(last_bin, node_idx)
                    node_idx += node_idx
                    node_idx += goes_right
                    node_idx = take(child_indices, node_idx)
                offset = node_idx * stride
                for feature, counts in zip(features[tree].T, histogram):
                    flat_idx = take(np.append(0, feature * n_rows), node_idx)
                    flat_idx += rows
                    block_counts = np.bincount(
                        offset + take(cells, flat_idx), weights, counts.size + stride
                    )
                    counts += (
                        block_counts[stride:].reshape(counts.shape).astype(np.int32)
                    )
        return histograms.items()

    def gini(counts: np.ndarray) -> np.ndarray:
        proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        return 1 - proportions[..., 0] ** 2 - proportions[..., 1] ** 2

    def select_splits(tree_histogram: tuple[int, np.ndarray]) -> tuple[int, list[list]]:
        tree, counts = tree_histogram
        features = broadcast.value[1][tree]
        left = (
            counts.swapaxes(0, 1)
            .cumsum(axis=2, dtype=float)
            .reshape(len(features), -1, 2)
        )
        parent = left[:, -1:]
        right = parent - left
        n_left = left.sum(axis=-1)
        n_right = right.sum(axis=-1)
        n_rows = np.maximum(n_left + n_right, 1)
        gain = (
            gini(parent) - n_left / n_rows * gini(left) - n_right / n_rows * gini(right)
        )
        gain[np.minimum(n_left, n_right) < min_leaf] = -np.inf
        node_idx = np.arange(len(features))
        best_idx = gain.argmax(axis=1)
        stats = (arr[node_idx, best_idx] for arr in (gain, left, right))
        candidate_idx, last_bin = np.divmod(best_idx, n_bins)
        return tree, [
            arr.tolist()
            for arr in (features[node_idx, candidate_idx], last_bin, *stats)
        ]

    try:
        histograms = samples.blocks.mapPartitions(build_histograms).reduceByKey(
            partial(np.add, dtype=np.int64)
        )
        return histograms.map(select_splits).collectAsMap()
    finally:
        broadcast.destroy()

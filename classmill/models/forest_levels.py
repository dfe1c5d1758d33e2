"""Grow all trees of a forest level by level, with one Spark aggregation over the cells per level.

Node IDs use binary heap indexing: the root is 1, and the children of node p are 2p and 2p + 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.models.draws import FeatureSampler
from classmill.models.forest_cells import SampledCells, unpack
from classmill.models.trees import Node
from classmill.operators.grouping import aggregate


class _Split(NamedTuple):
    """A split that sends a cell left if its bin for ``feature`` is at most ``cut``."""

    feature: int
    cut: int
    gain: float


@dataclass(frozen=True)
class SplitCriteria:
    """The impurity criterion and constraints used to select splits."""

    criterion: str
    class_weights: Sequence[float]
    max_depth: int
    min_split_rows: int
    min_leaf_rows: int
    min_leaf_weight: float

    def grow(
        self, cells: SampledCells, n_trees: int, features: FeatureSampler
    ) -> list[list[Node]]:
        splits = [{} for _ in range(n_trees)]
        class_counts = [{} for _ in range(n_trees)]
        n_bins = 1 + max(map(len, cells.thresholds))
        frontier = [(tree, 1) for tree in range(n_trees)]
        for level in range(self.max_depth):
            # Assign candidate features to nodes in LIFO order.
            nodes, frontier = frontier[::-1], []
            if not nodes:
                break
            candidates = features.deal(len(nodes))
            shape = (*candidates.shape, n_bins, len(self.class_weights))
            left = _histograms(
                cells.rows, splits, level, nodes, candidates, shape
            ).cumsum(axis=2)
            right = left[:, :, -1:] - left
            gains = self._gains(left, right)
            is_impure = [
                self._impurity(side) >= np.finfo(float).eps for side in (left, right)
            ]
            for i, (tree, node_id) in enumerate(nodes):
                candidate_idx, split_bin = divmod(int(gains[i].argmax()), n_bins)
                class_counts[tree][node_id], best = left[i, 0, -1], (
                    i,
                    candidate_idx,
                    split_bin,
                )
                if gains[best] > 0:
                    splits[tree][node_id] = _Split(
                        int(candidates[i, candidate_idx]), split_bin, float(gains[best])
                    )
                    class_counts[tree] |= {
                        2 * node_id: left[best],
                        2 * node_id + 1: right[best],
                    }
                    frontier += [
                        (tree, 2 * node_id + side)
                        for side in (0, 1)
                        if is_impure[side][best]
                    ]
            tree_order = features.turns({tree for tree, _ in nodes})
            frontier.sort(key=lambda node: tree_order[node[0]])
        return [
            self._tree(*tree_state, cells.thresholds)
            for tree_state in zip(splits, class_counts)
        ]

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Compute impurity from sample counts, with classes on the last axis."""
        weights = np.moveaxis(counts * self.class_weights, -1, 0)
        total = weights.sum(axis=0)
        impurity = np.full(total.shape, float(self.criterion == "gini"))
        for prob in weights / np.where(total > 0, total, 1):
            if self.criterion == "gini":
                impurity -= prob * prob
            else:
                impurity -= prob * (np.log(np.where(prob > 0, prob, 1)) / np.log(2))
        return impurity

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the impurity decrease of each split, or 0 where a child would be too small."""
        parent = left[:, :1, -1:]
        gains = self._impurity(parent)
        total = self._weight(parent)
        is_valid = True
        for side in (left, right):
            weight = self._weight(side)
            gains = gains - weight / np.where(total > 0, total, 1) * self._impurity(
                side
            )
            is_valid &= (side.sum(axis=-1) >= self.min_leaf_rows) & (
                weight >= self.min_leaf_weight
            )
        return np.where(is_valid, gains, 0.0)

    def _weight(self, counts: np.ndarray) -> np.ndarray:
        return (counts * self.class_weights).sum(axis=-1)

    def _tree(
        self,
        forks: dict[int, _Split],
        class_counts: dict[int, np.ndarray],
        thresholds: list[np.ndarray],
    ) -> list[Node]:
        """Build a tree numbered depth first, pruning subtrees that predict only one class."""
        weights = {
            node_id: counts * self.class_weights
            for node_id, counts in class_counts.items()
        }
        predicted_classes, node_numbers = {}, count()
        for node_id in sorted(class_counts, reverse=True):
            if node_id in forks:
                predicted_classes[node_id] = (
                    predicted_classes[2 * node_id] | predicted_classes[2 * node_id + 1]
                )
            else:
                predicted_classes[node_id] = {weights[node_id].argmax()}

        def build_subtree(node_id: int) -> list[Node]:
            number = next(node_numbers)
            n_rows = int(class_counts[node_id].sum())
            weight = weights[node_id].sum()
            probs = (weights[node_id] / weight).tolist() if weight else None
            leaf = [Node(number, values=probs, drawn_rows=n_rows)]
            if len(predicted_classes[node_id]) == 1:
                return leaf
            (feature, split_bin, gain), left, right = (
                forks[node_id],
                build_subtree(2 * node_id),
                build_subtree(2 * node_id + 1),
            )
            split_fields = (
                feature,
                float(thresholds[feature][split_bin]),
                left[0].number,
                right[0].number,
            )
            split_node = Node(
                number, *split_fields, gain=float(gain * weight), drawn_rows=n_rows
            )
            return (
                [split_node, *left, *right] if n_rows >= self.min_split_rows else leaf
            )

        return build_subtree(1)


def _histograms(
    cells: DataFrame,
    forks: Sequence[dict[int, _Split]],
    level: int,
    nodes: Sequence[tuple[int, int]],
    candidates: np.ndarray,
    shape: tuple[int, int, int, int],
) -> np.ndarray:
    """Count sampled rows for a level's active nodes, by node, candidate feature, bin and class."""
    _, n_candidates, n_bins, n_classes = shape
    n_trees, level_width = len(forks), 2**level
    split_table = np.zeros((n_trees, 2, level_width), np.intp)
    for tree, tree_splits in enumerate(forks):
        for node_id, split in tree_splits.items():
            split_table[tree, :, node_id] = split.feature, split.cut
    # Cells that have reached a leaf are routed on to inactive nodes, whose counts are discarded.
    trees, node_ids = np.transpose(nodes)
    candidates_by_node = np.zeros((n_trees, level_width, n_candidates), np.intp)
    candidates_by_node[trees, node_ids - level_width] = candidates

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_trees, n_candidates, level_width * n_bins * n_classes))
        for cell_keys, draws in map(unpack, batches):
            bins = cell_keys[:, 1:].astype(np.intp).ravel()
            labels = cell_keys[:, 0].astype(np.intp)
            offsets = np.arange(0, len(bins), cell_keys.shape[1] - 1)
            for tree in np.unique(trees):
                (features, split_bins), sample_counts = split_table[tree], draws[
                    :, tree
                ].astype(float)
                node_idx = np.ones(len(cell_keys), np.intp)
                for _ in range(level):
                    node_idx = 2 * node_idx + (
                        bins[offsets + features[node_idx]] > split_bins[node_idx]
                    )
                node_idx -= level_width
                for total, features in zip(totals[tree], candidates_by_node[tree].T):
                    flat_idx = (
                        node_idx * n_bins + bins[offsets + features[node_idx]]
                    ) * n_classes + labels
                    total += np.bincount(flat_idx, sample_counts, len(total))
        active_counts = totals.reshape(n_trees, n_candidates, level_width, -1)[
            trees, :, node_ids - level_width
        ].ravel()
        nonzero_idx = np.flatnonzero(active_counts)
        yield pa.record_batch(
            {"counter": nonzero_idx, "n": active_counts[nonzero_idx].astype(np.int64)}
        )

    partial_df = cells.mapInArrow(aggregate_partition, "counter BIGINT, n BIGINT")
    sums = aggregate(partial_df, ["counter"], "sum(n) AS n").toArrow()
    histograms = np.zeros(shape, np.int64)
    histograms.flat[sums["counter"].to_numpy()] = sums["n"].to_numpy()
    return histograms

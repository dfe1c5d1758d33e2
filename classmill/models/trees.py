"""Data structures and scoring for tree ensembles, whether fitted here or loaded from a table.

Spark ML cannot load trees from a table, and thousands of nested ``CASE`` branches are too large for
Spark's code generator. Trees are therefore evaluated on Arrow batches inside tasks, which needs no
shuffle.
"""

from __future__ import annotations

import math
import warnings
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from classmill.frames import collect_bounded
from classmill.functions.sql import literal
from classmill.models.partial_sums import as_array
from classmill.operators.scores import with_probabilities, with_softmax

MAX_NODES = 1_000_000
WORDS_PER_INDEX = 128
ROWS_PER_STEP = 512

# Maximum totals cached per scoring task (40 MB). Ensembles that need more are scored uncached.
MAX_CACHED_TOTALS = 5_000_000


class Node(NamedTuple):
    """A tree node. Internal nodes route ``x <= threshold`` left; leaves have a value per class."""

    number: int
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None
    values: Sequence[float] | None = None
    gain: float = 0.0
    drawn_rows: int = 0


class Leaf(NamedTuple):
    """A leaf's bounds (``lower < x <= upper`` for every feature) and its per-class values."""

    lower: list[float]
    upper: list[float]
    values: Sequence[float]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees, each stored as a list of nodes rooted at node 0.

    ``link`` converts leaf values to probabilities: ``mean`` averages class probabilities (random
    forest), and ``softmax`` is applied to the summed margins (boosting).
    """

    trees: Sequence[Sequence[Node]]
    link: str
    n_features: int
    n_classes: int

    def __post_init__(self):
        if self.link not in ("mean", "softmax"):
            raise ValueError(f"unknown link {self.link!r}")
        object.__setattr__(
            self, "trees", [[Node(*node) for node in tree] for tree in self.trees]
        )

    @classmethod
    def from_table(
        cls,
        nodes: DataFrame,
        name: str,
        link: str,
        columns: Sequence[str],
        n_classes: int,
    ) -> TreeEnsemble:
        """Load one ensemble from a table with the ``schemas.TREE_NODES`` schema."""
        feature_indices = {column: i for i, column in enumerate(columns)}
        ensemble_df = nodes.filter(f"ensemble = {literal(name)}")
        trees = defaultdict(list)
        for row in collect_bounded(ensemble_df, MAX_NODES, "tree nodes"):
            split = (feature_indices.get(row.split_column), row.threshold)
            children = (row.left_node, row.right_node)
            trees[row.tree_no].append(
                Node(row.node_no, *split, *children, row.leaf_values)
            )
        if not trees:
            raise ValueError(f"unknown ensemble {name!r}")
        if n_invalid := sum(not _is_valid_tree(tree) for tree in trees.values()):
            warnings.warn(
                f"ensemble {name} has {n_invalid} damaged trees; rows go right where a test is "
                "missing, and a tree abstains where a branch is"
            )
        return cls(
            [trees[tree_id] for tree_id in sorted(trees)], link, len(columns), n_classes
        )

    def importances(self) -> list[float]:
        """Return the normalised impurity decrease per feature, averaged over trees for a forest."""
        gains = np.zeros((len(self.trees), self.n_features))
        for tree, tree_gains in zip(self.trees, gains):
            for node in tree:
                if node.feature is not None:
                    tree_gains[node.feature] += node.gain
            if self.link == "mean" and tree_gains.any():
                tree_gains /= tree_gains.sum()
        return (gains.sum(axis=0) / (gains.sum() or 1.0)).tolist()

    def with_probabilities(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        scorer = CachingBitmaskScorer(self.trees, self.n_features, self.n_classes)

        @arrow_udf("ARRAY<DOUBLE>")
        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            samples = as_array(columns).T
            totals = scorer.totals(samples)
            offsets = np.arange(0, totals.size + 1, totals.shape[1], dtype=np.int32)
            null_mask = pa.array(~np.isfinite(samples).all(axis=1))
            return pa.ListArray.from_arrays(offsets, totals.ravel(), mask=null_mask)

        totals_df = df.withColumn("_totals", sum_leaf_values(*input_cols))
        totals = [f"_totals[{k}]" for k in range(self.n_classes)]
        if self.link == "mean":
            means = [
                f"try_divide({total}, _totals[{self.n_classes}])" for total in totals
            ]
            return with_probabilities(totals_df, means).drop("_totals")
        return with_softmax(totals_df, totals).drop("_totals")


class BitmaskScorer:
    """Sums leaf values for each row using bitmasks instead of tree traversal.

    Each leaf is one bit in a machine word. A per-feature lookup table maps a value to a bitmask of
    candidate leaves, and the bitwise AND across features identifies the exit leaf. Based on
    QuickScorer (Lucchese et al., SIGIR 2015).
    """

    def __init__(
        self, trees: Sequence[Sequence[Node]], n_features: int, n_classes: int
    ):
        leaves = [list(_iter_leaves(tree, n_features)) for tree in trees]
        n_bits = next(
            (n for n in (8, 16, 32) if all(len(tree) <= n for tree in leaves)), 64
        )
        words = [
            tree[i : i + n_bits] for tree in leaves for i in range(0, len(tree), n_bits)
        ]
        self.width = n_classes + 1
        self.indexes = [
            _BitmaskIndex(
                words[i : i + WORDS_PER_INDEX], n_bits, n_features, self.width
            )
            for i in range(0, len(words), WORDS_PER_INDEX)
        ]

    def totals(self, samples: np.ndarray) -> np.ndarray:
        """Return each row's per-class leaf value sums, followed by the number of leaves reached."""
        totals = np.zeros((len(samples), self.width))
        for start in range(0, len(samples), ROWS_PER_STEP):
            batch = slice(start, start + ROWS_PER_STEP)
            for index in self.indexes:
                totals[batch] += index.totals(samples[batch])
        return totals


class CachingBitmaskScorer(BitmaskScorer):
    """A scorer for large inputs that caches totals for each cell of the split threshold grid."""

    def totals(self, samples: np.ndarray) -> np.ndarray:
        if self._memory is None:
            return super().totals(samples)
        cell_ids = np.zeros(len(samples), dtype=np.intp)
        for edges, values in zip(self._edges, samples.T):
            cell_ids = cell_ids * (len(edges) + 1) + edges.searchsorted(values)
        is_cached, totals = self._memory
        cache_misses = np.flatnonzero(~is_cached[cell_ids])
        new_ids, first_idx = np.unique(cell_ids[cache_misses], return_index=True)
        totals[new_ids], is_cached[new_ids] = (
            super().totals(samples[cache_misses[first_idx]]),
            True,
        )
        return totals.take(cell_ids, axis=0)

    @cached_property
    def _edges(self) -> list[np.ndarray]:
        by_feature = zip(*(index.tables for index in self.indexes))
        return [
            reduce(np.union1d, (edges for edges, _ in tables)) for tables in by_feature
        ]

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray] | None:
        n_cells = math.prod(len(edges) + 1 for edges in self._edges)
        if n_cells * self.width > MAX_CACHED_TOTALS:
            return None
        return np.zeros(n_cells, dtype=bool), np.empty((n_cells, self.width))


class _BitmaskIndex:
    def __init__(
        self, words: list[list[Leaf]], n_bits: int, n_features: int, width: int
    ):
        lower = np.full((len(words), n_bits, n_features), np.inf)
        upper = -lower
        # Each word has an extra zero-valued sentinel slot for rows that match none of its leaves.
        values = np.zeros((width, len(words), n_bits + 1))
        for w, word in enumerate(words):
            lower[w, : len(word)], upper[w, : len(word)], leaf_values = zip(*word)
            values[:-1, w, : len(word)] = np.transpose(leaf_values)
            values[-1, w, : len(word)] = 1.0
        self.values = values.reshape(width, -1)
        self.offsets = np.arange(len(words)) * (n_bits + 1)
        self.tables = []
        for f in range(n_features):
            edges = np.unique([lower[..., f], upper[..., f]])
            edges = edges[np.isfinite(edges)]
            bin_max = np.append(edges, np.inf)[:, None, None]
            masks = np.packbits(
                (lower[..., f] < bin_max) & (bin_max <= upper[..., f]), 2, "little"
            )
            self.tables.append((edges, masks.view(f"<u{n_bits // 8}")[..., 0]))

    def totals(self, samples: np.ndarray) -> np.ndarray:
        features = zip(self.tables, samples.T)
        masks = (
            table[edges.searchsorted(values)] for (edges, table), values in features
        )
        leaf_indices = self.offsets + np.bitwise_count(
            reduce(np.bitwise_and, masks) - 1
        )
        return np.column_stack(
            [column.take(leaf_indices).sum(axis=1) for column in self.values]
        )


def _is_valid_tree(tree: Sequence[Node]) -> bool:
    """Check that every internal node has a split and every non-root node has exactly one parent."""
    internal = [node for node in tree if node.values is None]
    ref_counts = Counter(
        [0, *(child for node in internal for child in (node.left, node.right))]
    )
    has_splits = all(
        node.feature is not None and node.threshold is not None for node in internal
    )
    return has_splits and ref_counts == Counter(node.number for node in tree)


def _iter_leaves(tree: Sequence[Node], n_features: int) -> Iterator[Leaf]:
    nodes = {node.number: node for node in tree}
    stack = [(0, [-np.inf] * n_features, [np.inf] * n_features)]
    while stack:
        node_id, lower, upper = stack.pop()
        node = nodes.pop(node_id, None)
        if node is None:
            continue
        if node.values is not None:
            yield Leaf(lower, upper, node.values)
        elif node.feature is None or node.threshold is None:
            stack.append((node.right, lower, upper))
        else:
            left_upper, right_lower = list(upper), list(lower)
            left_upper[node.feature] = min(upper[node.feature], node.threshold)
            right_lower[node.feature] = max(lower[node.feature], node.threshold)
            stack += [(node.left, lower, left_upper), (node.right, right_lower, upper)]

"""Aggregate training rows with the same label and feature bins into weighted cells.

Spark ML trees split only at a few thresholds per feature, chosen before the first tree is trained.
Rows with the same label and bins follow the same path through every tree, so a single instance with
their total weight gives the same sums. Each class has at most about ``max_bins ** features`` cells,
regardless of its row count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from classmill.functions.sql import array_of, literal
from classmill.models.examples import Examples, as_vector, draw
from classmill.models.spark_trees import MAX_TREE_DEPTH, export_trees
from classmill.models.trees import Node
from classmill.operators.grouping import aggregate
from classmill.session import get_max_concurrency, map_concurrently

# Sample size for the quantile ranks, which speed up the threshold search but choose no thresholds.
_RANKS = 64
_ROWS_PER_RANK = 32

# The threshold search for one feature caches about 100 bytes per row and reads them at every tree
# level. Concurrent searches are limited so that their combined rows per core stay within this.
SEARCHED_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class BinGrid:
    """Ascending thresholds per feature. A value's bin is the number of thresholds below it."""

    thresholds: dict[str, list[float]]

    @classmethod
    def fit(
        cls, rows: DataFrame, examples: Examples, max_bins: int, seed: int
    ) -> BinGrid:
        """Find the thresholds Spark ML chooses for the examples, given the layout of ``rows``."""
        sample = draw(
            rows.select("key", *examples.inputs), _RANKS * _ROWS_PER_RANK, examples.size
        )
        sorted_samples = dict(zip(examples.inputs, np.sort(sample)))

        def find_thresholds(name: str) -> list[float]:
            quantiles = np.unique(sorted_samples[name][::_ROWS_PER_RANK]).tolist()
            return _thresholds(rows, name, quantiles, max_bins, seed)

        concurrency = get_max_concurrency(
            rows.sparkSession, examples.size, SEARCHED_ROWS_PER_CORE
        )
        thresholds = map_concurrently(
            rows.sparkSession, find_thresholds, examples.inputs, concurrency
        )
        return cls(dict(zip(examples.inputs, thresholds)))

    @classmethod
    def of_trees(
        cls, trees: Sequence[Sequence[Node]], inputs: Sequence[str]
    ) -> BinGrid:
        """Build a grid from the split thresholds of fitted trees."""
        by_feature = {name: set() for name in inputs}
        for node in chain(*trees):
            if node.feature is not None:
                by_feature[inputs[node.feature]].add(node.threshold)
        return cls(
            {name: sorted(thresholds) for name, thresholds in by_feature.items()}
        )

    def cells(self, rows: DataFrame) -> DataFrame:
        """Return one row per non-empty cell: its ``label``, feature bins and total ``weight``."""
        for name, thresholds in self.thresholds.items():
            rows = _with_bin(rows, name, thresholds, name)
        return aggregate(rows, ["label", *self.thresholds], "sum(weight) AS weight")

    def over_values(self, node: Node) -> Node:
        """Convert a split on a bin index to the equivalent split on the feature value."""
        if node.feature is None:
            return node
        thresholds = list(self.thresholds.values())[node.feature]
        return node._replace(threshold=thresholds[int(node.threshold)])

    def over_bins(self, node: Node) -> Node:
        """Convert a split on a feature value to the equivalent split on the bin index."""
        if node.feature is None:
            return node
        thresholds = list(self.thresholds.values())[node.feature]
        return node._replace(threshold=bisect_left(thresholds, node.threshold))


def _thresholds(
    rows: DataFrame, name: str, quantiles: Sequence[float], max_bins: int, seed: int
) -> list[float]:
    """Recover a feature's candidate thresholds by fitting a tree that splits on all of them.

    Spark ML does not expose them directly. The tree is trained on this feature alone. Its target
    is the value's rank among ``quantiles``, which keeps the tree shallow, plus a hash of the value,
    which distinguishes bins of the same rank.
    """
    target = f"place + xxhash64({name}) / {literal(2.0**64)}"
    instances = _with_bin(rows, name, quantiles, "place").select(
        as_vector(array_of([name])).alias("features"),
        expr(target).alias("label"),
        "weight",
    )
    model = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        maxDepth=MAX_TREE_DEPTH,
        maxBins=max_bins,
        weightCol="weight",
        seed=seed,
    ).fit(instances)
    (tree,) = export_trees(rows.sparkSession, model, lambda *_: None, itemgetter(0))
    return sorted(node.threshold for node in tree if node.feature is not None)


def _with_bin(
    rows: DataFrame, name: str, thresholds: Sequence[float], output: str
) -> DataFrame:
    """Set the column ``output`` to the number of thresholds below the value in ``name``."""
    # Bucketizer includes the lower bound, whereas a tree sends values equal to the threshold left.
    splits = np.unique([-np.inf, *np.nextafter(thresholds, np.inf), np.inf]).tolist()
    if len(splits) == 2:
        return rows.withColumn(output, lit(0.0))
    binned = Bucketizer(splits=splits, inputCol=name, outputCol="_bin").transform(rows)
    return binned.withColumn(output, col("_bin")).drop("_bin")

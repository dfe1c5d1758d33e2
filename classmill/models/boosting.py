"""Multiclass gradient boosting using one-vs-rest Spark ML models trained concurrently.

A class's margin is half its one-vs-rest log odds, and probabilities are the softmax of the margins.
For two classes, this matches Spark ML's probability exactly.

Each level of each tree requires a pass over the instances. When the settings treat all rows
equally, training uses the pre-aggregated cells from :mod:`classmill.models.cells`, which produce
the same trees as the raw rows. With either input, rounding only affects exactly tied splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain
from operator import itemgetter

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from classmill.frames import cached
from classmill.functions.sql import array_of
from classmill.models import spark_trees
from classmill.models.cells import BinGrid
from classmill.models.examples import (
    ClassWeight,
    Examples,
    as_instances,
    choose_num_partitions,
)
from classmill.models.newton import log_softmax
from classmill.models.partial_sums import sum_over
from classmill.models.spark_trees import (
    MAX_TREE_DEPTH,
    MaxFeatures,
    to_feature_subset_strategy,
)
from classmill.models.trees import BitmaskScorer, Node, TreeEnsemble
from classmill.session import map_concurrently
from classmill.sources.storage import get_checkpoint_dir

# Each level of each tree is a pass with little work per row, so keep partitions large.
BREAK_EVEN_ROWS = 25_000


@dataclass(frozen=True)
class StoppingRule:
    """Stop after ``patience`` consecutive rounds that improve the loss by at most ``min_delta``."""

    patience: int = 10
    min_delta: float = 0.001

    def improvements(self, losses: Sequence[float]) -> list[bool]:
        """Flag each round that beats the last improving round by more than ``min_delta``."""
        improved, best_loss = [], np.inf
        for loss in losses:
            improved.append(bool(best_loss - loss > self.min_delta))
            best_loss = loss if improved[-1] else best_loss
        return improved

    def kept_rounds(self, losses: Sequence[float]) -> int:
        """Return the number of rounds up to and including the last improvement."""
        return len(losses) - self.improvements(losses)[::-1].index(True)

    def is_met(self, losses: Sequence[float]) -> bool:
        return len(losses) - self.kept_rounds(losses) >= self.patience


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Trains one-vs-rest gradient-boosted trees.

    ``subsample`` is the fraction of rows sampled per tree. ``min_samples_leaf`` is a row count.
    """

    n_estimators: int = 100
    max_depth: int | None = 3
    learning_rate: float = 0.1
    min_samples_leaf: int = 1
    subsample: float = 1.0
    max_features: MaxFeatures = None
    max_bins: int = 32
    class_weight: ClassWeight = None
    random_state: int = 42

    def fit(self, examples: Examples) -> TreeEnsemble:
        spark = examples.rows.sparkSession
        n_classes = examples.n_classes
        # With a checkpoint directory set, Spark ML truncates its lineage every few trees.
        get_checkpoint_dir(spark)
        with cached(
            spark_trees.partition_deterministically(
                examples, self.class_weight, BREAK_EVEN_ROWS
            )
        ) as rows:
            if self._needs_single_rows:
                trees = self._boost_classes(rows, examples)
            else:
                trees = self._boost_cells(rows, examples)
        return TreeEnsemble(trees, "softmax", len(examples.inputs), n_classes)

    def fit_watching(
        self, examples: Examples, validation: DataFrame, rule: StoppingRule
    ) -> tuple[TreeEnsemble, list[float]]:
        """Fit with early stopping, and return the model and the per-round losses up to the stop.

        The model is truncated at the last improving round. ``validation`` has the same schema as
        the examples and is not trained on. Spark ML has no patience setting, so all rounds are
        trained and those after the stopping point are discarded.
        """
        model = self.fit(examples)
        losses = _compute_loss_by_round(model, validation, examples.inputs)
        stop_round = next(
            (n for n in range(1, len(losses)) if rule.is_met(losses[:n])), len(losses)
        )
        n_trees = rule.kept_rounds(losses[:stop_round]) * model.n_classes
        return replace(model, trees=model.trees[:n_trees]), losses[:stop_round]

    @property
    def _needs_single_rows(self) -> bool:
        """Whether subsampling, or counting rows separately from weights, rules out aggregation."""
        return (
            self.subsample < 1
            or self.min_samples_leaf > 1
            or self.class_weight is not None
        )

    def _boost_cells(self, rows: DataFrame, examples: Examples) -> list[list[Node]]:
        grid = BinGrid.fit(rows, examples, self.max_bins, self.random_state)
        with cached(grid.cells(rows)) as aggregated:
            n_cells = aggregated.count()
            key_cols = ["label", *examples.inputs]
            partitioned = aggregated.repartition(
                choose_num_partitions(n_cells, BREAK_EVEN_ROWS), *key_cols
            )
            # Spark ML samples maxBins ** 2 instances to find split candidates. Raise the limit so
            # that it sees every cell and keeps every threshold.
            learner = replace(
                self, max_bins=max(self.max_bins, math.isqrt(n_cells) + 1)
            )
            with cached(partitioned.sortWithinPartitions(*key_cols)) as cells:
                trees = learner._boost_classes(cells, examples)
        return [list(map(grid.over_values, tree)) for tree in trees]

    def _boost_classes(self, rows: DataFrame, examples: Examples) -> list[list[Node]]:
        """Train one model per class and return the trees ordered by round, then by class."""
        fit_class = partial(self._boost, rows, examples)
        codes = range(examples.n_classes)
        return list(chain(*zip(*map_concurrently(rows.sparkSession, fit_class, codes))))

    def _boost(
        self, rows: DataFrame, examples: Examples, code: int
    ) -> list[list[Node]]:
        model = GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=MAX_TREE_DEPTH if self.max_depth is None else self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_samples_leaf,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=to_feature_subset_strategy(
                self.max_features, len(examples.inputs)
            ),
            maxBins=self.max_bins,
            weightCol="weight",
            seed=self.random_state,
        ).fit(
            as_instances(
                rows, array_of(examples.inputs), f"label = {code}", 2, "weight"
            )
        )
        tree_weights = np.outer(
            model.treeWeights, np.arange(examples.n_classes) == code
        )

        def compute_margins(tree_index: int, node: dict) -> list[float]:
            return (tree_weights[tree_index] * node["prediction"]).tolist()

        spark = rows.sparkSession
        is_aggregated = not self._needs_single_rows
        return spark_trees.export_trees(
            spark, model, compute_margins, itemgetter(0), merged=is_aggregated
        )


def _compute_loss_by_round(
    model: TreeEnsemble, rows: DataFrame, inputs: Sequence[str]
) -> list[float]:
    """Return the mean log loss over all rows after each round, scoring each cell only once."""
    n_classes = model.n_classes
    grid = BinGrid.of_trees(model.trees, inputs)
    binned_trees = [list(map(grid.over_bins, tree)) for tree in model.trees]
    scorers = [
        BitmaskScorer(trees, model.n_features, n_classes)
        for trees in batched(binned_trees, n_classes)
    ]

    def sum_counts_and_losses(columns: np.ndarray) -> np.ndarray:
        counts = columns[0]
        labels = columns[1].astype(np.intp)
        features = columns[2:].T
        margins = np.zeros((n_classes, len(labels)))
        sums = [counts.sum()]
        for scorer in scorers:
            margins += scorer.totals(features)[:, :n_classes].T
            sums.append(
                -(counts * log_softmax(margins)[labels, np.arange(len(labels))]).sum()
            )
        return np.array(sums)

    cells = grid.cells(rows.selectExpr("label", *inputs, "1D AS weight"))
    totals = sum_over(cells.select("weight", "label", *inputs), sum_counts_and_losses)
    return (totals[1:] / totals[0]).tolist()

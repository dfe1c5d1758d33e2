"""Random forests in which every tree samples from the individual training rows.

Spark ML scans every row for each tree and level. Here the sample counts are aggregated by cell
once, and each level scans the cells, which gives the same trees. Very deep forests use Spark ML.
"""

from __future__ import annotations

from contextlib import ExitStack, closing
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier

from classmill.frames import cached
from classmill.functions.sql import array_of
from classmill.models import spark_trees
from classmill.models.draws import FeatureSampler, RowDraws, SamplingConfig
from classmill.models.examples import ClassWeight, Examples, as_instances
from classmill.models.forest_cells import BIN, COUNT, count_cells
from classmill.models.forest_levels import SplitCriteria
from classmill.models.spark_trees import (
    MAX_TREE_DEPTH,
    MaxFeatures,
    to_feature_subset_strategy,
)
from classmill.models.trees import Node, TreeEnsemble

BREAK_EVEN_ROWS = 1_500

# A pass over cells holds a whole level's histograms (32 MB). Spark ML batches larger levels.
MAX_LEVEL_COUNTERS = 4_000_000


@dataclass(frozen=True)
class RandomForestLearner:
    """Random forest learner that samples ``max_samples`` rows for each tree.

    ``max_samples`` is a count or a fraction, and defaults to the training set size.
    ``min_samples_split`` and ``min_samples_leaf`` count sampled rows, ignoring class weights.
    """

    n_estimators: int = 100
    criterion: str = "gini"
    max_depth: int | None = 5
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    min_weight_fraction_leaf: float = 0.0
    max_features: MaxFeatures = "sqrt"
    bootstrap: bool = True
    max_samples: int | float | None = None
    max_bins: int = 32
    class_weight: ClassWeight = "balanced"
    random_state: int = 42

    def __post_init__(self):
        if self.criterion not in ("gini", "entropy", "log_loss"):
            raise ValueError(f"unknown criterion {self.criterion!r}")

    def fit(self, examples: Examples) -> TreeEnsemble:
        grow_trees = (
            self._grow_over_cells
            if self._suits_cells(examples)
            else self._grow_over_rows
        )
        return TreeEnsemble(
            grow_trees(examples), "mean", len(examples.inputs), examples.n_classes
        )

    def _suits_cells(self, examples: Examples) -> bool:
        """Return whether cell-based training fits within the memory and integer limits.

        Out-of-range settings return False, leaving their validation to Spark ML.
        """
        weights = examples.class_weights(self.class_weight)
        int_params = (
            self.n_estimators,
            self.max_depth,
            self.min_samples_leaf,
            self.max_bins,
        )
        if not (
            all(isinstance(value, int) and value > 0 for value in int_params)
            and isinstance(self.random_state, int)
            and 0 < self._share(examples) <= 1
            and 0 <= self.min_weight_fraction_leaf < 0.5
            and all(weights[label] > 0 for label in examples.counts)
        ):
            return False
        max_nodes = self.n_estimators * 2 ** (self.max_depth - 1)
        n_counters = (
            max_nodes * self._candidates(examples) * self.max_bins * examples.n_classes
        )
        return (
            n_counters <= MAX_LEVEL_COUNTERS
            and all(
                1 < n < np.iinfo(BIN).max // 2
                for n in (self.max_bins, examples.n_classes)
            )
            and max(examples.counts.values()) < np.iinfo(COUNT).max // 2
        )

    def _grow_over_cells(self, examples: Examples) -> list[list[Node]]:
        df = spark_trees.partition_deterministically(
            examples, self.class_weight, BREAK_EVEN_ROWS
        )
        spark, seed = df.sparkSession, self.random_state
        sampling = SamplingConfig(
            self.n_estimators, self.bootstrap, self._share(examples), seed
        )
        feature_sampler = FeatureSampler(
            spark, len(examples.inputs), self._candidates(examples), seed
        )
        with ExitStack() as stack:
            draws = examples.draws or stack.enter_context(closing(RowDraws()))
            df = stack.enter_context(
                cached(df.select("weight", "label", *examples.inputs))
            )
            cells = count_cells(df, self.max_bins, sampling, draws)
            stack.enter_context(cached(cells.rows))
            return SplitCriteria(
                self.criterion,
                spark_trees.quantise_class_weights(examples, self.class_weight),
                self.max_depth,
                self.min_samples_split,
                self.min_samples_leaf,
                self.min_weight_fraction_leaf * cells.total_weight,
            ).grow(cells, self.n_estimators, feature_sampler)

    def _grow_over_rows(self, examples: Examples) -> list[list[Node]]:
        df = spark_trees.partition_deterministically(
            examples, self.class_weight, BREAK_EVEN_ROWS
        )
        features_sql = array_of(examples.inputs)
        n_classes = examples.n_classes
        with cached(
            as_instances(df, features_sql, "label", n_classes, "weight")
        ) as instances_df:
            model = self._estimator(examples).fit(instances_df)
        spark = df.sparkSession
        return spark_trees.export_trees(
            spark, model, _leaf_class_probabilities, sum, self.min_samples_split
        )

    def _share(self, examples: Examples) -> float:
        max_samples = self.max_samples or 1.0
        return (
            max_samples / examples.size
            if isinstance(max_samples, int)
            else float(max_samples)
        )

    def _candidates(self, examples: Examples) -> int:
        n_features = len(examples.inputs)
        return min(
            int(to_feature_subset_strategy(self.max_features, n_features)), n_features
        )

    def _estimator(self, examples: Examples) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_estimators,
            impurity="gini" if self.criterion == "gini" else "entropy",
            maxDepth=MAX_TREE_DEPTH if self.max_depth is None else self.max_depth,
            minInstancesPerNode=self.min_samples_leaf,
            minWeightFractionPerNode=self.min_weight_fraction_leaf,
            featureSubsetStrategy=to_feature_subset_strategy(
                self.max_features, len(examples.inputs)
            ),
            bootstrap=self.bootstrap,
            subsamplingRate=self._share(examples),
            maxBins=self.max_bins,
            weightCol="weight",
            seed=self.random_state,
        )


def _leaf_class_probabilities(_tree: int, node: dict) -> list[float] | None:
    total_weight = sum(node["impurityStats"])
    return (
        [weight / total_weight for weight in node["impurityStats"]]
        if total_weight
        else None
    )

"""Shared tree learner helpers for partitioning Spark ML input and exporting its fitted trees."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from classmill.models.examples import (
    ClassWeight,
    Examples,
    choose_num_partitions,
    class_weight_sql,
)
from classmill.models.trees import Node
from classmill.sources.storage import scratch_folder

MAX_TREE_DEPTH = 30

MaxFeatures = int | float | str | None

# Sums of multiples of this are exact, so task completion order cannot affect tie-breaking.
_WEIGHT_STEP = 2.0**-20


def quantise_class_weights(
    examples: Examples, class_weight: ClassWeight
) -> list[float]:
    """Return the weight of each class, rounded up so that sums of weights are exact."""
    weights = examples.class_weights(class_weight)
    return [math.ceil(weight / _WEIGHT_STEP) * _WEIGHT_STEP for weight in weights]


def partition_deterministically(
    examples: Examples, class_weight: ClassWeight, break_even_rows: int
) -> DataFrame:
    """Repartition and sort the rows based only on their contents, and add a ``weight`` column.

    Spark ML's sampling depends on partitioning and row order, so this makes seeded fits repeatable.
    """
    weights = quantise_class_weights(examples, class_weight)
    partitioned_df = examples.rows.repartition(
        choose_num_partitions(examples.size, break_even_rows), "key"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partitioned_df.columns)
    return sorted_df.selectExpr("*", f"{class_weight_sql(weights)} AS weight")


def to_feature_subset_strategy(max_features: MaxFeatures, n_features: int) -> str:
    """Convert a count, fraction, ``sqrt``, ``log2`` or None (all) to a ``featureSubsetStrategy``."""
    match max_features:
        case None:
            count = n_features
        case "sqrt":
            count = math.isqrt(n_features)
        case "log2":
            count = n_features.bit_length() - 1
        case int():
            count = max_features
        case float():
            count = int(max_features * n_features)
        case _:
            raise ValueError(f"unknown max_features {max_features!r}")
    return str(max(count, 1))


def export_trees(
    spark: SparkSession,
    model: MLWritable,
    get_leaf_values: Callable[[int, dict], Sequence[float] | None],
    get_total_weight: Callable[[Sequence[float]], float],
    min_split_rows: int = 2,
    merged: bool = False,
) -> list[list[Node]]:
    """Save a model and read back its trees, turning nodes with too few rows to split into leaves.

    ``get_leaf_values`` takes a tree ID and a saved node; ``get_total_weight`` takes the node's
    impurity statistics. Set ``merged`` if each instance's weight is the row count it represents.
    """
    with scratch_folder(spark, "trees") as path:
        model.save(path)
        nodes = spark.read.parquet(f"{path}/data").toArrow()
    nodes_by_tree = defaultdict(dict)
    for row in nodes.to_pylist():
        nodes_by_tree[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]

    def build_subtree(tree_id: int, node_id: int) -> list[Node]:
        node = nodes_by_tree[tree_id][node_id]
        left = node["leftChild"]
        right = node["rightChild"]
        weight = get_total_weight(node["impurityStats"])
        n_rows = round(weight) if merged else node["rawCount"]
        if left < 0 or n_rows < min_split_rows:
            return [
                Node(node_id, values=get_leaf_values(tree_id, node), drawn_rows=n_rows)
            ]
        split = (
            node["split"]["featureIndex"],
            node["split"]["leftCategoriesOrThreshold"][0],
        )
        split_node = Node(
            node_id, *split, left, right, gain=node["gain"] * weight, drawn_rows=n_rows
        )
        return [
            split_node,
            *build_subtree(tree_id, left),
            *build_subtree(tree_id, right),
        ]

    return [build_subtree(tree_id, 0) for tree_id in sorted(nodes_by_tree)]

"""Train/test splits, cross-validation folds and sample weights for the specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.quality import get_trainable_rows, with_balanced_weights
from classmill.operators.splits import FOLD, SPLIT, SplitRule, split_rows, split_stable
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.sources.files import load


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out exactly 20% of all specimens, without stratification."""
    split = split_rows(load(spark, data_dir, "specimens"), FLORA.key)
    return split.rows.selectExpr(FLORA.key, SPLIT)


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out exactly 20% of the usable specimens, stratified by class."""
    split = inputs.specimens(spark, data_dir).assignment
    return split.rows.selectExpr(FLORA.key, FLORA.label, SPLIT)


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same test set as ``split_stratified`` and reserve another 10% for validation."""
    split = inputs.specimens(spark, data_dir, SplitRule(validation_size=0.1)).assignment
    return split.rows.selectExpr(FLORA.key, FLORA.label, SPLIT)


def split_stable_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of specimens by key hash, so assignments are stable as the table grows."""
    assigned = split_stable(load(spark, data_dir, "specimens"), FLORA.key)
    return assigned.selectExpr(FLORA.key, FLORA.label, SPLIT)


def fold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training specimens to five stratified folds, balanced overall and per class."""
    split = inputs.specimens(spark, data_dir, SplitRule(folds=5)).assignment
    return split.train.selectExpr(FLORA.key, FLORA.label, FOLD)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each usable specimen by inverse class frequency to correct for class imbalance."""
    weighted = with_balanced_weights(
        get_trainable_rows(load(spark, data_dir, "specimens"), FLORA), FLORA
    )
    return weighted.selectExpr(FLORA.key, FLORA.label, "row_weight")

"""Jobs that build features for training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from classmill.functions.numeric import all_finite
from classmill.functions.sql import array_of, quoted
from classmill.models.training import TrainingSet
from classmill.operators.features import FeatureSet
from classmill.operators.quality import get_untrainable_rows
from classmill.operators.scaling import Preprocessor
from classmill.operators.splits import SPLIT
from classmill.project import Project
from classmill.session import run_concurrently

logger = logging.getLogger(__name__)


def build_training_features(
    data: TrainingSet,
    output_dir: str,
    feature_group: str,
    scaling_method: str = "standard",
) -> DataFrame:
    """Compute and scale a feature group for both splits, fitting on the training split only.

    Writes ``preprocessor.json`` to ``output_dir``, which must be new, and the untrainable rows to
    its ``quarantine`` subdirectory.
    """
    project = data.project
    unfitted = Preprocessor(project.catalog.group(feature_group), scaling_method)
    preprocessor, _ = run_concurrently(
        data.spark,
        lambda: unfitted.fit(data.assignment.train),
        lambda: get_untrainable_rows(data.table, project).write.parquet(
            f"{output_dir}/quarantine"
        ),
    )
    preprocessor.save(data.spark, f"{output_dir}/preprocessor.json")
    return preprocessor.transform(
        data.assignment.rows, [project.key, project.label, SPLIT]
    )


def assemble_vectors(
    df: DataFrame, project: Project, features: FeatureSet
) -> tuple[DataFrame, int]:
    """Return each trainable row's key, label and ``features`` array, and the dropped row count."""
    feature_exprs = features.expressions()
    is_trainable = f"({project.is_usable} AND {all_finite(feature_exprs)})"
    dropped_count = df.filter(f"{is_trainable} IS NOT TRUE").count()
    if dropped_count:
        logger.warning(
            "left out %d rows with a missing feature or an unknown label", dropped_count
        )
    columns = (
        quoted(project.key),
        quoted(project.label),
        f"{array_of(feature_exprs)} AS features",
    )
    return df.filter(is_trainable).selectExpr(*columns), dropped_count

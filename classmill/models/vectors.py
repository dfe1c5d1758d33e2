"""Multiclass classification of precomputed feature vectors with arbitrary label codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from classmill.frames import collect_bounded
from classmill.functions.classes import argmax_class
from classmill.functions.numeric import is_finite_vector
from classmill.functions.sql import literal, quoted
from classmill.models.examples import as_instances, as_vector
from classmill.models.linear import LogisticRegressionLearner, partition_for_fitting
from classmill.operators.grouping import aggregate
from classmill.sources.csv_text import PROBLEM

MAX_CLASSES = 10_000


def flag_invalid_vectors(
    rows: DataFrame, vector: str, label: str, length: int
) -> DataFrame:
    """Set ``problem`` for rows without a label or without exactly ``length`` finite values."""
    vector, label = quoted(vector), quoted(label)
    return rows.selectExpr(
        "*",
        f"""CASE WHEN {label} IS NULL THEN 'unknown_class'
                 WHEN NOT (size({vector}) <=> {length:d}) THEN 'vector_length'
                 WHEN NOT {is_finite_vector(vector, str(length))} THEN 'missing_value'
            END AS {PROBLEM}""",
    )


@dataclass(frozen=True)
class VectorClassifier:
    """Logistic regression over an array column, with a mapping from class index to label."""

    model: LogisticRegressionModel
    labels: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        vector: str,
        label: str,
        c: float = 1.0,
        max_iter: int = 1000,
    ) -> VectorClassifier:
        """Fit on all rows without scaling or weighting, using the distinct labels as classes."""
        stats_df = aggregate(
            rows, [label], "count(*) AS n", f"max(size({quoted(vector)})) AS width"
        )
        class_stats = sorted(collect_bounded(stats_df, MAX_CLASSES, "classes"))
        if len(class_stats) < 2:
            raise ValueError("training needs rows of at least two classes")
        labels = tuple(row[0] for row in class_stats)
        n_rows = sum(row.n for row in class_stats)
        train_df = partition_for_fitting(
            rows.select(vector, label), n_rows, class_stats[0].width
        )
        instances_df = as_instances(
            train_df, quoted(vector), _encode_label(labels, label), len(labels), "1"
        )
        return cls(
            LogisticRegressionLearner(c, max_iter=max_iter)
            .estimator(n_rows)
            .fit(instances_df),
            labels,
        )

    def score(
        self, rows: DataFrame, vector: str, label: str | None = None
    ) -> DataFrame:
        """Add ``prediction``, ``confidence`` and, given a label column, ``label_probability``."""
        param_map = {self.model.featuresCol: "_vector", self.model.predictionCol: ""}
        instances_df = rows.withColumn("_vector", as_vector(quoted(vector)))
        scored_df = self.model.transform(instances_df, param_map)
        exprs = [
            f"get({literal(self.labels)}, int({argmax_class('_shares')})) AS prediction",
            "array_max(_shares) AS confidence",
        ]
        if label:
            exprs.append(
                f"get(_shares, {_encode_label(self.labels, label)}) AS label_probability"
            )
        probabilities_df = scored_df.withColumn(
            "_shares", vector_to_array("probability")
        )
        return probabilities_df.selectExpr(*map(quoted, rows.columns), *exprs)


def _encode_label(labels: tuple[int, ...], label: str) -> str:
    return f"int(array_position({literal(labels)}, bigint({quoted(label)})) - 1)"

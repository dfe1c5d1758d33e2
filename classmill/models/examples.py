"""Prepare training data in the format the learners expect."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from classmill.frames import hash_sample
from classmill.functions.classes import is_known_class
from classmill.functions.numeric import all_finite
from classmill.functions.sql import array_of, literal, quoted
from classmill.models.draws import RowDraws
from classmill.models.partial_sums import as_array
from classmill.operators.grouping import aggregate
from classmill.operators.quality import balanced_weights
from classmill.operators.scaling import Preprocessor
from classmill.project import Project
from classmill.session import run_concurrently

MAX_ROWS_PER_TASK = 1_000_000

# Floating-point sums depend on summation order. Scaler statistics are rounded to this many digits
# so that a seeded fit does not depend on the physical layout of the data.
SCALER_DIGITS = 10

ClassWeight = str | Mapping[int, float] | None


@dataclass(frozen=True)
class Examples:
    """Training rows (``key``, ``label`` and scaled ``inputs``) and the scaler fitted on them.

    Forests whose examples share the same ``draws`` reuse one set of row samples.
    """

    rows: DataFrame
    inputs: tuple[str, ...]
    preprocessor: Preprocessor
    counts: Mapping[int, int]
    n_classes: int
    draws: RowDraws | None = None

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    def class_weights(self, class_weight: ClassWeight) -> list[float]:
        """Return one weight per class code: 1 by default, ``balanced``, or from a mapping."""
        if class_weight == "balanced":
            return balanced_weights(self.counts, self.n_classes)
        if isinstance(class_weight, str):
            raise ValueError(f"unknown class weighting {class_weight!r}")
        overrides = {
            int(code): float(weight) for code, weight in (class_weight or {}).items()
        }
        return [overrides.get(code, 1.0) for code in range(self.n_classes)]

    def total_weight(self, class_weights: Sequence[float]) -> float:
        return sum(class_weights[code] * n for code, n in self.counts.items())


def prepare_examples(
    rows: DataFrame, project: Project, preprocessor: Preprocessor
) -> Examples:
    """Fit a preprocessor and scale the rows, excluding any row with an undefined feature."""
    return prepare_subsets(rows, project, [(preprocessor, "TRUE")])[0]


def prepare_subsets(
    rows: DataFrame, project: Project, subsets: Sequence[tuple[Preprocessor, str]]
) -> list[Examples]:
    """Batch version of :func:`prepare_examples` for (preprocessor, filter condition) pairs.

    Takes one pass to count the classes of all subsets, and one per scaling method to fit scalers.
    """
    conditions = list(dict.fromkeys(condition for _, condition in subsets))
    methods = list(dict.fromkeys(preprocessor.method for preprocessor, _ in subsets))
    feature_names = dict.fromkeys(
        name for preprocessor, _ in subsets for name in preprocessor.features.names
    )
    scalers = [
        Preprocessor(project.catalog.pick(list(feature_names)), method)
        for method in methods
    ]
    train_filters = [
        f"{cond} AND {all_finite(preprocessor.features.expressions())}"
        for preprocessor, cond in subsets
    ]
    counts, *fitted_scalers = run_concurrently(
        rows.sparkSession,
        partial(
            _count_classes_by_condition,
            rows,
            project,
            list(dict.fromkeys(train_filters)),
        ),
        *(partial(scaler.fit_subsets, rows, conditions) for scaler in scalers),
    )
    if any(len(class_counts) < 2 for class_counts in counts.values()):
        raise ValueError("training needs rows of at least two classes")

    prepared = []
    for (preprocessor, condition), train_filter in zip(subsets, train_filters):
        scaler = fitted_scalers[methods.index(preprocessor.method)][
            conditions.index(condition)
        ]
        scaler = scaler.narrowed(preprocessor.features).rounded(SCALER_DIGITS)
        scaled = scale_rows(rows.filter(condition), project, scaler)
        inputs = tuple(scaled.columns[2:])
        prepared.append(
            Examples(scaled, inputs, scaler, counts[train_filter], len(project.classes))
        )
    return prepared


def _count_classes_by_condition(
    rows: DataFrame, project: Project, conditions: Sequence[str]
) -> dict[str, dict[int, int]]:
    valid_rows = rows.filter(is_known_class(quoted(project.label), project.classes))
    counts_sql = array_of(f"count_if({condition})" for condition in conditions)
    by_class = sorted(
        aggregate(valid_rows, [quoted(project.label)], counts_sql).collect()
    )
    return {
        condition: {int(code): counts[i] for code, counts in by_class if counts[i]}
        for i, condition in enumerate(conditions)
    }


def scale_rows(
    rows: DataFrame, project: Project, preprocessor: Preprocessor
) -> DataFrame:
    """Scale the rows whose features are all finite, using the :attr:`Examples.rows` schema."""
    return rows.filter(all_finite(preprocessor.features.expressions())).selectExpr(
        f"{quoted(project.key)} AS key",
        f"int({quoted(project.label)}) AS label",
        *(f"{sql} AS x{i}" for i, sql in enumerate(preprocessor.expressions())),
    )


def draw(rows: DataFrame, sample_size: int, n_rows: int) -> np.ndarray:
    """Sample deterministically by ``key`` and return one array row per non-key column."""
    return as_array(
        hash_sample(rows, ["key"], sample_size, n_rows).drop("key").toArrow().columns
    )


def class_weight_sql(weights: Sequence[float]) -> str:
    return f"{literal(list(weights))}[label]"


def as_vector(array: str) -> Column:
    return array_to_vector(expr(array))


def as_instances(
    rows: DataFrame, array: str, label: str, n_classes: int, weight: str
) -> DataFrame:
    """Build Spark ML's ``features``, ``label`` and ``weight`` columns from SQL expressions."""
    # Declaring the class count saves Spark ML a pass and preserves classes that have no rows here.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return rows.select(
        as_vector(array).alias("features"),
        expr(f"double({label})").alias("label", metadata=label_metadata),
        expr(f"double({weight}) AS weight"),
    )


def choose_num_partitions(n_rows: int, break_even_rows: int) -> int:
    """Choose the partition count for a learner that makes many passes over the same rows.

    Processing ``break_even_rows`` rows takes as long as launching a task. The square root minimizes
    the combined cost, subject to a memory limit on partition size. The result is independent of
    cluster size, which keeps fits reproducible.
    """
    return max(
        1, math.ceil(math.sqrt(n_rows / break_even_rows)), n_rows // MAX_ROWS_PER_TASK
    )

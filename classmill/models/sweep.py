"""Fit many logistic models on the same rows, sharing each pass over the data.

Fitted separately, each fold and candidate of a sweep would cache its own copy of the rows and scan
it about fifty times. Here each pass computes a Newton step for every model, and a few suffice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import quoted
from classmill.models import newton
from classmill.models.classifier import Estimator
from classmill.models.draws import RowDraws
from classmill.models.examples import Examples, draw
from classmill.models.forest import RandomForestLearner
from classmill.models.linear import LinearModel, LogisticRegressionLearner
from classmill.models.partial_sums import sum_over
from classmill.operators.splits import FOLD
from classmill.project import Project
from classmill.session import get_max_concurrency, map_concurrently

# The cost of a Newton step is quadratic in the parameter count, so larger models use Spark ML.
MAX_PARAMETERS = 200

# Extreme outliers make Newton steps overshoot repeatedly. A model that has not converged after
# this many passes also falls back to Spark ML, whose passes are cheaper.
MAX_SHARED_PASSES = 10

# Warm-start each solver from a fit on a sample. This saves passes without changing the optimum.
START_SAMPLE_ROWS = 10_000

# Training a forest caches up to four bytes per row and tree, and reads them at every level.
# Concurrency is capped so that all running forests hold at most this many sample counts per core.
FOREST_DRAWS_PER_CORE = 16_000_000


class FitSpec(NamedTuple):
    """A learner and its training examples: the shared rows minus the held-out ``fold``, if any."""

    learner: object
    examples: Examples
    fold: int | None

    @property
    def can_share_passes(self) -> bool:
        n_params = self.examples.n_classes * (len(self.examples.inputs) + 1)
        if (
            not isinstance(self.learner, LogisticRegressionLearner)
            or n_params > MAX_PARAMETERS
        ):
            return False
        return self.learner.penalty == "l2" and self.learner.fit_intercept


def fit_all(
    rows: DataFrame, project: Project, fits: Sequence[FitSpec]
) -> list[Estimator]:
    """Fit models in shared passes where possible, and the rest concurrently as memory allows."""
    can_share = len(fits) > 1 and all(fit.can_share_passes for fit in fits)
    converged_models = _fit_in_shared_passes(rows, project, fits) if can_share else {}
    draws = RowDraws()

    def get_or_fit_model(i: int) -> Estimator:
        return converged_models.get(i) or fits[i].learner.fit(
            replace(fits[i].examples, draws=draws)
        )

    spark = rows.sparkSession
    parallelism = choose_fit_parallelism(
        spark, ((fit.learner, fit.examples.size) for fit in fits)
    )
    with closing(draws):
        return map_concurrently(spark, get_or_fit_model, range(len(fits)), parallelism)


def choose_fit_parallelism(
    spark: SparkSession, fits: Iterable[tuple[object, int]]
) -> int:
    """Return how many of the given (learner, row count) pairs can be fitted concurrently."""
    draw_counts = (
        n_rows * learner.n_estimators
        for learner, n_rows in fits
        if isinstance(learner, RandomForestLearner)
    )
    return get_max_concurrency(
        spark, max(draw_counts, default=0), FOREST_DRAWS_PER_CORE
    )


def _fit_in_shared_passes(
    rows: DataFrame, project: Project, fits: Sequence[FitSpec]
) -> dict[int, LinearModel]:
    """Return the models that converge within the shared passes, keyed by their index in ``fits``."""
    feature_exprs = [fit.examples.preprocessor.features.expressions() for fit in fits]
    unique_exprs = list(dict.fromkeys(sql for exprs in feature_exprs for sql in exprs))
    features_df = rows.selectExpr(
        f"{quoted(project.key)} AS key",
        *(f"{sql} AS x{i}" for i, sql in enumerate(unique_exprs)),
        quoted(project.label),
        FOLD,
    )
    problems = [
        _OptimisationProblem.of(fit, list(map(unique_exprs.index, exprs)))
        for fit, exprs in zip(fits, feature_exprs)
    ]
    sample = draw(
        features_df, START_SAMPLE_ROWS, max(fit.examples.size for fit in fits)
    )
    states = [problem.start(sample) for problem in problems]
    n_classes = len(project.classes)
    features_df = features_df.drop("key")

    for step in range(MAX_SHARED_PASSES):
        active_indices = [
            i
            for i, s in enumerate(states)
            if not s.done and step < fits[i].learner.max_iter
        ]
        if not active_indices:
            break
        totals = _evaluate_trials(
            features_df, [(problems[i], states[i].trial) for i in active_indices]
        )
        for i, sums in zip(active_indices, totals):
            states[i] = states[i].advanced(sums, n_classes)
    solutions = {
        i: s.best.reshape(n_classes, -1) for i, s in enumerate(states) if s.done
    }
    return {
        i: LinearModel(params[:, :-1].tolist(), params[:, -1].tolist())
        for i, params in solutions.items()
    }


def _evaluate_trials(
    table: DataFrame, trials: list[tuple[_OptimisationProblem, np.ndarray]]
) -> list[np.ndarray]:
    def evaluate_batch(columns: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                newton.compute_loss_and_derivatives(*problem.view(columns), params)
                for problem, params in trials
            ]
        )

    end_offsets = np.cumsum([2 + trial.size + trial.size**2 for _, trial in trials])
    return np.split(sum_over(table, evaluate_batch), end_offsets[:-1])


@dataclass(frozen=True)
class _OptimisationProblem:
    """One model's feature indices in the shared table, scaling, weights and held-out fold."""

    slots: list[int]
    centers: np.ndarray
    scales: np.ndarray
    class_weights: np.ndarray
    total_weight: float
    fold: int

    @classmethod
    def of(cls, fit: FitSpec, feature_indices: list[int]) -> _OptimisationProblem:
        learner, examples, fold = fit
        weights = learner.C * np.array(examples.class_weights(learner.class_weight))
        return cls(
            feature_indices,
            np.array(examples.preprocessor.centers)[:, None],
            np.array(examples.preprocessor.scales)[:, None],
            weights,
            examples.total_weight(weights),
            -1 if fold is None else fold,
        )

    def view(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled features, labels and weights of this model's training rows in a batch."""
        x, (labels, folds) = columns[self.slots], columns[-2:]
        train_mask = (folds != self.fold) & np.isfinite(x).all(axis=0)
        labels = labels[train_mask].astype(np.intp)
        scaled = (x.compress(train_mask, axis=1) - self.centers) / self.scales
        return scaled, labels, self.class_weights[labels]

    def start(self, sample: np.ndarray) -> newton.NewtonState:
        x, labels, weights = self.view(sample)
        n_classes = len(self.class_weights)
        weights = weights * self.total_weight / (weights.sum() or 1.0)
        initial_params = newton.solve(x, labels, weights, n_classes).best
        return newton.NewtonState(
            initial_params,
            np.zeros_like(initial_params),
            self.total_weight * np.log(n_classes),
        )

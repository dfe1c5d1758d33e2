"""Classifier specs, training and cross-validation on a split dataset."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import quoted
from classmill.models import sweep
from classmill.models.boosting import GradientBoostingLearner, StoppingRule
from classmill.models.classifier import Classifier, Estimator
from classmill.models.examples import (
    Examples,
    prepare_examples,
    prepare_subsets,
    scale_rows,
)
from classmill.models.forest import RandomForestLearner
from classmill.models.linear import LogisticRegressionLearner
from classmill.operators.quality import require_float_columns, get_trainable_rows
from classmill.operators.scaling import Preprocessor
from classmill.operators.splits import FOLD, SplitResult, SplitRule, split_rows
from classmill.project import Project
from classmill.sources.catalog import CatalogTable
from classmill.sources.storage import materialize

# The fields of each learner are its hyperparameters.
LEARNERS = {
    "random_forest": RandomForestLearner,
    "logistic_regression": LogisticRegressionLearner,
    "gradient_boosting": GradientBoostingLearner,
}


@dataclass(frozen=True)
class TrainingSet:
    """A labelled table with its split configuration and source metadata."""

    table: DataFrame
    project: Project
    rule: SplitRule = SplitRule()
    origin: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        table: CatalogTable,
        project: Project,
        snapshot: int | None = None,
        split_config: SplitRule = SplitRule(),
    ) -> TrainingSet:
        """Load a catalog table as of a snapshot: 0 is the initial state and None the latest."""
        origin = {"source": str(table), "snapshot_version": snapshot}
        return cls(
            table.load_state(spark, project, snapshot), project, split_config, origin
        )

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @cached_property
    def assignment(self) -> SplitResult:
        """The split as a lazy view of the table, for jobs that read it only once or twice."""
        require_float_columns(self.table, self.project.measurements)
        trainable_df = get_trainable_rows(self.table, self.project)
        return split_rows(trainable_df, self.project.key, self.project.label, self.rule)

    @cached_property
    def split(self) -> SplitResult:
        """The split materialized as a narrow table in shared storage, for multi-pass training."""
        return replace(self.assignment, rows=materialize(self.assignment.rows, "split"))


@dataclass(frozen=True)
class Recipe:
    """Configuration for training a classifier.

    ``features`` is a group name or a list of feature names, and defaults to the project's group. An
    unknown model type raises ``ValueError``; an unknown hyperparameter is dropped with a warning.
    """

    model_type: str = "random_forest"
    features: str | Sequence[str] | None = None
    scaling_method: str = "standard"
    hyperparameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if self.model_type not in LEARNERS:
            raise ValueError(
                f"unknown model type {self.model_type!r}; use one of {list(LEARNERS)}"
            )
        valid_names = {param.name for param in fields(LEARNERS[self.model_type])}
        for name in sorted(self.hyperparameters.keys() - valid_names):
            warnings.warn(
                f"{self.model_type} has no hyperparameter {name!r}; it is dropped"
            )
        params = {
            name: value
            for name, value in self.hyperparameters.items()
            if name in valid_names
        }
        object.__setattr__(
            self, "hyperparameters", asdict(LEARNERS[self.model_type](**params))
        )

    @property
    def learner(
        self,
    ) -> RandomForestLearner | LogisticRegressionLearner | GradientBoostingLearner:
        return LEARNERS[self.model_type](**self.hyperparameters)

    def preprocessor(self, project: Project) -> Preprocessor:
        features = self.features or project.default_group
        resolve = (
            project.catalog.group if isinstance(features, str) else project.catalog.pick
        )
        return Preprocessor(resolve(features), self.scaling_method)

    def fit(self, rows: DataFrame, project: Project) -> Classifier:
        """Fit the scaler, class weights and estimator using only the given trainable rows."""
        examples = prepare_examples(rows, project, self.preprocessor(project))
        return _build_classifier(self.learner.fit(examples), examples, project)


class Trial(NamedTuple):
    """A model spec to fit on the training rows, optionally holding out one ``fold``."""

    recipe: Recipe
    fold: int | None = None


def fit_trials(data: TrainingSet, trials: Sequence[Trial]) -> list[Classifier]:
    """Fit one classifier per trial, sharing scalers and data scans where possible."""
    project, train_df = data.project, data.split.train
    subsets = [
        (spec.preprocessor(project), "TRUE" if fold is None else f"{FOLD} <> {fold}")
        for spec, fold in trials
    ]
    fits = [
        sweep.FitSpec(spec.learner, examples, fold)
        for (spec, fold), examples in zip(
            trials, prepare_subsets(train_df, project, subsets)
        )
    ]
    estimators = sweep.fit_all(train_df, project, fits)
    return [
        _build_classifier(model, fit.examples, project)
        for model, fit in zip(estimators, fits)
    ]


def predict_out_of_fold(
    data: TrainingSet, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Predict fold i with classifier i, returning the key, ``fold``, ``y_true`` and ``y_pred``."""
    train_df = data.split.train
    id_cols = [data.project.key, FOLD]
    oof_df = train_df.limit(0).selectExpr(
        *map(quoted, id_cols), "0L AS y_true", "0L AS y_pred"
    )
    for fold, classifier in enumerate(classifiers):
        holdout_df = train_df.filter(f"{FOLD} = {fold}")
        oof_df = oof_df.union(
            classifier.predict(holdout_df, data.project.label, id_cols)
        )
    return oof_df


def out_of_fold(data: TrainingSet, specs: Sequence[Recipe]) -> list[DataFrame]:
    """Cross-validate each model spec and return its out-of-fold predictions.

    The scaler and class weights are refitted for each fold. With no folds, each DataFrame is empty.
    """
    k = data.rule.folds
    models = fit_trials(
        data, [Trial(spec, fold) for spec in specs for fold in range(k)]
    )
    return [
        predict_out_of_fold(data, models[i * k : (i + 1) * k])
        for i in range(len(specs))
    ]


def fit_with_early_stopping(
    data: TrainingSet, spec: Recipe, early_stopping: StoppingRule = StoppingRule()
) -> tuple[Classifier, list[float]]:
    """Return the boosted model at its last improving round and the per-round validation losses."""
    if spec.model_type != "gradient_boosting" or not data.split.sizes["validation"]:
        raise ValueError(
            "early stopping needs a boosting recipe and a split with validation rows"
        )
    project, train_df = data.project, data.split.train
    examples = prepare_examples(train_df, project, spec.preprocessor(project))
    validation_df = scale_rows(
        data.split.side("validation"), project, examples.preprocessor
    )
    ensemble, losses = spec.learner.fit_watching(
        examples, validation_df, early_stopping
    )
    return _build_classifier(ensemble, examples, project), losses


def _build_classifier(
    estimator: Estimator, examples: Examples, project: Project
) -> Classifier:
    return Classifier(
        examples.preprocessor, estimator, project.classes, project.label_name
    )

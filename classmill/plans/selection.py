"""Model selection and tuning jobs that compare several recipes on the same split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Row

from classmill.models import diagnostics, sweep
from classmill.models.classifier import Classifier
from classmill.models.examples import prepare_subsets
from classmill.models.training import (
    Recipe,
    TrainingSet,
    Trial,
    fit_trials,
    out_of_fold,
)
from classmill.models.trees import TreeEnsemble
from classmill.operators import metrics
from classmill.plans.training import LoggedRun, train_and_log, train_and_save
from classmill.session import map_concurrently
from classmill.tracking.run_log import RunInfo
from classmill.tracking.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TuningResult:
    """Per-candidate CV summaries, plus the best one's index, refitted model and holdout metrics."""

    summaries: list[Row]
    best: int
    classifier: Classifier
    holdout: Row


def rate_on_holdout(classifier: Classifier, data: TrainingSet) -> Row:
    return metrics.evaluate(
        classifier.predict(data.split.test, data.project.label)
    ).first()


def evaluate_recipes(data: TrainingSet, recipes: Sequence[Recipe]) -> list[Row]:
    """Fit each recipe on the same training rows and evaluate on the holdout, logging no runs."""
    classifiers = fit_trials(data, [Trial(recipe) for recipe in recipes])
    return map_concurrently(
        data.spark, partial(rate_on_holdout, data=data), classifiers
    )


def select_best_model(
    data: TrainingSet,
    workspace: Workspace,
    info: RunInfo,
    recipes: Sequence[Recipe],
    path: str,
) -> tuple[list[LoggedRun], LoggedRun]:
    """Log a run per recipe and save the first model with the best holdout macro F1 to ``path``."""
    runs = _train_and_log_all(data, workspace, info, recipes)
    best_run = max(runs, key=lambda run: run.metrics["val_macro_f1"])
    workspace.models.load(best_run.run_id).save(data.spark, path)
    return runs, best_run


def collect_run_diagnostics(
    data: TrainingSet, workspace: Workspace, info: RunInfo, recipes: Sequence[Recipe]
) -> list[dict]:
    """Log a run per recipe and return each run's summary with its ``loss`` or tree statistics."""
    runs = _train_and_log_all(data, workspace, info, recipes)
    subset_specs = [(recipe.preprocessor(data.project), "TRUE") for recipe in recipes]
    examples = prepare_subsets(data.split.train, data.project, subset_specs)

    def build_report(i: int) -> dict:
        model = workspace.models.load(runs[i].run_id).estimator
        if isinstance(model, TreeEnsemble):
            return runs[i].facts | diagnostics.compute_tree_stats(model, examples[i])
        loss = diagnostics.logistic_objective(recipes[i].learner, model, examples[i])
        return runs[i].facts | {"loss": loss}

    return map_concurrently(data.spark, build_report, range(len(recipes)))


def tune(data: TrainingSet, recipes: Sequence[Recipe], path: str) -> TuningResult:
    """Refit the first recipe with the best mean cross-validation accuracy and save it to ``path``.

    The holdout is not used for selection, only to evaluate the selected model.
    """
    if not data.rule.folds:
        raise ValueError("tuning needs a split with folds")
    summaries = map_concurrently(
        data.spark,
        lambda oof_df: metrics.summarise_folds(oof_df).first(),
        out_of_fold(data, recipes),
    )
    best_index = max(range(len(recipes)), key=lambda i: summaries[i].cv_accuracy_mean)
    best_model = train_and_save(data, recipes[best_index], path)
    return TuningResult(
        summaries, best_index, best_model, rate_on_holdout(best_model, data)
    )


def _train_and_log_all(
    data: TrainingSet, workspace: Workspace, info: RunInfo, recipes: Sequence[Recipe]
) -> list[LoggedRun]:
    # Access the lazy split here so it is computed once, before the runs that share it start.
    spark, sizes = data.spark, data.split.sizes
    logger.info("%d recipes are trained on a split of %s", len(recipes), sizes)
    # Limit parallelism so a large forest's samples and other learners' rows don't evict each other.
    parallelism = sweep.choose_fit_parallelism(
        spark, ((recipe.learner, sizes["train"]) for recipe in recipes)
    )
    return map_concurrently(
        spark, partial(train_and_log, data, workspace, info), recipes, parallelism
    )

"""Training jobs: train and log a run, and optionally validate, register and stage its model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from classmill.frames import create_local_dataframe
from classmill.models.classifier import Classifier
from classmill.models.training import (
    Recipe,
    TrainingSet,
    Trial,
    fit_trials,
    predict_out_of_fold,
)
from classmill.operators import metrics
from classmill.operators.quality import get_untrainable_rows
from classmill.operators.splits import SPLIT
from classmill.plans import validation
from classmill.plans.validation import ValidationResult
from classmill.session import run_concurrently
from classmill.tracking.run_log import Run, RunInfo
from classmill.tracking.workspace import Workspace


@dataclass(frozen=True)
class LoggedRun:
    """A finished run loaded from the workspace."""

    run_id: str
    run_name: str
    config: dict
    metrics: dict[str, float]

    @property
    def facts(self) -> dict:
        """The run name, config, row counts and metrics as one flat record for reporting."""
        return {
            "run_name": self.run_name,
            **self.config,
            **self.config["data"],
            **self.metrics,
        }


@dataclass(frozen=True)
class TrainingOutcome:
    run: LoggedRun
    status: str
    verdict: ValidationResult | None = None
    registered_version: int | None = None
    staging_version: int | None = None


def train_and_save(data: TrainingSet, recipe: Recipe, path: str) -> Classifier:
    """Train a model, save it with its signature and input example, and return the reloaded copy."""
    split, project = data.split, data.project
    recipe.fit(split.train, project).documented(split.test, project.key).save(
        data.spark, path
    )
    return Classifier.load(data.spark, path)


def train_and_log(
    data: TrainingSet, workspace: Workspace, info: RunInfo, recipe: Recipe = Recipe()
) -> LoggedRun:
    """Train, evaluate and cross-validate a model, and log the run with its model and artifacts.

    Errors are logged with the run and re-raised. Training is skipped if a run with the same build
    and config has already succeeded.
    """
    features = recipe.preprocessor(data.project).features
    config = {
        "model_type": recipe.model_type,
        "hyperparameters": dict(recipe.hyperparameters),
        "feature_group": features.group,
        "feature_version": features.version,
        "feature_names": features.names,
        "feature_count": len(features.names),
        "scaling_method": recipe.scaling_method,
        "data": {**data.origin, **asdict(data.rule)},
    }
    run = Run(info, config)
    if not workspace.runs.has_succeeded(run):
        with workspace.runs.tracking(run):
            _train(run, data, workspace, recipe)
    run_record, metric_rows = run_concurrently(
        data.spark,
        lambda: workspace.runs.describe(run.run_id),
        lambda: workspace.runs.metrics_of(run.run_id).collect(),
    )
    return LoggedRun(
        run.run_id,
        run_record.run_name,
        json.loads(run_record.config),
        dict(metric_rows),
    )


def train_and_register(
    data: TrainingSet,
    workspace: Workspace,
    info: RunInfo,
    recipe: Recipe = Recipe(),
    *,
    validate: bool = True,
    register: bool = True,
    stage: bool = False,
) -> TrainingOutcome:
    """Run :func:`train_and_log`, then register and stage the model if it passes validation.

    Validation uses the reloaded model. Restarting with the same build id resumes the job without
    registering a duplicate version.
    """
    run = train_and_log(data, workspace, info, recipe)
    model_name = data.project.model_name
    result = validate_run(run.run_id, data, workspace) if validate else None
    if result and not result.passed:
        return TrainingOutcome(run, "validation_failed", result)
    if not register:
        return TrainingOutcome(run, "success", result)
    version = register_run(run.run_id, info, model_name, workspace)
    if not stage:
        return TrainingOutcome(run, "success", result, version)
    workspace.registry.promote(
        model_name,
        version,
        "staging",
        results=result and asdict(result),
        once=f"stage {run.run_id}",
    )
    staging_version = workspace.registry.holder(model_name, "staging").model_version
    return TrainingOutcome(run, "success", result, version, staging_version)


def validate_run(
    run_id: str, data: TrainingSet, workspace: Workspace
) -> ValidationResult:
    """Validate a run's saved model and log its per-row inference time as a run metric."""
    result = validation.validate(
        workspace.models.load(run_id), data.split.test, data.project
    )
    workspace.runs.log_metrics(run_id, {"inference_time_ms": result.inference_time_ms})
    return result


def register_run(
    run_id: str, info: RunInfo, model_name: str, workspace: Workspace
) -> int:
    description = f"Release {info.release_version}"
    return workspace.registry.register(
        model_name, run_id, description, info.release_tags
    )


def _train(run: Run, data: TrainingSet, workspace: Workspace, recipe: Recipe) -> None:
    split, project = data.split, data.project

    def quarantine_and_count_input() -> int:
        workspace.quarantine(run.run_id, get_untrainable_rows(data.table, project))
        return data.table.count()

    trials = [Trial(recipe, fold) for fold in (None, *range(split.folds))]
    (final_model, *fold_models), input_count = run_concurrently(
        data.spark, lambda: fit_trials(data, trials), quarantine_and_count_input
    )

    def save_and_evaluate() -> dict[str, float]:
        workspace.models.save(
            run.run_id, final_model.documented(split.test, project.key)
        )
        return _evaluate(run.run_id, workspace.models.load(run.run_id), data, workspace)

    def evaluate_folds() -> dict[str, float]:
        if not fold_models:
            return {}
        summary_df = metrics.summarise_folds(predict_out_of_fold(data, fold_models))
        return summary_df.drop("n_folds", "n_rows").first().asDict()

    eval_metrics, cv_metrics = run_concurrently(
        data.spark, save_and_evaluate, evaluate_folds
    )
    run.config["data"] |= {
        "data_rows": input_count,
        "rejected_rows": input_count - sum(split.sizes.values()),
        "train_rows": split.sizes["train"],
        "test_rows": split.sizes["test"],
    }
    workspace.runs.log_metrics(run.run_id, eval_metrics | cv_metrics)


def _evaluate(
    run_id: str, classifier: Classifier, data: TrainingSet, workspace: Workspace
) -> dict[str, float]:
    """Score all rows once and derive metrics and evaluation artifacts from the confusion counts."""
    spark = data.spark
    project = data.project
    artifacts = workspace.artifacts
    predictions_df = classifier.predict(data.split.rows, project.label, [SPLIT])
    confusion_rows = metrics.confusion_counts(predictions_df, [SPLIT]).collect()
    counts_df = create_local_dataframe(
        spark,
        ({"run_id": run_id, **row.asDict()} for row in confusion_rows),
        f"run_id STRING, {SPLIT} STRING, y_true BIGINT, y_pred BIGINT, n_rows BIGINT",
    ).coalesce(1)
    metrics_df = metrics.unpivot_metrics(
        metrics.evaluate(counts_df, [SPLIT], "n_rows"), [], project.classes
    )
    names, importances = zip(*classifier.importances().items())
    metric_rows, *_ = run_concurrently(
        spark,
        metrics_df.collect,
        lambda: artifacts.write_evaluations(
            counts_df.filter(f"{SPLIT} = 'test'"), project.classes
        ),
        lambda: artifacts.put("feature_names", run_id, feature_names=names),
        lambda: artifacts.put(
            "feature_importance", run_id, features=names, importance=importances
        ),
    )
    return dict(metric_rows)

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from classmill.models.linear import LinearModel
from classmill.models.training import Recipe, TrainingSet
from classmill.operators import registry, routing, runs, saved_examples
from classmill.operators.splits import SplitRule
from classmill.plans.release import Release
from classmill.plans.training import train_and_log, train_and_register
from classmill.plans.validation import ValidationFailed, validate, validate_all
from classmill.project import FLORA, Thresholds
from classmill.sources import schemas
from classmill.streaming.jobs import Inbox
from classmill.tracking.artifacts import ARTIFACT_SCHEMAS
from classmill.tracking.registry_log import RegistryLog
from classmill.tracking.run_log import RunInfo
from tests import made_up

FAST_RECIPE = Recipe("logistic_regression", hyperparameters={"max_iter": 5})
BUILD_RUN_INFO = RunInfo(
    FLORA.experiment, "1.2.0", build_id="7", git_sha="abc", tags={"branch": "main"}
)


class SimulatedKill(Exception):
    """Raised to simulate the job being killed."""


def stop(*_args, **_options):
    raise SimulatedKill


def get_event_kinds(workspace) -> list[str]:
    return [
        row.event_kind for row in workspace.registry.events().orderBy("seq").collect()
    ]


def test_run_logs_parameters_metrics_and_artifacts(spark, plants, workspace):
    run = train_and_log(
        TrainingSet(plants, FLORA, SplitRule(folds=2)),
        workspace,
        BUILD_RUN_INFO,
        FAST_RECIPE,
    )
    run_details = workspace.runs.describe(run.run_id)
    assert (run_details.run_name, run_details.status) == (
        "v1.2.0_full_build_7",
        "success",
    )
    assert run_details.tags.items() >= {"build_id": "7", "branch": "main"}.items()
    expected_params = {
        "hyperparameters.C": "1.0",
        "data.rejected_rows": "5",
        "data.train_rows": "120",
    }
    assert run_details.parameters.items() >= expected_params.items()
    assert len(run.metrics) == 18 and run.metrics["cv_accuracy_mean"] > 0.85

    def fetch_artifact(kind):
        return workspace.artifacts.fetch(kind, run.run_id)

    assert [sum(row) for row in fetch_artifact("confusion_matrix")["matrix"]] == [
        10,
        10,
        10,
    ]
    assert fetch_artifact("classification_report")["report"][0]["row_name"] == "velmia"
    assert (
        fetch_artifact("feature_importance")["features"]
        == fetch_artifact("feature_names")["feature_names"]
    )
    assert (
        spark.read.parquet(f"{workspace.folder}/quarantine/{run.run_id}").count() == 5
    )
    summary = runs.summarise_runs(
        workspace.runs.runs(), workspace.runs.metrics()
    ).first()
    assert summary.val_accuracy == run.metrics["val_accuracy"]


def test_unscorable_holdout_row_counts_as_misclassified(
    plants, training_set, workspace
):
    is_target_row = f"sample_id = {training_set.split.test.first().sample_id}"
    df = plants.withColumn(
        "petal_width", expr(f"IF({is_target_row}, -1e-8, petal_width)")
    )
    dataset = TrainingSet(df, FLORA, SplitRule(folds=2))
    model_spec = replace(FAST_RECIPE, features="full_v1")
    run = train_and_log(dataset, workspace, BUILD_RUN_INFO, model_spec)
    artifacts = {
        kind: workspace.artifacts.fetch(kind, run.run_id) for kind in ARTIFACT_SCHEMAS
    }
    _, matrix, n_unscored = artifacts["confusion_matrix"].values()
    assert len(run.metrics) == 18 and all(artifacts.values())
    assert (np.sum(matrix), n_unscored) == (29, 1)
    assert run.metrics["val_accuracy"] == np.trace(matrix) / 30


def test_validation_inference_time_excludes_job_overhead(training_set):
    class SlowModel(LinearModel):
        def with_probabilities(self, df, inputs):
            sleep_expr = "java_method('java.lang.Thread', 'sleep', 200L) IS NOT NULL"
            return super().with_probabilities(df.filter(sleep_expr), inputs)

    fast_model = Recipe(hyperparameters={"n_estimators": 9}).fit(
        training_set.split.train, FLORA
    )
    holdout_df = fast_model.score(training_set.split.test).filter(
        "prediction = species_encoded"
    )
    holdout_df = (
        holdout_df.select(training_set.split.test.columns)
        .orderBy("sepal_width")
        .limit(8)
    )
    fast_model = fast_model.documented(holdout_df, FLORA.key)
    slow_model = replace(fast_model, estimator=SlowModel([[0.0] * 4] * 3, [0.0] * 3))
    fast_result, slow_result = validate_all([fast_model, slow_model], holdout_df, FLORA)
    assert (fast_result.test_rows, fast_result.passed) == (8, True)
    assert slow_result.inference_time_ms > 150 and "inference_time" in " ".join(
        slow_result.errors
    )


def test_failed_run_is_logged_and_can_be_retried(plants, training_set, workspace):
    with pytest.raises(ValueError, match="absent: petal_width"):
        train_and_log(
            TrainingSet(plants.drop("petal_width"), FLORA),
            workspace,
            BUILD_RUN_INFO,
            FAST_RECIPE,
        )
    (failed_run,) = workspace.runs.runs().collect()
    assert (failed_run.status, failed_run.error_type) == ("failed", "ValueError")
    train_and_log(training_set, workspace, BUILD_RUN_INFO, FAST_RECIPE)
    assert workspace.runs.runs().select("status", "error_type").collect() == [
        ("success", None)
    ]


def test_registration_is_idempotent_across_restarts(
    frame, training_set, workspace, monkeypatch
):
    history = [
        made_up.make_registry_event(1, 9000, "register"),
        made_up.make_registry_event(1, 9000, "register"),
    ]
    workspace.registry.copy_from(frame(schemas.REGISTRY_EVENTS, *history))
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(RegistryLog, "promote", stop)
        train_and_register(
            training_set, workspace, BUILD_RUN_INFO, FAST_RECIPE, stage=True
        )
    monkeypatch.setattr(Recipe, "fit", stop)
    for _ in range(2):
        result = train_and_register(
            training_set, workspace, BUILD_RUN_INFO, FAST_RECIPE, stage=True
        )
        assert (result.registered_version, result.staging_version) == (2, 2)
    assert get_event_kinds(workspace)[2:] == ["register", "staging"]
    tags_df = registry.get_version_tags(workspace.registry.events()).select(
        "tag_key", "tag_value"
    )
    assert (
        dict(tags_df.collect()).items()
        >= {"build_id": "7", "staging_passed": "True"}.items()
    )


def test_model_failing_validation_is_not_registered(plants, workspace):
    strict_project = replace(FLORA, thresholds=Thresholds(max_inference_time_ms=0))
    result = train_and_register(
        TrainingSet(plants, strict_project),
        workspace,
        BUILD_RUN_INFO,
        FAST_RECIPE,
        stage=True,
    )
    assert (result.status, result.registered_version) == ("validation_failed", None)
    assert get_event_kinds(workspace) == []
    with pytest.raises(ValidationFailed, match="inference_time"):
        result.verdict.require_pass()


def test_unloadable_model_fails_validation(training_set, workspace, tmp_path):
    # Write an intentionally corrupt model file.
    attempt_dir = tmp_path / "workspace/models/run-corrupt/0000"
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "model.json").write_text(json.dumps({"classes": []}))
    for run_id in ("unknown", "corrupt"):
        result = validate(workspace.models.load(run_id), training_set.split.test, FLORA)
        assert (result.passed, result.errors, result.accuracy) == (
            False,
            ["not_loadable"],
            None,
        )


def test_overwriting_artifacts_does_not_affect_other_runs(workspace):
    for run_id, names in (("a", ["old"]), ("b/?", ["other"]), ("a", ["new"])):
        workspace.artifacts.put("feature_names", run_id, feature_names=names)
    artifacts = [
        workspace.artifacts.fetch("feature_names", run_id)
        for run_id in ("a", "b/?", "c")
    ]
    assert artifacts == [{"feature_names": ["new"]}, {"feature_names": ["other"]}, None]


def test_release_waits_for_approval_and_resumes_after_crash(
    spark, plants, training_set, workspace, tmp_path, monkeypatch
):
    traffic_source = Inbox(spark, f"{tmp_path}/traffic", plants.schema)
    traffic_source.deliver(plants)

    def run_release(approver=None):
        report_df = Release(
            training_set,
            traffic_source,
            workspace,
            BUILD_RUN_INFO,
            FAST_RECIPE,
            approver,
        ).run()
        return [row.status for row in report_df.collect()]

    assert run_release() == ["done"] * 5 + ["waiting"] + ["not_reached"] * 3
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        original_promote = RegistryLog.promote
        patch.setattr(
            RegistryLog,
            "promote",
            lambda *args, **kwargs: stop(original_promote(*args, **kwargs)),
        )
        run_release("board")
    assert run_release() == ["done"] * 9
    assert get_event_kinds(workspace) == ["register", "staging", "production"]

    events_df = workspace.registry.events()
    models_df = workspace.models.linear_models()
    assert saved_examples.smoke_test(models_df, FLORA).first()[1:3] == ("ok", "ok")
    holdout_df = training_set.split.test.selectExpr(
        "*", f"'{FLORA.model_name}' AS model_name"
    )
    routed_df = routing.route_and_score(
        holdout_df, routing.get_production_models(events_df, models_df, FLORA), FLORA
    )
    direct_df = workspace.models.resolve(events_df, alias="production").score(
        holdout_df
    )
    routed_scores, direct_scores = (
        dict(df.select("sample_id", "confidence").collect())
        for df in (routed_df, direct_df)
    )
    assert routed_scores == pytest.approx(direct_scores)

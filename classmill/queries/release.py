"""Model validation, registration, promotion and release queries."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import create_local_dataframe
from classmill.functions.sql import literal
from classmill.operators import model_columns, requests, routing, runs, saved_examples
from classmill.operators.splits import SplitRule
from classmill.plans import inference, promotion, validation
from classmill.plans.release import Release
from classmill.plans.training import train_and_register, train_and_save
from classmill.project import FLORA, Thresholds
from classmill.queries import inputs
from classmill.session import run_concurrently
from classmill.sources.files import load
from classmill.sources.storage import make_scratch_path
from classmill.streaming.jobs import Inbox
from classmill.tracking.run_log import RunInfo
from classmill.tracking.workspace import Workspace

APPROVER = "release.board"

_RELEASE = "1.0.0"
_FIVE_FOLDS = SplitRule(folds=5)


def train_register_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log the default random forest; register and stage it if it passes validation."""
    data = inputs.specimens(spark, data_dir, _FIVE_FOLDS)
    run_info = RunInfo(FLORA.experiment, _RELEASE, build_id="7")
    result = train_and_register(
        data, _create_workspace(spark, data_dir), run_info, stage=True
    )
    schema = """run_name STRING, status STRING, data_rows BIGINT, rejected_rows BIGINT,
                train_rows BIGINT, test_rows BIGINT, val_accuracy DOUBLE, val_macro_f1 DOUBLE,
                cv_accuracy_mean DOUBLE, registered_version BIGINT, staging_version BIGINT"""
    return create_local_dataframe(spark, [result.run.facts | vars(result)], schema)


def release_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the experiment's next build using the readings as traffic, and report each stage."""
    workspace = _create_workspace(spark, data_dir)
    readings = load(spark, data_dir, "readings")
    traffic_source = Inbox(spark, f"{workspace.folder}/traffic", readings.schema)
    traffic_source.deliver(readings)
    past_runs = load(spark, data_dir, "training_runs").filter(
        f"experiment = {literal(FLORA.experiment)}"
    )
    (last_build,) = past_runs.selectExpr(
        "coalesce(max(try_cast(build_id AS BIGINT)), 0)"
    ).first()
    run_info = RunInfo(FLORA.experiment, _RELEASE, build_id=str(last_build + 1))
    data = inputs.specimens(spark, data_dir)
    return Release(
        data, traffic_source, workspace, run_info, approved_by=APPROVER
    ).run()


def validate_fresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-merge check: train, save, reload and validate a small random forest."""
    data = inputs.specimens(spark, data_dir)
    classifier = train_and_save(
        data, validation.QUICK_FOREST, make_scratch_path(spark, "model")
    )
    result = validation.validate(classifier, data.split.test, FLORA)
    schema = """train_rows BIGINT, test_rows BIGINT, model_loadable BOOLEAN, has_signature BOOLEAN,
                has_input_example BOOLEAN, accuracy DOUBLE, macro_f1 DOUBLE, passed BOOLEAN"""
    row = {**asdict(result), "train_rows": data.split.sizes["train"]}
    return create_local_dataframe(spark, [row], schema)


def validate_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-release check: validate four model versions on the rebuilt holdout set."""
    data = inputs.specimens(spark, data_dir)
    store = inputs.load_model_store(spark, data_dir)
    model_refs = {
        "1": (1, None),
        "staging": (None, "staging"),
        "production": (None, "production"),
        "latest": (None, None),
    }
    models, holdout = run_concurrently(
        spark,
        lambda: store.resolve_all(
            load(spark, data_dir, "registry_events"), model_refs.values()
        ),
        lambda: data.assignment.test,
    )
    results = validation.validate_all(
        [model.classifier for model in models], holdout, FLORA
    )
    rows = (
        {"model_ref": ref, "model_version": model.version, **asdict(result)}
        for ref, model, result in zip(model_refs, models, results)
    )
    schema = """model_ref STRING, model_version BIGINT, model_loadable BOOLEAN,
                has_signature BOOLEAN, has_input_example BOOLEAN, test_rows BIGINT,
                accuracy DOUBLE, macro_f1 DOUBLE, passed BOOLEAN"""
    return create_local_dataframe(spark, rows, schema)


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each saved model on its run's holdout set against the quality thresholds."""
    tables = (
        load(spark, data_dir, t)
        for t in ("saved_models", "run_predictions", "specimens")
    )
    return routing.revalidate_models(*tables, FLORA)


def smoke_test_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved model matches its signature and can score its input example."""
    results = saved_examples.smoke_test(load(spark, data_dir, "saved_models"), FLORA)
    return results.selectExpr(
        "* EXCEPT (predictions)", "to_json(predictions) AS predictions"
    )


def validation_gate(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = FLORA.thresholds
) -> DataFrame:
    """Return each finished run's validation gate result, with failed checks and warnings."""
    saved_models = load(spark, data_dir, "saved_models")
    results = runs.get_gate_results(
        *inputs.load_runs_and_metrics(spark, data_dir), saved_models, thresholds
    )
    return results.selectExpr(
        "run_id",
        "model_loadable",
        "accuracy",
        "macro_f1",
        "inference_time_ms",
        "array_join(errors, ',') AS errors",
        "array_join(warnings, ',') AS warnings",
        "passed",
    )


def scoring_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the production model's per-row latency on all readings against the threshold."""
    model = inputs.load_model_by_alias(spark, data_dir, "production")
    return validation.measure_throughput(model, load(spark, data_dir, "readings"))


def register_passing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all finished runs that pass the validation gate and have no model version yet."""
    registry = inputs.copy_registry(spark, data_dir)
    saved_models = load(spark, data_dir, "saved_models")
    runs_and_metrics = inputs.load_runs_and_metrics(spark, data_dir)
    return promotion.register_passing_models(
        registry, *runs_and_metrics, saved_models, FLORA
    )


def promote_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest version to staging if it meets the accuracy threshold."""
    registry = inputs.copy_registry(spark, data_dir)
    metrics = load(spark, data_dir, "run_metrics")
    return promotion.promote(registry, metrics, "staging", FLORA.thresholds).drop(
        "approved_by"
    )


def promote_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's staging version to production if it meets the accuracy threshold."""
    registry = inputs.copy_registry(spark, data_dir)
    metrics = load(spark, data_dir, "run_metrics")
    return promotion.promote(
        registry, metrics, "production", FLORA.thresholds, approved_by=APPROVER
    )


def archive_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions that are older than their model's production version and have no alias."""
    return promotion.archive_superseded(inputs.copy_registry(spark, data_dir))


def train_and_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, register and stage a random forest, then score all requests across model types."""
    model_tables = (load(spark, data_dir, name) for name in inputs.SAVED_MODEL_TABLES)
    workspace = Workspace(
        spark, make_scratch_path(spark, "release"), FLORA, *model_tables
    )
    workspace.registry.copy_from(load(spark, data_dir, "mixed_registry_events"))
    data = inputs.specimens(spark, data_dir)
    run_info = RunInfo(FLORA.experiment, _RELEASE, build_id="7")
    result = train_and_register(data, workspace, run_info, validate=False, stage=True)

    models, nodes = workspace.models.all_models()
    responses = inference.process_requests(
        load(spark, data_dir, "score_requests"),
        requests.build_model_lookup(
            workspace.registry.events(), model_columns.pack_models(models, FLORA)
        ),
        FLORA,
        f"{workspace.folder}/responses.json",
        f"{workspace.folder}/failed_requests.parquet",
        nodes,
    )
    new_model_key = f"{literal(FLORA.model_name)}, {literal(result.registered_version)}"
    return responses.selectExpr(
        "*", "posexplode(records) AS (record_no, record)"
    ).selectExpr(
        "request_id",
        "record_no",
        "model_name",
        "model_version",
        "model_type",
        f"(model_name, model_version) = ({new_model_key}) AS is_new",
        "record.prediction",
        "record.confidence",
    )


def _create_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh(spark, "release", FLORA)
    workspace.registry.copy_from(load(spark, data_dir, "registry_events"))
    return workspace

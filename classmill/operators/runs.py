"""Queries over the run and metric logs, evaluated for all training runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.frames import spread
from classmill.functions.naming import build_label, run_name
from classmill.functions.numeric import finite_or_null
from classmill.functions.sql import literal, quoted
from classmill.operators.ancestry import find_roots
from classmill.operators.gate import apply_quality_gate
from classmill.operators.grouping import aggregate, top_k
from classmill.operators.joins import LookupTable
from classmill.operators.parameters import with_parameters
from classmill.project import Thresholds

GATE_METRICS = ("val_accuracy", "val_macro_f1", "inference_time_ms")

RUN_NAME = run_name("release_version", "training_context", "build_id", "started_at")
RUN_STATUS = """CASE WHEN error_type IS NOT NULL THEN 'failed'
                     WHEN ended_at IS NULL THEN 'running' ELSE 'success' END"""


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("ended_at IS NOT NULL AND error_type IS NULL")


def get_registered_run_ids(events: DataFrame) -> DataFrame:
    """Return the ``run_id`` of every run that was registered as a model version."""
    return events.filter("event_kind = 'register'").selectExpr("run_id").distinct()


def get_latest_metrics(metrics: DataFrame, *names: str) -> DataFrame:
    """Pivot to one row per run with each metric's latest value, or null if it is not finite."""
    latest_values = (
        f"max_by({finite_or_null('metric_value')}, struct(logged_at, entry_id)) "
        f"FILTER (WHERE metric_name = {literal(name)}) AS {quoted(name)}"
        for name in names
    )
    filtered = metrics.filter(f"metric_name IN ({', '.join(map(literal, names))})")
    return aggregate(filtered, ["run_id"], *latest_values)


def with_metrics(runs: DataFrame, metrics: DataFrame, *names: str) -> DataFrame:
    return runs.join(get_latest_metrics(metrics, *names), "run_id", "left")


def summarise_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run's standard name, build, status and main metrics."""
    return with_metrics(runs, metrics, *GATE_METRICS).selectExpr(
        "run_id",
        "experiment",
        f"{RUN_NAME} AS run_name",
        f"{build_label('build_id')} AS build",
        f"{RUN_STATUS} AS status",
        "error_type",
        *GATE_METRICS,
    )


def parameters(runs: DataFrame) -> DataFrame:
    """Return one row per run and flattened parameter."""
    flattened = with_parameters(spread(runs.selectExpr("run_id", "config")))
    return flattened.selectExpr(
        "run_id", "explode(parameters) AS (param_name, param_value)"
    )


def get_gate_results(
    runs: DataFrame, metrics: DataFrame, saved_models: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Apply the quality gate to each finished run's saved model and latest metrics."""
    artifact_flags = saved_models.selectExpr(
        "run_id",
        "signature IS NOT NULL AS has_signature",
        "input_example IS NOT NULL AS has_input_example",
    )
    candidates = (
        with_metrics(filter_finished_runs(runs), metrics, *GATE_METRICS)
        .withColumnsRenamed({"val_accuracy": "accuracy", "val_macro_f1": "macro_f1"})
        .join(artifact_flags, "run_id", "left")
        .selectExpr("*", "has_signature IS NOT NULL AS model_loadable")
    )
    return apply_quality_gate(candidates, thresholds)


def build_leaderboard(
    runs: DataFrame, metrics: DataFrame, events: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each experiment's top finished runs by holdout macro F1, earliest first on ties."""
    run_metrics = with_metrics(
        filter_finished_runs(runs), metrics, "val_macro_f1", "train_macro_f1"
    )
    order = "val_macro_f1 DESC, started_at, run_id"
    top_runs = top_k(
        run_metrics.filter("val_macro_f1 IS NOT NULL"),
        ["experiment"],
        order,
        top_n,
        "place",
    )
    registered = get_registered_run_ids(events).selectExpr(
        "run_id", "TRUE AS registered"
    )
    return top_runs.join(registered, "run_id", "left").selectExpr(
        "experiment",
        "place",
        "run_id",
        "val_macro_f1",
        "train_macro_f1 - val_macro_f1 AS overfit_gap",
        "registered IS NOT NULL AS is_registered",
    )


def summarise_parameter_effects(
    runs: DataFrame, metrics: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Aggregate the holdout macro F1 of finished runs by model type and hyperparameter value."""
    run_metrics = with_metrics(
        filter_finished_runs(runs), metrics, "val_macro_f1"
    ).filter("val_macro_f1 IS NOT NULL")
    run_params = with_parameters(
        spread(run_metrics.selectExpr("config", "val_macro_f1"))
    ).selectExpr(
        "val_macro_f1",
        "parameters['model_type'] AS model_type",
        "explode(parameters) AS (param_name, param_value)",
    )
    return aggregate(
        run_params.filter(
            "model_type IS NOT NULL AND startswith(param_name, 'hyperparameters.')"
        ),
        ["model_type", "param_name", "param_value"],
        "count(*) AS n_runs",
        "avg(val_macro_f1) AS mean_macro_f1",
        "max(val_macro_f1) AS best_macro_f1",
        f"count_if(val_macro_f1 >= {literal(thresholds.min_macro_f1)}) AS n_passing",
    )


def roll_up_run_hierarchy(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run's root run and depth, with its hierarchy's run count and best macro F1."""
    hierarchy = find_roots(
        runs.selectExpr("run_id AS node", "parent_run_id AS parent")
    ).selectExpr("node AS run_id", "root AS root_run_id", "depth")
    root_stats = aggregate(
        with_metrics(hierarchy, metrics, "val_macro_f1"),
        ["root_run_id"],
        "count(*) AS family_size",
        "max(val_macro_f1) AS family_best_f1",
    )
    enriched = LookupTable(root_stats, ["root_run_id"]).join(hierarchy)
    return enriched.selectExpr(*hierarchy.columns, "family_size", "family_best_f1")

"""Idempotent jobs that register, promote and archive model versions in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.functions.naming import (
    LOCAL_BUILD,
    build_label,
    registered_model_name,
    run_uri,
)
from classmill.functions.sql import array_of, literal
from classmill.operators import registry, runs
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.operators.ordered import next_value, running_count, with_window_columns
from classmill.project import Project, Thresholds
from classmill.sources.storage import materialize
from classmill.tracking.registry_log import RegistryLog, require_approver


def register_passing_models(
    log: RegistryLog,
    training_runs_df: DataFrame,
    metrics_df: DataFrame,
    saved_models_df: DataFrame,
    project: Project,
) -> DataFrame:
    """Register every finished, unregistered run that passes the quality gate.

    Returns the new versions, numbered after each model's existing ones in order of run end time.
    """
    events_df = log.events()
    tags_expr = _tags_sql(
        model_version="release_version",
        context="training_context",
        build_id=build_label("build_id"),
    )
    passing_df = (
        runs.get_gate_results(
            training_runs_df, metrics_df, saved_models_df, project.thresholds
        )
        .filter("passed")
        .join(runs.get_registered_run_ids(events_df), "run_id", "left_anti")
        .selectExpr(
            "run_id",
            "ended_at",
            f"{registered_model_name('experiment', project.model_namespace)} AS model_name",
            f"{build_label('build_id')} AS build_tag",
            f"{tags_expr} AS tags",
        )
    )
    ranked_df = with_window_columns(
        passing_df,
        ["model_name"],
        ["ended_at", "run_id"],
        place=running_count(),
        next_run=next_value("run_id"),
    )
    version_counts_df = aggregate(
        events_df.filter("event_kind = 'register'"),
        ["model_name"],
        "count(DISTINCT seq) AS existing",
    )
    new_versions_df = (
        LookupTable(version_counts_df, ["model_name"])
        .join(ranked_df)
        .selectExpr(
            "run_id",
            "model_name",
            "coalesce(existing, 0) + place AS model_version",
            f"{run_uri('run_id')} AS source_uri",
            "build_tag",
            "next_run IS NULL AS is_dev",
            "tags",
        )
    )
    new_versions_df = materialize(new_versions_df, "new-versions")
    log.append(
        new_versions_df.selectExpr("*", "'register' AS event_kind"),
        registry.VERSION_KEY,
    )
    return new_versions_df.drop("tags")


def promote(
    log: RegistryLog,
    metrics_df: DataFrame,
    stage: str,
    thresholds: Thresholds,
    *,
    model_name: str | None = None,
    version: int | None = None,
    approved_by: str | None = None,
    build_id: str | None = None,
) -> DataFrame:
    """Promote each model's candidate to ``stage`` if it meets the stage's accuracy threshold.

    The candidate is ``version`` if given, otherwise the target of the preceding alias: ``dev`` for
    staging and ``staging`` for production. Returns one outcome row per model. Its last columns are
    the version that ``stage`` points to and its approver, read from the updated log.
    """
    registry.validate_stage(stage)
    if stage == "production":
        require_approver(approved_by)
    if version is not None and model_name is None:
        raise ValueError("a version needs a model name")

    candidates_df = _candidates(log.events(model_name), stage, version)
    decisions_df = runs.with_metrics(
        candidates_df, metrics_df, "val_accuracy"
    ).selectExpr(
        "model_name",
        "candidate_version",
        "previous_version",
        "val_accuracy",
        f"""CASE WHEN candidate_version IS NULL THEN 'no_version'
                 WHEN candidate_version = previous_version THEN 'unchanged'
                 WHEN val_accuracy >= {literal(thresholds.accuracy_for(stage))} THEN 'promoted'
                 ELSE 'below_threshold' END AS outcome""",
    )
    decisions_df = materialize(decisions_df, "promotions")
    tags_expr = _tags_sql(
        build_id=literal(build_id or LOCAL_BUILD), val_accuracy="val_accuracy"
    )
    log.append(
        decisions_df.filter("outcome = 'promoted'").selectExpr(
            "model_name",
            f"{literal(stage)} AS event_kind",
            "candidate_version AS target_version",
            f"{literal(approved_by)} AS approved_by",
            f"{tags_expr} AS tags",
        )
    )
    alias_targets_df = registry.get_versions_by_alias(
        log.events(model_name), stage
    ).selectExpr("model_name", f"model_version AS {stage}_version", "approved_by")
    return decisions_df.join(alias_targets_df, "model_name", "left")


def archive_superseded(log: RegistryLog, model_name: str | None = None) -> DataFrame:
    """Archive versions that have no alias and are older than their model's production version.

    Returns every version with its ``outcome`` and the ``is_archived`` flag from the updated log.
    """
    events_df = log.events(model_name)
    alias_exprs = (f"{alias}.model_version AS {alias}" for alias in registry.ALIASES)
    alias_lookup = LookupTable(
        registry.get_alias_targets(events_df).selectExpr("model_name", *alias_exprs),
        ["model_name"],
    )
    versions_df = registry.versions(events_df).select(
        *registry.VERSION_KEY, "archived_at"
    )
    outcome_expr = f"""CASE WHEN archived_at IS NOT NULL THEN 'already_archived'
                       WHEN model_version IN ({", ".join(registry.ALIASES)}) THEN 'holds_alias'
                       WHEN model_version < production THEN 'archived'
                       ELSE 'kept' END AS outcome"""
    decisions_df = alias_lookup.join(versions_df).selectExpr(
        *registry.VERSION_KEY, outcome_expr
    )
    decisions_df = materialize(decisions_df, "archivals")
    log.append(
        decisions_df.filter("outcome = 'archived'").selectExpr(
            "model_name", "'archive' AS event_kind", "model_version AS target_version"
        )
    )
    updated_df = registry.versions(log.events(model_name)).selectExpr(
        *registry.VERSION_KEY, "archived_at IS NOT NULL AS is_archived"
    )
    return decisions_df.join(updated_df, registry.VERSION_KEY)


def _candidates(events_df: DataFrame, stage: str, version: int | None) -> DataFrame:
    models_df = events_df.selectExpr("model_name").distinct()
    models_df = models_df.join(
        registry.get_alias_targets(events_df), "model_name", "left"
    )
    source_col = registry.ALIASES[registry.ALIASES.index(stage) - 1]
    if version is not None:
        requested_df = registry.versions(events_df).filter(
            f"model_version = {version:d}"
        )
        requested_df = requested_df.selectExpr(
            "model_name", "struct(model_version, run_id) AS named"
        )
        models_df = models_df.join(requested_df, "model_name", "left")
        source_col = "named"
    return models_df.selectExpr(
        "model_name",
        f"{source_col}.run_id",
        f"{source_col}.model_version AS candidate_version",
        f"{stage}.model_version AS previous_version",
    )


def _tags_sql(**value_exprs: str) -> str:
    """Build the SQL for an event's tag array from SQL expressions, omitting null values."""
    entries = (
        f"struct('{k}' AS tag_key, string({sql}) AS tag_value)"
        for k, sql in value_exprs.items()
    )
    return f"filter({array_of(entries)}, t -> t.tag_value IS NOT NULL)"

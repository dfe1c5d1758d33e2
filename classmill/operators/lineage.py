"""Lineage and audit queries linking registry versions to their runs, models and features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.functions.numeric import finite_or_null
from classmill.functions.sql import literal
from classmill.operators import registry
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.operators.ordered import as_of_join
from classmill.operators.runs import with_metrics
from classmill.project import Thresholds


def audit_promotions(
    events: DataFrame, metrics: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Check each accepted promotion against the policy, using accuracy as of promotion time."""
    accepted_df = (
        registry.promotions(events)
        .filter("outcome = 'accepted'")
        .drop("outcome", "approved_by", "validation_passed")
    )
    accuracy_df = (
        metrics.filter("metric_name = 'val_accuracy'").drop("metric_name").distinct()
    )
    order_by = ["logged_at", "entry_id"]
    staging_min, prod_min = (
        literal(thresholds.accuracy_for(stage)) for stage in registry.STAGES
    )
    return as_of_join(
        accepted_df, accuracy_df, ["run_id"], "event_time", order_by, "known"
    ).selectExpr(
        "seq",
        "model_name",
        "stage",
        "target_version AS model_version",
        f"{finite_or_null('known.metric_value')} AS val_accuracy",
        f"(val_accuracy >= IF(stage = 'staging', {staging_min}, {prod_min})) IS TRUE AS accuracy_ok",
        "stage = 'staging' OR was_staged AS staged_ok",
        "accuracy_ok AND staged_ok AS compliant",
    )


def trace_production_lineage(
    events: DataFrame, runs: DataFrame, metrics: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Return the approver, run, commit, feature group and metrics for each production model."""
    production_df = (
        registry.get_versions_by_alias(events, "production")
        .join(runs, "run_id", "left")
        .join(saved_models, "run_id", "left")
    )
    return with_metrics(
        production_df, metrics, "val_accuracy", "val_macro_f1"
    ).selectExpr(
        "model_name",
        "model_version",
        "approved_by",
        "moved_at AS promoted_at",
        "run_id",
        "experiment",
        "git_sha",
        "feature_group",
        "scaling_method",
        "val_accuracy",
        "val_macro_f1",
        "archived_at IS NOT NULL AS archived",
    )


def count_feature_usage(
    specs: DataFrame, saved_models: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the saved models, versions and production models whose group contains each feature."""
    per_run_df = aggregate(
        registry.get_version_selectors(events),
        ["run_id"],
        "count_if(startswith(selector, '/')) AS n_versions",
        "count_if(selector = '@production') AS n_production_models",
    )
    count_cols = ("n_saved_models", "n_versions", "n_production_models")
    sums = [f"coalesce(sum({name}), 0) AS {name}" for name in count_cols]
    models_df = saved_models.selectExpr(
        "run_id", "feature_group", "1 AS n_saved_models"
    )
    per_group_df = aggregate(
        models_df.join(per_run_df, "run_id", "left"), ["feature_group"], *sums
    )
    key_cols = ["feature_name", "feature_status"]
    memberships_df = specs.selectExpr(
        *key_cols,
        "explode_outer(array_distinct(member_of.group_name)) AS feature_group",
    )
    return aggregate(
        memberships_df.join(per_group_df, "feature_group", "left"), key_cols, *sums
    )


def linear_importances(saved_models: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the mean absolute coefficient across classes, per saved linear model and feature."""
    slots_df = specs.selectExpr(
        "feature_name", "inline(member_of) AS (feature_group, slot)"
    )
    sum_expr = (
        "aggregate(coefficients, 0.0D, (total, weights) -> total + abs(weights[i]))"
    )
    means_expr = (
        f"transform(coefficients[0], (weight, i) -> {sum_expr} / size(coefficients))"
    )
    importances_df = saved_models.selectExpr(
        "run_id", "feature_group", f"posexplode({means_expr}) AS (slot, importance)"
    )
    joined_df = LookupTable(slots_df, ["feature_group", "slot"]).join(
        importances_df, "inner"
    )
    return joined_df.selectExpr("run_id", "slot", "feature_name", "importance")

"""Queries for the model registry's current state, history and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import lineage, registry, requests
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.sources.files import load


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's registered versions, numbered from 1."""
    return registry.versions(_events(spark, data_dir)).selectExpr(
        "model_name", "model_version", "seq", "created_at", "run_id", "source_uri"
    )


def model_versions_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the latest ``k`` versions of each model."""
    return registry.get_latest_versions(_events(spark, data_dir), k).selectExpr(
        "model_name", "model_version", "recency_rank", "run_id", "created_at"
    )


def model_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all promotion attempts, flagging unknown versions and missing approvers."""
    return registry.promotions(_events(spark, data_dir)).drop("run_id")


def model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the dev, staging and production aliases currently point to."""
    aliases_df = registry.aliases(_events(spark, data_dir))
    return aliases_df.selectExpr(
        "model_name", "model_alias", "model_version", "moved_at"
    )


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each alias assignment, flagging rollbacks."""
    return registry.get_alias_periods(_events(spark, data_dir))


def model_version_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tags of each model version."""
    return registry.get_version_tags(_events(spark, data_dir))


def model_version_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's description, source, run, tags, and creation and last update times."""
    return registry.get_version_details(_events(spark, data_dir))


def model_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's archive status and whether an alias still points to it."""
    return registry.get_archive_status(_events(spark, data_dir))


def model_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scoring request to a model version and run."""
    requests_df = load(spark, data_dir, "score_requests")
    model_refs_df = requests_df.selectExpr(
        "request_id", "model_name", "model_version", "model_alias"
    ).distinct()
    resolved_df = requests.resolve(
        model_refs_df, requests.build_model_lookup(_events(spark, data_dir))
    )
    return resolved_df.selectExpr(
        "request_id", "resolved_by", "resolved_version", "run_id"
    )


def version_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model version's chain of copies back to the original version."""
    return registry.trace_version_origins(_events(spark, data_dir))


def promotion_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each past promotion met its stage's accuracy threshold and went through staging."""
    metrics_df = load(spark, data_dir, "run_metrics")
    return lineage.audit_promotions(
        _events(spark, data_dir), metrics_df, FLORA.thresholds
    )


def production_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production model's approver, source run, commit and feature group."""
    events_df, saved_models_df = inputs.load_events_and_models(spark, data_dir)
    return lineage.trace_production_lineage(
        events_df, *inputs.load_runs_and_metrics(spark, data_dir), saved_models_df
    )


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models and versions using each feature, to check before changing or retiring it."""
    events_df, saved_models_df = inputs.load_events_and_models(spark, data_dir)
    return lineage.count_feature_usage(
        load(spark, data_dir, "feature_specs"), saved_models_df, events_df
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "registry_events")

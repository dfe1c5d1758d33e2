"""Queries that backfill the streaming jobs from the stored tables.

Each table is replayed unchanged through a file source in two batches, with a restart in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import literal
from classmill.operators.scores import score_columns
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.sources.files import load
from classmill.sources.storage import make_scratch_path
from classmill.streaming import monitors
from classmill.streaming.endpoint import Endpoint, RequestServer
from classmill.streaming.jobs import Inbox
from classmill.tracking.feature_table import FeatureTable


def serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the production version to its endpoint, and score the readings as they arrive."""
    endpoint = _create_production_endpoint(spark, data_dir)
    endpoint.deploy(load(spark, data_dir, "registry_events"))
    scored = endpoint.replay(load(spark, data_dir, "readings"), "reading_id")
    score_cols = score_columns(FLORA.classes, FLORA.label_name)
    return scored.selectExpr("reading_id", "model_version", *score_cols)


def serve_stream_redeploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the production version until the cutover, then switch to the staging version."""
    endpoint = _create_production_endpoint(spark, data_dir)
    events = load(spark, data_dir, "registry_events")
    readings = load(spark, data_dir, "readings")
    source = Inbox(spark, f"{endpoint.folder}/inbox", readings.schema)
    pre_cutover = f"received_at < {literal(inputs.CUTOVER)}"
    for alias, predicate in (
        ("production", pre_cutover),
        ("staging", f"NOT ({pre_cutover})"),
    ):
        endpoint.deploy(events, alias=alias)
        source.deliver(readings.filter(predicate))
        endpoint.catch_up(source.stream())
    return endpoint.read().selectExpr(
        "reading_id", "model_version", "prediction", "confidence"
    )


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of JSON requests for all models, deduplicating retries."""
    events_and_models = inputs.load_events_and_models(spark, data_dir)
    server = RequestServer(
        spark, make_scratch_path(spark, "requests"), *events_and_models, FLORA
    )
    return server.replay(
        load(spark, data_dir, "score_requests"), "request_id"
    ).selectExpr(
        "request_id",
        "resolved_version",
        "status",
        "array_size(predictions) AS n_records",
        "array_join(CAST(predictions AS ARRAY<STRING>), ',', '') AS predictions",
    )


def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts and mean confidence per model and predicted class as readings arrive."""
    events_and_models = inputs.load_events_and_models(spark, data_dir)
    job = monitors.PredictionCountsJob(
        spark, make_scratch_path(spark, "counts"), *events_and_models, FLORA
    )
    return job.replay(load(spark, data_dir, "readings"), "reading_id")


def stream_model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update model aliases from the registry event stream, handling late and duplicate events."""
    job = monitors.ModelAliasJob(spark, make_scratch_path(spark, "aliases"))
    return job.replay(load(spark, data_dir, "registry_events"), "seq")


def stream_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's holdout accuracy and macro F1 as its predictions arrive."""
    job = monitors.HoldoutMetricsJob(spark, make_scratch_path(spark, "metrics"))
    return job.replay(load(spark, data_dir, "run_predictions"), "sample_id")


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of specimen changes into the table of registered features."""
    scratch_dir = make_scratch_path(spark, "features")
    table = FeatureTable(spark, f"{scratch_dir}/table", FLORA, "base_v1")
    table.load(load(spark, data_dir, "specimens"))
    job = monitors.FeatureUpsertJob(spark, scratch_dir, table)
    return job.replay(load(spark, data_dir, "specimen_changes"), "change_id")


def _create_production_endpoint(spark: SparkSession, data_dir: str) -> Endpoint:
    store = inputs.load_model_store(spark, data_dir)
    return Endpoint(make_scratch_path(spark, "endpoints"), "production", store)

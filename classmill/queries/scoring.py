"""Queries that score files, tables and requests with saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.functions.sql import literal
from classmill.models.classifier import Classifier
from classmill.operators import requests, routing
from classmill.operators.scores import score_columns
from classmill.plans import inference
from classmill.plans.rescoring import ScoredTable
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.queries.inputs import CUTOVER, UPLOAD_SCHEMA
from classmill.sources import csv_text
from classmill.sources.files import load, table_path
from classmill.sources.storage import materialize, make_scratch_path

BATCH_TIME = datetime(2026, 1, 1)
CANDIDATE_RUN = "c41e07b95a6d42f38e10d7a2b96f5c03"

_REQUESTED_MODEL = "target_model AS model_name"


def batch_inference_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the readings file with the production model and write Parquet with audit columns."""
    model = inputs.load_model_by_alias(spark, data_dir, "production")
    output_path = f"{make_scratch_path(spark, 'inference')}/scored.parquet"
    input_path = table_path(data_dir, "readings")
    return inference.score_file(spark, model, input_path, output_path, at=BATCH_TIME)


def batch_inference_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the uploads as CSV files, score them with the staging model and write CSV."""
    scratch_dir = make_scratch_path(spark, "inference")
    input_path = f"{scratch_dir}/uploads.csv"
    output_path = f"{scratch_dir}/scored.csv"
    records = inference.extract_upload_records(load(spark, data_dir, "upload_lines"))
    header = StructType.fromDDL(UPLOAD_SCHEMA).names
    csv_text.write_lines(records, csv_text.RAW_TEXT, header, input_path)
    model = inputs.load_model_by_alias(spark, data_dir, "staging")
    return inference.score_file(
        spark, model, input_path, output_path, csv_schema=UPLOAD_SCHEMA, at=BATCH_TIME
    )


def score_by_run(
    spark: SparkSession, data_dir: str, run_id: str = CANDIDATE_RUN
) -> DataFrame:
    """Score the readings with the given run's model, which need not be registered."""
    model = inputs.load_model_store(spark, data_dir).of_run(run_id)
    readings = load(spark, data_dir, "readings")
    scored = inference.score_table(model, readings, FLORA, _quarantine_path(spark))
    score_cols = [name for name in scored.columns if name not in readings.columns]
    return scored.selectExpr(
        "reading_id", *score_cols, f"{literal(model.name)} AS model_name"
    )


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the readings with the random forest stored in the tree node table."""
    return _score_with_stored_trees(spark, data_dir, "forest", link="mean")


def score_saved_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the readings with the gradient-boosted trees stored in the tree node table."""
    return _score_with_stored_trees(spark, data_dir, "boosted", link="softmax")


def score_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with the production version of its target model."""
    models = routing.get_production_models(
        *inputs.load_events_and_models(spark, data_dir), FLORA
    )
    readings = inputs.load_distinct_readings(spark, data_dir, _REQUESTED_MODEL)
    return routing.route_and_score(readings, models, FLORA).selectExpr(
        "reading_id",
        "model_name AS target_model",
        "model_version",
        "status",
        "prediction",
        "species_predicted",
        "confidence",
    )


def score_routed_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its target model's production version (forest, boosted or linear)."""
    events, saved_models, nodes = inputs.load_mixed_registry(spark, data_dir)
    models = routing.get_production_models(events, saved_models, FLORA)
    readings = inputs.load_distinct_readings(spark, data_dir, _REQUESTED_MODEL)
    # Routing to tree models scans the input three times. Materialize it to deduplicate only once.
    materialized = materialize(readings, "readings")
    scored = routing.route_and_score(
        materialized, models.selectExpr("*", "model.model_type"), FLORA, nodes
    )
    model_cols = ("model_name AS target_model", "model_version", "model_type")
    score_cols = score_columns(FLORA.classes, FLORA.label_name)
    return scored.selectExpr("reading_id", *model_cols, "status", *score_cols)


def score_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with the production version as of its arrival time, for auditing."""
    readings = inputs.load_distinct_readings(
        spark, data_dir, _REQUESTED_MODEL, "received_at"
    )
    events_and_models = inputs.load_events_and_models(spark, data_dir)
    scored = routing.replay(readings, "received_at", *events_and_models, FLORA)
    return scored.selectExpr(
        "reading_id",
        "model_name AS target_model",
        "model_version",
        "prediction",
        "confidence",
    )


def score_as_of_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with the production version as of its arrival time, for any model type."""
    readings = inputs.load_distinct_readings(
        spark, data_dir, _REQUESTED_MODEL, "received_at"
    )
    events, saved_models, nodes = inputs.load_mixed_registry(spark, data_dir)
    scored = routing.replay(readings, "received_at", events, saved_models, FLORA, nodes)
    return scored.selectExpr(
        "reading_id",
        "model_name AS target_model",
        "model_version",
        "prediction",
        "confidence",
    )


def rescore_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scored table as of the cutover, refresh it and report each row's merge action."""
    readings = inputs.load_distinct_readings(
        spark, data_dir, _REQUESTED_MODEL, "received_at"
    )
    events, saved_models = inputs.load_events_and_models(spark, data_dir)
    table = ScoredTable(spark, make_scratch_path(spark, "scored"), FLORA, "reading_id")
    pre_cutover_readings = readings.filter(f"received_at < {literal(CUTOVER)}")
    pre_cutover_events = events.filter(f"event_time < {literal(CUTOVER)}")
    table.refresh(pre_cutover_readings, pre_cutover_events, saved_models, "first load")
    table.refresh(readings, events, saved_models, "update")
    return table.changes_by("update").withColumnRenamed("model_name", "target_model")


def compare_staging_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging and production predictions on each model's readings before promotion."""
    readings = inputs.load_distinct_readings(spark, data_dir, _REQUESTED_MODEL)
    return routing.compare_stages(
        readings, *inputs.load_events_and_models(spark, data_dir), FLORA
    )


def compare_staging_production_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging and production predictions across forest, boosted and linear models."""
    readings = inputs.load_distinct_readings(spark, data_dir, _REQUESTED_MODEL)
    events, saved_models, nodes = inputs.load_mixed_registry(spark, data_dir)
    return routing.compare_stages(readings, events, saved_models, FLORA, nodes)


def confidence_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per production model and predicted class."""
    models = routing.get_production_models(
        *inputs.load_events_and_models(spark, data_dir), FLORA
    )
    readings = inputs.load_distinct_readings(spark, data_dir, _REQUESTED_MODEL)
    scored = routing.score_traffic(
        readings, routing.build_loadable_lookup(models), FLORA
    )
    return routing.confidence_quantiles(scored)


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested response for each JSON request and return one row per scored record."""
    scratch_dir = make_scratch_path(spark, "requests")
    responses = inference.process_requests(
        load(spark, data_dir, "score_requests"),
        inputs.load_model_lookup(spark, data_dir),
        FLORA,
        f"{scratch_dir}/responses.json",
        f"{scratch_dir}/quarantine.parquet",
    )
    return responses.selectExpr(
        "*", "posexplode(records) AS (record_no, record)"
    ).selectExpr(
        "request_id",
        "record_no",
        "model_name",
        "model_version",
        "model_alias",
        "record.prediction",
        "record.species",
        "record.confidence",
        *(f"record.probabilities['{name}'] AS prob_{name}" for name in FLORA.classes),
    )


def score_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests that contain a precomputed, scaled feature vector."""
    vector_requests = load(spark, data_dir, "score_requests").filter(
        "feature_vector IS NOT NULL"
    )
    models = inputs.load_model_lookup(spark, data_dir)
    scored = requests.score_vector_requests(
        vector_requests.dropDuplicates(["request_id"]), models, FLORA
    )
    return scored.selectExpr(
        "request_id", "resolved_version", "status", "prediction", "confidence"
    )


def _score_with_stored_trees(
    spark: SparkSession, data_dir: str, ensemble: str, link: str
) -> DataFrame:
    classifier = Classifier.from_tree_table(
        load(spark, data_dir, "tree_nodes"), ensemble, link, FLORA
    )
    readings = load(spark, data_dir, "readings")
    return inference.score_table(
        classifier, readings, FLORA, _quarantine_path(spark), "reading_id"
    )


def _quarantine_path(spark: SparkSession) -> str:
    return f"{make_scratch_path(spark, 'inference')}/quarantine.parquet"

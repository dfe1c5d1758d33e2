"""Shared loaders for the query input tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from classmill.models.training import TrainingSet
from classmill.operators import model_columns, requests, tree_tables
from classmill.operators.joins import LookupTable
from classmill.operators.splits import SplitRule
from classmill.project import FLORA
from classmill.sources.files import load, table_path
from classmill.sources.storage import make_scratch_path
from classmill.tracking.model_store import ModelStore, PinnedModel
from classmill.tracking.registry_log import RegistryLog

UPLOAD_SCHEMA = """plant_tag STRING, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE,
                   petal_width DOUBLE, remark STRING"""

SAVED_MODEL_TABLES = ("saved_models", "saved_tree_models", "saved_tree_nodes")

# Timestamp separating the before and after phases in queries that replay a model change.
CUTOVER = datetime(2025, 10, 1)


def specimens(
    spark: SparkSession, data_dir: str, split_config: SplitRule = SplitRule()
) -> TrainingSet:
    provenance = {"source": table_path(data_dir, "specimens")}
    return TrainingSet(
        load(spark, data_dir, "specimens"), FLORA, split_config, provenance
    )


def load_distinct_readings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load deduplicated readings with their ID, ``extra_columns`` and measurements."""
    readings_df = load(spark, data_dir, "readings")
    return readings_df.selectExpr(
        "reading_id", *extra_columns, *FLORA.measurements
    ).distinct()


def load_events_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "registry_events"), load(
        spark, data_dir, "saved_models"
    )


def load_mixed_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the events, saved models and tree nodes for the registry with mixed model types."""
    linear_df, trees_df, nodes_df = (
        load(spark, data_dir, name) for name in SAVED_MODEL_TABLES
    )
    return (
        load(spark, data_dir, "mixed_registry_events"),
        tree_tables.union_models(linear_df, trees_df),
        nodes_df,
    )


def load_model_lookup(spark: SparkSession, data_dir: str) -> LookupTable:
    """Build the lookup table that resolves scoring requests to a version and saved model."""
    events_df, saved_models_df = load_events_and_models(spark, data_dir)
    return requests.build_model_lookup(
        events_df, model_columns.pack_models(saved_models_df, FLORA)
    )


def load_runs_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "training_runs"), load(spark, data_dir, "run_metrics")


def load_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, FLORA, saved_models=load(spark, data_dir, "saved_models"))


def load_model_by_alias(spark: SparkSession, data_dir: str, alias: str) -> PinnedModel:
    """Load the version of the project's model that ``alias`` points to."""
    events_df = load(spark, data_dir, "registry_events")
    return load_model_store(spark, data_dir).resolve(events_df, alias=alias)


def copy_registry(spark: SparkSession, data_dir: str) -> RegistryLog:
    """Copy the registry event log to a scratch path so a job can append to it."""
    registry_log = RegistryLog(spark, make_scratch_path(spark, "registry"))
    return registry_log.copy_from(load(spark, data_dir, "registry_events"))

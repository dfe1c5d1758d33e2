"""Queries for ingestion, export, time travel and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.classes import class_name
from classmill.operators import changes, quality
from classmill.operators.joins import LookupTable
from classmill.plans import inference
from classmill.project import FLORA
from classmill.queries.inputs import UPLOAD_SCHEMA
from classmill.sources.catalog import CatalogTable
from classmill.sources.files import load, read_back, write_file
from classmill.sources.storage import make_scratch_path


def load_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the specimens as a catalog table, load it by name and return its source and size."""
    table = CatalogTable(spark.catalog.currentCatalog(), "ml_features", "fct_specimens")
    table.store(
        load(spark, data_dir, "specimens"), make_scratch_path(spark, "warehouse")
    )
    return table.describe(spark)


def scan_snapshot(
    spark: SparkSession, data_dir: str, snapshot: int | None = 6
) -> DataFrame:
    """Return the specimens as of a snapshot, so that a past run can be reproduced."""
    base_df = load(spark, data_dir, "specimens")
    changes_df = load(spark, data_dir, "specimen_changes")
    return changes.as_of_snapshot(base_df, changes_df, FLORA, snapshot)


def training_set_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's samples with their values as of the run's start time."""
    run_samples_df = (
        load(spark, data_dir, "run_predictions")
        .selectExpr("run_id", "sample_id")
        .distinct()
    )
    start_times_df = load(spark, data_dir, "training_runs").selectExpr(
        "run_id", "started_at"
    )
    lookup_keys_df = LookupTable(start_times_df, ["run_id"]).join(
        run_samples_df, "inner"
    )
    base_df = load(spark, data_dir, "specimens")
    changes_df = load(spark, data_dir, "specimen_changes")
    return changes.point_in_time_lookup(
        lookup_keys_df, "started_at", base_df, changes_df, FLORA
    ).drop("started_at")


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV uploads into typed rows, reporting each invalid record's location and error."""
    lines_df = load(spark, data_dir, "upload_lines")
    output_dir = make_scratch_path(spark, "uploads")
    return inference.ingest_uploads(
        lines_df,
        UPLOAD_SCHEMA,
        FLORA,
        f"{output_dir}/records.parquet",
        f"{output_dir}/quarantine.parquet",
    )


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the specimens as CSV and return the rows read back from the export."""
    specimens_df = load(spark, data_dir, "specimens")
    output_dir = make_scratch_path(spark, "export")
    write_file(specimens_df, f"{output_dir}/specimens.csv")
    return read_back(spark, f"{output_dir}/specimens.csv", specimens_df.schema)


def records_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON records of all scoring requests into typed rows."""
    quarantine_path = f"{make_scratch_path(spark, 'payloads')}/quarantine.parquet"
    return inference.parse_payloads(
        load(spark, data_dir, "score_requests"), FLORA, quarantine_path
    )


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimens with missing values, unknown classes or a mismatched class name and code."""
    return quality.check_data_quality(load(spark, data_dir, "specimens"), FLORA)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimens per label to reveal class imbalance and unknown codes before training."""
    return quality.label_distribution(load(spark, data_dir, "specimens"), FLORA)


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen change with its class name, which is null for an unknown code."""
    changes_df = load(spark, data_dir, "specimen_changes")
    labels_df = changes_df.selectExpr("change_id", FLORA.key, FLORA.label).distinct()
    return labels_df.selectExpr(
        "*", f"{class_name(FLORA.label, FLORA.classes)} AS class_name"
    )

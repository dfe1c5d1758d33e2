"""Batch ingestion and scoring jobs that write valid records and quarantine invalid ones."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.frames import cached, spread
from classmill.functions.sql import quoted
from classmill.functions.times import utc_now
from classmill.models.classifier import Classifier
from classmill.operators import requests
from classmill.operators.joins import LookupTable
from classmill.operators.quality import get_complete_rows, get_incomplete_rows
from classmill.project import Project
from classmill.session import run_concurrently
from classmill.sources import csv_text
from classmill.sources.csv_text import PROBLEM, RAW_TEXT
from classmill.sources.files import is_parquet, read_back, read_file, write_file
from classmill.sources.storage import materialize, overlap, validate_overwrite_path
from classmill.tracking.model_store import PinnedModel


def score_file(
    spark: SparkSession,
    model: PinnedModel,
    input_path: str,
    output_path: str,
    *,
    csv_schema: str | None = None,
    multiline: bool = False,
    quarantine_path: str | None = None,
    stamp: bool = True,
    at: datetime | None = None,
) -> DataFrame:
    """Score files and return the written output. Formats are inferred from the path suffixes.

    Rows that cannot be scored go to ``quarantine_path`` (default: next to the output) with their
    rejection reason and, for CSV, their raw text. Use ``multiline`` for well-formed CSV whose
    fields contain line breaks. ``stamp`` adds the scoring timestamp ``at`` (default: now) and
    model metadata. A rerun overwrites the output.
    """
    project = model.project
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.quarantine.parquet"
    for pair in combinations((input_path, output_path, quarantine_path), 2):
        if overlap(spark, *pair):
            raise ValueError(f"paths must not overlap: {' and '.join(pair)}")

    if is_parquet(input_path) or multiline:
        input_df = read_file(spark, input_path, csv_schema)
        invalid_df = get_incomplete_rows(input_df, project)
    else:
        parsed_df = csv_text.read_validated_csv(
            spark, input_path, project.measurements, csv_schema
        )
        input_df, invalid_df = _split_valid_invalid(parsed_df)
    scored_df = model.score(input_df)
    if stamp:
        scored_df = model.stamp(scored_df, at or utc_now())
    run_concurrently(
        spark,
        lambda: write_file(scored_df, output_path),
        lambda: write_file(invalid_df, quarantine_path),
    )
    return read_back(spark, output_path, scored_df.schema)


def score_table(
    model: Classifier | PinnedModel,
    df: DataFrame,
    project: Project,
    quarantine_path: str,
    dedup_key: str | None = None,
) -> DataFrame:
    """Quarantine incomplete rows and return the complete rows with their scores.

    If ``dedup_key`` is set, rows are deduplicated on that column and the measurements before
    scoring, and only the key and the scores are returned.
    """
    write_file(get_incomplete_rows(df, project), quarantine_path)
    complete_df = get_complete_rows(df, project)
    if dedup_key is None:
        return model.score(complete_df)
    deduped_df = complete_df.select(
        *map(quoted, [dedup_key, *project.measurements])
    ).distinct()
    return model.score(deduped_df).drop(*project.measurements)


def extract_upload_records(lines_df: DataFrame) -> DataFrame:
    """Drop header and empty lines from uploaded files and rename ``line_text`` to ``raw_text``."""
    return lines_df.filter("line_no <> 1 AND line_text <> ''").withColumnRenamed(
        "line_text", RAW_TEXT
    )


def ingest_uploads(
    lines_df: DataFrame,
    schema_ddl: str,
    project: Project,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write valid uploaded records to a typed table and quarantine the rest with their raw text.

    Returns the union of both written outputs, with each record's source location and ``problem``.
    """
    spark = lines_df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    parsed_df = csv_text.parse_lines(
        spread(extract_upload_records(lines_df)), schema, project.measurements
    )
    with cached(parsed_df):
        valid_df, invalid_df = _split_valid_invalid(parsed_df)
        run_concurrently(
            spark,
            lambda: write_file(valid_df, table_path),
            lambda: write_file(invalid_df, quarantine_path),
        )
    quarantined_df = read_back(spark, quarantine_path, invalid_df.schema).drop(RAW_TEXT)
    return read_back(spark, table_path, valid_df.schema).unionByName(
        quarantined_df, allowMissingColumns=True
    )


def parse_payloads(
    requests_df: DataFrame, project: Project, quarantine_path: str
) -> DataFrame:
    """Explode request payloads into one typed row per record. Quarantine those without records."""
    payloads_df = (
        requests_df.filter("payload IS NOT NULL")
        .selectExpr("request_id", "payload")
        .distinct()
    )
    parsed_df = materialize(
        requests.with_parsed_records(payloads_df, project).selectExpr(
            "request_id", "records", "IF(records IS NULL, payload, NULL) AS payload"
        ),
        "payloads",
    )
    no_records_df = parsed_df.filter("payload IS NOT NULL").drop("records")
    write_file(
        no_records_df.selectExpr("*", f"'no_records' AS {PROBLEM}"), quarantine_path
    )
    records_df = parsed_df.selectExpr(
        "request_id", "posexplode(records) AS (record_no, record)"
    )
    return records_df.selectExpr("request_id", "record_no", "record.*")


def process_requests(
    requests_df: DataFrame,
    model_lookup: LookupTable,
    project: Project,
    responses_path: str,
    quarantine_path: str,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Score deduplicated requests, write and return their JSON responses, and quarantine failures.

    ``nodes`` contains the tree nodes of any tree-based models.
    """
    spark = requests_df.sparkSession
    validate_overwrite_path(spark, responses_path)
    deduped_df = requests_df.drop("feature_vector").dropDuplicates(["request_id"])
    with cached(
        requests.score_record_requests(deduped_df, model_lookup, project, nodes)
    ) as results_df:
        responses_df = requests.build_responses(results_df, project)
        failed_df = results_df.filter("status <> 'scored'")
        failed_df = failed_df.selectExpr(*deduped_df.columns, f"status AS {PROBLEM}")
        run_concurrently(
            spark,
            lambda: responses_df.write.json(
                responses_path, mode="overwrite", ignoreNullFields=True
            ),
            lambda: write_file(failed_df, quarantine_path),
        )
    return spark.read.json(responses_path, responses_df.schema)


def _split_valid_invalid(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid_df = records_df.filter(f"{PROBLEM} IS NULL").drop(RAW_TEXT, PROBLEM)
    return valid_df, records_df.filter(f"{PROBLEM} IS NOT NULL")

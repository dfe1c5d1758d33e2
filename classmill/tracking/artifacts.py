"""Per-run JSON artifacts, such as confusion matrices, with lookup by run ID.

Each artifact type is a JSON Lines table keyed by run and hash-partitioned into a fixed number of
shards. This avoids the millions of small files that a directory per run would create. A lookup
still reads only one shard, and writing some runs leaves the artifacts of other runs untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import create_local_dataframe
from classmill.functions.sql import literal
from classmill.operators import metrics
from classmill.session import run_concurrently
from classmill.sources.tables import UpsertTable

NUM_SHARDS = 16

# Schema of each artifact type, excluding the leading ``run_id`` column.
ARTIFACT_SCHEMAS = {
    "confusion_matrix": "labels ARRAY<BIGINT>, matrix ARRAY<ARRAY<BIGINT>>, n_unscored BIGINT",
    "classification_report": """report ARRAY<STRUCT<row_name: STRING, precision_score: DOUBLE,
                                recall_score: DOUBLE, f1_score: DOUBLE, support: BIGINT>>""",
    "feature_importance": "features ARRAY<STRING>, importance ARRAY<DOUBLE>",
    "feature_names": "feature_names ARRAY<STRING>",
}


class ArtifactStore:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._tables = {
            artifact_type: UpsertTable(
                spark,
                f"{base_dir}/{artifact_type}",
                f"run_id STRING, {fields}, shard INT",
                keys=["shard", "run_id"],
                file_format="json",
                partition_by=["shard"],
            )
            for artifact_type, fields in ARTIFACT_SCHEMAS.items()
        }

    def write(self, artifact_type: str, df: DataFrame) -> None:
        """Upsert one artifact per ``run_id``."""
        self._tables[artifact_type].append(
            df.selectExpr("*", f"{_build_shard_expr('run_id')} AS shard")
        )

    def put(self, artifact_type: str, run_id: str, **fields) -> None:
        """Upsert an artifact for a single run."""
        schema = f"run_id STRING, {ARTIFACT_SCHEMAS[artifact_type]}"
        self.write(
            artifact_type,
            create_local_dataframe(self.spark, [{"run_id": run_id, **fields}], schema),
        )

    def write_evaluations(
        self, counts: DataFrame, classes: Sequence[str] | None = None
    ) -> None:
        """Write each run's confusion matrix and classification report from its confusion counts."""
        keys = ["run_id"]
        reports = metrics.classification_reports(
            metrics.evaluate(counts, keys, "n_rows"), keys, classes
        )
        run_concurrently(
            self.spark,
            lambda: self.write(
                "confusion_matrix", metrics.confusion_matrices(counts, keys, "n_rows")
            ),
            lambda: self.write("classification_report", reports),
        )

    def read(self, artifact_type: str) -> DataFrame:
        return self._tables[artifact_type].read().drop("shard")

    def fetch(self, artifact_type: str, run_id: str) -> dict | None:
        predicate = f"shard = {_build_shard_expr(literal(run_id))} AND run_id = {literal(run_id)}"
        row = (
            self._tables[artifact_type]
            .read()
            .filter(predicate)
            .drop("shard", "run_id")
            .first()
        )
        return row and row.asDict(recursive=True)


def _build_shard_expr(run_id_expr: str) -> str:
    return f"int(crc32({run_id_expr}) % {NUM_SHARDS})"

"""A workspace that groups a team's tracking stores under one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.project import Project
from classmill.sources.storage import make_scratch_path
from classmill.sources.tables import AppendOnlyTable
from classmill.tracking.artifacts import ArtifactStore
from classmill.tracking.model_store import ModelStore
from classmill.tracking.registry_log import RegistryLog
from classmill.tracking.run_log import RunLog


class Workspace:
    """Tracking stores under ``base_dir``. The ``saved_*`` tables add externally trained models."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        project: Project,
        saved_models: DataFrame | None = None,
        saved_trees: DataFrame | None = None,
        saved_nodes: DataFrame | None = None,
    ):
        self.spark = spark
        self.project = project
        self.folder = base_dir.rstrip("/")
        self.endpoints_folder = f"{self.folder}/endpoints"
        self.runs = RunLog(spark, self.folder)
        self.registry = RegistryLog(spark, f"{self.folder}/registry_events")
        self.artifacts = ArtifactStore(spark, f"{self.folder}/artifacts")
        saved_tables = saved_models, saved_trees, saved_nodes
        self.models = ModelStore(spark, project, f"{self.folder}/models", *saved_tables)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, project: Project) -> Workspace:
        """Create an empty workspace in the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, purpose), project)

    def quarantine(self, run_id: str, df: DataFrame) -> None:
        """Write a run's rejected rows to its quarantine table. Idempotent across restarts."""
        table = AppendOnlyTable(
            self.spark, f"{self.folder}/quarantine/{run_id}", df.schema.toDDL()
        )
        table.append(df, "rejected")

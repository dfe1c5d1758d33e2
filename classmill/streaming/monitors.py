"""Streaming jobs that incrementally maintain tables. Each converges to its batch equivalent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import quoted
from classmill.operators import metrics, registry, routing
from classmill.operators.grouping import aggregate
from classmill.project import Project
from classmill.sources import schemas
from classmill.sources.tables import DEFAULT_BUCKETS, UpsertTable, RunningTotalsTable
from classmill.streaming.jobs import StreamJob
from classmill.tracking.feature_table import FeatureTable


class PredictionCountsJob(StreamJob):
    """Maintains daily counts and mean confidence per production model and predicted class.

    The stream must have ``reading_id``, ``taken_at``, ``target_model`` and the measurement columns.
    Readings are deduplicated and counted by event date, no matter how late they or their
    duplicates arrive.
    """

    keeps_state = True
    _KEYS = ["model_name", "taken_day", "prediction"]

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        events: DataFrame,
        saved_models: DataFrame,
        project: Project,
        nodes: DataFrame | None = None,
    ):
        super().__init__(spark, base_dir)
        self.project = project
        self._nodes = nodes
        models = routing.get_production_models(events, saved_models, project)
        self._models = routing.build_loadable_lookup(models)
        self._counts = RunningTotalsTable(
            spark,
            f"{base_dir}/counts",
            """model_name STRING, taken_day DATE, prediction BIGINT, n_readings BIGINT,
               total_confidence DOUBLE""",
            self._KEYS,
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            f"taken_at IS NOT NULL AND {self.project.is_complete}"
        )
        columns = (
            "reading_id",
            "date(taken_at) AS taken_day",
            "target_model AS model_name",
        )
        projected_df = valid_df.selectExpr(
            *columns, *map(quoted, self.project.measurements)
        )
        return projected_df.dropDuplicates(["reading_id"])

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        scored = routing.score_traffic(
            batch_df, self._models, self.project, self._nodes
        )
        agg_exprs = ("count(*) AS n_readings", "sum(confidence) AS total_confidence")
        self._counts.append(aggregate(scored, self._KEYS, *agg_exprs), batch_name)

    def read(self) -> DataFrame:
        return self._counts.read().selectExpr(
            *self._KEYS,
            "n_readings",
            "total_confidence / n_readings AS mean_confidence",
        )


class HoldoutMetricsJob(StreamJob):
    """Maintains holdout accuracy and macro F1 per run from a stream of logged predictions.

    Stores confusion counts rather than raw predictions, and recomputes metrics only for the runs
    in each micro-batch.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, base_dir)
        self._cells = RunningTotalsTable(
            spark,
            f"{base_dir}/cells",
            "run_id STRING, y_true BIGINT, y_pred BIGINT, n_rows BIGINT",
            ["run_id", "y_true", "y_pred"],
            buckets=buckets,
        )
        self._metrics = UpsertTable(
            spark,
            f"{base_dir}/metrics",
            "run_id STRING, n_rows BIGINT, accuracy DOUBLE, macro_f1 DOUBLE",
            ["run_id"],
            buckets=buckets,
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return metrics.logged(stream_df, "test").selectExpr(
            "run_id", "y_true", "y_pred"
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self._cells.append(metrics.confusion_counts(batch_df, ["run_id"]), batch_name)
        affected_counts = _read_affected_rows(self._cells, batch_name, "run_id")
        self._metrics.append(
            metrics.evaluate(affected_counts, ["run_id"], "n_rows"), batch_name
        )

    def read(self) -> DataFrame:
        return self._metrics.read()


class ModelAliasJob(StreamJob):
    """Maintains each model's ``dev``, ``staging`` and ``production`` versions from registry events.

    A late registration renumbers later versions and can make an earlier promotion valid. All events
    are therefore retained, and the models in each micro-batch are recomputed from their full history.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, base_dir)
        make_table = partial(UpsertTable, spark, buckets=buckets)
        self._events = make_table(
            f"{base_dir}/events", schemas.REGISTRY_EVENTS, ["model_name", "seq"]
        )
        alias_ddl = ", ".join(f"{alias}_version BIGINT" for alias in registry.ALIASES)
        self._aliases = make_table(
            f"{base_dir}/aliases", f"model_name STRING, {alias_ddl}", ["model_name"]
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self._events.append(batch_df, batch_name)
        targets = registry.get_alias_targets(
            _read_affected_rows(self._events, batch_name, "model_name")
        )
        version_exprs = (
            f"{alias}.model_version AS {alias}_version" for alias in registry.ALIASES
        )
        self._aliases.append(
            targets.selectExpr("model_name", *version_exprs), batch_name
        )

    def read(self) -> DataFrame:
        return self._aliases.read()


class FeatureUpsertJob(StreamJob):
    """Applies a CDC stream of inserts, updates and deletes to a feature table."""

    def __init__(self, spark: SparkSession, base_dir: str, table: FeatureTable):
        super().__init__(spark, base_dir)
        self.table = table

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.merge(batch_df, batch_name)

    def read(self) -> DataFrame:
        return self.table.read()


def _read_affected_rows(
    table: UpsertTable | RunningTotalsTable, batch_name: str, key: str
) -> DataFrame:
    """Return all stored rows whose key appears in the given batch."""
    return table.stored_beside(batch_name).join(
        table.read_batch(batch_name), key, "left_semi"
    )

"""Incremental scoring that upserts predictions only for new rows and after model promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import literal, quoted
from classmill.operators import routing, tree_tables
from classmill.operators.quality import get_complete_rows
from classmill.project import Project
from classmill.sources.tables import UpsertTable


class ScoredTable:
    """Stores one prediction per ``key``, made by the production version of the row's model."""

    def __init__(self, spark: SparkSession, path: str, project: Project, key: str):
        self.project = project
        self.key = key
        schema = f"""{quoted(key)} BIGINT, model_name STRING, model_version BIGINT,
                     prediction BIGINT, confidence DOUBLE, previous_version BIGINT,
                     previous_prediction BIGINT, refresh STRING"""
        self._table = UpsertTable(spark, path, schema, [key])

    def refresh(
        self,
        df: DataFrame,
        events_df: DataFrame,
        saved_models_df: DataFrame,
        refresh_id: str,
        nodes: DataFrame | None = None,
    ) -> None:
        """Score and upsert the rows that are new or whose production version has changed.

        ``df`` must already be deduplicated. A row keeps its old score if the new version is not
        loadable. ``refresh_id`` is an idempotency key, so repeating a refresh is a no-op.
        ``nodes`` contains the tree nodes of any tree-based models.
        """
        existing_df = self._table.read().selectExpr(
            quoted(self.key),
            "model_version AS previous_version",
            "prediction AS previous_prediction",
        )
        joined_df = get_complete_rows(df, self.project).join(
            existing_df, self.key, "left"
        )
        model_lookup = routing.build_loadable_lookup(
            routing.get_production_models(events_df, saved_models_df, self.project)
        )
        stale_df = model_lookup.join(joined_df, "inner").filter(
            "NOT (previous_version <=> model_version)"
        )
        scored_df = tree_tables.score(stale_df, self.project, nodes)
        self._table.append(
            scored_df.selectExpr("*", f"{literal(refresh_id)} AS refresh"), refresh_id
        )

    def changes_by(self, refresh_id: str) -> DataFrame:
        """Return all rows with their merge action. ``refresh_id`` must be the latest refresh."""
        return self._table.read().selectExpr(
            quoted(self.key),
            "model_name",
            "model_version",
            "prediction",
            "confidence",
            f"""IF(refresh = {literal(refresh_id)}, previous_prediction, prediction)
                AS previous_prediction""",
            f"""CASE WHEN refresh <> {literal(refresh_id)} THEN 'kept'
                     WHEN previous_version IS NULL THEN 'inserted'
                     ELSE 'updated' END AS merge_action""",
        )

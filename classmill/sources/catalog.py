"""Tables identified by catalog, schema and table name."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import literal, quoted
from classmill.operators import changes
from classmill.project import Project
from classmill.sources.storage import materialize, validate_overwrite_path

_SNAPSHOT = "snapshot_version"


@dataclass(frozen=True)
class CatalogTable:
    catalog: str
    schema: str
    table: str

    def __str__(self) -> str:
        return ".".join(astuple(self))

    @property
    def identifier(self) -> str:
        return ".".join(map(quoted, astuple(self)))

    def store(
        self, df: DataFrame, base_dir: str, partition_by: str | None = None
    ) -> None:
        """Save ``df`` as an external table under ``base_dir``, overwriting any existing table."""
        schema = f"{quoted(self.catalog)}.{quoted(self.schema)}"
        path = f"{base_dir}/{self.table}"
        validate_overwrite_path(df.sparkSession, path, partition_by)
        df.sparkSession.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(base_dir)}"
        )
        df.write.saveAsTable(
            self.identifier, None, "overwrite", partition_by, path=path
        )

    def store_history(
        self, initial_df: DataFrame, changelog_df: DataFrame, base_dir: str
    ) -> None:
        """Save the initial snapshot and change log, partitioned so reads can prune later versions."""
        history_df = changes.as_initial_inserts(initial_df).unionByName(
            changelog_df, allowMissingColumns=True
        )
        self.store(history_df.hint("rebalance", _SNAPSHOT), base_dir, _SNAPSHOT)

    def load(self, spark: SparkSession, snapshot: int | None = None) -> DataFrame:
        """Read the table, raising if it does not exist. ``snapshot`` requires time travel support."""
        reader = (
            spark.read
            if snapshot is None
            else spark.read.option("versionAsOf", snapshot)
        )
        return reader.table(self.identifier)

    def load_state(
        self, spark: SparkSession, project: Project, snapshot: int | None = None
    ) -> DataFrame:
        """Read the table as of a snapshot version: 0 for the initial one, None for the latest.

        The table must have been written by :meth:`store_history` or use a format that supports
        time travel. Raises an error if ``snapshot`` is greater than the latest version.
        """
        table_df = self.load(spark)
        if not set(changes.CHANGE_COLUMNS) <= set(table_df.columns):
            return self.load(spark, snapshot)
        if snapshot and table_df.filter(f"{_SNAPSHOT} >= {snapshot:d}").isEmpty():
            raise ValueError(f"{self} has no snapshot {snapshot}")
        initial_df = table_df.filter(f"{_SNAPSHOT} = 0 AND change_id IS NULL")
        history_dfs = initial_df.drop(*changes.CHANGE_COLUMNS), table_df.filter(
            "change_id IS NOT NULL"
        )
        return materialize(
            changes.as_of_snapshot(*history_dfs, project, snapshot), "snapshot"
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row with the table's source and size metadata, as logged for a run."""
        df = self.load(spark)
        return df.selectExpr(
            f"{literal(str(self))} AS data_source",
            f"{literal(self.catalog)} AS data_catalog",
            f"{literal(self.schema)} AS data_schema",
            f"{literal(self.table)} AS data_table",
            "count(*) AS data_rows",
            f"{len(df.columns)} AS data_columns",
        )

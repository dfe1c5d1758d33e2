"""A feature table kept in sync with its source through change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import collect_bounded
from classmill.functions.sql import quoted
from classmill.operators.changes import as_initial_inserts
from classmill.project import Project
from classmill.sources.storage import materialize
from classmill.sources.tables import DEFAULT_BUCKETS, UpsertTable

MAX_SNAPSHOTS = 100_000

_SNAPSHOT_COL = "snapshot_version"


class FeatureTable:
    """Stores the latest features and label for each key, by event time.

    Deletes are stored as tombstones, so an older change that arrives late cannot overwrite or
    restore a key. The result does not depend on how changes are ordered or batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        project: Project,
        feature_group: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.project = project
        self.features = project.catalog.group(feature_group)
        self._kept = {
            project.key: "BIGINT",
            project.event_time: "TIMESTAMP_NTZ",
            project.label: "BIGINT",
            "change_id": "BIGINT",
            "is_delete": "BOOLEAN",
        }
        column_types = self._kept | dict.fromkeys(self.features.names, "DOUBLE")
        schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
        )
        order_by = [project.event_time, "change_id"]
        self._table = UpsertTable(
            spark, path, schema, [project.key], order=order_by, buckets=buckets
        )

    def load(self, initial_snapshot: DataFrame) -> None:
        self.merge(as_initial_inserts(initial_snapshot), "first load")

    def merge(self, changes: DataFrame, batch_name: str | None = None) -> None:
        """Atomically apply inserts, updates and deletes, unless ``batch_name`` is already committed."""
        self._table.append(self.features.select(changes, list(self._kept)), batch_name)

    def merge_snapshots(self, changes: DataFrame) -> None:
        """Merge each snapshot not yet applied, then compact the table to one row per key."""
        # Partition the change log once so that each merge scans only its own snapshot.
        changes = materialize(
            changes.hint("rebalance", _SNAPSHOT_COL), "changes", _SNAPSHOT_COL
        )
        versions = changes.select(_SNAPSHOT_COL).distinct()
        for (version,) in sorted(collect_bounded(versions, MAX_SNAPSHOTS, "snapshots")):
            self.merge(
                changes.filter(f"{_SNAPSHOT_COL} = {version}"), f"snapshot {version}"
            )
        self._table.compact()

    def read(self) -> DataFrame:
        project = self.project
        columns = [project.key, project.event_time, *self.features.names, project.label]
        return (
            self._table.read().filter("NOT is_delete").selectExpr(*map(quoted, columns))
        )

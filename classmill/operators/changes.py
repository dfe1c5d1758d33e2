"""Time travel over a labelled table, using its initial state and change log.

Each change has a ``change_id`` in arrival order, a ``snapshot_version``, an ``is_delete`` flag and,
for upserts, the full new row. The table can be read as of a snapshot (what was stored at the time)
or as of an event time (what was valid at the time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.functions.numeric import finite_or_null
from classmill.functions.sql import quoted
from classmill.operators.grouping import latest
from classmill.operators.ordered import as_of_join
from classmill.project import Project

CHANGE_COLUMNS = ("change_id", "snapshot_version", "is_delete")


def as_initial_inserts(initial_df: DataFrame) -> DataFrame:
    """Convert the initial state to snapshot 0 inserts.

    Their ``change_id`` is null, so logged changes always take precedence in a tie.
    """
    return initial_df.selectExpr(
        "*", "bigint(NULL) AS change_id", "0 AS snapshot_version", "FALSE AS is_delete"
    )


def as_of_snapshot(
    initial_df: DataFrame,
    changes_df: DataFrame,
    project: Project,
    snapshot: int | None = None,
) -> DataFrame:
    """Return the table as of a snapshot: 0 is the initial state and None the latest.

    ``written_in`` is the snapshot that last wrote each row.
    """
    if snapshot is not None and snapshot < 0:
        raise ValueError("snapshots are numbered from 0")
    state_df = _normalise_changes(as_initial_inserts(initial_df), project)
    if snapshot != 0:
        if snapshot is not None:
            changes_df = changes_df.filter(f"snapshot_version <= {snapshot:d}")
        latest_df = latest(
            _normalise_changes(changes_df, project),
            [project.key],
            ["snapshot_version", "change_id"],
        )
        unchanged_df = state_df.join(latest_df, project.key, "left_anti")
        state_df = unchanged_df.unionByName(latest_df.filter("NOT is_delete"))
    value_cols = map(quoted, [project.event_time, *project.measurements, project.label])
    return state_df.selectExpr(
        quoted(project.key), "snapshot_version AS written_in", *value_cols
    )


def point_in_time_lookup(
    entity_df: DataFrame,
    time_col: str,
    initial_df: DataFrame,
    changes_df: DataFrame,
    project: Project,
) -> DataFrame:
    """Join each row to the values valid for its key at ``time_col``, without leaking future data.

    If the key did not exist at that time, ``found`` is false and the other added columns are null.
    """
    history_df = _normalise_changes(
        as_initial_inserts(initial_df), project
    ).unionByName(_normalise_changes(changes_df, project))
    order_by = [project.event_time, "change_id"]
    joined_df = as_of_join(
        entity_df, history_df.distinct(), [project.key], time_col, order_by, "entry"
    )
    value_cols = map(quoted, [*project.measurements, project.label])
    return joined_df.selectExpr(
        *map(quoted, entity_df.columns),
        "entry.is_delete IS FALSE AS found",
        f"IF(found, entry.{quoted(project.event_time)}, NULL) AS feature_time",
        *(f"IF(found, entry.{name}, NULL) AS {name}" for name in value_cols),
    )


def _normalise_changes(changes_df: DataFrame, project: Project) -> DataFrame:
    return changes_df.selectExpr(
        *CHANGE_COLUMNS,
        *map(quoted, [project.key, project.event_time, project.label]),
        *(
            f"{finite_or_null(name)} AS {name}"
            for name in map(quoted, project.measurements)
        ),
    )

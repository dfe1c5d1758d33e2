"""Root resolution for parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.operators.joins import LookupTable
from classmill.sources.storage import materialize

# Broadcast joins need no shuffle, so several can be chained in one pass.
BROADCAST_JUMPS = 4


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, given one ``parent`` row per node.

    A node whose parent is null or unknown is a root. Root and depth are null for a node that leads
    into a cycle.

    Uses pointer jumping: each node tracks its highest known ancestor (``root``) and that ancestor's
    ``parent``, then advances by taking over that parent's pointers. The distance covered at least
    doubles with every pass, so a chain of a million edges takes at most twenty passes.
    """
    state_df = materialize(
        edges_df.selectExpr("node", "node AS root", "parent", "0 AS depth"), "roots"
    )
    n_unresolved = None
    while True:
        unresolved_df = state_df.filter("parent IS NOT NULL")
        prev_n_unresolved = n_unresolved
        n_unresolved = unresolved_df.count()
        # Every pass resolves each chain's highest unresolved node, so no progress implies cycles.
        if n_unresolved in (0, prev_n_unresolved):
            break
        ancestors_df = state_df.selectExpr(
            "node AS target", "struct(root, parent, depth) AS found"
        )
        lookup = LookupTable(ancestors_df, ["target"])
        for _ in range(BROADCAST_JUMPS if lookup.is_broadcast else 1):
            unresolved_df = _jump_pointers(unresolved_df, lookup)
        state_df = materialize(
            state_df.filter("parent IS NULL").unionByName(unresolved_df), "roots"
        )
    return state_df.selectExpr(
        "node",
        "IF(parent IS NULL, root, NULL) AS root",
        "IF(parent IS NULL, depth, NULL) AS depth",
    )


def _jump_pointers(unresolved_df: DataFrame, lookup: LookupTable) -> DataFrame:
    return lookup.join(unresolved_df.withColumnRenamed("parent", "target")).selectExpr(
        "node",
        "coalesce(found.root, root) AS root",
        "found.parent AS parent",
        "depth + coalesce(found.depth + 1, 0) AS depth",
    )

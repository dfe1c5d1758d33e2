"""All-pairs similarity within groups, without materialising a row per pair.

Each task computes the similarity matrix of a *cell*, a bounded block of members, and emits only
each member's link count and component root within that cell. A group too large for one cell is
first compared with a consensus of its members. Members close enough to the consensus form the
*core* and are all linked without pairwise comparison, so a large group of near-duplicates takes
linear time. The remaining members are partitioned into tiles, and each tile is compared with
itself, every other tile and the core, so every pair is covered.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from classmill.functions.sql import literal
from classmill.llm.arrays import lengths_to_row_indices, find_run_offsets
from classmill.llm.batches import map_groups
from classmill.llm.documents import indices
from classmill.operators.grouping import aggregate
from classmill.sources.storage import Materializer

# Approximate limits on the number of members and tokens per cell.
CELL_ROWS = 1000
CELL_TOKENS = 2_000_000
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity measure on token arrays, where ``1 - similarity`` is a distance metric.

    ``majority`` is a SQL expression for the majority vote of the three arrays in ``trio``.
    ``to_consensus`` is a SQL expression for the similarity of ``tokens`` and ``consensus``.
    ``matrix`` computes the pairwise similarities within a cell.
    """

    majority: str
    to_consensus: str
    matrix: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _pairwise_agreement(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    rows = tokens.reshape(len(sizes), -1)
    if len(rows) <= rows.shape[1]:
        return (rows[:, None] == rows).mean(axis=2)
    match_counts = np.zeros((len(rows), len(rows)), np.int16)
    for column in np.ascontiguousarray(rows.T):
        match_counts += column[:, None] == column
    return match_counts / rows.shape[1]


def _pairwise_jaccard(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.argsort(tokens)
    token_counts = np.diff(find_run_offsets(tokens[order]))
    row_idx = lengths_to_row_indices(sizes)[order][
        np.repeat(token_counts > 1, token_counts)
    ]
    col_idx = lengths_to_row_indices(token_counts[token_counts > 1])
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(find_run_offsets(col_idx // _MATRIX_COLUMNS)):
        incidence = np.zeros(
            (len(sizes), col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[row_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / np.maximum(
        sizes[:, None] + sizes - intersection_sizes, 1
    )


# Fraction of positions at which two equal-length arrays match.
AGREEMENT = SimilarityMeasure(
    "transform(trio[0], (token, i) -> if(token = trio[1][i], token, trio[2][i]))",
    "size(filter(tokens, (token, i) -> token = consensus[i])) / size(tokens)",
    _pairwise_agreement,
)
# Intersection over union of two token sets.
JACCARD = SimilarityMeasure(
    """array_union(array_intersect(trio[0], trio[1]),
                   array_intersect(trio[2], array_union(trio[0], trio[1])))""",
    "try_divide(size(array_intersect(tokens, consensus)), size(array_union(tokens, consensus)))",
    _pairwise_jaccard,
)


def link_similar_members(
    members: DataFrame,
    measure: SimilarityMeasure,
    threshold: float,
    store: Materializer,
) -> DataFrame:
    """Link the members of each group whose similarity is at least ``threshold``.

    ``members`` is a materialised table of ``group``, ``node``, ``copies`` and ``tokens``. Returns
    edges from ``node`` to ``root`` with the same connected components as the full similarity graph.
    Summing ``links`` for a node gives the total ``copies`` of its neighbours.
    """
    member_load = f"greatest(1 / {CELL_ROWS}, size(tokens) / {CELL_TOKENS})"
    sample_nodes = "array(min(node), max(node), min_by(node, xxhash64(node))) AS trio"
    group_stats = aggregate(
        members, ["group"], f"sum({member_load}) AS load", sample_nodes
    )
    large_groups = store(
        group_stats.filter("load > 1").selectExpr("group", "explode(trio) AS node")
    )
    small_group_members = members.join(large_groups, "group", "left_anti")
    cells = small_group_members.selectExpr(
        "*", "group AS cell", "0 AS tile", "true AS is_own"
    )
    if large_groups.isEmpty():
        return _link_cells(cells, measure, threshold)

    sampled_members = members.join(large_groups, ["group", "node"])
    samples = aggregate(
        sampled_members, ["group"], "sort_array(collect_list(tokens)) AS trio"
    )
    large_group_members = members.join(
        store(samples.selectExpr("group", f"{measure.majority} consensus")), "group"
    )
    # By the triangle inequality, any two members within half the maximum distance of the
    # consensus are linked.
    core_threshold = literal((1 + threshold) / 2 + 1e-9)
    is_core = f"({measure.to_consensus} >= {core_threshold}) IS TRUE AS is_core"
    large_group_members = store(
        large_group_members.selectExpr("* EXCEPT (consensus)", is_core)
    )
    tile_layout = large_group_members.groupBy("group").agg(
        expr(f"int(ceil(2 * sum(if(is_core, 0, {member_load})))) AS rest_tiles"),
        expr(f"int(ceil(2 * sum(if(is_core, {member_load}, 0)))) AS core_tiles"),
        expr("sum(copies) FILTER (WHERE is_core) AS core_copies"),
        expr("min(node) FILTER (WHERE is_core) AS root"),
    )
    large_group_members = large_group_members.join(store(tile_layout), "group")
    core_edges = large_group_members.filter("is_core").selectExpr(
        "node", "root", "core_copies - copies AS links"
    )
    cells = cells.unionByName(
        _assign_tile_pairs(large_group_members).select(cells.columns)
    )
    return _link_cells(cells, measure, threshold).unionByName(core_edges)


def _assign_tile_pairs(members: DataFrame) -> DataFrame:
    tile = "if(is_core, rest_tiles + pmod(hash(node), core_tiles), pmod(hash(node), rest_tiles))"
    paired_tiles = indices("rest_tiles + if(is_core, 0, core_tiles)")
    return members.selectExpr(
        "*", f"{tile} AS tile", f"explode({paired_tiles}) AS partner"
    ).selectExpr(
        "*",
        "xxhash64(group, least(tile, partner), greatest(tile, partner)) AS cell",
        "tile = partner AS is_own",
    )


def _link_cells(
    cells: DataFrame, measure: SimilarityMeasure, threshold: float
) -> DataFrame:
    rows = cells.select("cell", "tile", "is_own", "node", "copies", "tokens")
    link_pairs = partial(_link_similar_pairs, measure, threshold)
    edges = map_groups(rows, "cell", link_pairs, "node long, root long, links long")
    return edges.groupBy("node", "root").agg(F.sum("links").alias("links"))


def _link_similar_pairs(
    measure: SimilarityMeasure, threshold: float, rows: pa.RecordBatch
) -> dict:
    cell, tile, is_own, node, copies = (
        np.asarray(column) for column in rows.columns[:5]
    )
    tokens = rows["tokens"].values.to_numpy()
    offsets = rows["tokens"].offsets.to_numpy()
    sizes = np.diff(offsets)
    roots = node.copy()
    link_counts = np.zeros(len(node), np.int64)
    for start, end in pairwise(find_run_offsets(cell)):
        cell_slice = slice(start, end)
        adjacency = (
            measure.matrix(tokens[offsets[start] : offsets[end]], sizes[cell_slice])
            >= threshold
        )
        np.fill_diagonal(adjacency, False)
        if adjacency.any():
            roots[cell_slice] = _propagate_min_labels(adjacency, node[cell_slice])
            # Count pairs within a tile only in that tile's own cell, to avoid double counting.
            count_mask = (
                adjacency
                if is_own[start]
                else adjacency & (tile[cell_slice, None] != tile[cell_slice])
            )
            link_counts[cell_slice] = count_mask @ copies[cell_slice]
    is_linked = (roots != node) | (link_counts > 0)
    return {
        "node": node[is_linked],
        "root": roots[is_linked],
        "links": link_counts[is_linked],
    }


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels

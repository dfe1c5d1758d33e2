"""Score each row with its own random forest or boosted model, stored as a table of nodes.

Trees are too large to join onto every row, so rows are cogrouped with their model's nodes. Scaled
features are computed after the shuffle to reduce its size. A model with many rows is salted across
tasks, with its scaler and nodes replicated to each. Models are never collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from classmill.frames import add_optimizer_barrier
from classmill.functions.sql import literal
from classmill.models.partial_sums import as_array
from classmill.models.trees import BitmaskScorer, Node
from classmill.operators import model_columns
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.operators.scores import with_probabilities, with_scores
from classmill.project import Project
from classmill.sources.storage import materialize

LINEAR_TYPE = "logistic_regression"
LINK_BY_TYPE = {"random_forest": "mean", "gradient_boosting": "softmax"}
HAS_TREES = f"((model.model_type <> {literal(LINEAR_TYPE)}) IS TRUE)"

ROWS_PER_TASK = 200_000
# Maximum copies of a node made by the task that reads it; above this, repartition first.
MAX_INLINE_COPIES = 16

_NODE_COLUMNS = (
    "node_no",
    "split_slot",
    "threshold",
    "left_node",
    "right_node",
    "leaf_values",
)
_TASK_KEY = ["_model_no", "_part"]


def union_models(linear_models: DataFrame, tree_models: DataFrame) -> DataFrame:
    """Union saved linear and tree models into a drop-in replacement for the linear model table."""
    with_type = linear_models.withColumn("model_type", lit(LINEAR_TYPE))
    return with_type.unionByName(tree_models, allowMissingColumns=True)


def score(
    rows: DataFrame,
    project: Project,
    nodes: DataFrame | None,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Score rows like :func:`model_columns.score`.

    If ``nodes`` is given, all model types from :func:`union_models` are supported.
    """
    if nodes is None:
        return model_columns.score(rows, project, inputs)
    # The optimizer barrier gives both branches the same input plan, so they reuse its shuffles.
    rows = add_optimizer_barrier(rows)
    model_params = col("model").dropFields(*model_columns.IDENTITY_COLUMNS)
    linear_rows = rows.filter(f"NOT {HAS_TREES}").withColumn("model", model_params)
    tree_scores = score_trees(rows.filter(HAS_TREES), project, nodes, inputs)
    return model_columns.score(linear_rows, project, inputs).unionByName(tree_scores)


def score_trees(
    rows: DataFrame,
    project: Project,
    nodes: DataFrame,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the ``model`` struct, which must describe a tree model, with the score columns."""
    features = features or model_columns.scaled_features_sql(project, "model")
    inputs = [f"_x{i}" for i in range(len(features))]
    outputs = [f"_share{code}" for code in range(len(project.classes))]
    keyed = rows.selectExpr(
        "* EXCEPT (model)",
        "model.run_id AS _run",
        f"{model_columns.scaler_struct_sql(project)} AS model",
    )
    used_models = aggregate(
        keyed, ["_run", "model"], f"ceil(count(*) / {ROWS_PER_TASK}) AS _parts"
    )
    used_models = materialize(
        used_models.selectExpr("*", "monotonically_increasing_id() AS _no"),
        "used-models",
    )
    # The hash is only needed to distinguish the scalers of a run that was saved more than once.
    partition_lookup = LookupTable(
        used_models.selectExpr("* EXCEPT (model)", "xxhash64(model) AS _scaler"),
        ["_run"],
    )
    hashed = keyed.selectExpr("* EXCEPT (model)", "xxhash64(model) AS _own")
    matched = (
        partition_lookup.join(hashed, "inner")
        .filter("_own = _scaler")
        .drop("_run", "_own", "_scaler")
    )
    salted = matched.selectExpr(
        "* EXCEPT (_no, _parts)",
        "_no AS _model_no",
        "pmod(xxhash64(*), _parts) AS _part",
    )
    # A sort-merge join leaves the rows partitioned and sorted as the cogroup requires.
    scalers = _replicate_per_partition(used_models, "model").hint("merge")
    scaled = salted.join(scalers, _TASK_KEY).selectExpr(
        "* EXCEPT (model)",
        "model.model_type AS _type",
        *(f"{sql} AS {name}" for sql, name in zip(features, inputs)),
    )
    used_nodes = partition_lookup.join(
        nodes.selectExpr("run_id AS _run", "tree_no", *_NODE_COLUMNS), "inner"
    )
    replicated_nodes = _replicate_per_partition(used_nodes, "tree_no", *_NODE_COLUMNS)

    schema = StructType(
        [*scaled.schema, *(StructField(name, DoubleType()) for name in outputs)]
    )
    cogrouped = scaled.groupBy(_TASK_KEY).cogroup(replicated_nodes.groupBy(_TASK_KEY))
    scored = cogrouped.applyInArrow(
        partial(_shares, inputs, outputs), schema.toNullable()
    )
    scored = with_probabilities(scored, outputs).drop(
        *_TASK_KEY, "_type", *inputs, *outputs
    )
    return with_scores(scored, project.classes, project.label_name)


def rows_to_trees(nodes: pa.Table) -> list[list[Node]]:
    """Rebuild one model's trees from rows with the ``schemas.SAVED_TREE_NODES`` schema."""
    trees = defaultdict(list)
    columns = nodes.select(["tree_no", *_NODE_COLUMNS]).columns
    for tree_no, node_no, *split_fields, values in zip(
        *(_as_list(column.combine_chunks()) for column in columns)
    ):
        trees[tree_no].append(
            Node(node_no, values=values) if values else Node(node_no, *split_fields)
        )
    return [trees[tree_no] for tree_no in sorted(trees)]


def trees_to_rows(trees: list[list[Node]]) -> list[dict]:
    """Flatten trees to one row per node; the inverse of :func:`rows_to_trees`."""

    def serialise_node(node: Node) -> tuple:
        if node.feature is None:
            return node.number, -1, 0.0, -1, -1, node.values or []
        return node.number, node.feature, node.threshold, node.left, node.right, []

    return [
        {"tree_no": tree_no, **dict(zip(_NODE_COLUMNS, serialise_node(node)))}
        for tree_no, tree in enumerate(trees)
        for node in tree
    ]


def _replicate_per_partition(table: DataFrame, *columns: str) -> DataFrame:
    """Replicate each row's ``columns`` ``_parts`` times, once per task key of model ``_no``."""
    low_fanout, high_fanout = (
        table.filter(f"_parts {op} {MAX_INLINE_COPIES}") for op in ("<=", ">")
    )
    # Repartition first so a single task does not make every copy of a heavily used model.
    high_fanout = high_fanout.repartition(
        table.sparkSession.sparkContext.defaultParallelism
    )
    salt_expr = "explode(sequence(0L, _parts - 1)) AS _part"
    return low_fanout.unionByName(high_fanout).selectExpr(
        *columns, "_no AS _model_no", salt_expr
    )


def _as_list(column: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, using bulk conversion when there are no nulls."""
    if column.null_count or not len(column):
        return column.to_pylist()
    if pa.types.is_list(column.type):
        items = _as_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    return column.to_numpy().tolist()


def _shares(
    inputs: list[str], outputs: list[str], rows: pa.Table, nodes: pa.Table
) -> pa.Table:
    feature_matrix = as_array(rows.select(inputs).columns).T
    *leaf_sums, n_leaves = (
        BitmaskScorer(rows_to_trees(nodes), len(inputs), len(outputs))
        .totals(feature_matrix)
        .T
    )
    if rows.num_rows and LINK_BY_TYPE[rows["_type"][0].as_py()] == "softmax":
        exp_margins = np.exp(leaf_sums - np.max(leaf_sums, axis=0))
        probabilities = exp_margins / exp_margins.sum(axis=0)
    else:
        probabilities = leaf_sums / np.maximum(n_leaves, 1)
    null_mask = np.isnan(feature_matrix).any(axis=1) | (n_leaves == 0)
    for name, values in zip(outputs, probabilities):
        rows = rows.append_column(name, pa.array(values, mask=null_mask))
    return rows

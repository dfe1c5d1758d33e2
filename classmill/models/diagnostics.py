"""Training-set diagnostics that show how hyperparameters affected a fitted model."""

from __future__ import annotations

from statistics import fmean

import numpy as np

from classmill.functions.sql import array_of
from classmill.models.examples import Examples, class_weight_sql
from classmill.models.linear import LinearModel, LogisticRegressionLearner
from classmill.models.partial_sums import sum_over
from classmill.models.trees import Node, TreeEnsemble


def logistic_objective(
    learner: LogisticRegressionLearner, model: LinearModel, examples: Examples
) -> float:
    """Compute the training objective: the penalty plus ``C`` times the weighted log loss."""
    sum_exp_sql = " + ".join(
        f"exp(m[{code}] - array_max(m))" for code in range(examples.n_classes)
    )
    weight_sql = class_weight_sql(examples.class_weights(learner.class_weight))
    margins = examples.rows.selectExpr(
        "label", f"{array_of(model.margins(examples.inputs))} AS m"
    )
    loss_sql = f"sum({weight_sql} * (ln({sum_exp_sql}) + array_max(m) - m[label]))"
    (log_loss,) = margins.selectExpr(loss_sql).first()
    abs_coefs = np.abs(model.coefficients)
    l1_ratio = learner.l1_share
    penalty = (
        l1_ratio * abs_coefs.sum() + (1 - l1_ratio) / 2 * (abs_coefs**2).sum()
        if learner.penalty
        else 0
    )
    return float(penalty + learner.C * log_loss)


def compute_tree_stats(
    model: TreeEnsemble, examples: Examples
) -> dict[str, float | int | None]:
    """Return the mean rows sampled per tree and the minimum example count per leaf and split."""
    trees = model.trees

    def count_node_rows(columns: np.ndarray) -> np.ndarray:
        return np.concatenate([_count_rows_per_node(tree, columns) for tree in trees])

    counts = sum_over(examples.rows.select(*examples.inputs), count_node_rows).astype(
        int
    )
    is_leaf = np.array([node.feature is None for tree in trees for node in tree])
    return {
        "tree_rows": fmean(tree[0].drawn_rows for tree in trees),
        "smallest_leaf": min(counts[is_leaf].tolist()),
        "smallest_split": min(counts[~is_leaf].tolist(), default=None),
    }


def _count_rows_per_node(tree: list[Node], columns: np.ndarray) -> list[int]:
    """Count the rows that reach each node. Parents must precede children, as in fitted trees."""
    rows_by_node = {0: np.arange(columns.shape[1])}
    for node in tree:
        if node.feature is not None:
            rows = rows_by_node[node.number]
            goes_left = columns[node.feature, rows] <= node.threshold
            rows_by_node[node.left], rows_by_node[node.right] = (
                rows[goes_left],
                rows[~goes_left],
            )
    return [len(rows_by_node[node.number]) for node in tree]

"""Classification metrics for any number of runs, splits or slices in one pass.

Inputs have the columns ``y_true`` and ``y_pred``; ``by`` lists the grouping columns. A group's
classes are the codes found in its own labels or predictions, and 0/0 is treated as 0. Rows are
pre-aggregated per class before the shuffle, so array sizes depend on the class count, not the row
count. ``weight`` is a row weight for pre-aggregated input such as :func:`confusion_counts` output.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from classmill.functions.classes import class_name
from classmill.functions.numeric import share
from classmill.functions.sql import array_of, literal
from classmill.operators.grouping import aggregate
from classmill.sources.storage import materialize

SUMMARY_METRICS = (
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_f1",
)


def logged(predictions: DataFrame, *splits: str) -> DataFrame:
    """Filter logged predictions to the given splits, dropping null labels and predictions."""
    splits_sql = ", ".join(map(literal, splits))
    return predictions.filter(
        f"data_split IN ({splits_sql}) AND y_true IS NOT NULL AND y_pred IS NOT NULL"
    )


def confusion_counts(
    predictions: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return ``n_rows`` for each observed pair of true and predicted class codes."""
    return aggregate(predictions, [*by, "y_true", "y_pred"], f"sum({weight}) AS n_rows")


def evaluate(
    predictions: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return one row per group with summary metrics and a ``classes`` array of per-class metrics.

    A null prediction counts as incorrect.
    """
    exploded_df = predictions.selectExpr(
        *by,
        f"""inline(array(
            struct(y_true AS code, {weight} AS actual, 0L AS predicted,
                   IF(y_true = y_pred, {weight}, 0L) AS correct),
            struct(y_pred AS code, 0L AS actual, {weight} AS predicted, 0L AS correct)))""",
    ).filter("code IS NOT NULL")
    sum_exprs = (
        "sum(actual) AS support",
        "sum(predicted) AS predicted",
        "sum(correct) AS correct",
    )
    class_metrics_df = aggregate(exploded_df, [*by, "code"], *sum_exprs).selectExpr(
        "*",
        f"{share('correct', 'predicted')} AS precision",
        f"{share('correct', 'support')} AS recall",
        f"{share('2 * correct', 'support + predicted')} AS f1",
    )
    metrics = ("precision", "recall", "f1")
    return aggregate(
        class_metrics_df,
        by,
        "coalesce(sum(support), 0) AS n_rows",
        "count(*) AS n_classes",
        "sum(correct) / sum(support) AS accuracy",
        *(f"avg({metric}) AS macro_{metric}" for metric in metrics),
        *(
            f"sum({metric} * support) / sum(support) AS weighted_{metric}"
            for metric in metrics
        ),
        "sort_array(collect_list(struct(code, precision, recall, f1, support))) AS classes",
    )


def confusion_matrices(
    predictions: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each group's sorted ``labels`` and dense confusion ``matrix`` (one row per true class).

    Rows with a null prediction are excluded from the matrix and counted in ``n_unscored``.
    """
    cell_sql = "struct(y_true, struct(y_pred, n_rows) AS entry)"
    cells_df = aggregate(
        confusion_counts(predictions, by, weight),
        by,
        "sort_array(array_union(collect_set(y_true), collect_set(y_pred))) AS labels",
        f"collect_list({cell_sql}) FILTER (WHERE y_pred IS NOT NULL) AS cells",
        "sum(IF(y_pred IS NULL, n_rows, 0L)) AS n_unscored",
    )
    row_maps_sql = "transform(labels, t -> map_from_entries(filter(cells, c -> c.y_true = t).entry))"
    matrix_sql = f"transform({row_maps_sql}, line -> transform(labels, p -> coalesce(line[p], 0L)))"
    return cells_df.selectExpr(*by, "labels", f"{matrix_sql} AS matrix", "n_unscored")


def confusion_matrix_cells(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode the dense confusion matrices into one row per cell, including zero counts."""
    rows_df = confusion_matrices(predictions, by).selectExpr(
        *by, "labels", "posexplode(matrix) AS (t, line)"
    )
    cells_df = rows_df.selectExpr(*by, "labels", "t", "posexplode(line) AS (p, n_rows)")
    return cells_df.selectExpr(
        *by, "labels[t] AS y_true", "labels[p] AS y_pred", "n_rows"
    )


def classification_reports(
    evaluation: DataFrame, by: Sequence[str], classes: Sequence[str] | None = None
) -> DataFrame:
    """Build a ``report`` for each :func:`evaluate` group: one row per class and three summary rows."""

    def row_sql(name: str, precision: str, recall: str, f1: str, support: str) -> str:
        return (
            f"struct({name} AS row_name, {precision} AS precision_score, "
            f"{recall} AS recall_score, {f1} AS f1_score, {support} AS support)"
        )

    per_class_sql = row_sql(
        _class_label(classes), "c.precision", "c.recall", "c.f1", "c.support"
    )
    summary_exprs = [
        row_sql("'accuracy'", "double(NULL)", "double(NULL)", "accuracy", "n_rows"),
        row_sql("'macro avg'", "macro_precision", "macro_recall", "macro_f1", "n_rows"),
        row_sql(
            "'weighted avg'",
            "weighted_precision",
            "weighted_recall",
            "weighted_f1",
            "n_rows",
        ),
    ]
    report_sql = (
        f"concat(transform(classes, c -> {per_class_sql}), {array_of(summary_exprs)})"
    )
    return evaluation.selectExpr(*by, f"{report_sql} AS report")


def unpivot_metrics(
    evaluation: DataFrame, by: Sequence[str], classes: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot metrics by ``data_split`` into name/value rows, e.g. ``train_accuracy``, ``val_f1_0``."""
    summary_sql = array_of(
        f"struct('{name}' AS name, {name} AS value)" for name in SUMMARY_METRICS
    )
    per_class_sql = (
        f"struct(concat('f1_', {_class_label(classes)}) AS name, c.f1 AS value)"
    )
    unpivot_sql = (
        f"inline(concat({summary_sql}, transform(classes, c -> {per_class_sql})))"
    )
    return evaluation.selectExpr(*by, "data_split", unpivot_sql).selectExpr(
        *by,
        "concat(IF(data_split = 'test', 'val', data_split), '_', name) AS metric_name",
        "value AS metric_value",
    )


def fold_accuracies(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return aggregate(
        predictions.filter("fold IS NOT NULL"),
        [*by, "fold"],
        "count(*) AS n_rows",
        "count_if(y_true = y_pred) / count(*) AS accuracy",
    )


def summarise_folds(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean and population standard deviation of the fold accuracies."""
    return aggregate(
        fold_accuracies(predictions, by),
        by,
        "count(*) AS n_folds",
        "sum(n_rows) AS n_rows",
        "avg(accuracy) AS cv_accuracy_mean",
        "stddev_pop(accuracy) AS cv_accuracy_std",
    )


def with_fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Add fold accuracy and the cross-validation summary to one model's out-of-fold predictions."""
    predictions = materialize(predictions, "out-of-fold")
    accuracies = [
        row.accuracy for row in sorted(fold_accuracies(predictions).collect())
    ]
    mean, stddev = (
        (fmean(accuracies), pstdev(accuracies)) if accuracies else (None, None)
    )
    return predictions.selectExpr(
        "*",
        f"double(get({literal(accuracies)}, fold)) AS fold_accuracy",
        f"double({literal(mean)}) AS cv_accuracy_mean",
        f"double({literal(stddev)}) AS cv_accuracy_std",
    )


def evaluate_slices(
    predictions: DataFrame, samples: DataFrame, join_key: str, slice_col: str
) -> DataFrame:
    """Evaluate all runs pooled per value of a sample attribute, and count the runs in ``n_runs``.

    Predictions with no matching sample are assigned to the null slice.
    """
    # Both sides are large, so rely on AQE's skew join optimization to handle hot keys.
    joined_df = predictions.join(samples.select(join_key, slice_col), join_key, "left")
    counts_df = confusion_counts(joined_df, [slice_col, "run_id"])
    # Both branches use every column of counts_df, so Spark computes it only once.
    sizes_df = aggregate(
        counts_df,
        [slice_col],
        "sum(n_rows) AS n_rows",
        "count(DISTINCT run_id) AS n_runs",
    )
    metrics_df = (
        evaluate(counts_df, [slice_col], "n_rows")
        .drop("n_rows")
        .withColumnRenamed(slice_col, "_slice")
    )
    return sizes_df.join(metrics_df, expr(f"{slice_col} <=> _slice")).drop("_slice")


def _class_label(classes: Sequence[str] | None) -> str:
    """Return SQL for the label of class ``c``: its name, falling back to its code."""
    if classes is None:
        return "string(c.code)"
    return f"coalesce({class_name('c.code', classes)}, string(c.code))"

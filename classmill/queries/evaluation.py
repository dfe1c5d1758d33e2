"""Evaluation metrics and reports for all runs, computed from their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import cached
from classmill.operators import metrics
from classmill.project import FLORA
from classmill.sources.files import load
from classmill.sources.storage import make_scratch_path
from classmill.tracking.artifacts import ArtifactStore

_RUN = ["run_id"]


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-averaged metrics and weighted F1 on each run's holdout set."""
    evaluation_df = metrics.evaluate(
        _load_logged_predictions(spark, data_dir, "test"), _RUN
    )
    return evaluation_df.selectExpr(
        "run_id", "n_rows", "n_classes", *metrics.SUMMARY_METRICS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout confusion matrix, including zero-count cells."""
    return metrics.confusion_matrix_cells(
        _load_logged_predictions(spark, data_dir, "test"), _RUN
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, plus summary rows per run."""
    evaluation_df = metrics.evaluate(
        _load_logged_predictions(spark, data_dir, "test"), _RUN
    )
    return metrics.classification_reports(evaluation_df, _RUN).selectExpr(
        "run_id", "inline(report)"
    )


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's training and holdout metrics, under the names used for logging."""
    predictions_df = _load_logged_predictions(spark, data_dir, "train", "test")
    return metrics.unpivot_metrics(
        metrics.evaluate(predictions_df, [*_RUN, "data_split"]), _RUN
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's cross-validation fold accuracies."""
    return metrics.summarise_folds(
        _load_logged_predictions(spark, data_dir, "cv"), _RUN
    )


def metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics per site across all runs, to find where models underperform."""
    predictions_df = _load_logged_predictions(spark, data_dir, "test")
    specimens_df = load(spark, data_dir, "specimens")
    site_metrics_df = metrics.evaluate_slices(
        predictions_df, specimens_df, FLORA.key, "site_id"
    )
    return site_metrics_df.selectExpr(
        "site_id", "n_rows", "n_runs", "accuracy", "macro_f1"
    )


def export_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each run's confusion matrix and classification report as JSON, and summarise them."""
    store = ArtifactStore(spark, make_scratch_path(spark, "artifacts"))
    with cached(
        metrics.confusion_counts(
            _load_logged_predictions(spark, data_dir, "test"), _RUN
        )
    ) as counts_df:
        store.write_evaluations(counts_df)
    report_df = store.read("classification_report").selectExpr(
        "run_id", "inline(report)"
    )
    artifacts_df = store.read("confusion_matrix").join(
        report_df.filter("row_name = 'accuracy'"), "run_id"
    )
    return artifacts_df.selectExpr(
        "run_id",
        "to_json(labels) AS labels_json",
        "to_json(matrix) AS matrix_json",
        "support",
        "f1_score AS accuracy",
    )


def _load_logged_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return metrics.logged(load(spark, data_dir, "run_predictions"), *splits)

"""Training run history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import lineage, runs
from classmill.project import FLORA
from classmill.queries.inputs import load_runs_and_metrics
from classmill.sources.files import load


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's name, build, status and key metrics."""
    return runs.summarise_runs(*load_runs_and_metrics(spark, data_dir))


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's nested configuration into dot-separated keys and string values."""
    return runs.parameters(load(spark, data_dir, "training_runs"))


def run_leaderboard(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each experiment's top runs with their overfitting gap and registration status."""
    events = load(spark, data_dir, "registry_events")
    return runs.build_leaderboard(
        *load_runs_and_metrics(spark, data_dir), events, top_n
    )


def run_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdout macro F1 across runs for each hyperparameter value."""
    return runs.summarise_parameter_effects(
        *load_runs_and_metrics(spark, data_dir), FLORA.thresholds
    )


def run_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run to its root run, with the hierarchy's run count and best macro F1."""
    return runs.roll_up_run_hierarchy(*load_runs_and_metrics(spark, data_dir))


def importance_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances from the coefficients of each run's saved linear model."""
    specs = load(spark, data_dir, "feature_specs")
    return lineage.linear_importances(load(spark, data_dir, "saved_models"), specs)

"""Queries that train, cross-validate and compare classifiers on the specimens dataset."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import create_local_dataframe
from classmill.models.boosting import StoppingRule
from classmill.models.per_group import fit_per_group, score_per_group
from classmill.models.training import (
    LEARNERS,
    Recipe,
    TrainingSet,
    fit_with_early_stopping,
    out_of_fold,
)
from classmill.models.vectors import VectorClassifier, flag_invalid_vectors
from classmill.operators import changes, metrics
from classmill.operators.scaling import SCALING_METHODS
from classmill.operators.splits import SPLIT, SplitRule
from classmill.plans import selection
from classmill.plans.inference import score_table
from classmill.plans.training import train_and_log, train_and_save
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.session import map_concurrently
from classmill.sources.catalog import CatalogTable
from classmill.sources.files import load, table_path
from classmill.sources.storage import materialize, make_scratch_path
from classmill.tracking.run_log import RunInfo
from classmill.tracking.workspace import Workspace

EMBEDDING_LENGTH = 64

RECIPES_BY_SETTING = {
    name: Recipe(model_type, hyperparameters=hyperparameters)
    for name, model_type, hyperparameters in (
        ("lasso", "logistic_regression", {"C": 0.02, "tol": 1e-6, "penalty": "l1"}),
        (
            "elastic",
            "logistic_regression",
            {"C": 0.02, "tol": 1e-6, "penalty": "elasticnet", "l1_ratio": 0.5},
        ),
        (
            "entropy",
            "random_forest",
            {
                "criterion": "entropy",
                "bootstrap": False,
                "min_samples_leaf": 20,
                "min_samples_split": 100,
            },
        ),
        (
            "half",
            "random_forest",
            {"criterion": "gini", "bootstrap": True, "max_samples": 0.5},
        ),
    )
}

_RUN = RunInfo(FLORA.experiment, release_version="1.0.0")
_FIVE_FOLDS = SplitRule(folds=5)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default random forest, then reload it and score the test set."""
    return _predict_holdout(spark, data_dir, Recipe("random_forest"))


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default logistic regression, then reload it and score the test set."""
    return _predict_holdout(spark, data_dir, Recipe("logistic_regression"))


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default gradient boosting model, then reload it and score the test set."""
    return _predict_holdout(spark, data_dir, Recipe("gradient_boosting"))


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and return its per-class metrics on the test set."""
    split = inputs.specimens(spark, data_dir).split
    classifier = Recipe("logistic_regression").fit(split.train, FLORA)
    evaluation = metrics.evaluate(classifier.predict(split.test, FLORA.label))
    return metrics.classification_reports(evaluation, [], FLORA.classes).selectExpr(
        "inline(report)"
    )


def train_and_log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and cross-validate a logistic regression, log the run and return its metrics."""
    dataset = inputs.specimens(spark, data_dir, _FIVE_FOLDS)
    workspace = Workspace.fresh(spark, "training", FLORA)
    run = train_and_log(
        dataset, workspace, _RUN, Recipe("logistic_regression", "enhanced_v1")
    )
    return workspace.runs.metrics_of(run.run_id)


def train_and_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on derived, scaled features, then score raw readings."""
    dataset = inputs.specimens(spark, data_dir)
    scratch_dir = make_scratch_path(spark, "training")
    classifier = train_and_save(
        dataset, Recipe(features="enhanced_v1"), f"{scratch_dir}/model"
    )
    readings_df = load(spark, data_dir, "readings")
    return score_table(
        classifier,
        readings_df,
        FLORA,
        f"{scratch_dir}/quarantine.parquet",
        "reading_id",
    )


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Return the default forest's out-of-fold predictions with per-fold and mean accuracy."""
    dataset = inputs.specimens(spark, data_dir, SplitRule(folds=folds))
    (predictions_df,) = out_of_fold(dataset, [Recipe()])
    return metrics.with_fold_accuracies(predictions_df).selectExpr(
        FLORA.key,
        f"y_true AS {FLORA.label}",
        "fold",
        "y_pred AS prediction",
        "fold_accuracy",
        "cv_accuracy_mean",
        "cv_accuracy_std",
    )


def importance_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features, plus a constant control, by impurity-based random forest importance."""
    recipe = Recipe(features=(*FLORA.catalog.groups["full_v1"], "flora_bias_v2"))
    importances = recipe.fit(
        inputs.specimens(spark, data_dir).split.train, FLORA
    ).importances()
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = (
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    )
    return create_local_dataframe(
        spark, rows, "feature_name STRING, importance DOUBLE, importance_rank INT"
    )


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save boosted trees with early stopping, and return the validation loss curve."""
    dataset = inputs.specimens(spark, data_dir, SplitRule(validation_size=0.1))
    recipe = Recipe("gradient_boosting", scaling_method="none")
    early_stopping = StoppingRule()
    classifier, losses = fit_with_early_stopping(dataset, recipe, early_stopping)
    classifier.documented(dataset.split.test, FLORA.key).save(
        spark, make_scratch_path(spark, "model")
    )
    accuracy_by_round = {
        early_stopping.kept_rounds(losses): selection.rate_on_holdout(
            classifier, dataset
        ).accuracy
    }
    rows = (
        (
            round_no,
            loss,
            improved,
            round_no in accuracy_by_round,
            accuracy_by_round.get(round_no),
        )
        for round_no, (loss, improved) in enumerate(
            zip(losses, early_stopping.improvements(losses)), start=1
        )
    )
    schema = """round_no INT, validation_loss DOUBLE, improved BOOLEAN, kept BOOLEAN,
                test_accuracy DOUBLE"""
    return create_local_dataframe(spark, rows, schema)


def train_on_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier directly on the embeddings, inferring the classes from their labels."""
    embeddings_df = load(spark, data_dir, "embeddings")
    flagged_df = flag_invalid_vectors(
        embeddings_df, "embedding", "label", EMBEDDING_LENGTH
    )
    flagged_df.filter("problem IS NOT NULL").write.parquet(
        make_scratch_path(spark, "quarantine")
    )
    valid_df = flagged_df.filter("problem IS NULL")
    scored_df = VectorClassifier.fit(valid_df, "embedding", "label").score(
        valid_df, "embedding", "label"
    )
    return scored_df.selectExpr(
        "vec_id",
        "bigint(label) AS label",
        "prediction",
        "confidence",
        "label_probability",
    )


def train_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per site, write the models to a table and return their training metrics."""
    models_df = _train_site_models(spark, data_dir)
    return models_df.selectExpr(
        "site_id", "n_rows", "n_classes", "loss", "train_accuracy"
    )


def score_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per site and score each reading with its site's model."""
    readings_df = inputs.load_distinct_readings(spark, data_dir, "site_id")
    scored_df = score_per_group(
        readings_df, _train_site_models(spark, data_dir), FLORA, "site_id"
    )
    return scored_df.drop(*FLORA.measurements)


def retrain_on_snapshots(
    spark: SparkSession, data_dir: str, snapshots: tuple[int, ...] = (0, 6, 12)
) -> DataFrame:
    """Train and log a logistic regression per snapshot to compare metrics across table versions."""
    initial_df = load(spark, data_dir, "specimens")
    changelog_df = load(spark, data_dir, "specimen_changes")
    workspace = Workspace.fresh(spark, "training", FLORA)

    def retrain(snapshot: int) -> dict:
        lineage = {
            "source": table_path(data_dir, "specimens"),
            "snapshot_version": snapshot,
        }
        snapshot_df = materialize(
            changes.as_of_snapshot(initial_df, changelog_df, FLORA, snapshot),
            "snapshot",
        )
        dataset = TrainingSet(snapshot_df, FLORA, origin=lineage)
        return train_and_log(
            dataset, workspace, _RUN, Recipe("logistic_regression")
        ).facts

    schema = """snapshot_version INT, data_rows BIGINT, train_rows BIGINT, test_rows BIGINT,
                val_accuracy DOUBLE, val_macro_f1 DOUBLE"""
    return create_local_dataframe(
        spark, map_concurrently(spark, retrain, snapshots), schema
    )


def train_from_catalog_snapshot(
    spark: SparkSession, data_dir: str, snapshot: int = 6
) -> DataFrame:
    """Write the specimen history to the catalog and train on a snapshot read by name and version.

    Returns every row of the snapshot with its split assignment, plus scores for the test rows.
    """
    table = CatalogTable(
        spark.catalog.currentCatalog(), "ml_features", "fct_specimen_history"
    )
    history_dfs = load(spark, data_dir, "specimens"), load(
        spark, data_dir, "specimen_changes"
    )
    table.store_history(*history_dfs, make_scratch_path(spark, "warehouse"))

    dataset = TrainingSet.from_catalog(spark, table, FLORA, snapshot)
    workspace = Workspace.fresh(spark, "training", FLORA)
    run = train_and_log(dataset, workspace, _RUN, Recipe("logistic_regression"))
    scored_df = workspace.models.load(run.run_id).score(dataset.split.test)
    score_cols = ["prediction", *(f"prob_{name}" for name in FLORA.classes)]
    train_test_df = scored_df.unionByName(dataset.split.train, allowMissingColumns=True)
    return dataset.table.join(
        train_test_df.select(FLORA.key, SPLIT, *score_cols), FLORA.key, "left"
    ).selectExpr(
        FLORA.key,
        "written_in",
        FLORA.label,
        f"coalesce({SPLIT}, 'rejected') AS {SPLIT}",
        *score_cols,
    )


def train_with_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a run for each of four hyperparameter settings and return per-model diagnostics."""
    dataset = inputs.specimens(spark, data_dir)
    workspace = Workspace.fresh(spark, "training", FLORA)
    reports = selection.collect_run_diagnostics(
        dataset, workspace, _RUN, list(RECIPES_BY_SETTING.values())
    )
    schema = """setting STRING, train_rows BIGINT, loss DOUBLE, tree_rows DOUBLE,
                smallest_leaf BIGINT, smallest_split BIGINT, val_macro_f1 DOUBLE"""
    rows = (
        {"setting": name, **report} for name, report in zip(RECIPES_BY_SETTING, reports)
    )
    return create_local_dataframe(spark, rows, schema)


def compare_model_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a run per model type on the same split and save the model with the best macro F1."""
    dataset = inputs.specimens(spark, data_dir)
    workspace = Workspace.fresh(spark, "training", FLORA)
    recipes = [Recipe(model_type) for model_type in sorted(LEARNERS)]
    runs, best_run = selection.select_best_model(
        dataset, workspace, _RUN, recipes, f"{workspace.folder}/best"
    )
    schema = """model_type STRING, train_rows BIGINT, test_rows BIGINT, train_accuracy DOUBLE,
                val_accuracy DOUBLE, val_macro_f1 DOUBLE, is_best BOOLEAN"""
    return create_local_dataframe(
        spark, ({**run.facts, "is_best": run is best_run} for run in runs), schema
    )


def compare_feature_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a logistic regression for each combination of feature group and scaling method.

    Ties on macro F1 are broken in favor of fewer features.
    """
    feature_counts = {
        group: len(names) for group, names in FLORA.catalog.groups.items()
    }
    param_grid = list(
        product(sorted(feature_counts, key=feature_counts.get), sorted(SCALING_METHODS))
    )
    recipes = [Recipe("logistic_regression", *params) for params in param_grid]
    results = selection.evaluate_recipes(inputs.specimens(spark, data_dir), recipes)
    best = max(results, key=lambda result: result.macro_f1)
    rows = (
        (
            group,
            method,
            feature_counts[group],
            result.n_rows,
            result.accuracy,
            result.macro_f1,
            result is best,
        )
        for (group, method), result in zip(param_grid, results)
    )
    schema = """feature_group STRING, scaling_method STRING, feature_count INT, test_rows BIGINT,
                val_accuracy DOUBLE, val_macro_f1 DOUBLE, is_best BOOLEAN"""
    return create_local_dataframe(spark, rows, schema)


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    c_values: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Cross-validate logistic regression ``C`` values and evaluate the best on the test set."""
    dataset = inputs.specimens(spark, data_dir, _FIVE_FOLDS)
    recipes = [
        Recipe("logistic_regression", hyperparameters={"C": c})
        for c in sorted(c_values)
    ]
    tuning_result = selection.tune(dataset, recipes, make_scratch_path(spark, "model"))
    rows = (
        {
            **summary.asDict(),
            "candidate_no": i + 1,
            "c_value": recipe.hyperparameters["C"],
            "train_rows": dataset.split.sizes["train"],
            "is_best": i == tuning_result.best,
            "val_macro_f1": (
                tuning_result.holdout.macro_f1 if i == tuning_result.best else None
            ),
        }
        for i, (recipe, summary) in enumerate(zip(recipes, tuning_result.summaries))
    )
    schema = """candidate_no INT, c_value DOUBLE, train_rows BIGINT, cv_accuracy_mean DOUBLE,
                cv_accuracy_std DOUBLE, is_best BOOLEAN, val_macro_f1 DOUBLE"""
    return create_local_dataframe(spark, rows, schema)


def _train_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models_df = fit_per_group(load(spark, data_dir, "specimens"), FLORA, "site_id")
    return materialize(models_df, "site-models")


def _predict_holdout(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    dataset = inputs.specimens(spark, data_dir)
    scored_df = train_and_save(
        dataset, recipe, make_scratch_path(spark, "model")
    ).score(dataset.split.test)
    probability_cols = (f"prob_{name}" for name in FLORA.classes)
    return scored_df.selectExpr(FLORA.key, FLORA.label, "prediction", *probability_cols)

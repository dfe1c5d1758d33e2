from itertools import count

import numpy as np
import pytest

from classmill.models import boosting, diagnostics, per_group, sweep
from classmill.models.boosting import StoppingRule
from classmill.models.classifier import Classifier
from classmill.models.examples import prepare_examples
from classmill.models.training import (
    Recipe,
    TrainingSet,
    Trial,
    fit_with_early_stopping,
    fit_trials,
    out_of_fold,
)
from classmill.models.trees import BitmaskScorer, Node
from classmill.models.vectors import VectorClassifier, flag_invalid_vectors
from classmill.operators.splits import SplitRule
from classmill.project import FLORA
from classmill.session import map_concurrently
from classmill.sources import schemas
from tests import made_up, plain_models
from tests.made_up import NAN, READING_SCHEMA, SPECIMEN_SCHEMA

MEASUREMENT_COLUMNS = list(FLORA.measurements)
PROBABILITY_COLUMNS = [f"prob_{name}" for name in FLORA.classes]


def table(df):
    return df.orderBy(df.columns[0]).toPandas()


def test_model_spec_rejects_unknown_type_and_drops_unknown_hyperparameter():
    with pytest.raises(ValueError, match="unknown model type"):
        Recipe("perceptron")
    with pytest.warns(UserWarning, match="colour"):
        spec = Recipe(hyperparameters={"colour": "green", "max_depth": 2})
    assert spec.hyperparameters == {**Recipe().hyperparameters, "max_depth": 2}


@pytest.mark.parametrize(
    "recipe",
    [
        Recipe(
            "random_forest",
            "full_v1",
            "robust",
            {"n_estimators": 10, "min_samples_leaf": 3},
        ),
        Recipe("logistic_regression", "enhanced_v1", "minmax"),
        Recipe("gradient_boosting", hyperparameters={"n_estimators": 4}),
    ],
    ids=lambda spec: spec.model_type,
)
def test_each_model_type_learns_and_scores_the_same_after_reloading(
    spark, frame, training_set, tmp_path, recipe
):
    split = training_set.split
    fitted = recipe.fit(split.train, FLORA).documented(split.test, FLORA.key)
    fitted.save(spark, str(tmp_path))
    reloaded = Classifier.load(spark, str(tmp_path))
    scored = table(reloaded.score(split.test))
    assert scored.equals(table(fitted.score(split.test)))
    assert (scored.prediction == scored.species_encoded).mean() >= 0.85
    np.testing.assert_allclose(scored[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert list(scored.prediction) == list(
        scored[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
    )
    assert [field["name"] for field in reloaded.signature["inputs"]] == list(
        reloaded.importances()
    )
    assert [row["sample_id"] for row in reloaded.example] == list(scored.sample_id[:5])
    assert (
        reloaded.score(frame(READING_SCHEMA, (1, 5.0, NAN, 1.0, 1.0))).first()[5:]
        == (None,) * 6
    )


def test_logistic_regression_converges_to_optimum(frame):
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([90, 30, 12], spread=0.6))
    classifier = Recipe("logistic_regression", hyperparameters={"C": 0.3}).fit(
        df, FLORA
    )
    scored = table(classifier.score(df))
    x = plain_models.standardise(scored[MEASUREMENT_COLUMNS].values)
    labels = scored.species_encoded.values
    _, model = plain_models.minimise_logistic(
        x, labels, plain_models.balanced(labels), c=0.3
    )
    np.testing.assert_allclose(scored[PROBABILITY_COLUMNS], model(x), atol=1e-3)


def test_large_forest_samples_per_row_regardless_of_partitioning(frame):
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([12_000, 8_000, 5_000])).checkpoint()
    bootstrap_spec, no_bootstrap_spec = (
        Recipe(hyperparameters={"n_estimators": 3, "bootstrap": bootstrap})
        for bootstrap in (True, False)
    )
    assert [
        tree[0].drawn_rows for tree in no_bootstrap_spec.fit(df, FLORA).estimator.trees
    ] == [25_000] * 3
    assert bootstrap_spec.fit(df, FLORA) == bootstrap_spec.fit(
        df.repartition(7, "petal_width"), FLORA
    )


@pytest.mark.parametrize("model_type", ["random_forest", "gradient_boosting"])
def test_min_samples_leaf_uses_unweighted_row_count(frame, model_type):
    params = {"n_estimators": 3, "min_samples_leaf": 50, "class_weight": "balanced"}
    spec = Recipe(model_type, hyperparameters=params)
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([300, 200, 3], spread=0.1))
    examples = prepare_examples(df, FLORA, spec.preprocessor(FLORA))
    stats = diagnostics.compute_tree_stats(spec.learner.fit(examples), examples)
    assert stats["smallest_leaf"] >= 50 and stats["smallest_split"] >= 100


@pytest.mark.filterwarnings("error::UserWarning")
def test_common_hyperparameters_are_accepted_without_warning():
    common_params = {"class_weight": "balanced", "random_state": 42}
    Recipe(
        hyperparameters={"min_samples_split": 2, "min_samples_leaf": 1, **common_params}
    )
    solver_params = {"solver": "lbfgs", "multi_class": "multinomial"}
    Recipe("logistic_regression", hyperparameters=solver_params | common_params)
    Recipe("gradient_boosting", hyperparameters={"learning_rate": 0.1, **common_params})
    with pytest.raises(ValueError, match="l1_ratio"):
        Recipe("logistic_regression", hyperparameters={"penalty": "elasticnet"})


@pytest.mark.parametrize(
    "model_type, base, changes",
    [
        (
            "random_forest",
            {"n_estimators": 2, "max_depth": 3},
            {
                "criterion": "entropy",
                "bootstrap": False,
                "max_samples": 100,
                "min_samples_split": 150,
                "min_weight_fraction_leaf": 0.3,
                "max_features": None,
                "random_state": 1,
            },
        ),
        (
            "logistic_regression",
            {"penalty": "elasticnet", "l1_ratio": 0.5, "max_iter": 6},
            {"penalty": None, "l1_ratio": 0.9, "tol": 0.5, "fit_intercept": False},
        ),
        (
            "gradient_boosting",
            {"n_estimators": 1},
            {"subsample": 0.5, "max_features": 0.25},
        ),
    ],
    ids=["forest", "logistic", "boosting"],
)
def test_each_hyperparameter_changes_the_fit(spark, frame, model_type, base, changes):
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([150, 90, 60], spread=0.8)).coalesce(
        1
    )
    examples = prepare_examples(df, FLORA, Recipe().preprocessor(FLORA))

    def fit(overrides):
        return Recipe(model_type, hyperparameters=base | overrides).learner.fit(
            examples
        )

    trials = [{}, *({name: value} for name, value in changes.items())]
    baseline, *variants = map_concurrently(spark, fit, trials)
    assert [name for name, model in zip(changes, variants) if model == baseline] == []


def test_training_counts_rows_with_duplicate_measurements(spark):
    df = spark.range(60_000).selectExpr(
        "id AS sample_id",
        "IF(id % 2 = 0, 0L, IF(id % 20 = 1, 2L, 1L)) AS species_encoded",
        *(f"double(id % 2) AS {name}" for name in MEASUREMENT_COLUMNS),
    )
    fitted = Recipe(hyperparameters={"n_estimators": 5, "class_weight": None}).fit(
        df, FLORA
    )
    scored = table(fitted.score(df.where("sample_id < 2")))
    np.testing.assert_allclose(
        scored[PROBABILITY_COLUMNS], [[1, 0, 0], [0, 0.9, 0.1]], atol=0.01
    )


def test_training_requires_two_classes(frame):
    with pytest.raises(ValueError, match="two classes"):
        Recipe().fit(frame(SPECIMEN_SCHEMA, *made_up.specimens([9])), FLORA)


@pytest.mark.parametrize("depth, n_trees", [(0, 2), (3, 200), (5, 10), (9, 30)])
def test_bitmask_scorer_matches_tree_traversal(depth, n_trees):
    rng = np.random.default_rng(depth)

    def build_tree(node_id, remaining_depth, node_ids):
        if not remaining_depth or rng.random() < 0.05:
            return [Node(node_id, values=rng.normal(size=2))]
        left, right = next(node_ids), next(node_ids)
        split_node = Node(node_id, rng.integers(3), float(rng.integers(9)), left, right)
        return [
            split_node,
            *build_tree(left, remaining_depth - 1, node_ids),
            *build_tree(right, remaining_depth - 1, node_ids),
        ]

    trees = [build_tree(0, depth, count(1)) for _ in range(n_trees)]
    points = rng.integers(-1, 19, (600, 3)) / 2
    expected = plain_models.predict_ensemble_proba(trees, "mean", points) * n_trees
    totals = BitmaskScorer(trees, 3, 2).totals(points)
    np.testing.assert_allclose(
        totals, np.column_stack([expected, [n_trees] * 600]), atol=1e-9
    )


def test_corrupt_stored_tree_abstains_with_warning(frame):
    nodes = frame(
        schemas.TREE_NODES,
        ("e", 0, 0, None, None, None, None, [0.0, 1.0, 0.0]),
        ("e", 1, 0, "petal_width", 1.0, 1, 0, None),
        ("e", 1, 1, None, None, None, None, [1.0, 0.0, 0.0]),
    )
    with pytest.warns(UserWarning, match="damaged"):
        classifier = Classifier.from_tree_table(nodes, "e", "mean", FLORA)
    df = frame(READING_SCHEMA, (1, 1.0, 1.0, 1.0, 1.0), (2, 1.0, 1.0, 1.0, 1.1))
    assert classifier.score(df).select("prediction", "confidence").collect() == [
        (0, 0.5),
        (1, 1.0),
    ]
    with pytest.raises(ValueError, match="unknown ensemble"):
        Classifier.from_tree_table(nodes, "other", "mean", FLORA)


def test_early_stopping_accumulates_small_gains_since_last_improvement():
    early_stopping = StoppingRule(2, 0.1)
    losses = [1.0, 0.94, 0.88, 0.9, 0.8]
    assert early_stopping.improvements(losses) == [True, False, True, False, False]
    assert early_stopping.is_met(losses) and not early_stopping.is_met(losses[:-1])


def test_boosting_matches_reference_implementation(frame):
    rounded_rows = [
        (*row[:2], *(round(2 * x) / 2 for x in row[2:6]))
        for row in made_up.specimens([150, 90, 60], spread=0.8)
    ]
    df = frame(SPECIMEN_SCHEMA, *rounded_rows)
    fitted = Recipe("gradient_boosting", hyperparameters={"n_estimators": 8}).fit(
        df, FLORA
    )
    scored = table(fitted.score(df))
    expected = plain_models.fit_predict_boosting(
        scored[MEASUREMENT_COLUMNS].values, scored.species_encoded.values, 8
    )
    np.testing.assert_allclose(scored[PROBABILITY_COLUMNS], expected, atol=1e-9)


def test_early_stopping_keeps_the_last_improved_model(plants):
    dataset = TrainingSet(plants, FLORA, SplitRule(validation_size=0.2))
    early_stopping = StoppingRule(2, 0.05)
    spec = Recipe(
        "gradient_boosting", None, "none", {"n_estimators": 10, "learning_rate": 0.5}
    )
    classifier, losses = fit_with_early_stopping(dataset, spec, early_stopping)
    assert (
        3
        < len(losses)
        == early_stopping.kept_rounds(losses) + early_stopping.patience
        < 10
    )
    validation = table(dataset.split.side("validation"))
    trees = classifier.estimator.trees
    points = validation[MEASUREMENT_COLUMNS].values
    probabilities = plain_models.predict_ensemble_proba(trees, "softmax", points)
    loss = -np.log(probabilities[range(len(points)), validation.species_encoded]).mean()
    assert loss == pytest.approx(losses[-1 - early_stopping.patience])


def test_distributed_boosting_matches_single_task(frame, monkeypatch):
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([400, 300, 200], spread=0.8))
    dataset = TrainingSet(df, FLORA, SplitRule(validation_size=0.2))
    params = {
        "n_estimators": 3,
        "max_depth": 2,
        "class_weight": {0: 2.5},
        "min_samples_leaf": 4,
    }
    spec = Recipe("gradient_boosting", hyperparameters=params)
    single_task_model, single_task_losses = fit_with_early_stopping(dataset, spec)
    monkeypatch.setattr(boosting, "BREAK_EVEN_ROWS", 50)
    distributed_model, distributed_losses = fit_with_early_stopping(dataset, spec)
    assert distributed_losses == pytest.approx(single_task_losses, rel=1e-12)
    assert distributed_model.importances() == pytest.approx(
        single_task_model.importances(), rel=1e-9
    )


@pytest.mark.parametrize("passes", [1, 30])
def test_shared_pass_fits_match_standalone_fits(frame, monkeypatch, passes):
    monkeypatch.setattr(sweep, "MAX_SHARED_PASSES", passes)
    monkeypatch.setattr(sweep, "START_SAMPLE_ROWS", 30)
    undefined_ratio = (1, 0, 4.0, 2.0, 2.0, -1e-8)
    df = frame(
        SPECIMEN_SCHEMA, undefined_ratio, *made_up.specimens([120, 60, 30], spread=0.35)
    )
    dataset = TrainingSet(df, FLORA)
    specs = [
        Recipe(
            "logistic_regression",
            "enhanced_v1",
            "minmax",
            {"C": 5.0, "class_weight": None},
        ),
        Recipe(
            "logistic_regression",
            ["flora_petal_area_v1", "flora_sepal_width_cm_v1"],
            "none",
        ),
    ]
    for spec, sweep_model in zip(specs, fit_trials(dataset, list(map(Trial, specs)))):
        standalone_model = spec.fit(dataset.split.train, FLORA)
        actual, expected = (
            table(model.score(df))[PROBABILITY_COLUMNS]
            for model in (sweep_model, standalone_model)
        )
        np.testing.assert_allclose(actual, expected, atol=2e-3)


def test_out_of_fold_predictions_use_model_trained_on_other_folds(frame):
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([40, 25, 10], spread=1.5))
    dataset = TrainingSet(df, FLORA, SplitRule(folds=3))
    (predictions,) = out_of_fold(dataset, [Recipe("logistic_regression")])
    scored = table(predictions.join(df, "sample_id"))
    assert len(scored) == dataset.split.sizes["train"]
    for fold, holdout in scored.groupby("fold"):
        train = scored[scored.fold != fold]
        x = train[MEASUREMENT_COLUMNS].values
        labels = train.y_true.values
        weights = plain_models.balanced(labels)
        _, model = plain_models.minimise_logistic(
            plain_models.standardise(x), labels, weights
        )
        expected = model(
            plain_models.standardise(holdout[MEASUREMENT_COLUMNS].values, like=x)
        ).argmax(axis=1)
        assert list(holdout.y_pred) == list(expected)


@pytest.mark.parametrize("rows_per_block", [1000, 25])
def test_per_group_models_converge_to_optimum(frame, monkeypatch, rows_per_block):
    monkeypatch.setattr(per_group, "ROWS_PER_BLOCK", rows_per_block)
    class_sizes_by_site = {1: [150, 60, 4], 2: [1, 1, 1], 3: [20, 20, 20], 4: [5, 0, 5]}
    rows = [
        row
        for site, sizes in class_sizes_by_site.items()
        for row in made_up.specimens(sizes, site, 0.6)
    ]
    rows = [(*row[:2], 5.1, *row[3:]) if row[-1] == 3 else row for row in rows]
    rows += [(1, 0, 43.0, 22.0, 24.0, 9.0, 1), (2, 0, 4.0, 2.0, 2.0, 1.0, None)]
    specimens = frame(SPECIMEN_SCHEMA, *rows, *made_up.INVALID_SPECIMENS)
    *fitted_sites, unfitted_site = sorted(
        per_group.fit_per_group(specimens, FLORA, "site_id").collect()
    )
    assert (unfitted_site.n_rows, unfitted_site.n_classes, unfitted_site.loss) == (
        10,
        2,
        None,
    )
    assert [site.site_id for site in fitted_sites] == [1, 2, 3]
    for site in fitted_sites:
        site_rows = np.array([row for row in rows if row[-1] == site.site_id])
        x = (site_rows[:, 2:6] - site.centers) / site.scales
        labels = site_rows[:, 1].astype(int)
        np.testing.assert_allclose(
            x, plain_models.standardise(site_rows[:, 2:6]), atol=1e-9
        )
        loss, model = plain_models.minimise_logistic(
            x, labels, plain_models.balanced(labels)
        )
        probabilities = plain_models.softmax(
            x @ np.transpose(site.coefficients) + site.intercepts
        )
        assert site.loss == pytest.approx(loss, rel=1e-6)
        np.testing.assert_allclose(probabilities, model(x), atol=2e-3)
        assert site.train_accuracy == (probabilities.argmax(axis=1) == labels).mean()


def test_vectors_with_arbitrary_label_codes(frame):
    rng = np.random.default_rng(5)
    codes = np.array([-3, 4, 10**10, 10**10 + 7])
    classes = rng.integers(4, size=80)
    x = rng.normal(size=(80, 3)) * [0.1, 1, 3] + classes[:, None] / 2
    valid_rows = zip(range(80), x.tolist(), codes[classes].tolist())
    invalid_rows = [
        (90, [1.0] * 3, None),
        (91, [1.0], 4),
        (92, None, 4),
        (93, [1.0, NAN, None], 4),
    ]
    df = frame("id INT, v ARRAY<DOUBLE>, label BIGINT", *valid_rows, *invalid_rows)
    flagged_df = flag_invalid_vectors(df, "v", "label", 3)
    problems = list(table(flagged_df).problem.dropna())
    assert problems == [
        "unknown_class",
        "vector_length",
        "vector_length",
        "missing_value",
    ]
    valid_df = flagged_df.where("problem IS NULL")
    scored = table(
        VectorClassifier.fit(valid_df, "v", "label").score(valid_df, "v", "label")
    )
    probabilities = plain_models.minimise_logistic(x, classes, np.ones(80))[1](x)
    np.testing.assert_allclose(
        scored.label_probability, probabilities[range(80), classes], atol=1e-3
    )
    assert list(scored.prediction) == list(codes[probabilities.argmax(axis=1)])

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import RandomForestClassifier

from classmill.models import draws, forest, forest_levels
from classmill.models.examples import Examples
from classmill.models.forest import RandomForestLearner
from classmill.models.training import Recipe, TrainingSet, Trial, fit_trials
from classmill.operators.splits import SplitRule
from classmill.project import FLORA
from tests import made_up
from tests.made_up import SPECIMEN_SCHEMA

NOISY_FEATURE_EXPRS = [f"id % 7 % 3 + hash(id, {i}) / 1.5e9" for i in range(4)]
EDGE_CASE_FEATURE_EXPRS = [
    "0D",
    "3D",
    "IF(id % 5 = 0, id % 7 % 3 - 1, 0)",
    f"round({NOISY_FEATURE_EXPRS[0]})",
    NOISY_FEATURE_EXPRS[1],
]


def make_examples(spark, n_rows, feature_exprs, key_expr="id", n_classes=3):
    """Build examples with three imbalanced classes and features from SQL expressions over ``id``."""
    columns = [f"double({expr}) AS x{i}" for i, expr in enumerate(feature_exprs)]
    df = spark.range(n_rows).selectExpr(
        f"{key_expr} AS key", "int(id % 7 % 3) AS label", *columns
    )
    class_counts = dict(enumerate(np.bincount(np.arange(n_rows) % 7 % 3).tolist()))
    return Examples(df, tuple(df.columns[2:]), None, class_counts, n_classes)


def forbid_spark_ml(monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("visited every row")
    )


@pytest.mark.parametrize(
    "table, settings",
    [
        ((14_000, NOISY_FEATURE_EXPRS), {}),
        (
            (12_000, EDGE_CASE_FEATURE_EXPRS),
            {"n_estimators": 20, "max_bins": 8, "random_state": -5},
        ),
        (
            (4_000, NOISY_FEATURE_EXPRS, "nullif(id % 2, 0)", 4),
            {"n_estimators": 3, "max_depth": 7},
        ),
        ((4, NOISY_FEATURE_EXPRS), {"n_estimators": 40, "max_samples": 2}),
        (
            (900, NOISY_FEATURE_EXPRS),
            {"n_estimators": 9, "bootstrap": False, "max_samples": 0.6},
        ),
        (
            (900, NOISY_FEATURE_EXPRS),
            {"n_estimators": 9, "min_samples_leaf": 15, "min_samples_split": 120},
        ),
        (
            (900, NOISY_FEATURE_EXPRS),
            {"class_weight": {1: 7.3}, "min_weight_fraction_leaf": 0.1},
        ),
        (
            (900, EDGE_CASE_FEATURE_EXPRS),
            {"n_estimators": 1, "bootstrap": False, "max_features": None},
        ),
    ],
    ids=[
        "default",
        "zeros",
        "odd keys",
        "tiny",
        "no repeats",
        "minimums",
        "weights",
        "one tree",
    ],
)
def test_cell_based_trees_match_spark_ml_exactly(spark, monkeypatch, table, settings):
    learner = RandomForestLearner(**settings)
    examples = make_examples(spark, *table)
    expected = learner._grow_over_rows(examples)
    forbid_spark_ml(monkeypatch)
    assert learner.fit(examples).trees == expected


def test_entropy_trees_match_spark_ml_within_gain_tolerance(spark, monkeypatch):
    learner = RandomForestLearner(20, "entropy")
    examples = make_examples(spark, 2_000, NOISY_FEATURE_EXPRS)
    expected = [
        [node._replace(gain=pytest.approx(node.gain, rel=1e-9)) for node in tree]
        for tree in learner._grow_over_rows(examples)
    ]
    forbid_spark_ml(monkeypatch)
    assert learner.fit(examples).trees == expected


def test_each_tree_level_scans_cells_instead_of_rows(spark, monkeypatch):
    scanned_counts = []
    original_histograms = forest_levels._histograms

    def spy_histograms(cells, *args):
        scanned_counts.append(cells.count())
        return original_histograms(cells, *args)

    monkeypatch.setattr(forest_levels, "_histograms", spy_histograms)
    examples = make_examples(
        spark, 20_000, [f"round({expr})" for expr in NOISY_FEATURE_EXPRS[:2]]
    )
    trees = RandomForestLearner(5, max_depth=2, bootstrap=False).fit(examples).trees
    assert scanned_counts == [examples.rows.drop("key").distinct().count()] * 2
    assert [tree[0].drawn_rows for tree in trees] == [20_000] * 5


def test_folds_share_one_sampling_pass_and_match_independent_fits(
    spark, frame, monkeypatch
):
    sample_tables = []
    original_draw_rows = draws._draw_rows

    def spy_draw_rows(*args):
        sample_tables.append(original_draw_rows(*args))
        return sample_tables[-1]

    monkeypatch.setattr(draws, "_draw_rows", spy_draw_rows)
    df = frame(SPECIMEN_SCHEMA, *made_up.specimens([2_000, 1_200, 800], spread=0.8))
    dataset = TrainingSet(df, FLORA, SplitRule(folds=3))
    spec = Recipe(hyperparameters={"n_estimators": 6, "max_depth": 3})
    trials = [Trial(spec, fold) for fold in range(3)]
    shared_fits = fit_trials(dataset, trials)
    assert [table.blocks.is_cached for table in sample_tables] == [False]
    monkeypatch.setattr(forest, "MAX_LEVEL_COUNTERS", 0)
    assert shared_fits == fit_trials(dataset, trials)


def test_unbounded_depth_grows_until_leaves_are_pure(spark):
    (tree,) = (
        RandomForestLearner(1, max_depth=None, max_bins=64)
        .fit(make_examples(spark, 40, NOISY_FEATURE_EXPRS))
        .trees
    )
    assert {max(node.values) for node in tree if node.values} == {1.0}


@pytest.mark.parametrize("settings", [{"max_samples": 1.5}, {"min_samples_leaf": 0}])
def test_rejects_out_of_range_hyperparameters(spark, settings):
    with pytest.raises(IllegalArgumentException):
        RandomForestLearner(**settings).fit(
            make_examples(spark, 40, NOISY_FEATURE_EXPRS)
        )

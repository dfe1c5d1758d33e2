import numpy as np
import pytest

from classmill.models import boosting
from classmill.models.boosting import GradientBoostingLearner, StoppingRule
from classmill.models.cells import BinGrid
from classmill.models.examples import Examples
from classmill.models.trees import BitmaskScorer
from tests import plain_models


def make_examples(frame, points, labels):
    feature_cols = tuple(f"x{i}" for i in range(points.shape[1]))
    schema = ", ".join(
        ["key BIGINT, label INT", *(f"{name} DOUBLE" for name in feature_cols)]
    )
    df = frame(schema, *zip(range(len(points)), labels.tolist(), *points.T.tolist()))
    class_counts = dict(enumerate(np.bincount(labels).tolist()))
    return Examples(df.checkpoint(), feature_cols, None, class_counts, 2)


@pytest.fixture(scope="module")
def overlapping(frame):
    """Two overlapping classes with more distinct values than Spark ML samples for split thresholds."""
    labels = np.arange(12_000) % 2
    points = np.random.default_rng(3).normal(size=(len(labels), 2)) + labels[:, None]
    return make_examples(frame, points, labels)


@pytest.fixture
def instance_counts(monkeypatch):
    counts = []
    original_as_instances = boosting.as_instances

    def spy_as_instances(df, *args):
        counts.append(df.count())
        return original_as_instances(df, *args)

    monkeypatch.setattr(boosting, "as_instances", spy_as_instances)
    return counts


def test_cell_aggregation_reduces_instances_and_matches_row_level_trees(
    overlapping, instance_counts, monkeypatch
):
    learner = GradientBoostingLearner(n_estimators=2, max_bins=8)
    cell_model = learner.fit(overlapping)
    # Spark ML creates one extra bin when its sample is larger than expected.
    assert max(instance_counts) <= 2 * 9**2
    monkeypatch.setattr(GradientBoostingLearner, "_needs_single_rows", True)
    row_model = learner.fit(overlapping)

    def get_tree_structure(model):
        return [
            [node._replace(values=None, gain=0) for node in tree]
            for tree in model.trees
        ]

    assert get_tree_structure(cell_model) == get_tree_structure(row_model)
    points = np.random.default_rng(4).normal(size=(500, 2))
    actual, expected = (
        BitmaskScorer(model.trees, 2, 2).totals(points)
        for model in (cell_model, row_model)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert cell_model.importances() == pytest.approx(row_model.importances(), rel=1e-9)


def test_binning_handles_rare_extreme_and_constant_values(frame):
    values = np.repeat([1.0, 2.0, 3.0, 4.0, 1e200], [200, 1, 1, 200, 1])
    points = np.column_stack([values, np.ones_like(values)])
    examples = make_examples(frame, points, np.arange(len(values)) % 2)
    grid = BinGrid.fit(
        examples.rows.selectExpr("*", "1D AS weight").coalesce(1), examples, 32, 42
    )
    assert grid.thresholds == {"x0": [1.5, 2.5, 3.5, 5e199], "x1": []}
    rows = [(0, 1.5, 1.0, 1.0), (0, -7.0, 9.0, 1.0), (0, 1.6, 1.0, 1.0)]
    cells_df = grid.cells(
        frame("label INT, x0 DOUBLE, x1 DOUBLE, weight DOUBLE", *rows)
    )
    assert sorted(cells_df.collect()) == [(0, 0, 0, 2), (0, 1, 0, 1)]


def test_early_stopping_trains_on_cells_and_counts_every_row(
    overlapping, instance_counts
):
    learner = GradientBoostingLearner(n_estimators=2, max_depth=1, max_bins=4)
    model, losses = learner.fit_watching(overlapping, overlapping.rows, StoppingRule())
    assert max(instance_counts) <= 2 * 5**2
    assert len(losses) == 2 and {tree[0].drawn_rows for tree in model.trees} == {12_000}


def test_validation_loss_uses_cells_and_matches_row_level_loss(
    frame, overlapping, monkeypatch
):
    learner = GradientBoostingLearner(n_estimators=3, max_depth=2, max_bins=4)
    trees = learner.fit(overlapping).trees
    thresholds = [
        node.threshold for tree in trees for node in tree if node.feature is not None
    ]
    rng = np.random.default_rng(5)
    points = rng.choice(
        [*thresholds, *np.nextafter(thresholds, np.inf), -1e300, 1e300], (2_000, 2)
    )
    labels = rng.integers(2, size=len(points))
    scored_counts = []
    original_sum_over = boosting.sum_over

    def spy_sum_over(df, statistics):
        scored_counts.append(df.count())
        return original_sum_over(df, statistics)

    def compute_row_level_loss(n_rounds):
        probabilities = plain_models.predict_ensemble_proba(
            trees[: 2 * n_rounds], "softmax", points
        )
        return -np.log(probabilities[range(len(points)), labels]).mean()

    monkeypatch.setattr(boosting, "sum_over", spy_sum_over)
    validation_df = make_examples(frame, points, labels).rows
    _, losses = learner.fit_watching(overlapping, validation_df, StoppingRule())
    assert losses == pytest.approx(
        [compute_row_level_loss(n) for n in (1, 2, 3)], rel=1e-12
    )
    assert max(scored_counts) <= 2 * 5**2

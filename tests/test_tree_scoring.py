import numpy as np
import pytest

from classmill.models.trees import BitmaskScorer, Node, CachingBitmaskScorer


def make_stumps(n_trees, n_thresholds):
    rng = np.random.default_rng(n_trees)
    return [
        [
            Node(0, tree_index % 3, float(rng.integers(n_thresholds)), 1, 2),
            *(Node(leaf_id, values=rng.normal(size=2)) for leaf_id in (1, 2)),
        ]
        for tree_index in range(n_trees)
    ]


@pytest.mark.parametrize(
    "n_trees, n_thresholds", [(0, 1), (1, 1), (300, 9), (900, 5_000)]
)
def test_cached_totals_exactly_match_uncached_totals(n_trees, n_thresholds):
    trees = make_stumps(n_trees, n_thresholds)
    rng = np.random.default_rng(1)
    base_scorer = BitmaskScorer(trees, 3, 2)
    caching_scorer = CachingBitmaskScorer(trees, 3, 2)
    values = [*np.arange(-1, n_thresholds + 1, 0.5), np.nan, np.inf, -np.inf]
    for batch_size in (700, 0, 1, 700):
        features = rng.choice(values, (batch_size, 3))
        np.testing.assert_array_equal(
            caching_scorer.totals(features), base_scorer.totals(features)
        )


def test_leaf_totals_are_computed_once_for_rows_in_same_threshold_bins(monkeypatch):
    batch_sizes = []
    original_totals = BitmaskScorer.totals

    def spy_totals(scorer, features):
        batch_sizes.append(len(features))
        return original_totals(scorer, features)

    monkeypatch.setattr(BitmaskScorer, "totals", spy_totals)
    scorer = CachingBitmaskScorer(make_stumps(30, 3), 3, 2)
    for features in np.random.default_rng(2).uniform(-1, 3, (5, 1_000, 3)):
        scorer.totals(features)
    assert sum(batch_sizes) <= 4**3

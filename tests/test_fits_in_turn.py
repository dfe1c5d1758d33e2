import time
from types import SimpleNamespace

import pytest

from classmill.models import cells
from classmill.models.examples import Examples
from classmill.models.training import LEARNERS, Recipe
from classmill.plans import selection


class ConcurrencyTracker:
    """Stub for a fit function that records the number of concurrent calls."""

    def __init__(self, result_fn):
        self.answer = result_fn
        self.running = []
        self.seen = []

    def __call__(self, *args):
        self.running.append(None)
        time.sleep(0.5)
        self.seen.append(len(self.running))
        self.running.pop()
        return self.answer(*args)


@pytest.mark.parametrize("rows_per_core, expected", [(1_000, 3), (1_000_000, 1)])
def test_large_forest_does_not_train_concurrently_with_other_runs(
    spark, monkeypatch, rows_per_core, expected
):
    tracker = ConcurrencyTracker(
        lambda _dataset, _workspace, _info, spec: spec.model_type
    )
    monkeypatch.setattr(selection, "train_and_log", tracker)
    split_sizes = {"train": rows_per_core * spark.sparkContext.defaultParallelism}
    dataset = SimpleNamespace(spark=spark, split=SimpleNamespace(sizes=split_sizes))
    assert selection._train_and_log_all(
        dataset, None, None, list(map(Recipe, LEARNERS))
    ) == list(LEARNERS)
    assert max(tracker.seen) == expected


@pytest.mark.parametrize("rows_per_core, expected", [(1_000, 3), (4_000_000, 1)])
def test_thresholds_are_computed_sequentially_for_large_datasets(
    spark, monkeypatch, rows_per_core, expected
):
    thresholds = {"x0": [0.5], "x1": [], "x2": [1.5, 2.5]}
    tracker = ConcurrencyTracker(lambda _df, name, *_: thresholds[name])
    monkeypatch.setattr(cells, "_thresholds", tracker)
    df = spark.range(4).selectExpr(
        "id AS key", *(f"double(id) AS {x}" for x in thresholds)
    )
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    examples = Examples(
        df, tuple(thresholds), None, {0: n_rows // 2, 1: n_rows // 2}, 2
    )
    assert cells.BinGrid.fit(df, examples, 32, 42).thresholds == thresholds
    assert max(tracker.seen) == expected

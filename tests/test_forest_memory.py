import time

import pytest

from classmill.models import sweep
from classmill.models.examples import Examples
from classmill.models.forest import RandomForestLearner
from classmill.project import FLORA


@pytest.mark.parametrize("rows_per_core, expected", [(1_000, 5), (1_000_000, 1)])
def test_only_small_forests_train_concurrently(
    spark, monkeypatch, rows_per_core, expected
):
    active_fits, concurrent_counts = [], []

    def fake_fit(learner, _examples):
        active_fits.append(learner)
        time.sleep(0.5)
        concurrent_counts.append(len(active_fits))
        active_fits.remove(learner)
        return learner.random_state

    monkeypatch.setattr(RandomForestLearner, "fit", fake_fit)
    df = spark.range(1)
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    examples = Examples(df, ("x0",), None, {0: n_rows // 2, 1: n_rows // 2}, 2)
    fit_specs = [
        sweep.FitSpec(RandomForestLearner(random_state=fold), examples, fold)
        for fold in range(5)
    ]
    assert sweep.fit_all(df, FLORA, fit_specs) == list(range(5))
    assert max(concurrent_counts) == expected

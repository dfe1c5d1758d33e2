import numpy as np
import pytest
from pyspark.errors import PySparkException

from classmill.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    expand_to_training_order,
)

SIZED_DOC_SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, weights array<double>"


@pytest.fixture(scope="module")
def docs(frame):
    """Build a small source to upsample, two large ones, an unscheduled one and edge-case rows."""
    counts = {"small": 20, "early": 500, None: 460, "unlisted": 18}
    sources = [source for source, count in counts.items() for _ in range(count)]
    edge_cases = [
        (None, None, 10),
        (None, None, 10),
        (-1, "early", 0),
        (-2, "empty", None),
    ]
    return frame(
        SIZED_DOC_SCHEMA,
        *((i, source, 10) for i, source in enumerate(sources)),
        *edge_cases
    )


@pytest.fixture(scope="module")
def schedules(frame):
    weights = {
        "small": [5.0],
        "early": [4.0, 0.0],
        None: [0.0, 0.0, 4.0],
        "empty": [9.0],
    }
    return frame(SCHEDULE_SCHEMA, *weights.items())


@pytest.fixture(scope="module")
def planned(docs, schedules):
    return plan_mix(docs, schedules)


def test_targets_are_capped_and_excess_is_redistributed_by_weight(planned):
    mix_plan = planned.toPandas().fillna({"source": "null", "size": 0})
    totals = mix_plan.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    assert list(totals.index) == ["early", "empty", "null", "small", "unlisted"]
    assert list(totals.source_size) == [5000, 0, 4620, 200, 180]
    np.testing.assert_allclose(totals.target, [9400 * 2 / 3, 0, 9400 / 3, 600, 0])
    assert list(totals.taken) == [6270, 0, 3130, 600, 0]
    assert len(mix_plan) == 1002 and (mix_plan.taken <= 3 * mix_plan["size"]).all()


def test_positions_follow_schedules_and_are_sorted(planned):
    training_order = (
        expand_to_training_order(planned).toPandas().fillna({"source": "null"})
    )
    assert (
        training_order.position.is_monotonic_increasing
        and training_order.position.between(0, 1).all()
    )
    cumulative_targets = {
        "small": lambda t: 600 * t,
        "early": lambda t: 9400 * 2 / 3 * (2 * t - t**2),
        "null": lambda t: 9400 / 3 * (2 * t - 1) ** 2,
    }
    for source, group in training_order.groupby("source"):
        np.testing.assert_allclose(
            cumulative_targets[source](group.position), group["size"].cumsum() - 5
        )
        assert group.epoch.is_monotonic_increasing


def test_mix_plan_is_independent_of_partitioning_and_join_strategy(
    docs, schedules, planned, large
):
    replanned_df = plan_mix(docs.repartition(5), schedules)
    assert sorted(map(repr, replanned_df.collect())) == sorted(
        map(repr, planned.collect())
    )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(frame):
    sources_df = frame("source string", *zip(["b", None, "\U0001f331", "B", "～", "b"]))
    assignments = dict(
        assign_schedules_round_robin(sources_df, [[5], [2], [1]]).collect()
    )
    assert assignments == {"B": [5], "b": [2], "～": [1], "\U0001f331": [5], None: [2]}


def test_rejects_negative_weights(frame):
    with pytest.raises(PySparkException, match="not negative"):
        plan_mix(
            frame(SIZED_DOC_SCHEMA, (1, "a", 1)),
            frame(SCHEDULE_SCHEMA, ("a", [1.0, -1.0])),
        ).collect()

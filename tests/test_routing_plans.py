"""Test shuffle behaviour and edge cases in model routing. All data is synthetic."""

from collections import Counter

import pytest

from classmill.operators import joins, routing, tree_tables
from classmill.project import FLORA
from classmill.queries import scoring
from classmill.sources import schemas
from tests.made_up import (
    NAN,
    READING_SCHEMA,
    make_constant_model,
    day,
    make_registry_event,
    make_stump_nodes,
)
from tests.plans import collect_shuffles

REQUEST_SCHEMA = f"{READING_SCHEMA}, model_name STRING"
TIMESTAMPED_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, at TIMESTAMP_NTZ"
NARROW = (5.0, 3.0, 4.0, 0.5)
WIDE = (5.0, 3.0, 4.0, 1.5)
STUMP_MODEL = make_constant_model("stump", 0, model_type="random_forest")
STUMP_NODES = make_stump_nodes("stump", [1, 0, 0], [0, 0, 1])


@pytest.fixture(scope="module")
def route(frame):
    """Route rows to a stump, a linear model, a forest without nodes or a missing model."""
    event_rows = []
    for i, name in enumerate(("stump", "linear", "bare", "lost")):
        event_rows.append(
            make_registry_event(2 * i, 0, "register", None, name, run_id=name)
        )
        event_rows.append(
            make_registry_event(
                2 * i + 1, 0, "production", 1, name, approved_by="board"
            )
        )
    events = frame(schemas.REGISTRY_EVENTS, *event_rows)
    linear_models = frame(schemas.SAVED_MODELS, make_constant_model("linear", 1))
    nodes = frame(schemas.SAVED_TREE_NODES, *STUMP_NODES)

    def route_rows(*rows, extra_models=()):
        tree_models = frame(
            schemas.SAVED_TREE_MODELS,
            STUMP_MODEL,
            STUMP_MODEL | {"run_id": "bare"},
            *extra_models,
        )
        models = routing.get_production_models(
            events, tree_tables.union_models(linear_models, tree_models), FLORA
        )
        return routing.route_and_score(
            frame(REQUEST_SCHEMA, *rows), models, FLORA, nodes
        )

    return route_rows


@pytest.fixture(scope="module")
def replay(frame):
    """Replay rows against a model promoted on days 1, 2 and 3, then rolled back on day 4."""
    run_ids = ("zero", "one", None)
    event_rows = [
        make_registry_event(i, 0, "register", None, "flora", run_id=run_id)
        for i, run_id in enumerate(run_ids)
    ]
    for day_no, version in enumerate((1, 2, 3, 1), start=1):
        event_rows.append(
            make_registry_event(
                10 + day_no, day_no, "production", version, "flora", approved_by="board"
            )
        )
    events = frame(schemas.REGISTRY_EVENTS, *event_rows, event_rows[-1])
    saved_models = frame(
        schemas.SAVED_MODELS,
        make_constant_model("zero", 0),
        *[make_constant_model("one", 1)] * 2,
    )

    def replay_rows(df) -> Counter:
        scored_df = routing.replay(df, "at", events, saved_models, FLORA)
        return Counter(
            scored_df.select("reading_id", "model_version", "prediction").collect()
        )

    return replay_rows


def count_outcomes(routed_df) -> Counter:
    return Counter(routed_df.select("reading_id", "status", "prediction").collect())


def get_shuffled_node_counts(routed_df) -> list[int]:
    return sorted(
        shuffle.n_rows
        for shuffle in collect_shuffles(routed_df)
        if "node_no" in shuffle.columns
    )


def test_nodes_are_shuffled_once(route):
    routed_df = route((1, *NARROW, "stump"), (2, *WIDE, "stump"))
    assert sum(get_shuffled_node_counts(routed_df)) == len(STUMP_NODES)


def test_hot_model_nodes_are_repartitioned_before_replication(route, monkeypatch):
    monkeypatch.setattr(tree_tables, "ROWS_PER_TASK", 2)
    routed_df = route(*((i, *WIDE, "stump") for i in range(100)))
    assert get_shuffled_node_counts(routed_df) == [
        len(STUMP_NODES),
        50 * len(STUMP_NODES),
    ]
    assert count_outcomes(routed_df) == Counter((i, "scored", 2) for i in range(100))


def test_scoring_does_not_deduplicate_the_readings_again(spark, odd_dir):
    routed_df = scoring.score_routed_trees(spark, odd_dir)
    tree_scored_df = routed_df.filter(
        f"status = 'scored' AND model_type <> '{tree_tables.LINEAR_TYPE}'"
    )
    shuffled_row_counts = [
        shuffle.n_rows
        for shuffle in collect_shuffles(routed_df)
        if "reading_id" in shuffle.columns
    ]
    assert shuffled_row_counts == [tree_scored_df.count()]


def test_tree_model_inputs_are_shuffled_once_before_scaling(route):
    routed_df = route((1, *NARROW, "stump"), (2, *WIDE, "stump"), (3, *WIDE, "linear"))
    (readings_shuffle,) = (
        shuffle
        for shuffle in collect_shuffles(routed_df)
        if "reading_id" in shuffle.columns
    )
    value_columns = {
        name
        for name, dtype in readings_shuffle.columns.items()
        if dtype in ("double", "struct")
    }
    assert (readings_shuffle.n_rows, value_columns) == (2, set(FLORA.measurements))


def test_duplicate_saved_run_scores_once_per_scaler(route, any_size):
    overrides = (
        {},
        {"centers": [-0.0] * 4},
        {"scales": [2.0] * 4},
        {"centers": [NAN] * 4},
    )
    routed_df = route(
        (1, *WIDE, "stump"),
        extra_models=[STUMP_MODEL | override for override in overrides],
    )
    assert count_outcomes(routed_df) == {
        (1, "scored", 2): 3,
        (1, "scored", 0): 1,
        (1, "scored", None): 1,
    }


def test_routing_edge_cases(route, any_size):
    cases = [
        (1, NARROW, "stump", "scored", 0),
        (1, NARROW, "stump", "scored", 0),
        (1, WIDE, "stump", "scored", 2),
        (None, WIDE, "stump", "scored", 2),
        (2, (NAN, None, 1.0, 1.0), "stump", "incomplete", None),
        (3, WIDE, "linear", "scored", 1),
        (4, WIDE, "bare", "scored", None),
        (5, WIDE, "lost", "not_loadable", None),
        (6, WIDE, None, "no_version", None),
        (7, WIDE, "", "no_version", None),
    ]
    routed_df = route(
        *((i, *measurements, name) for i, measurements, name, *_ in cases)
    )
    assert count_outcomes(routed_df) == Counter(
        (i, *outcome) for i, _, _, *outcome in cases
    )


def test_routing_empty_input(route):
    assert not count_outcomes(route())


def test_replay_evaluates_each_row_once(spark, frame, replay, any_size):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = frame(
        TIMESTAMPED_REQUEST_SCHEMA, *((i, *WIDE, "flora", day(2)) for i in range(50))
    )
    assert replay(df.mapInArrow(count_rows, TIMESTAMPED_REQUEST_SCHEMA)) == Counter(
        (i, 2, 1) for i in range(50)
    )
    assert row_counter.value == 50


@pytest.mark.parametrize(
    "exceeded", [(), ("BROADCAST_BYTES",), ("BROADCAST_BYTES", "HASHED_SHARE_BYTES")]
)
def test_replay_edge_cases(frame, replay, monkeypatch, exceeded):
    for threshold_name in exceeded:
        monkeypatch.setattr(joins, threshold_name, -1)
    cases = [
        (1, "flora", day(1), 1, 0),
        (1, "flora", day(1), 1, 0),
        (1, "flora", day(2), 2, 1),
        (None, "flora", day(3), 3, None),
        (2, "flora", day(999), 1, 0),
        (3, "flora", day(-700_000), None, None),
        (4, "flora", None, None, None),
        (5, None, day(2), None, None),
        (6, "", day(2), None, None),
    ]
    incomplete_row = (7, NAN, None, 1.0, 1.0, "flora", day(2))
    df = frame(
        TIMESTAMPED_REQUEST_SCHEMA,
        incomplete_row,
        *((i, *WIDE, name, timestamp) for i, name, timestamp, *_ in cases),
    )
    assert replay(df) == Counter((i, *outcome) for i, _, _, *outcome in cases)


def test_replay_empty_input(frame, replay, large):
    assert not replay(frame(TIMESTAMPED_REQUEST_SCHEMA))

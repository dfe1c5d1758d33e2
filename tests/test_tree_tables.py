"""Test that tree models give the same scores when loaded individually and when routed."""

import json
from collections import Counter

import pytest

from classmill.models.training import Recipe
from classmill.operators import model_columns, requests, routing
from classmill.plans.rescoring import ScoredTable
from classmill.project import FLORA
from classmill.sources import schemas
from classmill.streaming.endpoint import RequestServer
from classmill.streaming.monitors import PredictionCountsJob
from classmill.tracking.model_store import ModelStore
from tests import made_up
from tests.made_up import READING_SCHEMA, make_constant_model, day, make_registry_event

RECIPES = {
    "forest": Recipe(features="full_v1", hyperparameters={"n_estimators": 7}),
    "boosted": Recipe("gradient_boosting", hyperparameters={"n_estimators": 2}),
}
RUNS = [*RECIPES, "stump", "linear"]


@pytest.fixture(scope="module")
def store(spark, frame, training_set, tmp_path_factory):
    """Model store with two newly trained models and two predefined in tables."""
    store = ModelStore(
        spark,
        FLORA,
        str(tmp_path_factory.mktemp("models")),
        frame(schemas.SAVED_MODELS, make_constant_model("linear", 1)),
        frame(
            schemas.SAVED_TREE_MODELS,
            make_constant_model("stump", 0, model_type="random_forest"),
        ),
        frame(
            schemas.SAVED_TREE_NODES,
            *made_up.make_stump_nodes("stump", [1, 0, 0], [0, 0.75, 0.25]),
        ),
    )
    for run_id, spec in RECIPES.items():
        store.save(run_id, spec.fit(training_set.split.train, FLORA))
    return store


@pytest.fixture(scope="module")
def events(frame):
    """Registry events that promote each run to production under its own model name.

    The runs are also promoted one day apart as successive versions of the "rotating" model.
    """
    approval, rows = {"approved_by": "board"}, []
    for i, run_id in enumerate(RUNS):
        for seq, name, version in (
            (10 * i, run_id, 1),
            (10 * i + 2, "rotating", i + 1),
        ):
            rows.append(
                make_registry_event(seq, i, "register", None, name, run_id=run_id)
            )
            rows.append(
                make_registry_event(seq + 1, i, "production", version, name, **approval)
            )
    return frame(
        schemas.REGISTRY_EVENTS,
        *rows,
        make_registry_event(99, 9, "staging", 3, "rotating"),
    )


@pytest.fixture(scope="module")
def readings(frame):
    measurements = [row[2:6] for row in made_up.specimens([9, 9, 9], site=2)] + [
        (5, 3, 4, -1e-8)
    ]
    return frame(
        READING_SCHEMA, *((i, *values) for i, values in enumerate(measurements))
    )


@pytest.fixture(scope="module")
def alone(store, readings):
    """Rows scored by each model individually, keyed by (run_id, reading_id)."""
    rows_by_run = {
        run_id: store.load(run_id).score(readings).collect() for run_id in RUNS
    }
    return {
        (run_id, row.reading_id): row for run_id in RUNS for row in rows_by_run[run_id]
    }


@pytest.fixture(scope="module")
def expected(alone):
    """Expected probability of the second class, keyed by (run_id, reading_id)."""
    return {key: row.prob_orvane for key, row in alone.items()}


def replicate_per_run(readings):
    return readings.selectExpr("*", f"posexplode(array{tuple(RUNS)}) AS (turn, run)")


def chances(scored_df):
    return {(row.run, row.reading_id): row.prob_orvane for row in scored_df.collect()}


def test_routing_matches_individual_scoring(
    store, events, readings, expected, any_size
):
    models_df, nodes_df = store.all_models()
    input_df = replicate_per_run(readings).selectExpr("*", "run AS model_name")
    routed_df = routing.route_and_score(
        input_df,
        routing.get_production_models(events, models_df, FLORA),
        FLORA,
        nodes_df,
    )
    assert chances(routed_df) == pytest.approx(expected)
    assert expected["forest", 27] is None and expected["stump", 27] == 0


def test_replay_matches_individual_scoring(store, events, readings, expected):
    models_df, nodes_df = store.all_models()
    timestamp_expr = "TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(turn) AS at"
    input_df = replicate_per_run(readings).selectExpr(
        "*", "'rotating' AS model_name", timestamp_expr
    )
    replayed_df = routing.replay(input_df, "at", events, models_df, FLORA, nodes_df)
    assert chances(replayed_df) == pytest.approx(expected)


def test_compares_staging_tree_with_production_linear_model(store, events, readings):
    models_df, nodes_df = store.all_models()
    input_df = readings.selectExpr("*", "'rotating' AS model_name")
    (comparison,) = routing.compare_stages(
        input_df, events, models_df, FLORA, nodes_df
    ).collect()
    assert comparison[1:5] == (3, 4, 28, readings.filter("petal_width <= 1").count())


def test_rescores_when_boosted_model_replaces_forest(
    spark, store, events, readings, alone, tmp_path
):
    models_df, nodes_df = store.all_models()
    input_df = readings.selectExpr("*", "'rotating' AS model_name")
    table = ScoredTable(spark, str(tmp_path), FLORA, "reading_id")
    table.refresh(input_df, events.filter("seq < 10"), models_df, "first", nodes_df)
    table.refresh(input_df, events.filter("seq < 20"), models_df, "second", nodes_df)
    changes = table.changes_by("second").collect()
    assert [row.merge_action for row in changes] == ["updated"] * 28
    for row in changes:
        assert row.previous_prediction == alone["forest", row.reading_id].prediction
        assert row.confidence == pytest.approx(
            alone["boosted", row.reading_id].confidence
        )


def test_revalidation_accuracy_matches_individual_scoring(store, readings, alone):
    models_df, nodes_df = store.all_models()
    label_exprs = "reading_id AS sample_id", "reading_id div 9 % 3 AS species_encoded"
    labeled_df = readings.selectExpr(*label_exprs, *FLORA.measurements)
    splits_df = replicate_per_run(labeled_df).selectExpr(
        "run AS run_id", "sample_id", "'test' AS data_split"
    )
    accuracy_df = routing.revalidate_models(
        models_df, splits_df, labeled_df, FLORA, nodes_df
    ).select("run_id", "accuracy")
    correct_counts = Counter(
        run_id for (run_id, i), row in alone.items() if row.prediction == i // 9 % 3
    )
    assert dict(accuracy_df.collect()) == pytest.approx(
        {run_id: correct_counts[run_id] / 28 for run_id in RUNS}
    )


def test_streaming_prediction_counts_match_individual_scoring(
    spark, store, events, readings, alone, tmp_path
):
    models_df, nodes_df = store.all_models()
    key_exprs = "reading_id + 100 * turn AS reading_id", "run AS target_model"
    timestamp_expr = "TIMESTAMP_NTZ'2025-01-01' AS taken_at"
    input_df = replicate_per_run(readings).selectExpr(
        *key_exprs, timestamp_expr, *FLORA.measurements
    )
    job = PredictionCountsJob(spark, str(tmp_path), events, models_df, FLORA, nodes_df)
    counts = job.replay(input_df, "reading_id").collect()
    actual = {(row.model_name, row.prediction): row.n_readings for row in counts}
    assert actual == Counter(
        (run_id, row.prediction) for (run_id, _), row in alone.items()
    )


def test_scores_record_requests(frame, store, events, readings, expected):
    models_df, nodes_df = store.all_models()
    payload = json.dumps([row.asDict() for row in readings.collect()])
    request_rows = [
        (i, day(0), run_id, None, None, True, payload) for i, run_id in enumerate(RUNS)
    ]
    request_rows.append((9, day(0), "forest", None, None, True, "{}"))
    model_lookup = requests.build_model_lookup(
        events, model_columns.pack_models(models_df, FLORA)
    )
    responses_df = requests.score_record_requests(
        frame(schemas.SCORE_REQUESTS, *request_rows), model_lookup, FLORA, nodes_df
    )
    *scored_rows, failed_row = responses_df.orderBy("request_id").collect()
    actual = {
        (row.model_name, i): p[1]
        for row in scored_rows
        for i, p in enumerate(row.probabilities)
    }
    assert actual == pytest.approx(expected)
    assert (failed_row.status, failed_row.model_type) == (
        "bad_payload",
        "random_forest",
    )


def test_scores_vector_requests(frame, store, events):
    models_df, nodes_df = store.all_models()
    cases = [
        ("stump", [0, 0, 0, 2]),
        ("stump", [0, 0, 0, 1]),
        ("stump", [0]),
        ("linear", [0] * 4),
    ]
    request_rows = [
        (i, day(0), name, None, None, True, None, vector)
        for i, (name, vector) in enumerate(cases)
    ]
    model_lookup = requests.build_model_lookup(
        events, model_columns.pack_models(models_df, FLORA)
    )
    responses_df = requests.score_vector_requests(
        frame(schemas.SCORE_REQUESTS, *request_rows), model_lookup, FLORA, nodes_df
    )
    assert [row.prediction for row in responses_df.orderBy("request_id").collect()] == [
        1,
        0,
        None,
        1,
    ]


def test_deduplicates_and_scores_streaming_requests(
    spark, frame, store, events, tmp_path
):
    models_df, nodes_df = store.all_models()
    payload = json.dumps(dict.fromkeys(FLORA.measurements, 1))
    request_rows = [
        (i, day(0), name, None, None, True, payload) for i, name in enumerate(RUNS[2:])
    ]
    server = RequestServer(spark, str(tmp_path), events, models_df, FLORA, nodes_df)
    responses_df = server.replay(
        frame(schemas.SCORE_REQUESTS, *request_rows * 2), "request_id"
    )
    assert sorted(responses_df.select("request_id", "predictions").collect()) == [
        (0, [0]),
        (1, [1]),
    ]

import json
from dataclasses import replace
from pathlib import Path

import pytest

from classmill.models.classifier import Classifier, build_signature
from classmill.operators import model_columns, requests, saved_examples
from classmill.operators.features import FeatureCatalog
from classmill.plans import inference
from classmill.plans.rescoring import ScoredTable
from classmill.plans.validation import measure_throughput
from classmill.project import FLORA
from classmill.sources import schemas
from classmill.sources.files import write_file
from classmill.tracking.model_store import ModelStore
from tests.made_up import (
    NAN,
    READING_SCHEMA,
    RELEASED_EVENTS,
    RELEASED_MODELS,
    make_constant_model,
    day,
    make_registry_event,
)

ROWS = [(1, 5.0, 3.0, 1.0, 0.2), (1, 5.0, 3.0, 1.0, 0.2), (2, 5.0, NAN, 1.0, 0.2)]


@pytest.fixture(scope="module")
def events(frame):
    return frame(schemas.REGISTRY_EVENTS, *RELEASED_EVENTS)


@pytest.fixture(scope="module")
def store(spark, frame):
    return ModelStore(
        spark, FLORA, saved_models=frame(schemas.SAVED_MODELS, *RELEASED_MODELS)
    )


@pytest.fixture(scope="module")
def staged(store, events):
    return store.resolve(events, alias="staging")


def test_model_resolution_never_falls_back(store, events):
    model_refs = [
        (None, None),
        (1, "staging"),
        (None, "staging"),
        (9, "staging"),
        (None, "champion"),
    ]
    resolved = [
        (m.version, m.alias, bool(m.classifier))
        for m in store.resolve_all(events, model_refs)
    ]
    assert resolved == [
        (3, "", False),
        (1, "", True),
        (2, "staging", True),
        (None, "", False),
        (None, "champion", False),
    ]


@pytest.mark.parametrize(
    "source, target, multiline",
    [
        ("in.parquet", "out.txt", False),
        ("in.csv", "out.parquet", False),
        ("in", "out", True),
    ],
)
def test_score_file_supports_mixed_formats_and_overwrites_on_rerun(
    spark, frame, staged, tmp_path, source, target, multiline
):
    df = frame(READING_SCHEMA, *ROWS)
    source = f"{tmp_path}/{source}"
    target = f"{tmp_path}/new/{target}"
    write_file(df.select(*reversed(df.columns)), source)
    for timestamp in (day(1), day(2)):
        scored_df = inference.score_file(
            spark, staged, source, target, multiline=multiline, at=timestamp
        )
    columns = [
        "reading_id",
        "species_predicted",
        "inference_timestamp",
        "model_version",
    ]
    assert scored_df.select(*columns).collect() == [(1, "orvane", day(2), 2)] * 2
    rejected_df = spark.read.parquet(f"{target}.quarantine.parquet")
    assert rejected_df.select("reading_id", "problem").collect() == [
        (2, "missing_value")
    ]


@pytest.mark.parametrize("name", ["in.parquet", "in.csv"])
def test_score_file_raises_on_missing_measurement_column(
    spark, frame, staged, tmp_path, name
):
    write_file(frame(READING_SCHEMA, *ROWS).drop("sepal_width"), f"{tmp_path}/{name}")
    with pytest.raises(ValueError, match="absent: sepal_width"):
        inference.score_file(spark, staged, f"{tmp_path}/{name}", f"{tmp_path}/out")


def test_score_file_rejects_overlapping_input_and_output_paths(spark, staged, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        inference.score_file(
            spark, staged, f"{tmp_path}/data/in.csv", f"file:{tmp_path}/data"
        )


def test_unloadable_model_returns_empty_results(frame, store, events, staged):
    df = frame(READING_SCHEMA, *ROWS)
    unloadable = store.resolve(events)
    assert (
        unloadable.score(df).collect()
        == measure_throughput(unloadable, df).collect()
        == []
    )
    assert unloadable.score(df).dtypes == staged.score(df).dtypes


def test_linear_model_scoring_runs_in_single_jvm_stage(plants, staged, capsys):
    staged.score(plants).select("sample_id", "prediction").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "site_id" not in plan


def test_joined_models_each_use_their_own_feature_order(frame):
    feature_names = FLORA.catalog.groups["base_v1"]
    groups = {"forwards": feature_names, "backwards": feature_names[::-1]}
    project = replace(
        FLORA, catalog=FeatureCatalog(FLORA.catalog.features.values(), groups)
    )
    weights = [[0.0] * 4, [1.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 1.0]]
    models = (
        make_constant_model(g, -1, feature_group=g, coefficients=weights)
        for g in groups
    )
    measurement_exprs = (
        f"{x}D AS {name}" for x, name in zip(ROWS[0][1:], FLORA.measurements)
    )
    models_df = model_columns.pack_models(frame(schemas.SAVED_MODELS, *models), project)
    scored_df = model_columns.score(
        models_df.selectExpr("*", *measurement_exprs), project
    )
    assert dict(scored_df.select("run_id", "prediction").collect()) == {
        "forwards": 1,
        "backwards": 2,
    }


def test_smoke_test_reports_signature_and_example_status(frame):
    base_signature, full_signature = (
        build_signature(FLORA.catalog.group(group)) for group in ("base_v1", "full_v1")
    )
    # The truncated JSON documents are synthetic test data.
    cases = {
        "ok": (json.dumps(base_signature), "[[1, 2, 3, 4], [0.5, 0, 0, 0]]"),
        "missing": (None, None),
        "unreadable": ('{"inp', "[[1, 2"),
        "mismatch": (json.dumps(full_signature), "[[1, 2, 3, 4], [1, 2, 3]]"),
    }
    models = (
        make_constant_model(k, 2, signature=s, input_example=e)
        for k, (s, e) in cases.items()
    )
    results = saved_examples.smoke_test(
        frame(schemas.SAVED_MODELS, *models), FLORA
    ).collect()
    assert results == [(k, k, k, [2, 2] if k == "ok" else None) for k in cases]


def test_smoke_test_reports_mismatch_for_wrong_output_type(frame):
    signature = json.dumps(build_signature(FLORA.catalog.group("base_v1"))).replace(
        "long", "string"
    )
    models_df = frame(
        schemas.SAVED_MODELS, make_constant_model("run", 0, signature=signature)
    )
    assert (
        saved_examples.smoke_test(models_df, FLORA).first().signature_status
        == "mismatch"
    )


def test_process_requests_writes_nested_responses_and_failure_reasons(
    spark, frame, store, events, tmp_path
):
    record = dict.fromkeys(FLORA.measurements, 1)
    cases = [
        (1, "staging", None, [record, record]),
        (2, "production", False, record),
        (3, "production", True, [record, {}]),
        (4, "dev", True, record),
        (5, "champion", True, record),
        (6, "staging", True, record | {"petal_width": 10**400}),
    ]
    request_rows = [
        (i, day(0), FLORA.model_name, None, a, p, json.dumps(r)) for i, a, p, r in cases
    ]
    model_lookup = requests.build_model_lookup(
        events, model_columns.pack_models(store.saved_models, FLORA)
    )
    paths = (f"{tmp_path}/responses", f"{tmp_path}/failed.parquet")
    inference.process_requests(
        frame(schemas.SCORE_REQUESTS, *request_rows * 2), model_lookup, FLORA, *paths
    )
    lines = [
        line
        for p in Path(paths[0]).glob("part-*")
        for line in p.read_text().splitlines()
    ]
    full_response, minimal_response = map(json.loads, sorted(lines))
    assert [list(r["probabilities"]) for r in full_response["records"]] == [
        full_response["class_names"]
    ] * 2
    assert minimal_response["records"] == [{"prediction": 0, "species": "velmia"}]
    failures = dict(
        spark.read.parquet(paths[1]).select("request_id", "problem").collect()
    )
    assert failures == {
        3: "bad_payload",
        4: "not_loadable",
        5: "no_version",
        6: "bad_payload",
    }


def test_tree_model_scores_payloads_and_vectors(frame):
    stump_df = frame(
        schemas.TREE_NODES,
        ("stump", 0, 0, "petal_width", 1.0, 1, 2, None),
        ("stump", 0, 1, None, None, None, None, [1.0, 0.0, 0.0]),
        ("stump", 0, 2, None, None, None, None, [0.0, 0.25, 0.75]),
    )
    classifier = Classifier.from_tree_table(stump_df, "stump", "mean", FLORA)
    narrow, wide = (dict.fromkeys(FLORA.measurements, size) for size in (1, 2))
    payloads = enumerate(
        map(json.dumps, ([wide, narrow, wide], narrow, [narrow, {}], 17))
    )
    requests_df = frame("request_id INT, payload STRING", *payloads)
    responses_df = requests.score_requests_with(
        requests_df, classifier.score, FLORA
    ).orderBy("request_id")
    assert responses_df.selectExpr(
        "status", "predictions", "probabilities[0][1]"
    ).collect() == [
        ("scored", [2, 0, 2], 0.25),
        ("scored", [0], 0.0),
        *[("bad_payload", None, None)] * 2,
    ]
    vectors_df = frame(
        "v ARRAY<FLOAT>", ([2.0] * 4,), ([2.0] * 5,), ([2.0, 2.0, NAN, 2.0],)
    )
    scored_rows = classifier.score_vectors(vectors_df, "v").collect()
    assert [row.prediction for row in scored_rows] == [2, None, None]


def test_rescores_only_when_loadable_version_is_promoted(spark, frame, store, tmp_path):
    table = ScoredTable(spark, str(tmp_path), FLORA, "reading_id")
    df = frame(
        f"model_name STRING, {READING_SCHEMA}",
        *((FLORA.model_name, *row) for row in ROWS[1:]),
    )
    merge_results = []
    for batch_name, version in (
        ("load", 1),
        ("promoted", 2),
        ("again", 2),
        ("broken", 3),
    ):
        promotion_event = make_registry_event(
            9, 9, "production", version, approved_by="board"
        )
        events_df = frame(schemas.REGISTRY_EVENTS, *RELEASED_EVENTS, promotion_event)
        table.refresh(df, events_df, store.saved_models, batch_name)
        changes_df = table.changes_by(batch_name)
        merge_results += changes_df.select(
            "merge_action", "previous_prediction", "prediction"
        ).collect()
    assert merge_results == [
        ("inserted", None, 0),
        ("updated", 0, 1),
        ("kept", 1, 1),
        ("kept", 1, 1),
    ]

"""Tests for run and model version reports, using a synthetic history small enough to verify by hand."""

import json

import pytest

from classmill.operators import lineage, registry, runs
from classmill.project import FLORA
from classmill.sources import schemas
from tests.made_up import NAN, make_constant_model, day, make_registry_event


@pytest.fixture(scope="module")
def past(frame):
    """Training runs a to e of one experiment. d failed; c is a child of b, which is a child of a."""

    def make_run(run_id, start_day, depth, **fields):
        config = json.dumps(
            {"model_type": "forest", "hyperparameters": {"depth": depth}}
        )
        timestamps = {"started_at": day(start_day), "ended_at": day(start_day + 1)}
        return {
            "run_id": run_id,
            "experiment": "/x",
            "config": config,
            **timestamps,
            **fields,
        }

    return frame(
        schemas.TRAINING_RUNS,
        make_run("a", 2, 3, git_sha="sha of a"),
        make_run("b", 1, 3, parent_run_id="a"),
        make_run("c", 3, 5, parent_run_id="b"),
        make_run("d", 4, 5, error_type="ValueError"),
        make_run("e", 5, 3, parent_run_id="unknown"),
    )


@pytest.fixture(scope="module")
def metrics(frame):
    entries = [
        ("a", "val_macro_f1", 0.875, 1),
        ("a", "train_macro_f1", 1.0, 1),
        ("a", "val_accuracy", 0.875, 1),
        ("a", "val_accuracy", 0.9375, 6),
        ("b", "val_macro_f1", 0.875, 2),
        ("b", "val_macro_f1", 0.25, 1),
        ("b", "val_accuracy", NAN, 1),
        ("c", "val_macro_f1", 0.75, 1),
        ("d", "val_macro_f1", 1.0, 1),
        ("e", "val_macro_f1", 0.5, 1),
    ]
    rows = (
        (i, *entry, day(logged_day)) for i, (*entry, logged_day) in enumerate(entries)
    )
    return frame(schemas.RUN_METRICS, *rows)


@pytest.fixture(scope="module")
def events(frame):
    """Registry events: version 1 is promoted to production, superseded by 2, restored and archived."""
    return frame(
        schemas.REGISTRY_EVENTS,
        make_registry_event(1, 1, "register", None, "m", [("team", "old")], run_id="a"),
        make_registry_event(
            2, 2, "register", None, "m", run_id="b", source_uri="models:/m/1"
        ),
        make_registry_event(3, 3, "staging", 1, "m"),
        make_registry_event(4, 4, "production", 1, "m", approved_by="first"),
        make_registry_event(5, 5, "production", 2, "m", approved_by="second"),
        make_registry_event(6, 7, "production", 1, "m", approved_by="third"),
        make_registry_event(7, 8, "archive", 1, "m"),
        make_registry_event(8, 9, "tag", 1, "m", [("team", "new")]),
        make_registry_event(
            9, 9, "register", None, "copy", run_id="a", source_uri="models:/m/2"
        ),
    )


@pytest.fixture(scope="module")
def saved(frame):
    group_by_run = {"a": "small", "b": "large", "c": "large"}
    models = (
        make_constant_model(run_id, 0, feature_group=group)
        for run_id, group in group_by_run.items()
    )
    return frame(schemas.SAVED_MODELS, *models)


def test_leaderboard(past, metrics, events):
    assert sorted(runs.build_leaderboard(past, metrics, events).collect()) == [
        ("/x", 1, "b", 0.875, None, True),
        ("/x", 2, "a", 0.875, 0.125, True),
        ("/x", 3, "c", 0.75, None, False),
    ]


def test_parameter_effects(past, metrics):
    assert sorted(
        runs.summarise_parameter_effects(past, metrics, FLORA.thresholds).collect()
    ) == [
        ("forest", "hyperparameters.depth", "3", 3, 0.75, 0.875, 2),
        ("forest", "hyperparameters.depth", "5", 1, 0.75, 0.75, 0),
    ]


def test_run_hierarchy_rollup(past, metrics):
    assert sorted(runs.roll_up_run_hierarchy(past, metrics).collect()) == [
        *((run_id, "a", depth, 3, 0.875) for depth, run_id in enumerate("abc")),
        ("d", "d", 0, 1, 1.0),
        ("e", "e", 0, 1, 0.5),
    ]


def test_production_lineage(past, metrics, events, saved):
    assert lineage.trace_production_lineage(events, past, metrics, saved).collect() == [
        (
            "m",
            1,
            "third",
            day(7),
            "a",
            "/x",
            "sha of a",
            "small",
            "none",
            0.9375,
            0.875,
            True,
        )
    ]


def test_feature_usage(frame, events, saved):
    groups_by_feature = {"common": ["small", "large"], "extra": ["large"], "unused": []}
    specs = (
        {
            "feature_name": name,
            "member_of": [{"group_name": group, "slot": 0} for group in groups],
        }
        for name, groups in groups_by_feature.items()
    )
    usage_df = lineage.count_feature_usage(
        frame(schemas.FEATURE_SPECS, *specs), saved, events
    )
    actual = sorted(usage_df.drop("feature_status").collect())
    assert actual == [("common", 3, 3, 1), ("extra", 2, 1, 0), ("unused", 0, 0, 0)]


def test_promotion_audit_is_point_in_time_correct(metrics, events):
    assert sorted(
        lineage.audit_promotions(events, metrics, FLORA.thresholds).collect()
    ) == [
        (3, "m", "staging", 1, 0.875, True, True, True),
        (4, "m", "production", 1, 0.875, False, True, False),
        (5, "m", "production", 2, None, False, False, False),
        (6, "m", "production", 1, 0.9375, True, True, True),
    ]


def test_version_details(events):
    def to_epoch_millis(days):
        return 1_735_689_600_000 + days * 86_400_000

    tags = (
        f"approved_by=third;archived=true;archived_at={to_epoch_millis(8)};"
        f"promoted_to_production_at={to_epoch_millis(7)};promoted_to_staging_at={to_epoch_millis(3)};team=new"
    )
    details = sorted(registry.get_version_details(events).collect())
    assert details[1] == (
        "m",
        1,
        None,
        None,
        "a",
        tags,
        to_epoch_millis(1),
        to_epoch_millis(9),
    )
    assert [row[:2] for row in details] == [("copy", 1), ("m", 1), ("m", 2)]


def test_version_origins(events):
    actual = sorted(registry.trace_version_origins(events).collect())
    assert actual == [("copy", 1, "m", 1, 2), ("m", 1, "m", 1, 0), ("m", 2, "m", 1, 1)]

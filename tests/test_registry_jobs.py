import pytest

from classmill.operators import registry
from classmill.plans import promotion
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.sources import schemas
from classmill.sources.files import load
from tests.made_up import RELEASED_EVENTS, day, make_registry_event

NAME, LIMITS = FLORA.model_name, FLORA.thresholds


@pytest.fixture
def log(frame, workspace):
    return workspace.registry.copy_from(
        frame(schemas.REGISTRY_EVENTS, *RELEASED_EVENTS)
    )


@pytest.fixture
def accuracies(frame):
    accuracy_by_run = {"zero": 0.99, "one": 0.9, "lost": 0.849}
    rows = (
        (0, run_id, "val_accuracy", accuracy, day(0))
        for run_id, accuracy in accuracy_by_run.items()
    )
    return frame(schemas.RUN_METRICS, *rows)


def test_aliases_handle_late_premature_and_duplicate_events(frame, any_size):
    approval = {"approved_by": "board"}
    events = frame(
        schemas.REGISTRY_EVENTS,
        *(
            make_registry_event(100 - n, n, "register", run_id=f"run {n}")
            for n in range(1, 31)
        ),
        make_registry_event(1, 11.5, "production", 12, **approval),
        *[make_registry_event(2, 12.5, "production", 12, **approval)] * 20,
        make_registry_event(3, 13, "production", 12, **approval),
        make_registry_event(4, 14, "production", 13),
        make_registry_event(5, 15, "production", 9, **approval),
    )
    periods = (
        registry.get_alias_periods(events)
        .filter("model_alias = 'production'")
        .orderBy("seq")
    )
    assert [row[3:] for row in periods.collect()] == [
        (12, day(12.5), day(15), False),
        (9, day(15), None, True),
    ]
    current_aliases = registry.aliases(events).select("model_alias", "run_id")
    assert dict(current_aliases.collect()) == {"dev": "run 30", "production": "run 9"}


def test_bulk_registration_continues_version_sequence_and_is_idempotent(
    spark, data_dir
):
    log = inputs.copy_registry(spark, data_dir)
    tables = (
        *inputs.load_runs_and_metrics(spark, data_dir),
        load(spark, data_dir, "saved_models"),
    )
    join_keys = ["model_name", "model_version", "run_id", "source_uri"]
    registered_df = promotion.register_passing_models(log, *tables, FLORA)
    version_details = registered_df.join(
        registry.get_version_details(log.events()), join_keys
    ).collect()
    assert len(version_details) == registered_df.count() > 0
    assert all(
        f"build_id={row.build_tag}" in row.tags.split(";") for row in version_details
    )
    event_count = log.events().count()
    assert promotion.register_passing_models(log, *tables, FLORA).isEmpty()
    assert log.events().count() == event_count


def test_promotion_is_idempotent(log, accuracies):
    for outcome in ("promoted", "unchanged"):
        report = promotion.promote(
            log, accuracies, "production", LIMITS, approved_by="lead"
        )
        assert report.first()[-3:] == (outcome, 2, "lead")
        assert log.events().count() == len(RELEASED_EVENTS) + 1


@pytest.mark.parametrize(
    "version, outcome, holder",
    [(None, "below_threshold", 2), (1, "promoted", 1), (9, "no_version", 2)],
)
def test_promoting_explicit_version_to_staging(
    log, accuracies, version, outcome, holder
):
    report = promotion.promote(
        log, accuracies, "staging", LIMITS, model_name=NAME, version=version
    )
    assert report.select("outcome", "staging_version").collect() == [(outcome, holder)]


def test_invalid_promotions_are_rejected(log, accuracies):
    with pytest.raises(ValueError, match="approver"):
        promotion.promote(log, accuracies, "production", LIMITS, approved_by=" ")
    with pytest.raises(ValueError, match="approver"):
        log.promote(NAME, 1, "production")
    with pytest.raises(ValueError, match="unknown stage"):
        log.promote(NAME, 1, "dev")
    with pytest.raises(ValueError, match="no version 4"):
        log.promote(NAME, 4, "staging")


def test_archiving_tags_version_and_preserves_alias(log):
    log.tag(NAME, 1, {"owner": "greenhouse", "skipped": None})
    log.archive(NAME, 1)
    tags = registry.get_version_tags(log.events()).filter("model_version = 1")
    keys = {row.tag_key for row in tags.collect()}
    assert keys == {
        "owner",
        "archived",
        "archived_at",
        "approved_by",
        "promoted_to_production_at",
    }
    assert log.holder(NAME, "production").model_version == 1


def test_archiving_superseded_versions_is_idempotent(frame, workspace):
    history = [make_registry_event(n, n, "register") for n in range(1, 7)] + [
        make_registry_event(7, 7, "archive", 1),
        make_registry_event(8, 8, "staging", 2),
        make_registry_event(9, 9, "production", 4, approved_by="board"),
        *(
            make_registry_event(n, n, "register", model="never released")
            for n in (10, 11)
        ),
    ]
    log = workspace.registry.copy_from(frame(schemas.REGISTRY_EVENTS, *history))
    assert [row[2:] for row in sorted(promotion.archive_superseded(log).collect())] == [
        ("already_archived", True),
        ("holds_alias", False),
        ("archived", True),
        ("holds_alias", False),
        *[("kept", False), ("holds_alias", False)] * 2,
    ]
    assert promotion.archive_superseded(log).filter("outcome = 'archived'").isEmpty()
    assert log.events().count() == len(history) + 1

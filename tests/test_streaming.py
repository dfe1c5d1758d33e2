"""Test streaming jobs with late data, duplicates and crashes before the checkpoint commit."""

import json
from pathlib import Path

import pytest

from classmill.project import FLORA
from classmill.sources import schemas, tables
from classmill.streaming import monitors
from classmill.streaming.endpoint import Endpoint, RequestServer
from classmill.streaming.jobs import Inbox
from classmill.tracking.feature_table import FeatureTable
from classmill.tracking.model_store import ModelStore
from tests.made_up import (
    MEASUREMENT_FIELDS,
    NAN,
    READING_SCHEMA,
    RELEASED_EVENTS,
    RELEASED_MODELS,
    day,
    make_registry_event,
)

SAMPLE_MEASUREMENTS = (5.0, 3.0, 1.0, 0.2)


@pytest.fixture(scope="module")
def released(frame):
    events_df = frame(schemas.REGISTRY_EVENTS, *RELEASED_EVENTS)
    return events_df, frame(schemas.SAVED_MODELS, *RELEASED_MODELS)


@pytest.fixture
def feed(spark, frame, tmp_path):
    """Return a function that streams rows through a job.

    With ``crash``, the job fails after writing its output but before committing the checkpoint.
    """

    def run_batch(job, schema, *rows, crash=False):
        source = Inbox(spark, f"{tmp_path}/inbox", schema)
        source.deliver(frame(schema, *rows).coalesce(1))
        if not crash:
            return job.catch_up(source.stream())
        process_batch = job.absorb

        def process_batch_then_fail(batch_df, batch_name):
            process_batch(batch_df, batch_name)
            raise RuntimeError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(job, "absorb", process_batch_then_fail)
            job.catch_up(source.stream())

    return run_batch


def test_redeployed_endpoint_scores_rows_exactly_once(spark, released, feed, tmp_path):
    events_df, models_df = released
    store = ModelStore(spark, FLORA, saved_models=models_df)
    endpoint = Endpoint(str(tmp_path), "production", store)
    endpoint.deploy(events_df)
    initial_record = endpoint.record()
    feed(
        endpoint,
        READING_SCHEMA,
        (1, *SAMPLE_MEASUREMENTS),
        (1, *SAMPLE_MEASUREMENTS),
        (2, NAN, 1.0, 1.0, 1.0),
        crash=True,
    )

    redeployed = Endpoint(str(tmp_path), "production", store)
    assert not redeployed.deploy(events_df, version=3, loadable_only=True)
    redeployed.deploy(events_df, version=2)
    feed(redeployed, READING_SCHEMA, (3, *SAMPLE_MEASUREMENTS))
    scored_df = redeployed.read().select("reading_id", "model_version", "prediction")
    assert sorted(scored_df.collect()) == [(1, 1, 0), (1, 1, 0), (3, 2, 1)]
    assert [row.reading_id for row in redeployed.quarantined().collect()] == [2]
    assert (
        redeployed.record().items()
        >= {"revision": 2, "created_at": initial_record["created_at"]}.items()
    )
    assert not Path(Endpoint(str(tmp_path), "staging", store).folder).exists()


def test_endpoint_reads_each_micro_batch_once(spark, frame, released, tmp_path):
    events_df, models_df = released
    store = ModelStore(spark, FLORA, saved_models=models_df)
    endpoint = Endpoint(str(tmp_path), "production", store)
    endpoint.deploy(events_df)
    source = Inbox(spark, f"{tmp_path}/inbox", READING_SCHEMA)
    source.deliver(
        frame(
            READING_SCHEMA, (1, *SAMPLE_MEASUREMENTS), (2, NAN, 1.0, 1.0, 1.0)
        ).coalesce(1)
    )
    query = endpoint.start(source.stream())
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert (endpoint.read().count(), endpoint.quarantined().count()) == (1, 1)


def test_endpoint_scans_saved_models_once_per_version(spark, released, feed, tmp_path):
    events_df, models_df = released
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    instrumented_df = models_df.coalesce(1).mapInArrow(count_scans, models_df.schema)
    store = ModelStore(
        spark, FLORA, saved_models=instrumented_df.sortWithinPartitions("feature_group")
    )
    endpoint = Endpoint(str(tmp_path), "production", store)
    for version in (1, 2):
        endpoint.deploy(events_df, version)
        feed(endpoint, READING_SCHEMA, (version, *SAMPLE_MEASUREMENTS))
        feed(endpoint, READING_SCHEMA, (version, *SAMPLE_MEASUREMENTS))
        assert scan_count.value == version
    scored_df = endpoint.read().select("model_version", "prediction")
    assert sorted(scored_df.collect()) == [(1, 0), (1, 0), (2, 1), (2, 1)]


@pytest.mark.parametrize("version, scored", [(1, {None: 1, 1: 2, 3: 1}), (3, {})])
def test_backfill_handles_null_keys_duplicates_and_invalid_rows(
    spark, frame, released, tmp_path, version, scored
):
    events_df, models_df = released
    store = ModelStore(spark, FLORA, saved_models=models_df)
    endpoint = Endpoint(str(tmp_path), "production", store)
    endpoint.deploy(events_df, 2)
    endpoint.deploy(events_df, version)
    rows = [(i, *SAMPLE_MEASUREMENTS) for i in (None, 1, 1, 3)] + [
        (2, NAN, None, 1.0, 1.0)
    ]
    scored_df = endpoint.replay(frame(READING_SCHEMA, *rows), "reading_id")
    assert dict(scored_df.groupBy("reading_id").count().collect()) == scored
    assert scored_df.filter("prediction <> 0").isEmpty()
    assert [row.reading_id for row in endpoint.quarantined().collect()] == [2]


def test_retried_request_is_deduplicated_after_restart(spark, released, feed, tmp_path):
    payload = json.dumps(dict(zip(FLORA.measurements, SAMPLE_MEASUREMENTS)))
    request_rows = [
        (i, day(-900 * i), FLORA.model_name, str(i), None, i == 1, payload)
        for i in (1, 2)
    ]
    server = RequestServer(spark, f"{tmp_path}/job", *released, FLORA)
    feed(server, schemas.SCORE_REQUESTS, request_rows[0], request_rows[0], crash=True)
    feed(server, schemas.SCORE_REQUESTS, *request_rows)
    responses_df = server.read().selectExpr(
        "request_id", "predictions", "probabilities IS NULL"
    )
    assert sorted(responses_df.collect()) == [(1, [0], False), (2, [1], True)]


def test_late_and_duplicate_readings_are_counted_once_by_event_date(
    spark, released, feed, tmp_path
):
    schema = f"{READING_SCHEMA}, target_model STRING, taken_at TIMESTAMP_NTZ"
    rows = [
        (i, *SAMPLE_MEASUREMENTS, FLORA.model_name, day(offset))
        for i, offset in enumerate((300, 300.9, 0))
    ]
    job = monitors.PredictionCountsJob(spark, f"{tmp_path}/job", *released, FLORA)
    feed(job, schema, rows[0], crash=True)
    feed(job, schema, *rows)
    daily_counts = dict(job.read().select("taken_day", "n_readings").collect())
    assert daily_counts == {day(300).date(): 2, day(0).date(): 1}


def test_promotion_applies_after_late_registration_arrives(spark, feed, tmp_path):
    job = monitors.ModelAliasJob(spark, f"{tmp_path}/job")
    early_events = [
        make_registry_event(1, 2, "register"),
        make_registry_event(2, 5, "staging", 2),
    ]
    feed(job, schemas.REGISTRY_EVENTS, *early_events, crash=True)
    assert job.read().collect() == [(FLORA.model_name, 1, None, None)]
    late_events = [
        make_registry_event(3, 1, "register"),
        make_registry_event(4, 4, "staging", 1),
        early_events[0],
    ]
    feed(job, schemas.REGISTRY_EVENTS, *late_events)
    assert job.read().collect() == [(FLORA.model_name, 2, 2, None)]


def test_holdout_metrics_do_not_double_count_replayed_batches(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNCOMPACTED_BATCHES", 1)
    job = monitors.HoldoutMetricsJob(spark, f"{tmp_path}/job")
    correct_row = ("a", 1, "test", None, 0, 0)
    incorrect_row = ("a", 2, "test", None, 0, 1)
    feed(job, schemas.RUN_PREDICTIONS, correct_row, ("b", *correct_row[1:]))
    feed(job, schemas.RUN_PREDICTIONS, correct_row, incorrect_row, crash=True)
    feed(job, schemas.RUN_PREDICTIONS, ("a", 3, "train", None, 0, 1))
    assert sorted(job.read().collect()) == [("a", 3, 2 / 3, 0.4), ("b", 1, 1.0, 1.0)]


def test_stale_upsert_does_not_overwrite_newer_or_restore_deleted_rows(
    spark, frame, feed, tmp_path
):
    state_schema = f"sample_id INT, event_timestamp TIMESTAMP_NTZ, species_encoded INT, {MEASUREMENT_FIELDS}"
    change_schema = f"change_id BIGINT, is_delete BOOLEAN, {state_schema}"
    table = FeatureTable(spark, f"{tmp_path}/table", FLORA, "base_v1")
    table.load(
        frame(
            state_schema, *((key, day(5), 0, *SAMPLE_MEASUREMENTS) for key in (1, 2, 3))
        )
    )
    job = monitors.FeatureUpsertJob(spark, f"{tmp_path}/job", table)
    feed(
        job,
        change_schema,
        (1, True, 1, day(7)),
        (2, False, 2, day(5), 1, *SAMPLE_MEASUREMENTS),
        crash=True,
    )
    feed(job, change_schema, (3, False, 1, day(6), 2), (4, False, 3, day(4), 2))
    assert dict(job.read().select("sample_id", "species_encoded").collect()) == {
        2: 1,
        3: 0,
    }

"""Append-only event log for the model registry. ``operators.registry`` derives state from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from classmill.frames import create_local_dataframe
from classmill.functions.sql import literal
from classmill.functions.times import utc_now
from classmill.operators import registry
from classmill.sources import schemas
from classmill.sources.tables import AppendOnlyTable


def require_approver(approved_by: str | None) -> None:
    if not (approved_by or "").strip():
        raise ValueError("a production promotion needs an approver")


class RegistryLog:
    """Event log for a model registry. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = AppendOnlyTable(spark, path, schemas.REGISTRY_EVENTS)

    def events(self, model_name: str | None = None) -> DataFrame:
        events = self._table.read()
        return (
            events
            if model_name is None
            else events.filter(f"model_name = {literal(model_name)}")
        )

    def copy_from(self, events: DataFrame) -> RegistryLog:
        """Seed this log with the events of an existing one. Repeated calls are no-ops."""
        self._table.append(events, "history")
        return self

    def append(
        self, events: DataFrame, order_by: Sequence[str] = (), name: str | None = None
    ) -> None:
        """Atomically append events to the end of the log, sorted by ``order_by``.

        The log assigns ``seq`` and ``event_time``. Missing columns are filled with nulls.
        """
        last_seq, last_time = (
            self.events().selectExpr("max(seq)", "max(event_time)").first()
        )
        now = utc_now()
        ordered_events = events.orderBy(*order_by) if order_by else events
        sequenced_events = ordered_events.drop("seq", "event_time").selectExpr(
            "*",
            f"{literal((last_seq or 0) + 1)} + monotonically_increasing_id() AS seq",
            f"{literal(max(now, last_time or now))} AS event_time",
        )
        self._table.append(sequenced_events, name)

    def register(
        self,
        model_name: str,
        run_id: str,
        description: str | None = None,
        tags: Mapping[str, object] | None = None,
    ) -> int:
        """Register a run's model unless it is already registered, and return its version number."""
        source = {"run_id": run_id, "source_uri": f"runs:/{run_id}/model"}
        run_filter = f"run_id = {literal(run_id)}"
        if (
            self.events(model_name)
            .filter(f"event_kind = 'register' AND {run_filter}")
            .isEmpty()
        ):
            self._record(
                model_name, "register", tags, description=description, **source
            )
        versions = registry.versions(self.events(model_name))
        return versions.filter(run_filter).selectExpr("max(model_version)").first()[0]

    def promote(
        self,
        model_name: str,
        version: int,
        stage: str,
        *,
        approved_by: str | None = None,
        results: Mapping[str, object] | None = None,
        once: str | None = None,
    ) -> None:
        """Point a stage alias at a version without checking the promotion policy.

        ``once`` is an idempotency key: repeated calls with the same value are no-ops.
        """
        registry.validate_stage(stage)
        if stage == "production":
            require_approver(approved_by)
        self._target(model_name, version, stage, results, once, approved_by=approved_by)

    def archive(self, model_name: str, version: int) -> None:
        self._target(model_name, version, "archive")

    def tag(self, model_name: str, version: int, tags: Mapping[str, object]) -> None:
        self._target(model_name, version, "tag", tags)

    def holder(self, model_name: str, alias: str) -> Row | None:
        """Return the ``model_version`` and ``run_id`` an alias points to, or None if unassigned."""
        return registry.get_versions_by_alias(self.events(model_name), alias).first()

    def _target(
        self, model_name: str, version: int, event_kind: str, *args, **fields
    ) -> None:
        registrations = self.events(model_name).filter("event_kind = 'register'")
        if (
            not 1
            <= version
            <= registrations.selectExpr("count(DISTINCT seq)").first()[0]
        ):
            raise ValueError(f"{model_name} has no version {version}")
        self._record(model_name, event_kind, *args, target_version=version, **fields)

    def _record(
        self,
        model_name: str,
        event_kind: str,
        tags: Mapping[str, object] | None = None,
        name: str | None = None,
        **fields,
    ) -> None:
        tag_entries = [
            {"tag_key": key, "tag_value": None if value is None else str(value)}
            for key, value in (tags or {}).items()
        ]
        event = {
            "model_name": model_name,
            "event_kind": event_kind,
            "tags": tag_entries,
            **fields,
        }
        self.append(
            create_local_dataframe(self.spark, [event], schemas.REGISTRY_EVENTS),
            name=name,
        )

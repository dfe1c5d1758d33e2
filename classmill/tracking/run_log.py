"""Track training runs with their parameters, tags, metrics and final status."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from classmill.frames import create_local_dataframe
from classmill.functions.naming import DEFAULT_CONTEXT, LOCAL_BUILD
from classmill.functions.sql import literal
from classmill.functions.times import utc_now
from classmill.operators.grouping import latest
from classmill.operators.parameters import flatten_config
from classmill.operators.runs import RUN_NAME, RUN_STATUS
from classmill.sources import schemas
from classmill.sources.tables import AppendOnlyTable, UpsertTable

_RUN_SCHEMA = (
    f"{schemas.TRAINING_RUNS}, tags MAP<STRING, STRING>, parameters MAP<STRING, STRING>"
)


@dataclass(frozen=True)
class RunInfo:
    """Experiment metadata and code provenance for a run."""

    experiment: str
    release_version: str
    training_context: str = DEFAULT_CONTEXT
    build_id: str | None = None
    git_sha: str | None = None
    parent_run_id: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)

    @property
    def release_tags(self) -> dict[str, str]:
        return {
            "model_version": self.release_version,
            "context": self.training_context,
            "build_id": self.build_id or LOCAL_BUILD,
        }


@dataclass
class Run:
    """A training run. The job may add to ``config`` until the run ends."""

    info: RunInfo
    config: dict
    run_id: str = field(init=False)
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self):
        # Within a build, derive the ID from the info and config so that a restart finds the same run.
        payload = json.dumps([asdict(self.info), self.config], sort_keys=True)
        deterministic_id = hashlib.sha256(payload.encode()).hexdigest()[:32]
        self.run_id = deterministic_id if self.info.build_id else uuid.uuid4().hex


class RunLog:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._runs = UpsertTable(
            spark,
            f"{base_dir}/training_runs",
            f"{_RUN_SCHEMA}, run_name STRING, status STRING",
            keys=["run_id"],
            order=["started_at", "ended_at"],
        )
        self._metrics = AppendOnlyTable(
            spark, f"{base_dir}/run_metrics", schemas.RUN_METRICS
        )

    def runs(self) -> DataFrame:
        return self._runs.read()

    def metrics(self) -> DataFrame:
        return self._metrics.read()

    def has_succeeded(self, run: Run) -> bool:
        return self._runs.has(f"succeeded {run.run_id}")

    @contextmanager
    def tracking(self, run: Run) -> Iterator[Run]:
        """Mark a run as running, then as succeeded. On error, mark it as failed and re-raise."""
        self._write(run)
        try:
            yield run
        except Exception as error:
            self._write(run, ended_at=utc_now(), error_type=type(error).__name__)
            raise
        self._write(run, f"succeeded {run.run_id}", ended_at=utc_now())

    def log_metrics(self, run_id: str, values: Mapping[str, float]) -> None:
        common_fields = {"run_id": run_id, "logged_at": utc_now()}
        entries = [
            {
                **common_fields,
                "entry_id": entry_id,
                "metric_name": name,
                "metric_value": value,
            }
            for entry_id, (name, value) in enumerate(
                values.items(), start=time.time_ns()
            )
        ]
        self._metrics.append(
            create_local_dataframe(self.spark, entries, schemas.RUN_METRICS).coalesce(1)
        )

    def describe(self, run_id: str) -> Row | None:
        return self.runs().filter(f"run_id = {literal(run_id)}").first()

    def metrics_of(self, run_id: str) -> DataFrame:
        """Return a run's latest value for each metric, as ``metric_name`` and ``metric_value``."""
        entries = self.metrics().filter(f"run_id = {literal(run_id)}")
        latest_entries = latest(entries, ["metric_name"], ["logged_at", "entry_id"])
        return latest_entries.selectExpr("metric_name", "metric_value")

    def _write(
        self, run: Run, batch_name: str | None = None, **completion_fields
    ) -> None:
        config_json = json.dumps(run.config)
        record = {
            **asdict(run.info),
            **completion_fields,
            "run_id": run.run_id,
            "started_at": run.started_at,
            "config": config_json,
            "tags": {**run.info.release_tags, **run.info.tags},
            "parameters": flatten_config(config_json),
        }
        run_df = create_local_dataframe(self.spark, [record], _RUN_SCHEMA)
        enriched_df = run_df.selectExpr(
            "*", f"{RUN_NAME} AS run_name", f"{RUN_STATUS} AS status"
        )
        self._runs.append(enriched_df, batch_name)

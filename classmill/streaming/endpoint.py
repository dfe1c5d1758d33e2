"""Streaming model serving for incoming rows and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classmill.frames import cached
from classmill.functions.times import utc_now
from classmill.operators import model_columns, registry, requests
from classmill.operators.quality import get_incomplete_rows
from classmill.project import Project
from classmill.sources.storage import glob, read_json, write_json_atomic
from classmill.sources.tables import AppendOnlyTable
from classmill.streaming.jobs import StreamJob
from classmill.tracking.model_store import ModelStore, PinnedModel


class Endpoint(StreamJob):
    """Scores a stream with a pinned version of the project's model in one environment.

    Each environment has its own deployment record, checkpoint and output. To change versions, stop
    the stream, call :meth:`deploy` and restart it. No rows are rescored or lost.
    """

    def __init__(self, base_dir: str, environment: str, model_store: ModelStore):
        registry.validate_stage(environment)
        self.environment = environment
        self.models = model_store
        self.name = f"{model_store.project.experiment.strip('/').replace('/', '-')}-{environment}"
        self._model: PinnedModel | None = None
        super().__init__(model_store.spark, f"{base_dir}/{self.name}")

    def deploy(
        self,
        events: DataFrame,
        version: int | None = None,
        alias: str | None = None,
        *,
        loadable_only: bool = False,
    ) -> bool:
        """Pin ``version``, or the current target of ``alias`` (default: the environment name).

        An endpoint without a loadable model scores no rows. If ``loadable_only`` is set and the
        model cannot be loaded, keep the current deployment and return False.
        """
        model = self.models.resolve(
            events, version=version, alias=alias or self.environment
        )
        if loadable_only and model.classifier is None:
            return False
        previous = self.record()
        now = utc_now().isoformat()
        record = {
            "endpoint": self.name,
            "revision": previous["revision"] + 1 if previous else 1,
            "created_at": previous["created_at"] if previous else now,
            "updated_at": now,
            "model_name": model.name,
            "model_version": model.version,
            "model_alias": model.alias,
            "run_id": model.run_id,
        }
        write_json_atomic(
            self.spark, f"{self.folder}/record/{record['revision']:08d}.json", record
        )
        return True

    def record(self) -> dict | None:
        """Return the latest deployment record, or None if the endpoint was never deployed."""
        latest_path = next(glob(self.spark, self.folder, "record/*.json"), None)
        return latest_path and read_json(self.spark, latest_path)

    def deployed(self) -> PinnedModel:
        record = self.record()
        if record is None:
            raise RuntimeError(f"endpoint {self.name} has not been deployed")
        metadata = (
            record[key]
            for key in ("model_name", "model_version", "model_alias", "run_id")
        )
        return PinnedModel(
            self.models.project, *metadata, self.models.load(record["run_id"])
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._model = self.deployed()
        if read_json(self.spark, self._schemas_path) is None:
            outputs = self._outputs(stream_df).items()
            table_schemas = {
                table_name: df.schema.toDDL() for table_name, df in outputs
            }
            write_json_atomic(self.spark, self._schemas_path, table_schemas)
        return super().start(stream_df, trigger_interval)

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            for table_name, df in self._outputs(batch_df).items():
                self._table(table_name).append(df, batch_name)

    def read(self) -> DataFrame:
        """Return the scored rows with their inference timestamp and model metadata."""
        return self._table("scored").read()

    def quarantined(self) -> DataFrame:
        return self._table("quarantine").read()

    @property
    def _schemas_path(self) -> str:
        return f"{self.folder}/schemas.json"

    def _outputs(self, df: DataFrame) -> dict[str, DataFrame]:
        return {
            "scored": self._model.stamp(self._model.score(df), utc_now()),
            "quarantine": get_incomplete_rows(df, self.models.project),
        }

    def _table(self, name: str) -> AppendOnlyTable:
        table_schemas = read_json(self.spark, self._schemas_path)
        if table_schemas is None:
            raise RuntimeError(f"endpoint {self.name} has never been started")
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", table_schemas[name])


class RequestServer(StreamJob):
    """Serves JSON prediction requests for any registered model.

    Requests are deduplicated by ``request_id``, no matter how late a retry arrives. The registry is
    snapshotted when the server is created. ``nodes`` is the node table for tree models.
    """

    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        events: DataFrame,
        saved_models: DataFrame,
        project: Project,
        nodes: DataFrame | None = None,
    ):
        super().__init__(spark, base_dir)
        self.project = project
        self._nodes = nodes
        packed_models = model_columns.pack_models(saved_models, project)
        self._models = requests.build_model_lookup(events, packed_models)
        self._responses = AppendOnlyTable(
            spark,
            f"{base_dir}/responses",
            """request_id BIGINT, model_name STRING, resolved_version BIGINT, status STRING,
               predictions ARRAY<BIGINT>, probabilities ARRAY<ARRAY<DOUBLE>>""",
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        requests_df = stream_df.filter("payload IS NOT NULL").drop("feature_vector")
        return requests_df.dropDuplicates(["request_id"])

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        scored = requests.score_record_requests(
            batch_df, self._models, self.project, self._nodes
        )
        proba_expr = (
            "IF(return_proba IS NOT FALSE, probabilities, NULL) AS probabilities"
        )
        self._responses.append(
            scored.selectExpr("* EXCEPT (probabilities)", proba_expr), batch_name
        )

    def read(self) -> DataFrame:
        return self._responses.read()

"""End-to-end release pipeline, from training to a smoke-tested production endpoint."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame

from classmill.frames import create_local_dataframe
from classmill.models.training import Recipe, TrainingSet
from classmill.plans.training import validate_run, register_run, train_and_log
from classmill.plans.validation import ValidationFailed, validate
from classmill.sources.storage import read_json, write_json_atomic
from classmill.streaming.endpoint import Endpoint
from classmill.streaming.jobs import Inbox
from classmill.tracking.run_log import RunInfo
from classmill.tracking.workspace import Workspace

REPORT_SCHEMA = """stage_no INT, stage STRING, status STRING, model_version BIGINT, n_rows BIGINT,
                   accuracy DOUBLE, macro_f1 DOUBLE, detail STRING"""


class _StagePending(Exception):
    """Raised when a stage is waiting on external input, such as approval or traffic."""


@dataclass
class Release:
    """Runs one build through all release stages, serving ``traffic`` in each environment.

    Each completed stage writes a checkpoint to the workspace. After an interruption, a failed check
    or a wait for approval, rerunning the release resumes at the first stage without a checkpoint.
    """

    data: TrainingSet
    traffic: Inbox
    workspace: Workspace
    info: RunInfo
    recipe: Recipe = field(default_factory=Recipe)
    approved_by: str | None = None

    def __post_init__(self):
        if not self.info.build_id:
            raise ValueError("a release needs a build id, by which it is resumed")
        self._notes: dict[str, dict] = {}

    def run(self) -> DataFrame:
        """Run stages until one blocks, and report each as done, failed, waiting or not reached."""
        stages = {
            "train": self._train,
            "register": self._register,
            "stage": lambda: self._promote("staging"),
            "serve_staging": lambda: self._serve("staging"),
            "validate": self._validate,
            "approve": self._approve,
            "promote": lambda: self._promote("production"),
            "serve_production": lambda: self._serve("production"),
            "smoke_test": self._smoke_test,
        }
        spark = self.workspace.spark
        info = self.info
        halted = {}
        release_name = quote(
            f"{info.release_version}_{info.training_context}_{info.build_id}", safe=""
        )
        for stage, run_stage in stages.items():
            path = f"{self.workspace.folder}/releases/{release_name}/{stage}.json"
            checkpoint = read_json(spark, path)
            if checkpoint is None:
                try:
                    checkpoint = {"status": "done", **run_stage()}
                except (ValidationFailed, _StagePending) as exc:
                    status = "waiting" if isinstance(exc, _StagePending) else "failed"
                    halted[stage] = {"status": status, "detail": str(exc)}
                    break
                write_json_atomic(spark, path, checkpoint)
            self._notes[stage] = checkpoint
        outcomes = self._notes | halted
        report = (
            {
                "stage_no": stage_no,
                "stage": stage,
                **outcomes.get(stage, {"status": "not_reached"}),
            }
            for stage_no, stage in enumerate(stages, start=1)
        )
        return create_local_dataframe(spark, report, REPORT_SCHEMA)

    @property
    def _run_id(self) -> str:
        return self._notes["train"]["run_id"]

    @property
    def _version(self) -> int:
        return self._notes["register"]["model_version"]

    def _endpoint(self, environment: str) -> Endpoint:
        return Endpoint(
            self.workspace.endpoints_folder, environment, self.workspace.models
        )

    def _train(self) -> dict:
        run = train_and_log(self.data, self.workspace, self.info, self.recipe)
        return {
            "run_id": run.run_id,
            "n_rows": run.config["data"]["train_rows"],
            "accuracy": run.metrics["val_accuracy"],
            "macro_f1": run.metrics["val_macro_f1"],
            "detail": run.run_name,
        }

    def _register(self) -> dict:
        validate_run(self._run_id, self.data, self.workspace).require_pass()
        model_name = self.data.project.model_name
        version = register_run(self._run_id, self.info, model_name, self.workspace)
        return {"model_version": version, "detail": model_name}

    def _promote(self, stage: str) -> dict:
        self.workspace.registry.promote(
            self.data.project.model_name,
            self._version,
            stage,
            approved_by=(
                self._notes["approve"]["detail"] if stage == "production" else None
            ),
            results={"build_id": self.info.build_id, "passed": True},
            once=f"release to {stage} {self._run_id}",
        )
        return {"model_version": self._version}

    def _serve(self, environment: str) -> dict:
        endpoint = self._endpoint(environment)
        endpoint.deploy(self.workspace.registry.events(), self._version)
        endpoint.catch_up(self.traffic.stream())
        served_count = (
            endpoint.read().filter(f"model_version = {self._version}").count()
        )
        return {
            "model_version": self._version,
            "n_rows": served_count,
            "detail": endpoint.name,
        }

    def _validate(self) -> dict:
        """Validate the model that is actually deployed to the staging endpoint."""
        deployed_model = self._endpoint("staging").deployed()
        if deployed_model.version != self._version:
            raise ValidationFailed(
                f"staging now serves version {deployed_model.version}"
            )
        result = validate(
            deployed_model.classifier, self.data.split.test, self.data.project
        )
        result.require_pass()
        return {
            **asdict(result),
            "model_version": self._version,
            "n_rows": result.test_rows,
        }

    def _approve(self) -> dict:
        min_accuracy = self.data.project.thresholds.production_accuracy
        if self._notes["validate"]["accuracy"] < min_accuracy:
            raise ValidationFailed(f"production needs an accuracy of {min_accuracy}")
        if not (self.approved_by or "").strip():
            raise _StagePending("production needs an approver")
        return {"model_version": self._version, "detail": self.approved_by}

    def _smoke_test(self) -> dict:
        """Check that the endpoint's predictions match batch scoring with the production alias."""
        endpoint = self._endpoint("production")
        events_df = self.workspace.registry.events()
        model = self.workspace.models.resolve(events_df, alias="production")
        if {model.version, endpoint.record()["model_version"]} != {self._version}:
            raise ValidationFailed("production holds another version")
        if not self._notes["serve_production"]["n_rows"]:
            endpoint.catch_up(self.traffic.stream())
        served_df = endpoint.read().filter(f"model_version = {self._version}")
        rescored_df = model.score(
            served_df.selectExpr("*", "struct(prediction, confidence) AS _served")
        )
        is_mismatch = "NOT (_served <=> struct(prediction, confidence))"
        n_rows, n_mismatches = rescored_df.selectExpr(
            "count(prediction)", f"count_if({is_mismatch})"
        ).first()
        if n_mismatches:
            raise ValidationFailed(f"{n_mismatches} answers differ from batch scoring")
        if not n_rows:
            raise _StagePending("this version has not scored any traffic yet")
        return {"model_version": self._version, "n_rows": n_rows}

"""Resolve and load models by run ID, version or alias."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from classmill.frames import create_local_dataframe
from classmill.functions.naming import selector
from classmill.functions.sql import array_of, literal
from classmill.models.classifier import Classifier
from classmill.models.linear import LinearModel
from classmill.operators import registry, tree_tables
from classmill.operators.grouping import latest
from classmill.operators.quality import get_complete_rows
from classmill.operators.scores import with_probabilities, with_scores
from classmill.project import Project
from classmill.sources import schemas
from classmill.sources.storage import glob, write_json_atomic

logger = logging.getLogger(__name__)

_LINEAR_MODEL_FILE = "linear_row.json"
_TREE_MODEL_FILE = "tree_row.json"


@dataclass(frozen=True)
class PinnedModel:
    """A model resolved at a point in time. Later alias changes do not affect it."""

    project: Project
    name: str
    version: int | None = None
    alias: str = ""
    run_id: str | None = None
    classifier: Classifier | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Score the complete rows, or return an empty DataFrame if the model is not loadable."""
        complete_df = get_complete_rows(df, self.project)
        if self.classifier:
            return self.classifier.score(complete_df)
        logger.warning(
            "%s has no loadable version for this request; nothing is scored", self.name
        )
        classes = self.project.classes
        empty_df = with_probabilities(
            complete_df.filter("FALSE"), ["double(NULL)"] * len(classes)
        )
        return with_scores(empty_df, classes, self.project.label_name)

    def stamp(self, scored: DataFrame, scored_at: datetime) -> DataFrame:
        """Add the inference timestamp and model metadata, including the resolved version."""
        metadata_exprs = {
            "inference_timestamp": literal(scored_at),
            "model_name": literal(self.name),
            "model_version": f"bigint({literal(self.version)})",
            "model_alias": literal(self.alias),
        }
        return scored.withColumns(
            {name: expr(sql) for name, sql in metadata_exprs.items()}
        )


class ModelStore:
    """Loads models by run ID from the training output directory and from saved model tables."""

    def __init__(
        self,
        spark: SparkSession,
        project: Project,
        base_dir: str | None = None,
        saved_models: DataFrame | None = None,
        saved_trees: DataFrame | None = None,
        saved_nodes: DataFrame | None = None,
    ):
        self.spark = spark
        self.project = project
        self.folder = base_dir
        self.saved_models = saved_models
        self.saved_trees = saved_trees
        self.saved_nodes = saved_nodes
        self._last_found: tuple[str | None, Classifier | None] = None, None

    def save(self, run_id: str, classifier: Classifier) -> None:
        """Save a run's model. If the run is restarted, the latest attempt takes precedence."""
        attempt_id = f"{len(self._attempts(run_id)):04d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._run_folder(run_id)}/{attempt_id}"
        classifier.save(self.spark, path)
        if classifier.preprocessor.features.group in self.project.catalog.groups:
            filename = (
                _LINEAR_MODEL_FILE
                if isinstance(classifier.estimator, LinearModel)
                else _TREE_MODEL_FILE
            )
            write_json_atomic(
                self.spark, f"{path}/{filename}", classifier.to_saved_row(run_id)
            )

    def linear_models(self) -> DataFrame:
        """Return all linear models as one DataFrame with the ``schemas.SAVED_MODELS`` schema."""
        return _union_optional(
            self._own_rows(_LINEAR_MODEL_FILE, schemas.SAVED_MODELS), self.saved_models
        )

    def all_models(self) -> tuple[DataFrame, DataFrame]:
        """Return a DataFrame of all models and a DataFrame of the tree models' nodes."""
        schema = (
            f"{schemas.SAVED_TREE_MODELS}, nodes ARRAY<STRUCT<{schemas.NODE_FIELDS}>>"
        )
        stored_df = self._own_rows(_TREE_MODEL_FILE, schema)
        trees = _union_optional(stored_df.drop("nodes"), self.saved_trees)
        nodes = _union_optional(
            stored_df.selectExpr("run_id", "inline(nodes)"), self.saved_nodes
        )
        return tree_tables.union_models(self.linear_models(), trees), nodes

    def load(self, run_id: str | None) -> Classifier | None:
        """Load a run's model, or return None if it is missing or unreadable."""
        if run_id is None:
            return None
        if self.folder and (attempt_paths := self._attempts(run_id)):
            try:
                return Classifier.load(self.spark, attempt_paths[0])
            except (KeyError, TypeError, ValueError) as error:
                logger.warning(
                    "the model in %s is damaged: %r", attempt_paths[0], error
                )
                return None
        # Cache the last lookup: it scans the tables, and endpoints load the same run on every start.
        cached_run_id, classifier = self._last_found
        if run_id != cached_run_id or classifier is None:
            classifier = self._find_in_tables(run_id)
            self._last_found = run_id, classifier
        return classifier

    def of_run(self, run_id: str) -> PinnedModel:
        """Return a training run's model, whether or not it is registered."""
        model_name = f"run_{run_id[:8]}"
        return PinnedModel(
            self.project, model_name, run_id=run_id, classifier=self.load(run_id)
        )

    def resolve(
        self,
        events: DataFrame,
        model_name: str | None = None,
        version: int | str | None = None,
        alias: str | None = None,
    ) -> PinnedModel:
        """Resolve a registered model by version if given, else by alias, else to its latest version.

        There is no fallback if the requested version or alias is not found.
        """
        return self.resolve_all(events, [(version, alias)], model_name)[0]

    def resolve_all(
        self,
        events: DataFrame,
        requested: Iterable[tuple[int | str | None, str | None]],
        model_name: str | None = None,
    ) -> list[PinnedModel]:
        """Resolve multiple (version, alias) pairs for one model in a single read of the event log."""
        model_name = model_name or self.project.model_name
        pairs = [
            ("" if version is None else str(version), alias or "")
            for version, alias in requested
        ]
        selectors_expr = array_of(selector(*map(literal, pair)) for pair in pairs)
        matches = (
            registry.get_version_selectors(
                events.filter(f"model_name = {literal(model_name)}")
            )
            .selectExpr("*", f"posexplode({selectors_expr}) AS (place, wanted)")
            .filter("selector = wanted")
            .selectExpr("place", "struct(model_version, run_id)")
        )
        matches_by_index = dict(matches.collect())
        models = []
        for index, (version, alias) in enumerate(pairs):
            resolved_version, run_id = matches_by_index.get(index, (None, None))
            alias = "" if version else alias
            models.append(
                PinnedModel(
                    self.project,
                    model_name,
                    resolved_version,
                    alias,
                    run_id,
                    self.load(run_id),
                )
            )
        return models

    def _find_in_tables(self, run_id: str) -> Classifier | None:
        if self.saved_models is not None:
            for row in self.saved_models.filter(f"run_id = {literal(run_id)}").take(1):
                return Classifier.from_saved_row(row, self.project)
        if self.saved_trees is not None:
            for row in self.saved_trees.filter(f"run_id = {literal(run_id)}").take(1):
                return Classifier.from_saved_trees(row, self.saved_nodes, self.project)
        return None

    def _own_rows(self, filename: str, schema: str) -> DataFrame:
        """Return the latest model row saved as ``filename`` for each run."""
        if not (self.folder and any(glob(self.spark, self.folder, f"*/*/{filename}"))):
            return create_local_dataframe(self.spark, [], schema)
        attempts_df = self.spark.read.json(f"{self.folder}/*/*/{filename}", schema)
        with_path_df = attempts_df.selectExpr("*", "_metadata.file_path")
        return latest(with_path_df, ["run_id"], ["file_path"]).drop("file_path")

    def _run_folder(self, run_id: str) -> str:
        return f"{self.folder}/run-{quote(run_id, safe='')}"

    def _attempts(self, run_id: str) -> list[str]:
        model_paths = glob(self.spark, self._run_folder(run_id), "*/model.json")
        return [path.removesuffix("/model.json") for path in model_paths]


def _union_optional(df: DataFrame, other_df: DataFrame | None) -> DataFrame:
    return df if other_df is None else other_df.unionByName(df)

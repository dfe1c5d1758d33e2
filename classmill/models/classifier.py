"""A fitted model bundled with everything needed to score raw rows, saved and loaded as a unit."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from classmill.frames import require_columns
from classmill.functions.numeric import finite_or_null
from classmill.functions.sql import literal, quoted
from classmill.models.linear import LinearModel
from classmill.models.trees import TreeEnsemble
from classmill.operators import tree_tables
from classmill.operators.features import FeatureSet
from classmill.operators.scaling import Preprocessor
from classmill.operators.scores import with_scores
from classmill.project import Project
from classmill.sources.storage import read_json, write_json_atomic

EXAMPLE_ROWS = 5

Estimator = LinearModel | TreeEnsemble
_ESTIMATOR_TYPES = {
    estimator_cls.__name__: estimator_cls
    for estimator_cls in (LinearModel, TreeEnsemble)
}


def build_signature(features: FeatureSet) -> dict:
    """Return the input and output names and types of a model that uses these features."""
    return {
        "inputs": [{"name": name, "type": "double"} for name in features.names],
        "outputs": [{"name": "prediction", "type": "long"}],
    }


def build_input_example(
    preprocessor: Preprocessor, rows: DataFrame, key_col: str
) -> list[dict]:
    """Return the key and scaled features of the first ``EXAMPLE_ROWS`` rows in key order."""
    example_rows = (
        preprocessor.transform(rows, [key_col]).orderBy(key_col).limit(EXAMPLE_ROWS)
    )
    return [row.asDict() for row in example_rows.collect()]


@dataclass(frozen=True)
class Classifier:
    """Bundles feature definitions, scaler, estimator and class names so scoring runs every step."""

    preprocessor: Preprocessor
    estimator: Estimator
    classes: tuple[str, ...]
    label_name: str
    signature: dict | str | None = None
    example: list[dict] | str | None = None

    @classmethod
    def from_saved_row(cls, model_row: Row, project: Project) -> Classifier:
        """Load a linear model from a row matching ``schemas.SAVED_MODELS``."""
        return cls(
            _restore_preprocessor(model_row, project),
            LinearModel(model_row.coefficients, model_row.intercepts),
            project.classes,
            project.label_name,
            model_row.signature,
            model_row.input_example,
        )

    @classmethod
    def from_saved_trees(
        cls, model_row: Row, nodes: DataFrame, project: Project
    ) -> Classifier:
        """Load a tree model from its nodes and a row matching ``schemas.SAVED_TREE_MODELS``."""
        trees = tree_tables.rows_to_trees(
            nodes.filter(f"run_id = {literal(model_row.run_id)}").toArrow()
        )
        link = tree_tables.LINK_BY_TYPE[model_row.model_type]
        ensemble = TreeEnsemble(
            trees, link, len(model_row.centers), len(project.classes)
        )
        return cls(
            _restore_preprocessor(model_row, project),
            ensemble,
            project.classes,
            project.label_name,
        )

    @classmethod
    def from_tree_table(
        cls, nodes: DataFrame, name: str, link: str, project: Project
    ) -> Classifier:
        """Load a stored ensemble that uses the unscaled measurements as features."""
        columns = project.measurements
        n_classes = len(project.classes)
        identity_scaler = Preprocessor(FeatureSet.of_columns(columns), "none")
        return cls(
            identity_scaler.with_statistics([(0.0, 1.0)] * len(columns)),
            TreeEnsemble.from_table(nodes, name, link, columns, n_classes),
            project.classes,
            project.label_name,
        )

    def to_saved_row(self, run_id: str) -> dict:
        """Serialize the model to a row for join-based scoring; tree models nest their ``nodes``."""
        common_fields = {
            "run_id": run_id,
            "feature_group": self.preprocessor.features.group,
            "scaling_method": self.preprocessor.method,
            "centers": self.preprocessor.centers,
            "scales": self.preprocessor.scales,
        }
        if isinstance(self.estimator, TreeEnsemble):
            type_by_link = {
                link: name for name, link in tree_tables.LINK_BY_TYPE.items()
            }
            nodes = tree_tables.trees_to_rows(self.estimator.trees)
            return common_fields | {
                "model_type": type_by_link[self.estimator.link],
                "nodes": nodes,
            }
        feature_names = self.preprocessor.features.names
        example = [[row[name] for name in feature_names] for row in self.example or ()]
        return common_fields | {
            "coefficients": self.estimator.coefficients,
            "intercepts": self.estimator.intercepts,
            "signature": self.signature and json.dumps(self.signature),
            "input_example": json.dumps(example) if example else None,
        }

    def score(self, rows: DataFrame) -> DataFrame:
        """Append the prediction, its class name, its confidence and one probability per class.

        Source columns are resolved by name. Scores are null if a feature is missing or undefined.
        """
        require_columns(rows, self.preprocessor.features.source_columns)
        return self._score(rows, self.preprocessor.expressions())

    def score_vectors(self, rows: DataFrame, vector_col: str) -> DataFrame:
        """Score an array column of pre-scaled features. Wrong-length arrays get null scores."""
        n_features = len(self.preprocessor.features.names)
        vector_sql = (
            f"IF(size({quoted(vector_col)}) = {n_features}, {quoted(vector_col)}, NULL)"
        )
        return self._score(
            rows, [finite_or_null(f"get({vector_sql}, {i})") for i in range(n_features)]
        )

    def _score(self, rows: DataFrame, scaled_features: Sequence[str]) -> DataFrame:
        inputs = {f"_x{i}": sql for i, sql in enumerate(scaled_features)}
        scaled = rows.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in inputs.items())
        )
        scored = self.estimator.with_probabilities(scaled, list(inputs)).drop(*inputs)
        return with_scores(scored, self.classes, self.label_name)

    def predict(
        self, rows: DataFrame, label_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``y_true`` and ``y_pred`` for labelled rows, as the metric operators expect."""
        label_exprs = (f"{quoted(label_col)} AS y_true", "prediction AS y_pred")
        return self.score(rows).selectExpr(*map(quoted, keep_cols), *label_exprs)

    def importances(self) -> dict[str, float]:
        return dict(zip(self.preprocessor.features.names, self.estimator.importances()))

    def documented(self, rows: DataFrame, key_col: str) -> Classifier:
        """Return a copy with a signature and an input example taken from ``rows``."""
        signature = build_signature(self.preprocessor.features)
        return replace(
            self,
            signature=signature,
            example=build_input_example(self.preprocessor, rows, key_col),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON directory. ``model.json`` is written last and makes it loadable."""
        for name, document in (
            ("signature", self.signature),
            ("input_example", self.example),
        ):
            if document is not None:
                write_json_atomic(spark, f"{path}/{name}.json", document)
        model = {
            "preprocessor": self.preprocessor.to_dict(),
            "estimator_type": type(self.estimator).__name__,
            "estimator": vars(self.estimator),
            "classes": self.classes,
            "label_name": self.label_name,
        }
        write_json_atomic(spark, f"{path}/model.json", model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        model = read_json(spark, f"{path}/model.json")
        if model is None:
            raise FileNotFoundError(f"no model is saved in {path}")
        return cls(
            Preprocessor.from_dict(model["preprocessor"]),
            _ESTIMATOR_TYPES[model["estimator_type"]](**model["estimator"]),
            tuple(model["classes"]),
            model["label_name"],
            read_json(spark, f"{path}/signature.json"),
            read_json(spark, f"{path}/input_example.json"),
        )


def _restore_preprocessor(model_row: Row, project: Project) -> Preprocessor:
    features = project.catalog.group(model_row.feature_group)
    return Preprocessor(
        features,
        model_row.scaling_method,
        tuple(model_row.centers),
        tuple(model_row.scales),
    )

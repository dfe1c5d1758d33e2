"""Validate saved linear models against their saved signature and input example.

The quality gate only checks that both exist. This checks that callers can use them for inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.frames import add_optimizer_barrier, spread
from classmill.functions.classes import argmax_class
from classmill.functions.numeric import is_finite_vector
from classmill.functions.sql import array_of, literal
from classmill.operators import model_columns
from classmill.project import Project

_FIELDS = "ARRAY<STRUCT<name: STRING, type: STRING>>"


def smoke_test(saved_models: DataFrame, project: Project) -> DataFrame:
    """Return each run's signature status, example status and ``predictions`` for the example.

    A status is ``ok``, ``missing``, ``unreadable`` or ``mismatch``. A signature must list the
    features of the model's group in order, as doubles, and ``prediction`` (long) as the only
    output. An example must be a list of rows, each with one finite, scaled value per feature.
    """
    groups = project.catalog.groups.items()
    features_by_group = f"map({', '.join(f'{literal(group)}, {literal(names)}' for group, names in groups)})"
    parsed = spread(saved_models).selectExpr(
        "run_id",
        f"{model_columns.model_struct_sql(project)} AS model",
        f"{features_by_group}[feature_group] AS features",
        "signature IS NULL AS no_signature",
        "input_example IS NULL AS no_example",
        f"from_json(signature, 'inputs {_FIELDS}, outputs {_FIELDS}') AS declared",
        "from_json(input_example, 'ARRAY<ARRAY<DOUBLE>>') AS example",
    )
    feature_indices = range(model_columns.max_feature_count(project))
    inputs = [f"coalesce(get(r, {i}), 0.0D)" for i in feature_indices]
    row_margins = array_of(model_columns.margins(project, "model", inputs))
    margins = f"transform(example, r -> {row_margins})"
    return add_optimizer_barrier(parsed).selectExpr(
        "run_id",
        """CASE WHEN no_signature THEN 'missing'
                WHEN declared.inputs IS NULL THEN 'unreadable'
                WHEN declared.inputs.name = features
                 AND forall(declared.inputs, input -> input.type = 'double')
                 AND declared.outputs.name = array('prediction')
                 AND declared.outputs.type = array('long') THEN 'ok'
                ELSE 'mismatch' END AS signature_status""",
        f"""CASE WHEN no_example THEN 'missing'
                 WHEN example IS NULL THEN 'unreadable'
                 WHEN size(example) > 0
                  AND forall(example, r -> {is_finite_vector("r", "model.width")}) THEN 'ok'
                 ELSE 'mismatch' END AS example_status""",
        f"""IF(example_status = 'ok', transform({margins}, m -> {argmax_class("m")}), NULL)
            AS predictions""",
    )

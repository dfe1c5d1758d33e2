"""Score a table of requests, each of which specifies the model to use.

With linear models, a request's records stay in one row from parsing to response, so scoring needs
no shuffle and also works on streams. Callers must deduplicate retried requests first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from classmill.frames import add_optimizer_barrier
from classmill.functions.classes import class_name, argmax_class, normalise, odds
from classmill.functions.naming import selector, selector_kind
from classmill.functions.numeric import all_finite, is_finite_vector
from classmill.functions.sql import array_of, literal, quoted, struct_of
from classmill.operators import model_columns, registry, tree_tables
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.project import Project

_OBJECT_START = r"\A[ \t\r\n]*\{"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_MODEL_STATUS = """WHEN resolved_version IS NULL THEN 'no_version'
                   WHEN model IS NULL THEN 'not_loadable'"""


def build_model_lookup(
    events: DataFrame, models: DataFrame | None = None
) -> LookupTable:
    """Map each model name and selector to a version, plus ``model`` if packed models are given."""
    versions = registry.get_version_selectors(events).selectExpr(
        "model_name", "selector", "model_version AS resolved_version", "run_id"
    )
    if models is not None:
        versions = versions.join(models, "run_id", "left")
    return LookupTable(versions, ["model_name", "selector"])


def resolve(requests: DataFrame, models: LookupTable) -> DataFrame:
    """Add ``resolved_version`` from the requested version, else the alias, else the latest version.

    There is no fallback if the requested version or alias does not exist.
    """
    with_selector = requests.selectExpr(
        "*",
        f"{selector('model_version', 'model_alias')} AS selector",
        f"{selector_kind('selector')} AS resolved_by",
    )
    return models.join(with_selector).drop("selector")


def with_parsed_records(requests: DataFrame, project: Project) -> DataFrame:
    """Parse ``payload``, a JSON object or a non-empty array of objects, into ``records``.

    ``records`` is null for any other payload. A measurement is null unless it is a JSON number.
    """
    # Spark ignores anything after the first JSON value. Wrapping the payload with a random
    # sentinel, as {sentinel: [payload, [{sentinel: true}]]}, ensures it is exactly one value.
    sentinel = f"mark_{uuid.uuid4().hex}"
    prefix = literal(f'{{"{sentinel}":[')
    suffix = literal(f',[{{"{sentinel}":true}}]]}}')
    is_object = f"payload RLIKE {literal(_OBJECT_START)}"
    wrapped = f"concat({prefix}, IF({is_object}, concat('[', payload, ']'), payload), {suffix})"

    def from_json_sql(fields: str) -> str:
        schema = literal(
            f"{sentinel} ARRAY<ARRAY<STRUCT<{fields}>>>, _corrupt_record STRING"
        )
        return f"from_json(_wrapped, {schema}, {_STRICT_JSON})"

    items = f"get(_shape.{sentinel}, 0)"
    is_valid = f"""_shape._corrupt_record IS NULL AND get(get(_shape.{sentinel}, 1), 0).{sentinel}
                AND IF({is_object}, size({items}) = 1, size({items}) > 0)
                AND forall({items}, r -> r IS NOT NULL)"""
    # Structure is validated separately, so a measurement of the wrong type nulls only that field.
    measurements = from_json_sql(
        ", ".join(f"{quoted(name)}: DOUBLE" for name in project.measurements)
    )
    return requests.selectExpr(
        "*",
        f"{wrapped} AS _wrapped",
        f"{from_json_sql(f'{sentinel}: BOOLEAN')} AS _shape",
        f"IF({is_valid}, get({measurements}.{sentinel}, 0), NULL) AS records",
    ).drop("_wrapped", "_shape")


def score_record_requests(
    requests: DataFrame,
    models: LookupTable,
    project: Project,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Add a ``status`` and, where it is ``scored``, each record's probabilities and prediction.

    One invalid record fails the whole request. If ``nodes`` is given, all model types are supported
    and ``model_type`` is also added.
    """
    resolved = resolve(requests, models)
    if nodes is None:
        return _score_requests_inline(resolved, project)
    with_type = add_optimizer_barrier(resolved.selectExpr("*", "model.model_type"))
    score_fn = partial(tree_tables.score_trees, project=project, nodes=nodes)
    tree_scores = score_requests_with(
        with_type.filter(tree_tables.HAS_TREES), score_fn, project, ["model"]
    )
    inline_scores = _score_requests_inline(
        with_type.filter(f"NOT {tree_tables.HAS_TREES}"), project
    )
    return inline_scores.unionByName(tree_scores)


def _score_requests_inline(resolved: DataFrame, project: Project) -> DataFrame:
    n_classes = len(project.classes)
    scaled = model_columns.scaled_features_sql(
        project, "model", lambda name: f"r.{quoted(name)}"
    )
    margins = model_columns.margins(
        project, "model", [f"r[{i}]" for i in range(len(scaled))]
    )
    nan_safe_margins = array_of(f"nanvl({margin}, NULL)" for margin in margins)
    probabilities = "records"
    for step in (
        array_of(scaled),
        nan_safe_margins,
        odds("r", n_classes),
        normalise("r", n_classes),
    ):
        probabilities = f"transform({probabilities}, r -> {step})"
    return with_parsed_records(resolved, project).selectExpr(
        "* EXCEPT (model, records)",
        f"""CASE {_MODEL_STATUS} WHEN {_all_records_complete_sql(project)} THEN 'scored'
                 ELSE 'bad_payload' END AS status""",
        f"IF(status = 'scored', {probabilities}, NULL) AS probabilities",
        f"transform(probabilities, p -> {argmax_class('p')}) AS predictions",
    )


def score_requests_with(
    requests: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    project: Project,
    scoring_columns: Sequence[str] = (),
) -> DataFrame:
    """Score requests like :func:`score_record_requests`, using any row-scoring function.

    Records are exploded, scored and regrouped by request, which requires a shuffle.
    ``scoring_columns`` are passed to ``score_fn`` with every record and dropped from the result.
    """
    validated = with_parsed_records(requests, project).selectExpr(
        "* EXCEPT (records)",
        f"IF({_all_records_complete_sql(project)}, records, NULL) AS records",
    )
    passthrough_columns = (
        quoted(name) for name in requests.columns if name not in scoring_columns
    )
    exploded = validated.selectExpr(
        "request_id",
        *scoring_columns,
        f"{struct_of(passthrough_columns)} AS request",
        "posexplode_outer(records) AS (record_no, record)",
    ).selectExpr(
        "* EXCEPT (request, record)",
        "record.*",
        "IF(record_no > 0, NULL, request) AS request",
    )
    probabilities = array_of(quoted(f"prob_{name}") for name in project.classes)
    record_scores = (
        f"collect_list(struct(record_no, prediction, {probabilities} AS shares))"
    )
    grouped = aggregate(
        score_fn(exploded),
        ["request_id"],
        "any_value(request, TRUE) AS request",
        f"IF(count(record_no) > 0, sort_array({record_scores}), NULL) AS answers",
    )
    return grouped.selectExpr(
        "request.*",
        "IF(answers IS NULL, 'bad_payload', 'scored') AS status",
        "answers.shares AS probabilities",
        "answers.prediction AS predictions",
    )


def build_responses(scored: DataFrame, project: Project) -> DataFrame:
    """Build one nested response per scored request, with null probabilities if it opted out."""
    include_proba = "return_proba IS NOT FALSE"
    record = struct_of(
        [
            "predictions[i] AS prediction",
            f"{class_name('predictions[i]', project.classes)} AS {quoted(project.label_name)}",
            f"IF({include_proba}, array_max(p), NULL) AS confidence",
            f"IF({include_proba}, map_from_arrays({literal(project.classes)}, p), NULL) AS probabilities",
        ]
    )
    return scored.filter("status = 'scored'").selectExpr(
        "request_id",
        "model_name",
        "resolved_version AS model_version",
        "model_alias",
        *({"model_type"} & set(scored.columns)),
        f"{literal(project.classes)} AS class_names",
        f"transform(probabilities, (p, i) -> {record}) AS records",
    )


def score_vector_requests(
    requests: DataFrame,
    models: LookupTable,
    project: Project,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Add a ``status`` and scores for each ``feature_vector`` of already scaled features."""
    is_valid = is_finite_vector("feature_vector", "model.width")
    status = f"CASE {_MODEL_STATUS} WHEN {is_valid} THEN 'scored' ELSE 'bad_vector' END AS status"
    validated = resolve(requests, models).selectExpr("*", status)
    scoring_input = validated.selectExpr(
        "* EXCEPT (model)", "IF(status = 'scored', model, NULL) AS model"
    )
    feature_indices = range(model_columns.max_feature_count(project))
    inputs = [f"coalesce(get(feature_vector, {i}), 0.0D)" for i in feature_indices]
    return tree_tables.score(scoring_input, project, nodes, inputs)


def _all_records_complete_sql(project: Project) -> str:
    is_complete = all_finite(f"r.{quoted(name)}" for name in project.measurements)
    return f"forall(records, r -> {is_complete})"

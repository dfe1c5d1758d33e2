"""Linear models as the values of a column, so that each row can be scored by its own.

A model is packed into a flat struct of numbers that are never null. The generated code for it is
then small enough for the JVM to compile, which makes it about ten times faster than arithmetic on
the nested arrays in which models are stored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from classmill.functions.sql import literal, quoted, struct_of
from classmill.operators.scores import with_scores, with_softmax
from classmill.project import Project

# If models of several types are packed together, each also says which one it is.
IDENTITY_COLUMNS = ("run_id", "model_type")

_NAN_SQL = "double('nan')"


def model_struct_sql(project: Project, *extra: str) -> str:
    """SQL for the struct, over the columns of ``schemas.SAVED_MODELS``."""
    numbers = (
        f"coalesce({sql}, {default}) AS {name}"
        for name, sql, default in _model_fields(project)
    )
    return struct_of([*numbers, *extra])


def pack_models(
    saved_models: DataFrame, project: Project, key: str = "run_id"
) -> DataFrame:
    """The key and the struct ``model`` of each saved model."""
    identity = IDENTITY_COLUMNS if "model_type" in saved_models.columns else ()
    return saved_models.selectExpr(
        quoted(key), f"{model_struct_sql(project, *identity)} AS model"
    )


def scaler_struct_sql(project: Project) -> str:
    """SQL for just the scaler and the identity in a ``model`` packed among several types."""
    names = (name for name, _, _ in _scaler_fields(project))
    return struct_of(f"model.{name} AS {name}" for name in (*names, *IDENTITY_COLUMNS))


def max_feature_count(project: Project) -> int:
    """The most features that a model of the project can have."""
    return max(map(len, project.catalog.groups.values()))


def scaled_features_sql(
    project: Project, model: str, column: Callable[[str], str] = quoted
) -> list[str]:
    """SQL per slot for the feature that the model has there, scaled; 0 beyond its last slot."""
    slots: dict[int, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
    for number, group in enumerate(project.catalog.groups, start=1):
        for slot, sql in enumerate(project.catalog.group(group).expressions(column)):
            slots[slot][sql].append(str(number))

    def scaled(slot: int, choices: dict[str, list[str]]) -> str:
        feature, *others = choices
        for other in others:
            feature = f"IF({model}.group_no IN ({', '.join(choices[other])}), {other}, {feature})"
        value = f"try_divide({feature} - {model}.center{slot}, {model}.scale{slot})"
        return f"IF({model}.width > {slot}, coalesce({value}, {_NAN_SQL}), 0.0D)"

    return [scaled(slot, choices) for slot, choices in slots.items()]


def margins(project: Project, model: str, inputs: Sequence[str]) -> list[str]:
    """SQL per class for the model's margin over scaled ``inputs``."""

    def margin(code: int) -> str:
        terms = (f"{model}.weight{code}_{slot} * {x}" for slot, x in enumerate(inputs))
        return " + ".join([f"{model}.intercept{code}", *terms])

    return [margin(code) for code in range(len(project.classes))]


def score(
    rows: DataFrame, project: Project, inputs: Sequence[str] | None = None
) -> DataFrame:
    """Replace the struct ``model`` by its scores: null if it is, or if a feature is undefined.

    Rows that have a model must be complete. ``inputs`` is SQL for features that are already scaled.
    """
    absent = struct_of(
        f"{default} AS {name}" for name, _, default in _model_fields(project)
    )
    inputs = inputs or scaled_features_sql(project, "_model")
    names = [f"_x{slot}" for slot in range(len(inputs))]
    scaled = rows.selectExpr(
        "* EXCEPT (model)", f"coalesce(model, {absent}) AS _model"
    ).selectExpr("*", *(f"{sql} AS {name}" for sql, name in zip(inputs, names)))
    scored = with_softmax(scaled, margins(project, "_model", names)).drop(
        "_model", *names
    )
    return with_scores(scored, project.classes, project.label_name)


def _model_fields(project: Project) -> list[tuple[str, str, str]]:
    """Each field of the struct: its name, where it is stored and its value if it is not."""
    slots = range(max_feature_count(project))
    codes = range(len(project.classes))
    return [
        *_scaler_fields(project),
        *((f"intercept{k}", f"get(intercepts, {k})", _NAN_SQL) for k in codes),
        *(
            (f"weight{k}_{i}", f"get(get(coefficients, {k}), {i})", "0.0D")
            for k in codes
            for i in slots
        ),
    ]


def _scaler_fields(project: Project) -> list[tuple[str, str, str]]:
    slots = range(max_feature_count(project))
    groups = literal(list(project.catalog.groups))
    return [
        ("group_no", f"array_position({groups}, feature_group)", "0L"),
        ("width", "array_size(centers)", "0"),
        *((f"center{i}", f"get(centers, {i})", "0.0D") for i in slots),
        *((f"scale{i}", f"get(scales, {i})", "1.0D") for i in slots),
    ]

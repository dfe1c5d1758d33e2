"""Convert class margins to score columns, consistently across all model types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from classmill.functions.sql import literal, quoted


def with_probabilities(rows: DataFrame, probabilities: Sequence[str]) -> DataFrame:
    """Add one probability column per class from SQL expressions, for :func:`with_scores`."""
    names = _names("probability", len(probabilities))
    return rows.selectExpr(
        "*", *(f"{sql} AS {name}" for sql, name in zip(probabilities, names))
    )


def with_softmax(rows: DataFrame, margins: Sequence[str]) -> DataFrame:
    """Add softmax probabilities for the margins; all are null if any margin is null or NaN."""
    margin_columns = _names("margin", len(margins))
    exp_columns = _names("odds", len(margins))
    # Subtract the largest margin so the exponentials cannot overflow.
    exponentiated = rows.selectExpr(
        "*",
        *(f"{sql} AS {name}" for sql, name in zip(margins, margin_columns)),
        f"greatest({', '.join(margin_columns)}) AS _largest",
        *(
            f"exp({margin} - _largest) AS {name}"
            for margin, name in zip(margin_columns, exp_columns)
        ),
        f"nanvl({' + '.join(exp_columns)}, NULL) AS _all_odds",
    )
    normalised = with_probabilities(
        exponentiated, [f"try_divide({name}, _all_odds)" for name in exp_columns]
    )
    return normalised.drop(*margin_columns, *exp_columns, "_largest", "_all_odds")


def score_columns(classes: Sequence[str], label_name: str) -> dict[str, str]:
    """Map each score column to its SQL expression. Ties resolve to the lowest class code."""
    probabilities = _names("probability", len(classes))
    confidence = f"greatest({', '.join(probabilities)})"
    branches = " ".join(
        f"WHEN {prob} THEN {code}L" for code, prob in enumerate(probabilities)
    )
    prediction = f"CASE {confidence} {branches} END"
    return {
        "prediction": prediction,
        f"{label_name}_predicted": f"get({literal(tuple(classes))}, int({prediction}))",
        "confidence": confidence,
        **{f"prob_{name}": prob for name, prob in zip(classes, probabilities)},
    }


def with_scores(rows: DataFrame, classes: Sequence[str], label_name: str) -> DataFrame:
    """Replace the temporary probability columns and any existing scores with the score columns."""
    score_exprs = score_columns(classes, label_name)
    replaced_columns = {*score_exprs, *_names("probability", len(classes))}
    passthrough_columns = (
        quoted(name) for name in rows.columns if name not in replaced_columns
    )
    return rows.selectExpr(
        *passthrough_columns,
        *(f"{sql} AS {quoted(name)}" for name, sql in score_exprs.items()),
    )


def _names(prefix: str, count: int) -> list[str]:
    return [f"_{prefix}{code}" for code in range(count)]

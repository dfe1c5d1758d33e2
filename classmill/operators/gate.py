"""The release quality gate, implemented as a projection over a table of candidate models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.functions.numeric import finite_or_null
from classmill.functions.sql import array_of, literal
from classmill.project import Thresholds

GATE_METRICS = ("accuracy", "macro_f1", "inference_time_ms")

# Round metrics to this many decimals before comparing, so floating-point error in a mean cannot
# fail a model that is exactly at the threshold.
METRIC_DECIMALS = 9


def with_quality_checks(metrics_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``accuracy_ok``, ``f1_ok`` and ``passed`` to newly computed metrics."""
    return metrics_df.selectExpr(
        "*",
        f"round(accuracy, {METRIC_DECIMALS}) >= {literal(thresholds.min_accuracy)} AS accuracy_ok",
        f"round(macro_f1, {METRIC_DECIMALS}) >= {literal(thresholds.min_macro_f1)} AS f1_ok",
        "accuracy_ok AND f1_ok AS passed",
    )


def apply_quality_gate(candidates_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Validate candidate models, adding ``checks``, ``errors``, ``warnings`` and ``passed``.

    The input must have ``model_loadable``, ``has_signature``, ``has_input_example`` and the three
    ``GATE_METRICS``. A missing metric fails its check; a missing input example is only a warning.
    A model that cannot be loaded reports only ``not_loadable``, and its metrics are set to null.
    """
    conditions = {
        "signature": "has_signature",
        "inference_time": f"inference_time_ms <= {literal(thresholds.max_inference_time_ms)}",
        "accuracy": f"accuracy >= {literal(thresholds.min_accuracy)}",
        "macro_f1": f"macro_f1 >= {literal(thresholds.min_macro_f1)}",
    }
    checks = ", ".join(
        f"'{name}', ({expr}) IS TRUE" for name, expr in conditions.items()
    )
    failed_checks = array_of(
        f"IF({expr}, NULL, '{name}')" for name, expr in conditions.items()
    )
    metrics_df = candidates_df.selectExpr(
        f"* EXCEPT ({', '.join(GATE_METRICS)})",
        *(
            f"IF(model_loadable, {finite_or_null(name)}, NULL) AS {name}"
            for name in GATE_METRICS
        ),
    )
    return metrics_df.selectExpr(
        "*",
        f"map('loadable', model_loadable, {checks}) AS checks",
        f"IF(model_loadable, array_compact({failed_checks}), array('not_loadable')) AS errors",
        "IF(model_loadable AND NOT has_input_example, array('input_example'), array()) AS warnings",
        f"(model_loadable AND {' AND '.join(conditions.values())}) IS TRUE AS passed",
    )

"""Validate models against the release quality gate and measure their inference time."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from classmill.frames import cached, add_optimizer_barrier, create_local_dataframe
from classmill.functions.sql import literal
from classmill.models.classifier import Classifier
from classmill.models.training import Recipe
from classmill.operators import metrics
from classmill.operators.gate import METRIC_DECIMALS, apply_quality_gate
from classmill.project import Project
from classmill.session import map_concurrently
from classmill.tracking.model_store import PinnedModel

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

WARM_UP_ROWS = 100
MIN_MEASURABLE_MS = 1.0

# Small random forest used by the pre-merge check.
QUICK_FOREST = Recipe(
    hyperparameters={"n_estimators": 50, "max_depth": 5, "class_weight": None}
)

_CANDIDATE_SCHEMA = """model_loadable BOOLEAN, has_signature BOOLEAN, has_input_example BOOLEAN,
                test_rows BIGINT, accuracy DOUBLE, macro_f1 DOUBLE, inference_time_ms DOUBLE"""


class ValidationFailed(RuntimeError):
    """Raised when a model fails the quality gate."""


@dataclass(frozen=True)
class ValidationResult:
    passed: bool
    checks: dict[str, bool]
    errors: list[str]
    warnings: list[str]
    model_loadable: bool
    has_signature: bool | None
    has_input_example: bool | None
    test_rows: int | None
    accuracy: float | None
    macro_f1: float | None
    inference_time_ms: float | None

    def require_pass(self) -> None:
        if not self.passed:
            raise ValidationFailed(f"failed checks: {', '.join(self.errors)}")


def validate(
    classifier: Classifier | None, holdout_df: DataFrame, project: Project
) -> ValidationResult:
    """Validate a model's holdout metrics and inference time. Pass None if it failed to load."""
    return validate_all([classifier], holdout_df, project)[0]


def validate_all(
    classifiers: Sequence[Classifier | None], holdout_df: DataFrame, project: Project
) -> list[ValidationResult]:
    """Validate several models on one cached holdout. Inference is timed sequentially."""
    spark = holdout_df.sparkSession
    with cached(holdout_df) as cached_df:
        candidates = map_concurrently(
            spark, lambda model: _rate(model, cached_df, project), classifiers
        )
        for classifier, candidate in zip(classifiers, candidates):
            if n_rows := candidate.get("test_rows"):
                candidate["inference_time_ms"] = (
                    _measure_scoring_ms(classifier, cached_df) / n_rows
                )
    results_df = apply_quality_gate(
        create_local_dataframe(spark, candidates, _CANDIDATE_SCHEMA), project.thresholds
    )
    results = [ValidationResult(**row.asDict()) for row in results_df.collect()]
    for result in results:
        logger.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return results


def measure_throughput(model: PinnedModel, df: DataFrame) -> DataFrame:
    """Time scoring of all complete rows after a warm-up. Returns no rows if nothing is scored."""
    scored_df = model.score(df).selectExpr("confidence")
    scored_df.take(WARM_UP_ROWS)
    stats_df = scored_df.selectExpr(
        "count(*) AS n_rows", "avg(confidence) AS mean_confidence"
    )
    (stats,), elapsed_ms = _timed(stats_df.collect)
    record = {
        "model_version": model.version,
        **stats.asDict(),
        "elapsed_ms": elapsed_ms,
    }
    schema = (
        "model_version BIGINT, n_rows BIGINT, mean_confidence DOUBLE, elapsed_ms DOUBLE"
    )
    threshold_ms = literal(model.project.thresholds.max_inference_time_ms)
    return create_local_dataframe(
        df.sparkSession, [record] if stats.n_rows else [], schema
    ).selectExpr(
        "*",
        "elapsed_ms / n_rows AS ms_per_row",
        f"ms_per_row <= {threshold_ms} AS inference_time_ok",
    )


def _rate(
    classifier: Classifier | None, holdout_df: DataFrame, project: Project
) -> dict:
    if classifier is None:
        return {"model_loadable": False}
    metrics_df = metrics.evaluate(
        classifier.predict(holdout_df, project.label)
    ).selectExpr(
        "n_rows AS test_rows",
        f"round(accuracy, {METRIC_DECIMALS}) AS accuracy",
        f"round(macro_f1, {METRIC_DECIMALS}) AS macro_f1",
    )
    return metrics_df.first().asDict() | {
        "model_loadable": True,
        "has_signature": classifier.signature is not None,
        "has_input_example": classifier.example is not None,
    }


def _measure_scoring_ms(classifier: Classifier, cached_df: DataFrame) -> float:
    """Return the time in ms to score the cached rows, minus a baseline scan without scoring."""

    def measure_warm_scan_ms(scored_df: DataFrame) -> float:
        # The filter drops all rows, so nothing is shuffled or collected. The second run reuses the
        # query plan and generated code.
        empty_df = add_optimizer_barrier(scored_df.select("confidence")).filter(
            "confidence < 0"
        )
        return min(_timed(empty_df.collect)[1] for _ in range(2))

    baseline_ms = measure_warm_scan_ms(cached_df.selectExpr("0D AS confidence"))
    return max(
        measure_warm_scan_ms(classifier.score(cached_df)) - baseline_ms,
        MIN_MEASURABLE_MS,
    )


def _timed(action: Callable[[], Result]) -> tuple[Result, float]:
    start_time = time.perf_counter()
    result = action()
    return result, (time.perf_counter() - start_time) * 1000

"""Feature scaling as ``(value - center) / scale``, fitted by aggregation and applied by projection.

Spark ML's scalers are not used because their results differ: they use the sample standard
deviation, return 0.5 for a constant column, and compute approximate, non-interpolated quantiles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import require_columns
from classmill.functions.sql import array_of, literal, quoted
from classmill.operators.features import FeatureSet
from classmill.operators.quantiles import exact_quantiles
from classmill.sources.storage import read_json, write_json_atomic

ScalingStatistics = list[Sequence[float | None]]


def _compute_column_stats(values: DataFrame, stats_template: str) -> ScalingStatistics:
    stats_exprs = (
        f"array({stats_template.format(quoted(name))})" for name in values.columns
    )
    return values.selectExpr(array_of(stats_exprs)).first()[0]


def _fit_standard(values: DataFrame) -> ScalingStatistics:
    # Clamp the mean to [min, max] so it stays exact for a constant column despite rounding error.
    return _compute_column_stats(
        values, "least(greatest(avg({0}), min({0})), max({0})), stddev_pop({0})"
    )


def _fit_minmax(values: DataFrame) -> ScalingStatistics:
    return _compute_column_stats(values, "min({0}), max({0}) - min({0})")


def _fit_robust(values: DataFrame) -> ScalingStatistics:
    quartiles = exact_quantiles(values, values.columns, [0.25, 0.5, 0.75])
    return [(q[1], q[2] - q[0]) if q else (None, None) for q in quartiles]


def _fit_identity(values: DataFrame) -> ScalingStatistics:
    return [(0.0, 1.0) for _ in values.columns]


SCALING_METHODS: dict[str, Callable[[DataFrame], ScalingStatistics]] = {
    "standard": _fit_standard,
    "minmax": _fit_minmax,
    "robust": _fit_robust,
    "none": _fit_identity,
}


class NotFittedError(RuntimeError):
    """Raised when a preprocessor is used before it is fitted."""


@dataclass(frozen=True)
class Preprocessor:
    """Transforms source columns into scaled features.

    It stores its own feature definitions, so a saved copy is unaffected by later catalog edits.
    """

    features: FeatureSet
    method: str = "standard"
    centers: tuple[float, ...] | None = None
    scales: tuple[float, ...] | None = None

    def __post_init__(self):
        if self.method not in SCALING_METHODS:
            supported = sorted(SCALING_METHODS)
            raise ValueError(
                f"unknown scaling method {self.method!r}; choose from {supported}"
            )

    def fit(self, rows: DataFrame) -> Preprocessor:
        """Return a copy fitted to the non-null values of each feature in ``rows``."""
        return self.with_statistics(
            SCALING_METHODS[self.method](self.features.select(rows))
        )

    def fit_subsets(
        self, rows: DataFrame, conditions: Sequence[str]
    ) -> list[Preprocessor]:
        """Fit one copy per SQL condition to the matching rows, all in the same pass."""
        require_columns(rows, self.features.source_columns)
        features = self.features.expressions()
        masked = [
            f"IF({condition}, {x}, NULL)" for condition in conditions for x in features
        ]
        values = rows.selectExpr(*(f"{sql} AS x{i}" for i, sql in enumerate(masked)))
        statistics = SCALING_METHODS[self.method](values)
        return [
            self.with_statistics(stats) for stats in batched(statistics, len(features))
        ]

    def with_statistics(self, statistics: ScalingStatistics) -> Preprocessor:
        """Return a copy with the given center and scale per feature. A zero scale becomes 1."""
        centers = tuple(center or 0.0 for center, _ in statistics)
        return replace(
            self, centers=centers, scales=tuple(scale or 1.0 for _, scale in statistics)
        )

    def narrowed(self, features: FeatureSet) -> Preprocessor:
        """Return a copy restricted to a subset of the features."""
        statistics = dict(zip(self.features.names, zip(self.centers, self.scales)))
        subset = Preprocessor(features, self.method)
        return subset.with_statistics([statistics[name] for name in features.names])

    def rounded(self, digits: int) -> Preprocessor:
        """Return a copy with statistics rounded to ``digits`` significant digits."""
        pairs = zip(self.centers, self.scales)
        return self.with_statistics(
            [[float(f"{x:.{digits}g}") for x in pair] for pair in pairs]
        )

    def expressions(self) -> list[str]:
        """Return a SQL expression over the source columns for each scaled feature."""
        self._require_fitted()
        terms = zip(self.features.expressions(), self.centers, self.scales, strict=True)
        return [
            f"(({x} - {literal(center)}) / {literal(scale)})"
            for x, center, scale in terms
        ]

    def transform(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns followed by the scaled features. Missing values stay null."""
        require_columns(rows, self.features.source_columns)
        scaled = zip(self.features.names, self.expressions())
        return rows.selectExpr(
            *map(quoted, keep), *(f"{x} AS {quoted(n)}" for n, x in scaled)
        )

    def to_dict(self) -> dict:
        self._require_fitted()
        return {**asdict(self), "feature_version": self.features.version}

    @classmethod
    def from_dict(cls, data: Mapping) -> Preprocessor:
        features = FeatureSet.from_dict(data["features"])
        return cls(
            features, data["method"], tuple(data["centers"]), tuple(data["scales"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json_atomic(spark, path, self.to_dict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        data = read_json(spark, path)
        if data is None:
            raise FileNotFoundError(path)
        return cls.from_dict(data)

    def _require_fitted(self) -> None:
        if self.centers is None:
            raise NotFittedError(
                "the preprocessor is not fitted; use the copy that fit() returns"
            )

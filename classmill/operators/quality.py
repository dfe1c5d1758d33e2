"""Data quality checks, profiling and row filters for labelled and incoming data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from classmill.frames import require_columns
from classmill.functions.classes import class_name, is_known_class
from classmill.functions.numeric import finite_or_null, is_finite
from classmill.functions.sql import array_of, literal, quoted
from classmill.operators.features import FeatureSet
from classmill.operators.grouping import aggregate, aggregate_columns
from classmill.operators.scaling import Preprocessor
from classmill.project import Project
from classmill.sources.csv_text import PROBLEM

# Quantile sketches have a rank error of at most n / accuracy; distinct count error is about 0.8%.
QUARTILE_ACCURACY = 5_000
MEDIAN_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 14


def require_float_columns(df: DataFrame, columns: Sequence[str]) -> None:
    require_columns(df, columns)
    dtypes = dict(df.dtypes)
    invalid_cols = [
        f"{name} ({dtypes[name]})"
        for name in columns
        if dtypes[name] not in ("double", "float")
    ]
    if invalid_cols:
        raise ValueError(
            f"measurement is not floating point: {', '.join(invalid_cols)}"
        )


def get_trainable_rows(
    df: DataFrame, project: Project, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the key, label, ``extra_cols`` and measurements of rows that are valid for training."""
    columns = [project.key, project.label, *extra_cols, *project.measurements]
    require_columns(df, columns)
    return df.filter(project.is_usable).selectExpr(*map(quoted, columns))


def get_untrainable_rows(df: DataFrame, project: Project) -> DataFrame:
    """Return the rows rejected by :func:`get_trainable_rows`, with all columns plus ``problem``."""
    reason_sql = (
        f"IF({project.is_complete}, 'unknown_class', 'missing_value') AS {PROBLEM}"
    )
    return df.filter(f"{project.is_usable} IS NOT TRUE").selectExpr("*", reason_sql)


def get_complete_rows(df: DataFrame, project: Project) -> DataFrame:
    """Return the rows that have no missing measurements and can therefore be scored."""
    require_columns(df, project.measurements)
    return df.filter(project.is_complete)


def get_incomplete_rows(df: DataFrame, project: Project) -> DataFrame:
    """Return the rows rejected by :func:`get_complete_rows`, with all columns plus ``problem``."""
    require_columns(df, project.measurements)
    reason_sql = f"'missing_value' AS {PROBLEM}"
    return df.filter(f"{project.is_complete} IS NOT TRUE").selectExpr("*", reason_sql)


def check_data_quality(df: DataFrame, project: Project) -> DataFrame:
    """Count missing values, unknown classes and class name/code mismatches in one pass."""
    require_columns(df, [project.key, project.label, project.label_name])
    require_float_columns(df, project.measurements)
    code_col = quoted(project.label)
    name_col = quoted(project.label_name)
    is_known_name = f"array_contains({literal(project.classes)}, {name_col})"
    is_name_mismatch = (
        f"{is_known_name} AND {name_col} <> {class_name(code_col, project.classes)}"
    )
    checks = [
        *(
            ("missing", m, f"{is_finite(quoted(m))} IS NOT TRUE")
            for m in project.measurements
        ),
        ("missing", project.label, f"{code_col} IS NULL"),
        ("missing", project.label_name, f"{name_col} IS NULL"),
        (
            "unknown_class",
            project.label,
            f"NOT {is_known_class(code_col, project.classes)}",
        ),
        ("unknown_class", project.label_name, f"NOT {is_known_name}"),
        ("name_mismatch", project.label_name, is_name_mismatch),
    ]
    results_sql = array_of(
        f"struct({literal(check)} AS check_name, {literal(column)} AS column_name, "
        f"count_if({failure_condition}) AS failed_rows, count(*) AS total_rows)"
        for check, column, failure_condition in checks
    )
    results_df = df.selectExpr(f"{results_sql} AS results").selectExpr(
        "inline(results)"
    )
    return results_df.selectExpr("*", "failed_rows = 0 AS passed")


def label_distribution(df: DataFrame, project: Project) -> DataFrame:
    """Return the row count and proportion per label, including unknown codes and null."""
    label_col = quoted(project.label)
    return aggregate(df, [project.label], "count(*) AS n_rows").selectExpr(
        label_col,
        f"{class_name(label_col, project.classes)} AS class_name",
        "n_rows",
        f"n_rows / {literal(df.count())} AS share",
    )


def class_counts(df: DataFrame, project: Project) -> dict[int, int]:
    """Return the row count for each known class present in the data."""
    count_exprs = (
        f"count_if({quoted(project.label)} = {code})"
        for code in range(len(project.classes))
    )
    return {
        code: n
        for code, n in enumerate(df.selectExpr(array_of(count_exprs)).first()[0])
        if n
    }


def balanced_weights(counts: Mapping[int, int], n_classes: int) -> list[float]:
    """Return a row weight per class code that gives every observed class the same total weight."""
    total = sum(counts.values())
    return [
        total / (len(counts) * counts[k]) if k in counts else 0.0
        for k in range(n_classes)
    ]


def with_balanced_weights(df: DataFrame, project: Project) -> DataFrame:
    """Add a class-balanced ``row_weight`` column to trainable rows."""
    weights_sql = literal(
        balanced_weights(class_counts(df, project), len(project.classes))
    )
    return df.selectExpr(
        "*", f"get({weights_sql}, int({quoted(project.label)})) AS row_weight"
    )


def profile_features(
    tables: Mapping[str, DataFrame], features: FeatureSet
) -> DataFrame:
    """Return counts, min/max, and approximate distinct count and median per table and feature."""
    sketch_sql = f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {DISTINCT_SKETCH_BITS})"
    statistics = {
        "n_values": "count({0})",
        "n_missing": "count(*) - count({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
        "approx_distinct": f"hll_sketch_estimate({sketch_sql})",
        "approx_median": f"percentile_approx({{0}}, 0.5, {MEDIAN_ACCURACY})",
    }
    profile_df = None
    for table_name, df in tables.items():
        stats_df = _summarise_features(df, features, statistics)
        stats_df = stats_df.selectExpr(f"{literal(table_name)} AS source_table", "*")
        profile_df = (
            stats_df if profile_df is None else profile_df.unionByName(stats_df)
        )
    return profile_df


def approximate_quartiles(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Estimate each feature's quartiles and its ``divisor`` for robust scaling in one pass."""
    sketch_sql = (
        f"percentile_approx({{0}}, array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY})"
    )
    return _summarise_features(
        df, features, {"n_values": "count({0})", "q": sketch_sql}
    ).selectExpr(
        "feature_name",
        "n_values",
        "q[0] AS q25",
        "q[1] AS q50",
        "q[2] AS q75",
        "IF(q[2] = q[0], 1.0D, q[2] - q[0]) AS divisor",
    )


def compute_monthly_drift(
    training_df: DataFrame,
    incoming_df: DataFrame,
    columns: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return the monthly mean and standard deviation of incoming values, as training-set z-scores."""
    scaler = Preprocessor(FeatureSet.of_columns(columns)).fit(training_df)
    with_month_df = incoming_df.selectExpr(
        "*", f"trunc(date({quoted(time_col)}), 'month') AS month_start"
    )
    statistics = {
        "n_values": "count({0})",
        "n_missing": "count(*) - count({0})",
        "scaled_mean": "avg({0})",
        "scaled_std": "stddev_pop({0})",
    }
    scaled_df = scaler.transform(with_month_df, ["month_start"])
    return aggregate_columns(
        scaled_df, ["month_start"], columns, "column_name", statistics
    )


def _summarise_features(
    df: DataFrame, features: FeatureSet, statistics: Mapping[str, str]
) -> DataFrame:
    finite_exprs = (
        f"{finite_or_null(name)} AS {name}" for name in map(quoted, features.names)
    )
    features_df = features.select(df).selectExpr(*finite_exprs)
    return aggregate_columns(
        features_df, [], features.names, "feature_name", statistics
    )

"""DuckDB reference SQL for the feature queries."""

from classmill.queries.inputs_sql import (
    BASE,
    CLEANED_MEASUREMENTS,
    CURRENT_FEATURES,
    ENHANCED,
    FEATURES,
    FULL,
    MEASUREMENTS,
    SPLIT,
    USABLE_SPECIMENS,
    format_each,
)

_DERIVED = f"derived AS (SELECT *, {FEATURES} FROM specimens)"


def _scaled_columns_sql(center: str, scale: str, fit_relation: str, columns) -> str:
    template = f"""({{0}} - (SELECT {center} FROM {fit_relation}))
                   / (SELECT if({scale} = 0, 1, {scale}) FROM {fit_relation}) AS {{0}}"""
    return format_each(template, columns)


_STANDARD = ("avg({0})", "stddev_pop({0})")
_MINMAX = ("min({0})", "max({0}) - min({0})")
_ROBUST = (
    "quantile_cont({0}, 0.5)",
    "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)",
)

FEATURE_SELECT = (
    f"WITH {_DERIVED} SELECT sample_id, {format_each('{0}', BASE)} FROM derived"
)

FEATURE_RATIO = f"""
    WITH {_DERIVED} SELECT sample_id, flora_petal_ratio_v1, flora_sepal_ratio_v1 FROM derived"""

FEATURE_PRODUCT = f"""
    WITH {_DERIVED}
    SELECT sample_id, flora_petal_area_v1, flora_sepal_area_v1,
           flora_petal_area_v1 * flora_petal_width_cm_v1 AS flora_petal_bulk_v2,
           1::DOUBLE AS flora_bias_v2
    FROM derived"""

FEATURE_GROUP = f"""
    WITH {_DERIVED},
    chained AS (
        SELECT *, flora_petal_length_cm_v1 / nullif(flora_sepal_length_cm_v1 + 1e-8, 0) AS reach,
               flora_petal_area_v1 * flora_petal_width_cm_v1 AS bulk,
               flora_petal_area_v1 / nullif(flora_sepal_area_v1 + 1e-8, 0) * reach AS bloom,
               (SELECT 1::DOUBLE FROM feature_specs
                WHERE feature_name = 'flora_bias_v2' AND derivation = 'product') AS bias
        FROM derived)
    SELECT sample_id,
           bloom / nullif(bulk + 1e-8, 0) * flora_sepal_length_cm_v1 * bias AS flora_vigour_v2,
           flora_petal_length_cm_v1,
           flora_petal_ratio_v1 * flora_sepal_ratio_v1 AS flora_slimness_v2,
           reach AS flora_reach_v2, bulk AS flora_petal_bulk_v2, bias AS flora_bias_v2
    FROM chained"""

FEATURE_ASSEMBLE = f"""
    WITH {USABLE_SPECIMENS}
    SELECT sample_id, species_encoded, [{format_each("{0}", FULL)}] AS features
    FROM (SELECT *, {FEATURES} FROM usable) WHERE {format_each("isfinite({0})", FULL, " AND ")}"""

SCALE_STANDARD = f"""
    WITH {_DERIVED} SELECT sample_id, {_scaled_columns_sql(*_STANDARD, "derived", BASE)} FROM derived"""

SCALE_MINMAX = f"""
    WITH {_DERIVED} SELECT sample_id, {_scaled_columns_sql(*_MINMAX, "derived", BASE)} FROM derived"""

SCALE_ROBUST = f"""
    WITH {_DERIVED} SELECT sample_id, {_scaled_columns_sql(*_ROBUST, "derived", BASE)} FROM derived"""

_TRAIN = "split WHERE data_split = 'train'"

BUILD_FEATURES = f"""
    WITH {SPLIT}
    SELECT sample_id, species_encoded, data_split, {_scaled_columns_sql(*_STANDARD, _TRAIN, ENHANCED)}
    FROM split"""

FEATURE_TRANSFORM = f"""
    WITH {SPLIT}
    SELECT reading_id, {_scaled_columns_sql(*_MINMAX, _TRAIN, FULL)}
    FROM (SELECT DISTINCT reading_id, {FEATURES} FROM readings)"""

INPUT_EXAMPLE = f"""
    WITH {SPLIT}
    SELECT sample_id, {_scaled_columns_sql(*_STANDARD, _TRAIN, BASE)}
    FROM split WHERE data_split = 'test' ORDER BY sample_id LIMIT 5"""

FEATURE_TABLE_UPSERT = f"""
    WITH {CURRENT_FEATURES}
    SELECT sample_id, event_timestamp, {format_each("{0}", FULL)} FROM current_features"""

_MONTHLY_STATS = """
    SELECT month_start, '{0}' AS column_name, count({0}) AS n_values,
           count(*) - count({0}) AS n_missing, avg({0}) AS scaled_mean,
           stddev_pop({0}) AS scaled_std
    FROM scaled GROUP BY month_start"""

SERVING_FEATURE_SHIFT = f"""
    WITH {USABLE_SPECIMENS},
    scaled AS (
        SELECT date_trunc('month', received_at)::DATE AS month_start,
               {_scaled_columns_sql(*_STANDARD, "usable", MEASUREMENTS)}
        FROM (SELECT DISTINCT reading_id, received_at, {CLEANED_MEASUREMENTS} FROM readings))
    {format_each(_MONTHLY_STATS, MEASUREMENTS, " UNION ALL ")}"""

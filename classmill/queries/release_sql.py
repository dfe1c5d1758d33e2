"""DuckDB reference SQL for the validation, registration and promotion queries."""

from classmill.queries.inputs_sql import (
    METRICS,
    MODEL,
    REGISTRY,
    SPLIT,
    USABLE_SPECIMENS,
    linear_scores_sql,
    summary_metrics_sql,
)

VALIDATE_REGISTERED_MODEL = f"""
    WITH {SPLIT}, {REGISTRY},
    known AS (
        SELECT if(model_alias = 'dev', 'latest', model_alias) AS model_ref, model_version, run_id
        FROM holders WHERE model_name = {MODEL}
        UNION ALL
        SELECT model_version::VARCHAR, model_version, run_id
        FROM versions WHERE model_name = {MODEL}),
    models AS (
        SELECT *, 'test' AS data_split
        FROM (VALUES ('1'), ('staging'), ('production'), ('latest')) asked(model_ref)
        LEFT JOIN known USING (model_ref) LEFT JOIN saved_models USING (run_id)),
    trials AS (SELECT * FROM models JOIN split USING (data_split) WHERE centers IS NOT NULL),
    pairs AS (SELECT model_ref, species_encoded AS y_true, prediction AS y_pred
              FROM {linear_scores_sql("SELECT * FROM trials")})
    SELECT model_ref, model_version, centers IS NOT NULL AS model_loadable,
           if(model_loadable, signature IS NOT NULL, NULL) AS has_signature,
           if(model_loadable, input_example IS NOT NULL, NULL) AS has_input_example,
           n_rows AS test_rows, accuracy, macro_f1,
           coalesce(has_signature AND accuracy >= 0.85 AND macro_f1 >= 0.85, false) AS passed
    FROM models LEFT JOIN {summary_metrics_sql("pairs", "model_ref")} USING (model_ref)"""

VALIDATE_SAVED_MODELS = f"""
    WITH {USABLE_SPECIMENS},
    trials AS (
        SELECT * FROM (SELECT DISTINCT run_id, sample_id FROM run_predictions
                       WHERE data_split = 'test')
        JOIN usable USING (sample_id) JOIN saved_models USING (run_id)),
    pairs AS (SELECT run_id, species_encoded AS y_true, prediction AS y_pred
              FROM {linear_scores_sql("SELECT * FROM trials")})
    SELECT run_id, n_rows AS test_rows, accuracy, macro_f1,
           round(accuracy, 9) >= 0.85 AS accuracy_ok, round(macro_f1, 9) >= 0.85 AS f1_ok,
           accuracy_ok AND f1_ok AS passed
    FROM {summary_metrics_sql("pairs", "run_id")}"""

VALIDATION_GATE = f"""
    WITH {METRICS}
    SELECT run_id, centers IS NOT NULL AS model_loadable,
           if(model_loadable, val_accuracy, NULL) AS accuracy,
           if(model_loadable, val_macro_f1, NULL) AS macro_f1,
           if(model_loadable, f.inference_time_ms, NULL) AS inference_time_ms,
           if(model_loadable, concat_ws(',',
               if(signature IS NULL, 'signature', NULL),
               if(f.inference_time_ms <= 100, NULL, 'inference_time'),
               if(val_accuracy >= 0.85, NULL, 'accuracy'),
               if(val_macro_f1 >= 0.85, NULL, 'macro_f1')), 'not_loadable') AS errors,
           if(model_loadable AND input_example IS NULL, 'input_example', '') AS warnings,
           errors = '' AS passed
    FROM finished f LEFT JOIN saved_models USING (run_id)"""

REGISTER_PASSING_RUNS = f"""
    WITH {METRICS}, {REGISTRY},
    passing AS (
        SELECT *, 'main.models.' || replace(regexp_replace(experiment, '^/', ''), '/', '_')
                  AS model_name
        FROM finished JOIN saved_models USING (run_id) ANTI JOIN versions USING (run_id)
        WHERE signature IS NOT NULL AND val_accuracy >= 0.85 AND val_macro_f1 >= 0.85
          AND inference_time_ms <= 100),
    numbered AS (
        SELECT p.*, coalesce(dev.model_version, 0) + row_number() OVER (
            PARTITION BY p.model_name ORDER BY ended_at, p.run_id) AS model_version
        FROM passing p LEFT JOIN dev USING (model_name))
    SELECT run_id, model_name, model_version, 'runs:/' || run_id || '/model' AS source_uri,
           coalesce(nullif(build_id, ''), 'local') AS build_tag,
           model_version = max(model_version) OVER (PARTITION BY model_name) AS is_dev
    FROM numbered"""


def _promotion_sql(
    source_alias: str, target_alias: str, min_accuracy: float, extra_columns: str = ""
) -> str:
    return f"""
    WITH {METRICS}, {REGISTRY}
    SELECT model_name, c.model_version AS candidate_version, p.model_version AS previous_version,
           val_accuracy,
           CASE WHEN candidate_version IS NULL THEN 'no_version'
                WHEN candidate_version = previous_version THEN 'unchanged'
                WHEN val_accuracy IS NULL OR val_accuracy < {min_accuracy} THEN 'below_threshold'
                ELSE 'promoted' END AS outcome,
           if(outcome = 'promoted', candidate_version, previous_version) AS {target_alias}_version{extra_columns}
    FROM (SELECT DISTINCT model_name FROM log)
    LEFT JOIN {source_alias} c USING (model_name) LEFT JOIN {target_alias} p USING (model_name)
    LEFT JOIN metrics m ON m.run_id = c.run_id"""


PROMOTE_TO_STAGING = _promotion_sql("dev", "staging", 0.85)

PROMOTE_TO_PRODUCTION = _promotion_sql(
    "staging",
    "production",
    0.90,
    ", if(outcome = 'promoted', 'release.board', p.approved_by) AS approved_by",
)

ARCHIVE_SUPERSEDED_VERSIONS = f"""
    WITH {REGISTRY},
    archived AS (
        SELECT model_name, model_version, bool_or(event_kind = 'archive') AS was_archived
        FROM effective GROUP BY ALL),
    held AS (
        SELECT model_name, list(model_version) AS with_alias,
               max(model_version) FILTER (model_alias = 'production') AS in_production
        FROM holders GROUP BY ALL)
    SELECT model_name, model_version,
           CASE WHEN was_archived THEN 'already_archived'
                WHEN list_contains(with_alias, model_version) THEN 'holds_alias'
                WHEN model_version < in_production THEN 'archived' ELSE 'kept' END AS outcome,
           outcome IN ('already_archived', 'archived') AS is_archived
    FROM archived JOIN held USING (model_name)"""

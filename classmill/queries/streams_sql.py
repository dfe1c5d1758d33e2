"""DuckDB reference SQL for the final results of the streaming queries."""

from classmill.queries.evaluation_sql import HOLDOUT_METRICS
from classmill.queries.inputs_sql import (
    BASE,
    CURRENT_FEATURES,
    CUTOVER,
    REGISTRY,
    RESOLVED_REQUESTS,
    SCORE_COLUMNS,
    format_each,
)
from classmill.queries.scoring_sql import (
    PRODUCTION_SCORES,
    SCORE_RECORDS,
    alias_scores_sql,
)

SERVE_STREAM = f"""
    WITH {REGISTRY}
    SELECT reading_id, model_version, {SCORE_COLUMNS}
    FROM {alias_scores_sql("readings", "'production'")}"""

SERVE_STREAM_REDEPLOY = f"""
    WITH {REGISTRY}
    SELECT reading_id, model_version, prediction, confidence
    FROM {alias_scores_sql("readings", f"if(received_at < {CUTOVER}, 'production', 'staging')")}"""

SERVE_REQUESTS_STREAM = f"""
    WITH {RESOLVED_REQUESTS},
    answers AS (
        SELECT request_id, count(*)::INT AS n_records,
               string_agg(prediction, ',' ORDER BY record_no) AS predictions
        FROM ({SCORE_RECORDS}) GROUP BY request_id)
    SELECT request_id, resolved_version,
           CASE WHEN resolved_version IS NULL THEN 'no_version'
                WHEN centers IS NULL THEN 'not_loadable'
                WHEN n_records IS NULL THEN 'bad_payload' ELSE 'scored' END AS status,
           n_records, predictions
    FROM resolved LEFT JOIN saved_models USING (run_id) LEFT JOIN answers USING (request_id)
    WHERE payload IS NOT NULL"""

STREAM_PREDICTION_COUNTS = f"""
    SELECT model_name, taken_at::DATE AS taken_day, prediction, count(*) AS n_readings,
           avg(confidence) AS mean_confidence
    FROM ({PRODUCTION_SCORES}) WHERE taken_at IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_MODEL_ALIASES = f"""
    WITH {REGISTRY}
    SELECT model_name, {format_each("{0}.model_version AS {0}_version", ("dev", "staging", "production"))}
    FROM dev LEFT JOIN staging USING (model_name) LEFT JOIN production USING (model_name)"""

STREAM_HOLDOUT_METRICS = (
    f"SELECT run_id, n_rows, accuracy, macro_f1 FROM ({HOLDOUT_METRICS})"
)

STREAM_FEATURE_UPSERT = f"""
    WITH {CURRENT_FEATURES}
    SELECT sample_id, event_timestamp, {format_each("{0}", BASE)}, species_encoded FROM current_features"""

"""DuckDB reference SQL for the scoring queries."""

from classmill.queries.data_sql import INGEST_CSV_UPLOADS
from classmill.queries.inputs_sql import (
    IS_COMPLETE,
    CUTOVER,
    MEASUREMENTS,
    MODEL,
    RECORDS,
    REGISTRY,
    RESOLVED_REQUESTS,
    SCORE_COLUMNS,
    format_each,
    linear_scores_sql,
    scores,
    softmax_scores_sql,
    vector_scores_sql,
)

_AUDIT_COLUMNS = "TIMESTAMP '2026-01-01' AS inference_timestamp, model_name, model_version, model_alias"
_TRAFFIC = f"""traffic AS (
    SELECT DISTINCT *, target_model AS model_name FROM readings WHERE {IS_COMPLETE})"""


def alias_scores_sql(relation: str, alias_expr: str) -> str:
    """Build SQL to score complete rows with the project's model version aliased by ``alias_expr``."""
    return linear_scores_sql(f"""
        SELECT * FROM (SELECT *, {MODEL} AS model_name, {alias_expr} AS model_alias FROM {relation})
        JOIN holders USING (model_name, model_alias) JOIN saved_models USING (run_id)
        WHERE {IS_COMPLETE}""")


def _traffic_scores_sql(versions_cte: str) -> str:
    return linear_scores_sql(
        f"""
        SELECT * FROM traffic JOIN {versions_cte} USING (model_name) JOIN saved_models USING (run_id)"""
    )


PRODUCTION_SCORES = (
    f"WITH {REGISTRY}, {_TRAFFIC} SELECT * FROM {_traffic_scores_sql('production')}"
)

BATCH_INFERENCE_PARQUET = f"""
    WITH {REGISTRY}
    SELECT reading_id, taken_at, received_at, site_id, target_model, {format_each("{0}", MEASUREMENTS)},
           remark, {SCORE_COLUMNS}, {_AUDIT_COLUMNS}
    FROM {alias_scores_sql("readings", "'production'")}"""

BATCH_INFERENCE_CSV = f"""
    WITH {REGISTRY}, uploads AS ({INGEST_CSV_UPLOADS})
    SELECT plant_tag, {format_each("{0}", MEASUREMENTS)}, remark, {SCORE_COLUMNS}, {_AUDIT_COLUMNS}
    FROM {alias_scores_sql("uploads", "'staging'")}"""

SCORE_BY_RUN = f"""
    WITH paired AS (
        SELECT * FROM (SELECT *, 'c41e07b95a6d42f38e10d7a2b96f5c03' AS run_id FROM readings)
        JOIN saved_models USING (run_id) WHERE {IS_COMPLETE})
    SELECT reading_id, {SCORE_COLUMNS}, 'run_' || run_id[:8] AS model_name
    FROM {linear_scores_sql("SELECT * FROM paired")}"""

SCORE_ROUTED = f"""
    WITH {REGISTRY},
    routed AS (
        SELECT * FROM (SELECT DISTINCT *, target_model AS model_name FROM readings)
        LEFT JOIN production USING (model_name) LEFT JOIN saved_models USING (run_id))
    SELECT reading_id, target_model, model_version,
           CASE WHEN model_version IS NULL THEN 'no_version'
                WHEN centers IS NULL THEN 'not_loadable'
                WHEN {IS_COMPLETE} THEN 'scored' ELSE 'incomplete' END AS status,
           prediction, species_predicted, confidence
    FROM {linear_scores_sql("SELECT * FROM routed")}"""

_SERVED = f"""{_TRAFFIC},
    served AS (
        SELECT t.*, m.model_version, m.run_id
        FROM traffic t LEFT JOIN (SELECT * FROM moves WHERE model_alias = 'production') m
          ON m.model_name = t.model_name AND m.event_time <= t.received_at
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY turn DESC) = 1)"""

SCORE_AS_OF = f"""
    WITH {REGISTRY}, {_SERVED}
    SELECT reading_id, target_model, model_version, prediction, confidence
    FROM {linear_scores_sql("SELECT * FROM served LEFT JOIN saved_models USING (run_id)")}"""

RESCORE_AFTER_PROMOTION = f"""
    WITH {REGISTRY}, {_TRAFFIC},
    earlier AS (
        SELECT * FROM moves WHERE model_alias = 'production' AND event_time < {CUTOVER}
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY turn DESC) = 1),
    a AS (SELECT * FROM {_traffic_scores_sql("earlier")} WHERE received_at < {CUTOVER}),
    b AS {_traffic_scores_sql("production")}
    SELECT reading_id, coalesce(b.target_model, a.target_model) AS target_model,
           {format_each("coalesce(b.{0}, a.{0}) AS {0}", ("model_version", "prediction", "confidence"))},
           a.prediction AS previous_prediction,
           CASE WHEN a.model_version IS NULL THEN 'inserted'
                WHEN a.model_version <> b.model_version THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM a FULL JOIN b USING (reading_id)"""


def _disagreement_sql(staging_scores: str, production_scores: str) -> str:
    return f"""
    SELECT s.model_name, s.model_version AS staging_version, p.model_version AS production_version,
           count(*) AS n_readings, count(*) FILTER (s.prediction <> p.prediction) AS n_changed,
           count(*) FILTER (s.prediction = p.prediction) / count(*) AS agreement,
           avg(s.confidence) AS staging_confidence, avg(p.confidence) AS production_confidence
    FROM {staging_scores} s JOIN {production_scores} p USING (reading_id)
    WHERE s.model_version <> p.model_version GROUP BY 1, 2, 3"""


COMPARE_STAGING_PRODUCTION = f"""
    WITH {REGISTRY}, {_TRAFFIC}
    {_disagreement_sql(_traffic_scores_sql("staging"), _traffic_scores_sql("production"))}"""

SCORE_RECORDS = f"""
    WITH {RESOLVED_REQUESTS}, {RECORDS},
    answered AS (
        SELECT * FROM records JOIN resolved USING (request_id) JOIN saved_models USING (run_id)
        QUALIFY bool_and(coalesce({IS_COMPLETE}, false)) OVER (PARTITION BY request_id))
    SELECT request_id, record_no, model_name, resolved_version AS model_version, model_alias,
           prediction, species_predicted AS species,
           {format_each("if(coalesce(return_proba, true), {0}, NULL) AS {0}",
                 ("confidence", "prob_velmia", "prob_orvane", "prob_tesmora"))}
    FROM {linear_scores_sql("SELECT * FROM answered")}"""

SCORE_FEATURE_VECTORS = f"""
    WITH {RESOLVED_REQUESTS},
    checked AS (
        SELECT *, CASE WHEN resolved_version IS NULL THEN 'no_version'
                       WHEN centers IS NULL THEN 'not_loadable'
                       WHEN len(feature_vector) = len(centers)
                        AND len([v FOR v IN feature_vector IF isfinite(v)]) = len(centers)
                       THEN 'scored' ELSE 'bad_vector' END AS status,
               if(status = 'scored', feature_vector, NULL) AS z
        FROM resolved LEFT JOIN saved_models USING (run_id) WHERE feature_vector IS NOT NULL)
    SELECT request_id, resolved_version, status, prediction, confidence
    FROM {vector_scores_sql("SELECT * FROM checked")}"""


def _leaf_totals_sql(ensemble: str, agg_func: str, output_col: str) -> str:
    feature_expr = f"CASE split_column {format_each('''WHEN '{0}' THEN {0}''', MEASUREMENTS, ' ')} END"
    agg_exprs = format_each(agg_func + "(leaf_values[{0}])", (1, 2, 3))
    return f"""
    WITH RECURSIVE nodes AS (SELECT * FROM tree_nodes WHERE ensemble = '{ensemble}'),
    walk AS (
        SELECT reading_id, {format_each("{0}", MEASUREMENTS)}, tree_no, node_no
        FROM (SELECT DISTINCT *, 0 AS node_no FROM readings WHERE {IS_COMPLETE})
        JOIN nodes USING (node_no)
        UNION ALL
        SELECT reading_id, {format_each("{0}", MEASUREMENTS)}, tree_no,
               if({feature_expr} <= threshold, left_node, right_node)
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE leaf_values IS NULL)
    SELECT reading_id, [{agg_exprs}] AS {output_col}
    FROM walk JOIN nodes USING (tree_no, node_no) GROUP BY reading_id"""


SCORE_SAVED_FOREST = f"""
    SELECT reading_id, {SCORE_COLUMNS} FROM {scores(_leaf_totals_sql("forest", "avg", "p"))}"""

SCORE_SAVED_BOOSTING = f"""
    SELECT reading_id, {SCORE_COLUMNS}
    FROM {softmax_scores_sql(_leaf_totals_sql("boosted", "sum", "margins"))}"""

_MIXED_REGISTRY = f"""{REGISTRY.replace("registry_events", "mixed_registry_events")},
    models AS (
        SELECT *, 'logistic_regression' AS model_type FROM saved_models
        UNION ALL BY NAME SELECT * FROM saved_tree_models)"""


def _mixed_scores_sql(query: str) -> str:
    """Build SQL to score ``query``, which has one row per reading joined to a model of any type."""
    return scores(f"""
    WITH RECURSIVE scaled AS MATERIALIZED {linear_scores_sql(query)},
    walk AS (
        SELECT reading_id, run_id, z, tree_no, node_no
        FROM scaled JOIN saved_tree_nodes USING (run_id)
        WHERE node_no = 0 AND list_count(z) = len(z)
        UNION ALL
        SELECT reading_id, run_id, z, tree_no,
               if(z[split_slot + 1] <= threshold, left_node, right_node)
        FROM walk JOIN saved_tree_nodes USING (run_id, tree_no, node_no) WHERE split_slot >= 0),
    leaves AS (
        SELECT reading_id, [{format_each("avg(leaf_values[{0}])", (1, 2, 3))}] AS means,
               [{format_each("sum(leaf_values[{0}])", (1, 2, 3))}] AS sums
        FROM walk JOIN saved_tree_nodes USING (run_id, tree_no, node_no) GROUP BY reading_id),
    weighed AS (SELECT *, [exp(m - list_max(sums)) FOR m IN sums] AS weights FROM leaves)
    SELECT * EXCLUDE (p, {SCORE_COLUMNS}),
           CASE model_type WHEN 'random_forest' THEN means
                WHEN 'gradient_boosting' THEN [w / list_sum(weights) FOR w IN weights]
                ELSE p END AS p
    FROM scaled LEFT JOIN weighed USING (reading_id)""")


def _mixed_traffic_scores_sql(versions_cte: str) -> str:
    from_clause = (
        f"traffic JOIN {versions_cte} USING (model_name) JOIN models USING (run_id)"
    )
    return _mixed_scores_sql(f"SELECT * FROM {from_clause}")


SCORE_ROUTED_TREES = f"""
    WITH {_MIXED_REGISTRY},
    routed AS (
        SELECT * FROM (SELECT DISTINCT *, target_model AS model_name FROM readings)
        LEFT JOIN production USING (model_name) LEFT JOIN models USING (run_id))
    SELECT reading_id, target_model, model_version, model_type,
           CASE WHEN model_version IS NULL THEN 'no_version'
                WHEN model_type IS NULL THEN 'not_loadable'
                WHEN {IS_COMPLETE} THEN 'scored' ELSE 'incomplete' END AS status,
           {SCORE_COLUMNS}
    FROM {_mixed_scores_sql("SELECT * FROM routed")}"""

SCORE_AS_OF_TREES = f"""
    WITH {_MIXED_REGISTRY}, {_SERVED}
    SELECT reading_id, target_model, model_version, prediction, confidence
    FROM {_mixed_scores_sql("SELECT * FROM served LEFT JOIN models USING (run_id)")}"""

COMPARE_STAGING_PRODUCTION_TREES = f"""
    WITH {_MIXED_REGISTRY}, {_TRAFFIC}
    {_disagreement_sql(_mixed_traffic_scores_sql("staging"), _mixed_traffic_scores_sql("production"))}"""

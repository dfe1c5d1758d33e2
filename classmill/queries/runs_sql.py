"""DuckDB reference SQL for the run history queries."""

from classmill.queries.inputs_sql import METRICS

RUN_SUMMARY = f"""
    WITH {METRICS}
    SELECT run_id, experiment,
           'v' || release_version || '_' || coalesce(training_context, 'full') || '_'
               || coalesce('build_' || nullif(build_id, ''), strftime(started_at, '%Y%m%d_%H%M%S'))
               AS run_name,
           coalesce(nullif(build_id, ''), 'local') AS build,
           CASE WHEN error_type IS NOT NULL THEN 'failed' WHEN ended_at IS NULL THEN 'running'
                ELSE 'success' END AS status,
           error_type, val_accuracy, val_macro_f1, inference_time_ms
    FROM training_runs LEFT JOIN metrics USING (run_id)"""

RUN_PARAMS = """
    WITH RECURSIVE nodes AS (
        SELECT run_id, NULL::VARCHAR AS name, []::UBIGINT[] AS place,
               if(json_valid(config), config, NULL)::JSON AS node
        FROM training_runs
        UNION ALL
        SELECT run_id, concat_ws('.', name, e.key), list_append(place, e.id), e.value
        FROM (SELECT * FROM nodes WHERE json_type(node) = 'OBJECT'), json_each(node) e),
    texts AS (
        SELECT run_id, name,
               if(json_type(node) = 'BOOLEAN', if(node::VARCHAR = 'true', 'True', 'False'),
                  node ->> '$') AS text
        FROM nodes WHERE name IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY place DESC) = 1)
    SELECT run_id, name AS param_name,
           if(length(text) > 500, text[:497] || '...', text) AS param_value
    FROM texts WHERE text IS NOT NULL"""

RUN_LEADERBOARD = f"""
    WITH {METRICS}
    SELECT experiment,
           (row_number() OVER (PARTITION BY experiment
                               ORDER BY val_macro_f1 DESC, started_at, run_id))::INT AS place,
           run_id, val_macro_f1, train_macro_f1 - val_macro_f1 AS overfit_gap,
           EXISTS (SELECT 1 FROM registry_events e
                   WHERE e.run_id = f.run_id AND event_kind = 'register') AS is_registered
    FROM finished f WHERE val_macro_f1 IS NOT NULL QUALIFY place <= 3"""

RUN_PARAM_EFFECTS = f"""
    WITH {METRICS}, params AS ({RUN_PARAMS})
    SELECT t.param_value AS model_type, p.param_name, p.param_value, count(*) AS n_runs,
           avg(val_macro_f1) AS mean_macro_f1, max(val_macro_f1) AS best_macro_f1,
           count(*) FILTER (val_macro_f1 >= 0.85) AS n_passing
    FROM finished JOIN params t USING (run_id) JOIN params p USING (run_id)
    WHERE val_macro_f1 IS NOT NULL AND t.param_name = 'model_type'
      AND starts_with(p.param_name, 'hyperparameters.')
    GROUP BY 1, 2, 3"""

RUN_TREE_ROLLUP = f"""
    WITH RECURSIVE {METRICS},
    traced AS (
        SELECT run_id, run_id AS root_run_id, 0 AS depth FROM training_runs r
        WHERE NOT EXISTS (SELECT 1 FROM training_runs p WHERE p.run_id = r.parent_run_id)
        UNION ALL
        SELECT r.run_id, root_run_id, depth + 1
        FROM traced t JOIN training_runs r ON r.parent_run_id = t.run_id),
    families AS (
        SELECT root_run_id, count(*) AS family_size, max(val_macro_f1) AS family_best_f1
        FROM traced LEFT JOIN metrics USING (run_id) GROUP BY root_run_id)
    SELECT run_id, root_run_id, depth, family_size, family_best_f1
    FROM training_runs LEFT JOIN traced USING (run_id) LEFT JOIN families USING (root_run_id)"""

IMPORTANCE_LINEAR = """
    SELECT run_id, slot, feature_name,
           list_avg([abs(weights[slot + 1]) FOR weights IN coefficients]) AS importance
    FROM saved_models
    JOIN (SELECT feature_name, unnest(member_of, recursive := true) FROM feature_specs)
      ON group_name = feature_group"""

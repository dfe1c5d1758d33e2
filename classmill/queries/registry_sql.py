"""DuckDB reference SQL for the registry queries."""

from classmill.queries.inputs_sql import METRICS, REGISTRY, RESOLVED_REQUESTS

_SAME_VERSION = "x.model_name = e.model_name AND x.model_version = e.model_version"
_WAS_STAGED = f"""EXISTS (SELECT 1 FROM effective x
                          WHERE {_SAME_VERSION} AND x.event_kind = 'staging' AND x.turn < e.turn)"""
_ARCHIVED_AT = f"""(SELECT max(x.event_time) FROM effective x
                    WHERE {_SAME_VERSION} AND x.event_kind = 'archive')"""

MODEL_VERSIONS = f"""
    WITH {REGISTRY}
    SELECT model_name, model_version, seq, event_time AS created_at, run_id, source_uri
    FROM versions"""

MODEL_VERSIONS_TOPK = f"""
    WITH {REGISTRY}
    SELECT model_name, model_version,
           (row_number() OVER (PARTITION BY model_name ORDER BY turn DESC))::INT AS recency_rank,
           run_id, event_time AS created_at
    FROM versions QUALIFY recency_rank <= 10"""

MODEL_PROMOTIONS = f"""
    WITH {REGISTRY}
    SELECT l.seq, l.model_name, l.event_kind AS stage, l.target_version, l.event_time,
           l.approved_by,
           CASE WHEN e.seq IS NOT NULL THEN 'accepted'
                WHEN v.turn < l.turn THEN 'missing_approver' ELSE 'unknown_version' END AS outcome,
           if(e.event_kind = 'production', {_WAS_STAGED}, NULL) AS was_staged,
           ([t.tag_value FOR t IN l.tags IF t.tag_key = 'passed'])[-1] AS validation_passed
    FROM log l LEFT JOIN effective e ON e.seq = l.seq
    LEFT JOIN versions v ON v.model_name = l.model_name AND v.model_version = l.target_version
    WHERE l.event_kind IN ('staging', 'production')"""

MODEL_ALIASES = f"""
    WITH {REGISTRY}
    SELECT model_name, model_alias, model_version, event_time AS moved_at FROM holders"""

ALIAS_HISTORY = f"""
    WITH {REGISTRY},
    handovers AS (
        SELECT *,
               lag(model_version) OVER (PARTITION BY model_name, model_alias ORDER BY turn) AS was
        FROM moves QUALIFY was IS DISTINCT FROM model_version)
    SELECT seq, model_name, model_alias, model_version, event_time AS valid_from,
           lead(event_time) OVER (PARTITION BY model_name, model_alias ORDER BY turn) AS valid_to,
           coalesce(model_version < was, false) AS is_rollback
    FROM handovers"""

_TAGS = f"""{REGISTRY},
    entries AS (
        SELECT *, generate_subscripts(tags, 1) AS place, unnest(tags, recursive := true)
        FROM effective),
    written AS (
        SELECT model_name, model_version, turn, place, tag_key, tag_value
        FROM entries WHERE event_kind IN ('register', 'tag') AND tag_value IS NOT NULL
        UNION ALL
        SELECT model_name, model_version, turn, place, 'staging_' || tag_key,
               coalesce(tag_value, 'None')
        FROM entries WHERE event_kind = 'staging'
        UNION ALL
        SELECT model_name, model_version, turn, 0,
               if(event_kind = 'archive', 'archived_at', 'promoted_to_' || event_kind || '_at'),
               (epoch_us(event_time) // 1000)::VARCHAR
        FROM effective WHERE event_kind IN ('staging', 'production', 'archive')
        UNION ALL
        SELECT model_name, model_version, turn, 0, 'approved_by', approved_by
        FROM effective WHERE event_kind = 'production'
        UNION ALL
        SELECT model_name, model_version, turn, 0, 'archived', 'true'
        FROM effective WHERE event_kind = 'archive'),
    current_tags AS (
        SELECT model_name, model_version, tag_key, tag_value FROM written WHERE tag_key IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY model_name, model_version, tag_key ORDER BY turn DESC, place DESC))"""

MODEL_VERSION_TAGS = f"WITH {_TAGS} SELECT * FROM current_tags"

MODEL_VERSION_DETAILS = f"""
    WITH {_TAGS}
    SELECT model_name, model_version, nullif(description, '') AS description, source_uri, run_id,
           coalesce((SELECT string_agg(tag_key || '=' || tag_value, ';' ORDER BY tag_key)
                     FROM current_tags x WHERE {_SAME_VERSION}), '') AS tags,
           epoch_us(event_time) // 1000 AS creation_timestamp,
           (SELECT epoch_us(max(x.event_time)) // 1000 FROM effective x WHERE {_SAME_VERSION})
               AS last_updated_timestamp
    FROM versions e"""

MODEL_ARCHIVED = f"""
    WITH {REGISTRY}
    SELECT model_name, model_version, {_ARCHIVED_AT} IS NOT NULL AS archived,
           {_ARCHIVED_AT} AS archived_at,
           EXISTS (SELECT 1 FROM holders x WHERE {_SAME_VERSION}) AS holds_alias
    FROM versions e"""

MODEL_RESOLVE = f"""
    WITH {RESOLVED_REQUESTS} SELECT request_id, resolved_by, resolved_version, run_id FROM resolved"""

VERSION_ORIGIN = f"""
    WITH RECURSIVE {REGISTRY},
    named AS (SELECT *, 'models:/' || model_name || '/' || model_version AS uri FROM versions),
    traced AS (
        SELECT uri, model_name AS origin_model, model_version AS origin_version, 0 AS hops
        FROM named n WHERE NOT EXISTS (SELECT 1 FROM named x WHERE x.uri = n.source_uri)
        UNION ALL
        SELECT n.uri, origin_model, origin_version, hops + 1
        FROM traced t JOIN named n ON n.source_uri = t.uri)
    SELECT model_name, model_version, origin_model, origin_version, hops
    FROM named LEFT JOIN traced USING (uri)"""

PROMOTION_POLICY_AUDIT = f"""
    WITH {REGISTRY},
    known AS (
        SELECT *, event_kind = 'staging' OR {_WAS_STAGED} AS staged_ok,
               (SELECT if(isfinite(metric_value), metric_value, NULL) FROM run_metrics m
                WHERE m.run_id = e.run_id AND metric_name = 'val_accuracy'
                  AND logged_at <= e.event_time
                ORDER BY logged_at DESC, entry_id DESC LIMIT 1) AS val_accuracy
        FROM effective e WHERE event_kind IN ('staging', 'production'))
    SELECT seq, model_name, event_kind AS stage, model_version, val_accuracy,
           coalesce(val_accuracy >= if(stage = 'staging', 0.85, 0.90), false) AS accuracy_ok,
           staged_ok, accuracy_ok AND staged_ok AS compliant
    FROM known"""

PRODUCTION_LINEAGE = f"""
    WITH {REGISTRY}, {METRICS}
    SELECT model_name, model_version, approved_by, event_time AS promoted_at, run_id, experiment,
           git_sha, feature_group, scaling_method, val_accuracy, val_macro_f1,
           {_ARCHIVED_AT} IS NOT NULL AS archived
    FROM production e LEFT JOIN training_runs USING (run_id)
    LEFT JOIN saved_models USING (run_id) LEFT JOIN metrics USING (run_id)"""

_USES_FEATURE = "list_contains([m.group_name FOR m IN f.member_of], feature_group)"

FEATURE_USAGE = f"""
    WITH {REGISTRY}
    SELECT feature_name, feature_status,
           (SELECT count(*) FROM saved_models WHERE {_USES_FEATURE}) AS n_saved_models,
           (SELECT count(*) FROM versions JOIN saved_models USING (run_id) WHERE {_USES_FEATURE})
               AS n_versions,
           (SELECT count(*) FROM production JOIN saved_models USING (run_id) WHERE {_USES_FEATURE})
               AS n_production_models
    FROM feature_specs f"""

"""DuckDB SQL fragments shared by the ``_sql`` modules. Written for clarity and used only in tests."""

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
BASE = tuple(f"flora_{name}_cm_v1" for name in MEASUREMENTS)
ENHANCED = (*BASE, "flora_petal_ratio_v1", "flora_sepal_ratio_v1")
FULL = (*ENHANCED, "flora_petal_area_v1", "flora_sepal_area_v1")


def format_each(template: str, names, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def class_name(label_expr: str) -> str:
    return f"CASE {label_expr} WHEN 0 THEN 'velmia' WHEN 1 THEN 'orvane' WHEN 2 THEN 'tesmora' END"


MODEL = "'main.models.field_flora_classifier'"
CUTOVER = "TIMESTAMP '2025-10-01'"
IS_COMPLETE = format_each("isfinite({0})", MEASUREMENTS, " AND ")
CLEANED_MEASUREMENTS = format_each("if(isfinite({0}), {0}, NULL) AS {0}", MEASUREMENTS)
FEATURES = f"""
    {format_each("if(isfinite({0}), {0}, NULL) AS flora_{0}_cm_v1", MEASUREMENTS)},
    flora_petal_length_cm_v1 / nullif(flora_petal_width_cm_v1 + 1e-8, 0) AS flora_petal_ratio_v1,
    flora_sepal_length_cm_v1 / nullif(flora_sepal_width_cm_v1 + 1e-8, 0) AS flora_sepal_ratio_v1,
    flora_petal_length_cm_v1 * flora_petal_width_cm_v1 AS flora_petal_area_v1,
    flora_sepal_length_cm_v1 * flora_sepal_width_cm_v1 AS flora_sepal_area_v1"""

USABLE_SPECIMENS = f"usable AS (SELECT * FROM specimens WHERE {IS_COMPLETE} AND species_encoded IN (0, 1, 2))"

SPLIT = f"""{USABLE_SPECIMENS},
    class_sizes AS (
        SELECT species_encoded, count(*) AS c, sum(count(*)) OVER () AS n FROM usable GROUP BY 1),
    shares AS (
        SELECT species_encoded, parts, (n + parts - 1) // parts AS t,
               c * t // n AS whole, c * t % n AS rest
        FROM (SELECT *, unnest([5, 10]) AS parts FROM class_sizes)),
    places AS (
        SELECT species_encoded, parts,
               whole + (row_number() OVER (PARTITION BY parts ORDER BY rest DESC, species_encoded)
                        <= t - sum(whole) OVER (PARTITION BY parts))::INT AS places
        FROM shares),
    quotas AS (
        SELECT species_encoded, sum(places) FILTER (parts = 5) AS test, sum(places) AS held
        FROM places GROUP BY 1),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY species_encoded ORDER BY md5('42:' || sample_id), sample_id) AS place
        FROM usable),
    split AS (
        SELECT ranked.*, if(place <= test, 'test', 'train') AS data_split,
               place > test AND place <= held AS is_validation, {FEATURES}
        FROM ranked JOIN quotas USING (species_encoded))"""

HISTORY = f"""history AS (
    SELECT sample_id, event_timestamp, species_encoded, {CLEANED_MEASUREMENTS},
           NULL::BIGINT AS change_id, 0 AS snapshot_version, false AS is_delete
    FROM specimens
    UNION ALL
    SELECT sample_id, event_timestamp, species_encoded, {CLEANED_MEASUREMENTS},
           change_id, snapshot_version, is_delete
    FROM specimen_changes)"""

CURRENT_FEATURES = f"""{HISTORY},
    current_features AS (
        SELECT *, {FEATURES} FROM history
        QUALIFY NOT is_delete AND 1 = row_number() OVER (
            PARTITION BY sample_id ORDER BY event_timestamp DESC, change_id DESC NULLS LAST))"""

REGISTRY = """
    log AS (
        SELECT *, row_number() OVER (ORDER BY event_time, seq) AS turn
        FROM (SELECT DISTINCT * FROM registry_events)),
    versions AS (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY turn) AS model_version
        FROM log WHERE event_kind = 'register'),
    effective AS (
        SELECT * FROM versions
        UNION ALL
        SELECT e.* REPLACE (v.run_id AS run_id), v.model_version
        FROM log e JOIN versions v
          ON v.model_name = e.model_name AND v.model_version = e.target_version AND v.turn < e.turn
        WHERE e.event_kind IN ('staging', 'archive', 'tag')
           OR (e.event_kind = 'production' AND e.approved_by <> '')),
    moves AS (
        SELECT *, if(event_kind = 'register', 'dev', event_kind) AS model_alias
        FROM effective WHERE event_kind IN ('register', 'staging', 'production')),
    holders AS (
        SELECT * FROM moves
        QUALIFY row_number() OVER (PARTITION BY model_name, model_alias ORDER BY turn DESC) = 1),
    production AS (SELECT * FROM holders WHERE model_alias = 'production'),
    staging AS (SELECT * FROM holders WHERE model_alias = 'staging'),
    dev AS (SELECT * FROM holders WHERE model_alias = 'dev')"""

RESOLVED_REQUESTS = f"""{REGISTRY},
    asked AS (
        SELECT DISTINCT *, CASE WHEN model_version <> '' THEN 'version'
                                WHEN model_alias <> '' THEN 'alias' ELSE 'latest' END AS resolved_by
        FROM score_requests),
    resolved AS (
        SELECT a.*, coalesce(v.model_version, h.model_version) AS resolved_version,
               coalesce(v.run_id, h.run_id) AS run_id
        FROM asked a
        LEFT JOIN versions v
          ON v.model_name = a.model_name AND v.model_version::VARCHAR = a.model_version
        LEFT JOIN holders h ON h.model_name = a.model_name AND h.model_alias =
            CASE resolved_by WHEN 'alias' THEN a.model_alias WHEN 'latest' THEN 'dev' END)"""

_METRIC_NAMES = ("val_accuracy", "val_macro_f1", "train_macro_f1", "inference_time_ms")

METRICS = f"""
    last_entries AS (
        SELECT run_id, metric_name, if(isfinite(metric_value), metric_value, NULL) AS reading
        FROM run_metrics QUALIFY 1 = row_number() OVER (
            PARTITION BY run_id, metric_name ORDER BY logged_at DESC, entry_id DESC)),
    metrics AS (
        SELECT run_id, {format_each("max(reading) FILTER (metric_name = '{0}') AS {0}", _METRIC_NAMES)}
        FROM last_entries GROUP BY run_id),
    finished AS (
        SELECT * FROM training_runs LEFT JOIN metrics USING (run_id)
        WHERE ended_at IS NOT NULL AND error_type IS NULL)"""

_JSON_NUMBER = """if(json_type(item, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                try_cast(item ->> '$.{0}' AS DOUBLE), NULL) AS {0}"""

RECORDS = f"""
    documents AS (
        SELECT DISTINCT request_id, if(json_valid(payload), payload, NULL)::JSON AS document
        FROM score_requests),
    lists AS (
        SELECT request_id, if(json_type(document) = 'OBJECT', [document],
                              json_extract(document, '$[*]')) AS items
        FROM documents),
    items AS (
        SELECT request_id, generate_subscripts(items, 1) - 1 AS record_no, unnest(items) AS item
        FROM lists WHERE list_bool_and([json_type(i) = 'OBJECT' FOR i IN items])),
    records AS (SELECT request_id, record_no::INT AS record_no, {format_each(_JSON_NUMBER, MEASUREMENTS)}
                FROM items)"""

SCORE_COLUMNS = (
    "prediction, species_predicted, confidence, prob_velmia, prob_orvane, prob_tesmora"
)


def scores(probabilities_sql: str) -> str:
    """Add the score columns to a query that has a list of class probabilities ``p``."""
    return f"""(
        SELECT *, (list_position(p, list_max(p)) - 1 + 0 * p[1])::BIGINT AS prediction,
               {class_name("prediction")} AS species_predicted, list_max(p) AS confidence,
               p[1] AS prob_velmia, p[2] AS prob_orvane, p[3] AS prob_tesmora
        FROM ({probabilities_sql}))"""


def softmax_scores_sql(margins_sql: str) -> str:
    """Apply softmax to a query's ``margins`` list and add the score columns."""
    exp_margins_sql = f"SELECT *, [exp(m - list_max(margins)) FOR m IN margins] AS odds FROM ({margins_sql})"
    return scores(
        f"SELECT *, [o / list_sum(odds) FOR o IN odds] AS p FROM ({exp_margins_sql})"
    )


def vector_scores_sql(input_sql: str) -> str:
    """Score a query that has a saved model's columns and the scaled feature vector ``z``."""
    margin_expr = "intercepts[k] + list_sum([coefficients[k][i] * z[i] FOR i IN range(1, len(z) + 1)])"
    margins_expr = (
        f"if(list_count(z) = len(z), [{margin_expr} FOR k IN [1, 2, 3]], NULL)"
    )
    return softmax_scores_sql(f"SELECT *, {margins_expr} AS margins FROM ({input_sql})")


def linear_scores_sql(input_sql: str) -> str:
    """Score a query that has a saved model's columns and the raw measurements."""
    features_sql = f"SELECT *, [{', '.join(FULL)}] AS x FROM (SELECT *, {FEATURES} FROM ({input_sql}))"
    scaled_expr = (
        "[(x[i] - centers[i]) / scales[i] FOR i IN range(1, len(centers) + 1)]"
    )
    return vector_scores_sql(f"SELECT *, {scaled_expr} AS z FROM ({features_sql})")


def class_metrics_sql(relation: str, group_by: str) -> str:
    """Build SQL for per-class counts and metrics over a relation with ``y_true`` and ``y_pred``."""
    return f"""(
        SELECT {group_by}, code, sum(t)::BIGINT AS support, sum(hit) AS correct,
               coalesce(sum(hit) / nullif(sum(p), 0), 0) AS precision_score,
               coalesce(sum(hit) / nullif(sum(t), 0), 0) AS recall_score,
               2 * sum(hit) / (sum(t) + sum(p)) AS f1_score
        FROM (SELECT {group_by}, y_true AS code, 1 AS t, 0 AS p, if(y_true = y_pred, 1, 0) AS hit
              FROM {relation}
              UNION ALL SELECT {group_by}, y_pred, 0, 1, 0 FROM {relation} WHERE y_pred IS NOT NULL)
        GROUP BY {group_by}, code)"""


def summary_metrics_sql(relation: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, sum(support)::BIGINT AS n_rows, count(*) AS n_classes,
               sum(correct) / sum(support) AS accuracy, avg(precision_score) AS macro_precision,
               avg(recall_score) AS macro_recall, avg(f1_score) AS macro_f1,
               sum(f1_score * support) / sum(support) AS weighted_f1
        FROM {class_metrics_sql(relation, group_by)} GROUP BY {group_by})"""

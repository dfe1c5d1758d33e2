"""DuckDB reference SQL for the evaluation queries."""

from classmill.queries.inputs_sql import class_metrics_sql, summary_metrics_sql

_LOGGED_PREDICTIONS = """
    logged AS (SELECT * FROM run_predictions WHERE y_true IS NOT NULL AND y_pred IS NOT NULL),
    holdout AS (SELECT * FROM logged WHERE data_split = 'test')"""

HOLDOUT_METRICS = f"WITH {_LOGGED_PREDICTIONS} SELECT * FROM {summary_metrics_sql('holdout', 'run_id')}"

CONFUSION_MATRIX = f"""
    WITH {_LOGGED_PREDICTIONS},
    codes AS (SELECT DISTINCT run_id, unnest([y_true, y_pred]) AS code FROM holdout)
    SELECT t.run_id, t.code AS y_true, p.code AS y_pred, count(h.run_id) AS n_rows
    FROM codes t JOIN codes p ON p.run_id = t.run_id
    LEFT JOIN holdout h ON h.run_id = t.run_id AND h.y_true = t.code AND h.y_pred = p.code
    GROUP BY 1, 2, 3"""

CLASSIFICATION_REPORT = f"""
    WITH {_LOGGED_PREDICTIONS}, classes AS {class_metrics_sql("holdout", "run_id")}
    SELECT run_id, code::VARCHAR AS row_name, precision_score, recall_score, f1_score, support
    FROM classes
    UNION ALL
    SELECT run_id, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
           sum(support)::BIGINT
    FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(precision_score * support) / sum(support),
           sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
           sum(support)::BIGINT
    FROM classes GROUP BY run_id"""

METRICS_BY_SPLIT = f"""
    WITH {_LOGGED_PREDICTIONS},
    sides AS (SELECT *, if(data_split = 'test', 'val_', 'train_') AS prefix
              FROM logged WHERE data_split IN ('train', 'test'))
    SELECT run_id, prefix || metric AS metric_name, metric_value
    FROM {summary_metrics_sql("sides", "run_id, prefix")}
    UNPIVOT (metric_value FOR metric IN
             (accuracy, macro_precision, macro_recall, macro_f1, weighted_f1))
    UNION ALL
    SELECT run_id, prefix || 'f1_' || code, f1_score
    FROM {class_metrics_sql("sides", "run_id, prefix")}"""

CV_SUMMARY = f"""
    WITH {_LOGGED_PREDICTIONS},
    folds AS (
        SELECT run_id, count(*) AS n, avg((y_true = y_pred)::INT) AS accuracy
        FROM logged WHERE data_split = 'cv' AND fold IS NOT NULL GROUP BY run_id, fold)
    SELECT run_id, count(*) AS n_folds, sum(n)::BIGINT AS n_rows, avg(accuracy) AS cv_accuracy_mean,
           stddev_pop(accuracy) AS cv_accuracy_std
    FROM folds GROUP BY run_id"""

METRICS_BY_SITE = f"""
    WITH {_LOGGED_PREDICTIONS},
    placed AS (SELECT * FROM holdout LEFT JOIN specimens USING (sample_id)),
    runs AS (SELECT site_id, count(DISTINCT run_id) AS n_runs FROM placed GROUP BY site_id)
    SELECT s.site_id, n_rows, n_runs, accuracy, macro_f1
    FROM {summary_metrics_sql("placed", "site_id")} s
    JOIN runs r ON r.site_id IS NOT DISTINCT FROM s.site_id"""

EXPORT_RUN_ARTIFACTS = f"""
    WITH lines AS (
        SELECT run_id, y_true, list(n_rows ORDER BY y_pred) AS line, sum(n_rows) AS n,
               sum(n_rows) FILTER (y_true = y_pred) AS correct
        FROM ({CONFUSION_MATRIX}) GROUP BY run_id, y_true)
    SELECT run_id, to_json(list(y_true ORDER BY y_true))::VARCHAR AS labels_json,
           to_json(list(line ORDER BY y_true))::VARCHAR AS matrix_json,
           sum(n)::BIGINT AS support, sum(correct) / sum(n) AS accuracy
    FROM lines GROUP BY run_id"""

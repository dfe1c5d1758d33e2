"""Metadata table schemas shared by all projects."""

TRAINING_RUNS = """
    run_id STRING, experiment STRING, parent_run_id STRING, started_at TIMESTAMP_NTZ,
    ended_at TIMESTAMP_NTZ, release_version STRING, training_context STRING, build_id STRING,
    git_sha STRING, error_type STRING, config STRING"""

RUN_METRICS = """
    entry_id BIGINT, run_id STRING, metric_name STRING, metric_value DOUBLE,
    logged_at TIMESTAMP_NTZ"""

RUN_PREDICTIONS = """
    run_id STRING, sample_id BIGINT, data_split STRING, fold INT, y_true BIGINT, y_pred BIGINT"""

SAVED_MODELS = """
    run_id STRING, feature_group STRING, scaling_method STRING, centers ARRAY<DOUBLE>,
    scales ARRAY<DOUBLE>, coefficients ARRAY<ARRAY<DOUBLE>>, intercepts ARRAY<DOUBLE>,
    signature STRING, input_example STRING"""

SAVED_TREE_MODELS = """
    run_id STRING, model_type STRING, feature_group STRING, scaling_method STRING,
    centers ARRAY<DOUBLE>, scales ARRAY<DOUBLE>"""

NODE_FIELDS = """
    tree_no INT, node_no INT, split_slot INT, threshold DOUBLE, left_node INT, right_node INT,
    leaf_values ARRAY<DOUBLE>"""

SAVED_TREE_NODES = f"run_id STRING, {NODE_FIELDS}"

REGISTRY_EVENTS = """
    seq BIGINT, event_time TIMESTAMP_NTZ, model_name STRING, event_kind STRING,
    target_version BIGINT, run_id STRING, source_uri STRING, description STRING,
    approved_by STRING, tags ARRAY<STRUCT<tag_key: STRING, tag_value: STRING>>"""

SCORE_REQUESTS = """
    request_id BIGINT, requested_at TIMESTAMP_NTZ, model_name STRING, model_version STRING,
    model_alias STRING, return_proba BOOLEAN, payload STRING, feature_vector ARRAY<DOUBLE>"""

FEATURE_SPECS = """
    feature_name STRING, feature_version INT, feature_status STRING, source_column STRING,
    derivation STRING, operands ARRAY<STRING>,
    member_of ARRAY<STRUCT<group_name: STRING, slot: INT>>"""

TREE_NODES = """
    ensemble STRING, tree_no INT, node_no INT, split_column STRING, threshold DOUBLE,
    left_node INT, right_node INT, leaf_values ARRAY<DOUBLE>"""

UPLOAD_LINES = "file_name STRING, line_no INT, line_text STRING"

SCHEMAS_BY_TABLE = {
    "training_runs": TRAINING_RUNS,
    "run_metrics": RUN_METRICS,
    "run_predictions": RUN_PREDICTIONS,
    "saved_models": SAVED_MODELS,
    "saved_tree_models": SAVED_TREE_MODELS,
    "saved_tree_nodes": SAVED_TREE_NODES,
    "registry_events": REGISTRY_EVENTS,
    "mixed_registry_events": REGISTRY_EVENTS,
    "score_requests": SCORE_REQUESTS,
    "feature_specs": FEATURE_SPECS,
    "tree_nodes": TREE_NODES,
    "upload_lines": UPLOAD_LINES,
}

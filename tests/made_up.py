"""Synthetic test data. All records, including names and approvers, are fictional."""

from datetime import datetime, timedelta

import numpy as np

from classmill.project import FLORA

NAN, INF = float("nan"), float("inf")

MEASUREMENT_FIELDS = ", ".join(f"{name} DOUBLE" for name in FLORA.measurements)
SPECIMEN_SCHEMA = (
    f"sample_id BIGINT, species_encoded BIGINT, {MEASUREMENT_FIELDS}, site_id BIGINT"
)
READING_SCHEMA = f"reading_id BIGINT, {MEASUREMENT_FIELDS}"

CLASS_CENTERS = [(4.3, 2.2, 2.4, 0.9), (5.5, 3.2, 3.5, 1.3), (6.0, 2.7, 4.8, 2.0)]

INVALID_SPECIMENS = [
    (-1, 0, NAN, 3.0, 1.0, 1.0, 1),
    (-2, 1, 5.0, None, 1.0, 1.0, 1),
    (-3, 2, 5.0, 3.0, -INF, 1.0, 1),
    (-4, 3, 5.0, 3.0, 1.0, 1.0, 1),
    (-5, None, 5.0, 3.0, 1.0, 1.0, 1),
]


def specimens(class_sizes, site=1, spread=0.3) -> list[tuple]:
    """Generate valid specimens, normally distributed around the class centers."""
    rng = np.random.default_rng(site)
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return [
        (
            site * 10**10 + i,
            label,
            *rng.normal(CLASS_CENTERS[label], spread).round(2).tolist(),
            site,
        )
        for i, label in enumerate(labels)
    ]


def day(number: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=number)


def make_registry_event(
    seq, when, kind, version=None, model=FLORA.model_name, tags=None, **fields
) -> dict:
    tag_entries = tags and [{"tag_key": key, "tag_value": value} for key, value in tags]
    common_fields = {
        "seq": seq,
        "event_time": day(when),
        "model_name": model,
        "tags": tag_entries,
    }
    return {**common_fields, "event_kind": kind, "target_version": version, **fields}


def make_constant_model(run_id: str, code: int, **overrides) -> dict:
    """Build a saved linear model record that always predicts class `code`."""
    return {
        "run_id": run_id,
        "feature_group": "base_v1",
        "scaling_method": "none",
        "centers": [0.0] * 4,
        "scales": [1.0] * 4,
        "coefficients": [[0.0] * 4] * 3,
        "intercepts": [float(k == code) for k in range(3)],
        "signature": "{}",
        **overrides,
    }


def make_stump_nodes(
    run_id: str, left_values: list[float], right_values: list[float]
) -> list[dict]:
    """Build the saved node records for a decision stump that splits on petal width <= 1."""
    columns = (
        "node_no",
        "split_slot",
        "threshold",
        "left_node",
        "right_node",
        "leaf_values",
    )
    nodes = (
        (0, 3, 1.0, 1, 2, []),
        (1, -1, 0.0, -1, -1, left_values),
        (2, -1, 0.0, -1, -1, right_values),
    )
    return [
        {"run_id": run_id, "tree_no": 0, **dict(zip(columns, node))} for node in nodes
    ]


# Version 1 always predicts class 0 and is in production; version 2 predicts class 1 and is staged;
# version 3 has no saved model.
RELEASED_EVENTS = [
    make_registry_event(1, 1, "register", run_id="zero"),
    make_registry_event(2, 2, "register", run_id="one"),
    make_registry_event(3, 3, "register", run_id="lost"),
    make_registry_event(4, 4, "production", 1, approved_by="board"),
    make_registry_event(5, 5, "staging", 2),
]
RELEASED_MODELS = [make_constant_model("zero", 0), make_constant_model("one", 1)]

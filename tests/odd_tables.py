"""Copy a data directory and add synthetic edge-case rows that are deliberately malformed."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from classmill.project import FLORA
from tests.made_up import (
    INF,
    NAN,
    make_constant_model,
    day,
    make_registry_event,
    make_stump_nodes,
)

# This local time does not exist in New York, the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123456)


def make_measurement_row(*values, **fields) -> dict:
    return {**dict(zip(FLORA.measurements, values or (5.0, 3.0, 4.0, 1.0))), **fields}


def make_specimen(sample_id, *values, **fields) -> dict:
    return make_measurement_row(
        *values, sample_id=sample_id, event_timestamp=DST_GAP_TIMESTAMP, **fields
    )


def make_change_record(
    change_id, sample_id, snapshot_version, when, *values, delete=False
) -> dict:
    base_fields = {
        "change_id": change_id,
        "sample_id": sample_id,
        "snapshot_version": snapshot_version,
    }
    return make_measurement_row(
        *values, **base_fields, event_timestamp=when, is_delete=delete
    )


def make_reading(reading_id, model, when, *values) -> dict:
    return make_measurement_row(
        *values,
        reading_id=reading_id,
        target_model=model,
        received_at=when,
        taken_at=when,
    )


def request(request_id, payload, model="tied", **fields) -> dict:
    payload_text = payload if isinstance(payload, str | None) else json.dumps(payload)
    base_fields = {
        "request_id": request_id,
        "requested_at": day(1),
        "model_name": model,
    }
    return {**base_fields, "payload": payload_text, **fields}


def run(run_id, parent_run_id=None, **fields) -> dict:
    defaults = {
        "started_at": DST_GAP_TIMESTAMP,
        "ended_at": day(90),
        "release_version": "1.0",
    }
    return {
        "run_id": run_id,
        "experiment": "//odd/",
        "parent_run_id": parent_run_id,
        **defaults,
        **fields,
    }


def make_metric(entry_id, run_id, name, value, when=1) -> dict:
    base_fields = {"entry_id": entry_id, "run_id": run_id, "metric_name": name}
    return {**base_fields, "metric_value": value, "logged_at": day(when)}


def prediction(sample_id, split, y_true, y_pred, fold=None) -> dict:
    labels = {"y_true": y_true, "y_pred": y_pred}
    return {
        "run_id": "limit",
        "sample_id": sample_id,
        "data_split": split,
        "fold": fold,
        **labels,
    }


EXTRA_ROWS = {
    "specimens": [
        make_specimen(
            1, NAN, INF, -INF, None, species=" velmia", remark='a,"b"\\\r\nc\rd\n'
        ),
        make_specimen(2, species_encoded=-1, species="", remark=" "),
        make_specimen(
            3, species_encoded=2**32, species="orvane", remark="#\U0001f331\\"
        ),
        make_specimen(
            4, 5.0, 3.0, 4.0, -1e-8, species_encoded=1, species="velmia", remark='"'
        ),
        make_specimen(5, 0.0, 0.0, 0.0, 0.0, species_encoded=0),
    ],
    "specimen_changes": [
        make_change_record(1, 2, 1, DST_GAP_TIMESTAMP, 1.0, NAN, None, 2.0),
        make_change_record(3, 3, 2, day(100), delete=True),
        make_change_record(3, 3, 2, day(100), delete=True),
        make_change_record(2, 3, 3, day(99)),
        make_change_record(4, 99, 6, day(0), delete=True),
        make_change_record(5, 99, 7, day(0)),
    ],
    "readings": [
        make_reading(1, "tied", day(3)),
        make_reading(1, "tied", day(3)),
        make_reading(2, "tied", day(2.9)),
        make_reading(3, "tied", day(300), 5.0, 3.0, 4.0, -1e-8),
        make_reading(4, "tied", day(300), 5.0, 3.0, 4.0, 0.0),
        make_reading(5, "tied", DST_GAP_TIMESTAMP, 5.0, 3.0, 4.0, INF),
        make_reading(6, "Tied", day(300)),
        make_reading(7, None, day(300), 5.0, -1e-8, 4.0, 1.0),
        make_reading(8, "a/1", day(10)),
    ],
    "upload_lines": [
        {"file_name": "odd.csv", "line_no": line_no, "line_text": line_text}
        for line_no, line_text in enumerate(
            [
                "plant_tag,sepal_length,sepal_width,petal_length,petal_width,remark",
                '# 7 , +5. ,.3e1," 4",1E0," a\\"",b "',
                "8,5d,0x1p2,NaN,1e999,\\",
                ',, ,"",1,',
                "   ",
                "9,1,1,1,1,,",
                '01,1,2,3,4,"a\rb"',
                "plant_tag,sepal_length,sepal_width,petal_length,petal_width,remark",
            ],
            start=1,
        )
    ],
    "score_requests": [
        request(
            1,
            [make_measurement_row(), make_measurement_row(5, 3, 4, 0)],
            model_version="",
            model_alias="",
        ),
        request(2, make_measurement_row(), model_version="01"),
        request(
            3,
            make_measurement_row(),
            model_version="1",
            model_alias="nonsense",
            return_proba=False,
        ),
        request(4, make_measurement_row("5.0", True, [1], {"a": 1})),
        request(5, [make_measurement_row(), None]),
        request(6, json.dumps(make_measurement_row()) + " and more"),
        request(7, make_measurement_row(), model=None),
        request(8, None, model_alias="staging", feature_vector=[0.0, 1.0, 2.0, 3.0]),
        request(9, None, model_alias="staging", feature_vector=[0.0, 1.0, NAN, 3.0]),
        request(10, None, model_alias="latest", feature_vector=[]),
    ],
    "training_runs": [
        run(
            "limit",
            "nobody",
            build_id="",
            config='{"a.b":1,"a":{"b":null,"c":[1, {"d": "é"}]}}',
        ),
        run("huge", "limit", config="[1]"),
        run("own parent", "own parent", error_type=""),
        run("hen", "egg"),
        run("egg", "hen"),
        run("chick", "hen"),
    ],
    "run_metrics": [
        make_metric(1, "limit", "val_accuracy", 0.85),
        make_metric(2, "limit", "val_macro_f1", 0.85),
        make_metric(3, "limit", "inference_time_ms", 100.0),
        make_metric(4, "huge", "val_accuracy", 0.99, when=3),
        make_metric(6, "huge", "val_accuracy", NAN, when=400),
        make_metric(5, "huge", "val_accuracy", 0.95, when=400),
        make_metric(7, "hen", "val_macro_f1", INF),
    ],
    "run_predictions": [
        prediction(2, "test", -5, 2**40),
        prediction(2, "test", -5, 2**40),
        prediction(4, "test", 1, None),
        prediction(3, "cv", 0, 0),
        prediction(99, "cv", 0, 0, fold=7),
        prediction(98, None, 0, 0),
    ],
    "saved_models": [
        make_constant_model("limit", code=-1),
        make_constant_model(
            "huge",
            code=0,
            feature_group="enhanced_v1",
            centers=[0.0] * 6,
            scales=[1e-3] * 6,
            coefficients=[[-1.0] * 6, [1.0] * 6, [1.0] * 6],
        ),
    ],
    "registry_events": [
        make_registry_event(1, 1, "staging", 1, "tied"),
        make_registry_event(
            2,
            1,
            "register",
            9,
            "tied",
            [("a", "1"), ("a", None), (None, "x")],
            run_id="limit",
        ),
        make_registry_event(3, 3, "production", 1, "tied", approved_by="board"),
        make_registry_event(3, 3, "production", 1, "tied", approved_by="board"),
        make_registry_event(4, 3, "production", 2, "tied", approved_by=""),
        make_registry_event(
            5,
            3,
            "staging",
            1,
            "tied",
            [("passed", "True"), ("passed", None), (None, "x")],
        ),
        make_registry_event(6, 290, "production", 2, "tied", approved_by=" "),
        make_registry_event(
            7, 2, "register", None, "tied", [], run_id="huge", description=""
        ),
        make_registry_event(8, 4, "archive", 2, "tied")
        | {"event_time": DST_GAP_TIMESTAMP},
        make_registry_event(
            9, 4, "tag", 2, "tied", [("\U0001f331", ""), ("\uff5e", "x"), ("A", "y")]
        ),
        make_registry_event(
            10, 1, "register", None, "a/1", source_uri="models:/a/1/2", run_id="limit!"
        ),
        make_registry_event(11, 2, "register", None, "a/1", source_uri="models:/a/1/1"),
        make_registry_event(
            12, 3, "register", None, "a/1", source_uri="models:/tied/01"
        ),
        make_registry_event(
            13, 4, "register", None, "a/1", source_uri="models:/tied/1"
        ),
        make_registry_event(14, 5, "production", 0, "a/1", approved_by="board"),
        make_registry_event(15, 1, "comment", 1, "never registered"),
    ],
    "feature_specs": [],
    "tree_nodes": [],
    "embeddings": [],
    "mixed_registry_events": [
        make_registry_event(1, 1, "register", None, "tied", run_id="stump"),
        make_registry_event(2, 2, "production", 1, "tied", approved_by="board"),
    ],
    "saved_tree_models": [
        make_constant_model(
            "stump", 0, feature_group="enhanced_v1", centers=[0] * 6, scales=[1] * 6
        )
        | {"model_type": "gradient_boosting"}
    ],
    "saved_tree_nodes": make_stump_nodes(
        "stump", [0.0, 900.0, 900.0], [1.0, 0.0, -900.0]
    ),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    for table_name, rows in EXTRA_ROWS.items():
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        extra_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([extra_table, source_table]),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)

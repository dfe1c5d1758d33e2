import pytest

from classmill.operators import metrics
from classmill.operators.gate import apply_quality_gate
from classmill.project import Thresholds
from tests.made_up import NAN

PREDICTION_SCHEMA = "y_true BIGINT, y_pred BIGINT"
WORKED_EXAMPLE = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]


def test_classification_report_matches_worked_example(frame):
    evaluation_df = metrics.evaluate(frame(PREDICTION_SCHEMA, *WORKED_EXAMPLE))
    report = {
        name: values
        for name, *values in metrics.classification_reports(evaluation_df, [], "abc")
        .first()
        .report
    }
    expected = {
        "a": [2 / 3, 2 / 3, 2 / 3, 3],
        "b": [1 / 3, 0.5, 0.4, 2],
        "c": [0, 0, 0, 1],
        "accuracy": [None, None, 0.5, 6],
        "macro avg": [0.333333, 0.388889, 0.355556, 6],
        "weighted avg": [0.444444, 0.5, 0.466667, 6],
    }
    assert report == {
        name: pytest.approx(values, abs=1e-6) for name, values in expected.items()
    }


def test_confusion_matrix_matches_worked_example(frame):
    labels, matrix, n_unscored = metrics.confusion_matrices(
        frame(PREDICTION_SCHEMA, *WORKED_EXAMPLE), []
    ).first()
    assert n_unscored == 0
    assert (labels, matrix) == ([0, 1, 2], [[2, 1, 0], [1, 1, 0], [0, 1, 0]])


def test_missing_class_does_not_misalign_class_names(frame):
    df = frame(
        f"data_split STRING, {PREDICTION_SCHEMA}", ("test", 0, 0), ("test", 2, 2)
    )
    metrics_by_name = dict(
        metrics.unpivot_metrics(
            metrics.evaluate(df, ["data_split"]), [], "abc"
        ).collect()
    )
    assert (
        metrics_by_name["val_f1_a"]
        == metrics_by_name["val_f1_c"]
        == metrics_by_name["val_macro_f1"]
        == 1
    )
    assert "val_f1_b" not in metrics_by_name


def test_null_prediction_counts_as_incorrect_without_adding_a_class(frame):
    result = metrics.evaluate(frame(PREDICTION_SCHEMA, (0, 0), (0, None))).first()
    assert (result.n_rows, result.n_classes, result.accuracy) == (2, 1, 0.5)


def test_folds_are_weighted_equally_regardless_of_size(frame):
    df = frame(
        f"fold INT, {PREDICTION_SCHEMA}", *[(0, 1, 1)] * 9, (1, 1, 0), (None, 1, 0)
    )
    assert metrics.summarise_folds(df).first() == (2, 10, 0.5, 0.5)


@pytest.mark.parametrize(
    "candidate, limits, errors, warnings",
    [
        ((True, True, True, 0.85, 0.85, 100.0), Thresholds(), [], []),
        ((True, True, False, 0.9, 0.9, 1.0), Thresholds(), [], ["input_example"]),
        (
            (True, True, True, NAN, None, 1.0),
            Thresholds(),
            ["accuracy", "macro_f1"],
            [],
        ),
        (
            (True, False, True, 0.9, 0.9, 100.1),
            Thresholds(),
            ["signature", "inference_time"],
            [],
        ),
        ((False, False, False, 0.1, 0.1, 1.0), Thresholds(), ["not_loadable"], []),
        (
            (True, True, True, 0.0, 0.0, 1.0),
            Thresholds(0, 0, 0),
            ["inference_time"],
            [],
        ),
    ],
)
def test_quality_gate(frame, candidate, limits, errors, warnings):
    schema = """model_loadable BOOLEAN, has_signature BOOLEAN, has_input_example BOOLEAN,
                accuracy DOUBLE, macro_f1 DOUBLE, inference_time_ms DOUBLE"""
    result = apply_quality_gate(frame(schema, candidate), limits).first()
    assert (result.errors, result.warnings, result.passed) == (
        errors,
        warnings,
        not errors,
    )
    assert all(result.checks.values()) == result.passed

"""Check queries that have no SQL equivalent using NumPy references and holdout accuracy."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from classmill.models.boosting import StoppingRule
from classmill.project import FLORA
from classmill.queries import (
    data,
    data_sql,
    features,
    inputs_sql,
    release,
    scoring,
    scoring_sql,
    splits,
    training,
)
from tests import plain_models
from tests.compare import connect

MEASUREMENT_COLUMNS = list(FLORA.measurements)
PROBABILITY_COLUMNS = [f"prob_{name}" for name in FLORA.classes]


def of(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, odd_dir).toArrow().to_pandas(), query
            )
            for query in dict.fromkeys(
                item.callspec.params["query"] for item in module_items
            )
        }


@pytest.fixture
def result(query, results):
    return results[query].result()


@pytest.fixture(scope="module")
def sql(odd_dir):
    connection = connect(odd_dir)
    return lambda statement: connection.sql(statement).df()


@pytest.fixture(scope="module")
def sides(sql):
    split = sql(f"WITH {inputs_sql.SPLIT} SELECT * FROM split ORDER BY sample_id")
    return split[split.data_split == "train"], split[split.data_split == "test"]


def assert_rank_within(value, values, quantile, tolerance):
    min_rank = (values < value - 1e-9).sum() + 1
    max_rank = (values <= value + 1e-9).sum()
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


@of(
    training.train_gradient_boosting,
    training.train_random_forest,
    training.train_logistic_regression,
)
def test_holdout_predictions(result, sides):
    assert sorted(result.sample_id) == list(sides[1].sample_id)
    np.testing.assert_allclose(result[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert list(result.prediction) == list(
        result[PROBABILITY_COLUMNS].values.argmax(axis=1)
    )
    assert (result.prediction == result.species_encoded).mean() >= 0.85
    assert plain_models.macro_f1(result.species_encoded, result.prediction) >= 0.85


@of(training.boosting_early_stopping)
def test_loss_curve(result):
    assert list(result.round_no) == list(range(1, len(result) + 1))
    assert list(result.improved) == StoppingRule().improvements(result.validation_loss)
    (best_round,) = result[result.kept].itertuples()
    assert best_round.round_no == result[result.improved].round_no.max()
    assert len(result) == min(100, best_round.round_no + 10)
    assert best_round.test_accuracy >= 0.85 and result.test_accuracy.count() == 1


@of(training.compare_model_types)
def test_model_type_comparison(result, sides):
    assert set(zip(result.train_rows, result.test_rows)) == {tuple(map(len, sides))}
    assert (
        result[["train_accuracy", "val_accuracy", "val_macro_f1"]].values.min() >= 0.85
    )
    ranked = result.sort_values(["val_macro_f1", "model_type"], ascending=[False, True])
    assert list(ranked.is_best) == [True, False, False]


@of(training.train_logistic_regression)
def test_logistic_probabilities_match_reference_solver(result, sides):
    x = sides[0][MEASUREMENT_COLUMNS].values
    labels = sides[0].species_encoded.values
    weights = plain_models.balanced(labels)
    _, model = plain_models.minimise_logistic(
        plain_models.standardise(x), labels, weights
    )
    expected = model(
        plain_models.standardise(sides[1][MEASUREMENT_COLUMNS].values, like=x)
    )
    np.testing.assert_allclose(
        result.sort_values("sample_id")[PROBABILITY_COLUMNS], expected, atol=2e-3
    )


@of(release.train_register_stage)
def test_training_job(result, sides, sql):
    (row,) = result.itertuples()
    latest_version_sql = (
        f"SELECT model_version FROM dev WHERE model_name = {inputs_sql.MODEL}"
    )
    version = (
        sql(f"WITH {inputs_sql.REGISTRY} {latest_version_sql}").model_version[0] + 1
    )
    assert (row.run_name, row.status) == ("v1.0.0_full_build_7", "success")
    assert (row.registered_version, row.staging_version) == (version, version)
    assert (row.train_rows, row.test_rows) == tuple(map(len, sides))
    total_rows = len(sql("SELECT 1 FROM specimens"))
    assert (
        row.rejected_rows + row.train_rows + row.test_rows
        == row.data_rows
        == total_rows
    )
    assert min(row.val_accuracy, row.val_macro_f1, row.cv_accuracy_mean) >= 0.85


@of(release.release_cycle)
def test_release_cycle(result, sql):
    assert list(result.status) == ["done"] * 9 and result.model_version.nunique() == 1
    serving_stages = result[
        result.stage.isin(["serve_staging", "serve_production", "smoke_test"])
    ]
    assert set(serving_stages.n_rows) == {
        len(sql(f"SELECT 1 FROM readings WHERE {inputs_sql.IS_COMPLETE}"))
    }


@of(splits.fold_assign, training.cross_validate)
def test_folds_are_balanced_and_stratified(result, sides):
    assert sorted(result.sample_id) == list(sides[0].sample_id)
    for _, group in [(None, result), *result.groupby("species_encoded")]:
        assert np.ptp(np.bincount(group.fold, minlength=5)) <= 1


@of(training.cross_validate)
def test_fold_accuracies(result):
    accuracies = (
        (result.prediction == result.species_encoded).groupby(result.fold).mean()
    )
    np.testing.assert_allclose(result.fold_accuracy, accuracies[result.fold])
    np.testing.assert_allclose(result.cv_accuracy_mean, accuracies.mean())
    np.testing.assert_allclose(result.cv_accuracy_std, accuracies.std(ddof=0))
    assert accuracies.min() >= 0.85


@of(training.compare_feature_setups)
def test_feature_setup_comparison(result):
    sort_columns = ["val_macro_f1", "feature_count", "scaling_method"]
    ranked = result.sort_values(sort_columns, ascending=[False, True, True])
    assert list(ranked.is_best) == [True] + [False] * 11
    assert result[result.feature_group == "base_v1"].val_macro_f1.min() >= 0.85


@of(training.tune_hyperparameters)
def test_hyperparameter_tuning(result):
    ranked = result.sort_values(
        ["cv_accuracy_mean", "c_value"], ascending=[False, True]
    )
    assert (
        list(ranked.is_best)
        == list(ranked.val_macro_f1 >= 0.85)
        == [True, False, False, False]
    )


@of(training.train_and_log_run)
def test_logged_metrics_are_consistent(result, sides):
    metrics = dict(zip(result.metric_name, result.metric_value))
    assert len(metrics) == len(result) == 18
    for prefix, split in zip(("train_", "val_"), sides):
        f1_scores = [metrics[f"{prefix}f1_{name}"] for name in FLORA.classes]
        weighted_f1 = np.average(f1_scores, weights=np.bincount(split.species_encoded))
        assert metrics[f"{prefix}weighted_f1"] == pytest.approx(weighted_f1)
        assert pytest.approx(np.mean(f1_scores)) == metrics[f"{prefix}macro_f1"] >= 0.85


@of(training.train_and_report)
def test_classification_report(result, sides):
    assert list(result.row_name[:3]) == list(FLORA.classes)
    assert list(result.support[:3]) == list(np.bincount(sides[1].species_encoded))
    assert result.f1_score.min() >= 0.85


@of(training.retrain_on_snapshots)
def test_retraining_on_snapshots(result, sides, sql):
    assert list(result.snapshot_version) == [0, 6, 12]
    assert (result.train_rows[0], result.test_rows[0]) == tuple(map(len, sides))
    assert result.data_rows[1] == len(sql(data_sql.SCAN_SNAPSHOT))
    assert result[["val_accuracy", "val_macro_f1"]].values.min() >= 0.85


@of(training.train_from_catalog_snapshot)
def test_training_uses_data_as_of_named_snapshot(result, sql):
    joined = result.merge(
        sql(data_sql.SCAN_SNAPSHOT), "outer", ["sample_id", "written_in"]
    )
    assert len(joined) == len(result)
    is_valid = joined[MEASUREMENT_COLUMNS].notna().all(
        axis=1
    ) & joined.species_encoded_y.isin([0, 1, 2])
    assert list(joined.data_split != "rejected") == list(is_valid)
    assert list(joined.prediction.notna()) == list(joined.data_split == "test")
    train, test = (
        joined[joined.data_split == split_name] for split_name in ("train", "test")
    )
    x = train[MEASUREMENT_COLUMNS].values
    labels = train.species_encoded_x.values.astype(int)
    weights = plain_models.balanced(labels)
    _, model = plain_models.minimise_logistic(
        plain_models.standardise(x), labels, weights
    )
    expected = model(plain_models.standardise(test[MEASUREMENT_COLUMNS].values, like=x))
    np.testing.assert_allclose(test[PROBABILITY_COLUMNS], expected, atol=2e-3)


@of(training.train_with_hyperparameters)
def test_models_respect_hyperparameters(result, sides):
    by_setting = result.set_index("setting")
    labels = sides[0].species_encoded.values.astype(int)
    x = plain_models.standardise(sides[0][MEASUREMENT_COLUMNS].values)
    weights = plain_models.balanced(labels)
    for setting, l1_ratio in (("lasso", 1.0), ("elastic", 0.5)):
        min_loss = plain_models.minimise_elastic_net_loss(
            x, labels, weights, 0.02, l1_ratio
        )
        assert by_setting.loss[setting] == pytest.approx(min_loss, rel=1e-3)
    assert by_setting.tree_rows["entropy"] == len(x)
    assert by_setting.tree_rows["half"] == pytest.approx(len(x) / 2, rel=0.02)
    assert (
        by_setting.smallest_leaf["entropy"] >= 20
        and by_setting.smallest_split["entropy"] >= 100
    )
    assert (
        set(by_setting.train_rows) == {len(x)} and by_setting.val_macro_f1.min() >= 0.85
    )


@of(release.train_and_answer_requests)
def test_requests_are_scored_by_every_model_type(result, sql):
    linear_scores = sql(
        scoring_sql.SCORE_RECORDS.replace("registry_events", "mixed_registry_events")
    )
    key_columns = ["request_id", "record_no", "model_version", "prediction"]
    joined = result[result.model_type == "logistic_regression"].merge(
        linear_scores, "outer", key_columns
    )
    assert len(joined) == len(linear_scores) > 0
    np.testing.assert_allclose(joined.confidence_x, joined.confidence_y)
    assert set(result[result.is_new].model_type) == {"random_forest"}
    stump_scores = (
        result[result.model_name == "tied"].sort_values(key_columns).fillna(0)
    )
    assert stump_scores[[*key_columns, "confidence"]].values.tolist() == [
        [1, 0, 1, 1, 0.5],
        [1, 1, 1, 1, 0.5],
        [3, 0, 1, 1, 0],
    ]


@of(training.train_and_score_readings)
def test_newly_trained_forest_mostly_agrees_with_saved_forest(result, sql):
    joined = result.merge(sql(scoring_sql.SCORE_SAVED_FOREST), "outer", "reading_id")
    # Readings 3 and 7 have a zero divisor, so the new forest's ratio features are undefined.
    assert list(joined[joined.isna().any(axis=1)].reading_id) == [3, 7]
    assert len(joined) == len(result)
    assert (joined.prediction_x == joined.prediction_y).mean() >= 0.85


@of(training.importance_tree)
def test_feature_importances(result):
    importance = result.set_index("feature_name").importance
    assert importance.sum() == pytest.approx(1) and importance.is_monotonic_decreasing
    assert importance["flora_bias_v2"] == 0
    assert importance.filter(like="area").sum() > importance.filter(like="ratio").sum()


@of(training.train_on_vectors)
def test_vector_probabilities_match_reference_solver(result, sql):
    embeddings = sql("SELECT * FROM embeddings ORDER BY vec_id")
    x = np.stack(embeddings.embedding).astype(float)
    probabilities = plain_models.minimise_logistic(
        x, embeddings.label.values, np.ones(len(x))
    )[1](x)
    np.testing.assert_allclose(
        result.sort_values("vec_id").confidence, probabilities.max(1), atol=1e-3
    )


@of(training.train_per_site)
def test_per_site_losses_match_reference_solver(result, sql):
    valid_specimens = sql(f"WITH {inputs_sql.USABLE_SPECIMENS} SELECT * FROM usable")
    assert dict(zip(result.site_id, result.n_rows)) == dict(
        valid_specimens.site_id.value_counts()
    )
    for site in result[result.n_classes == 3].itertuples():
        site_rows = valid_specimens[valid_specimens.site_id == site.site_id]
        x = plain_models.standardise(site_rows[MEASUREMENT_COLUMNS].values)
        labels = site_rows.species_encoded.values
        loss, _ = plain_models.minimise_logistic(
            x, labels, plain_models.balanced(labels)
        )
        assert site.loss == pytest.approx(loss, rel=1e-5)


@of(training.score_per_site)
def test_readings_are_scored_by_matching_site_model(result, sql):
    valid_specimens = sql(f"WITH {inputs_sql.USABLE_SPECIMENS} SELECT * FROM usable")
    readings = sql(
        f"SELECT DISTINCT * EXCLUDE (site_id) FROM readings WHERE {inputs_sql.IS_COMPLETE}"
    )
    assert len(result) == len(readings)
    for site_id, scored in result.merge(readings, on="reading_id").groupby(
        "site_id", dropna=False
    ):
        site_rows = valid_specimens[valid_specimens.site_id == site_id]
        x = site_rows[MEASUREMENT_COLUMNS].values
        labels = site_rows.species_encoded.values
        if len(set(labels)) < 3:
            assert scored.prediction.isna().all()
            continue
        weights = plain_models.balanced(labels)
        _, model = plain_models.minimise_logistic(
            plain_models.standardise(x), labels, weights
        )
        expected = model(
            plain_models.standardise(scored[MEASUREMENT_COLUMNS].values, like=x)
        )
        np.testing.assert_allclose(scored[PROBABILITY_COLUMNS], expected, atol=0.01)


@of(release.smoke_test_saved_models)
def test_saved_models_score_their_input_examples(result, sql):
    saved_models = sql("SELECT * FROM saved_models").merge(result, "outer", "run_id")
    signature_errors = {
        "missing": saved_models.signature.isna(),
        "unreadable": saved_models.signature == "{}",
    }
    assert list(saved_models.signature_status) == list(
        np.select([*signature_errors.values()], [*signature_errors], "ok")
    )
    for model in saved_models.dropna(subset="input_example").itertuples():
        margins = json.loads(model.input_example) @ np.stack(model.coefficients).T
        assert json.loads(model.predictions) == list(
            (margins + model.intercepts).argmax(axis=1)
        )


@of(release.validate_fresh_model)
def test_newly_trained_model_passes_validation(result):
    assert result[
        ["model_loadable", "has_signature", "has_input_example", "passed"]
    ].values.all()
    assert result[["accuracy", "macro_f1"]].values.min() >= 0.85


@of(release.scoring_throughput)
def test_throughput(result, sql):
    (row,), scored = result.itertuples(), sql(scoring_sql.BATCH_INFERENCE_PARQUET)
    assert row.n_rows == len(scored)
    assert row.mean_confidence == pytest.approx(scored.confidence.mean())
    assert row.ms_per_row == row.elapsed_ms / row.n_rows > 0 and row.inference_time_ok


@of(data.load_catalog_table)
def test_catalog_table(result, sql):
    (row,) = result.itertuples()
    assert row.data_source == f"{row.data_catalog}.ml_features.fct_specimens"
    assert (row.data_rows, row.data_columns) == sql("SELECT * FROM specimens").shape


@of(features.scale_robust_approx)
def test_approximate_quartiles(result, sql):
    features_df = sql(f"SELECT {inputs_sql.FEATURES} FROM specimens")
    assert list(result.feature_name) == list(features_df.columns)
    for row in result.itertuples():
        values = features_df[row.feature_name].dropna()
        assert (row.n_values, row.divisor) == (len(values), row.q75 - row.q25)
        for value, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_rank_within(value, values, quantile, 2 + len(values) / 1000)


@of(features.feature_profile_approx)
def test_feature_profiles(result, sql):
    assert len(result) == 16
    for row in result.itertuples():
        column = sql(f"SELECT {inputs_sql.FEATURES} FROM {row.source_table}")[
            row.feature_name
        ]
        assert (row.n_values, row.n_missing) == (column.count(), column.isna().sum())
        assert (row.min_value, row.max_value) == (column.min(), column.max())
        assert row.approx_distinct == pytest.approx(column.nunique(), rel=0.05)
        assert_rank_within(
            row.approx_median, column.dropna(), 0.5, 2 + row.n_values / 100
        )


@of(scoring.confidence_quantiles_approx)
def test_confidence_quantiles(result, sql):
    columns = "model_name, prediction, confidence"
    scored = sql(f"SELECT {columns} FROM ({scoring_sql.PRODUCTION_SCORES})")
    # A reading with a zero divisor has no prediction. It is counted, but has no confidence.
    (unscored,) = result[result.prediction.isna()].itertuples()
    assert unscored.n_readings == scored.prediction.isna().sum() and np.isnan(
        unscored.p50
    )
    result = result.dropna(subset="prediction")
    groups = scored.groupby(["model_name", "prediction"]).confidence
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        values = groups.get_group((row.model_name, row.prediction))
        assert row.n_readings == len(values)
        for value, quantile in ((row.p05, 0.05), (row.p25, 0.25), (row.p50, 0.5)):
            assert_rank_within(value, values, quantile, 2 + len(values) / 100)

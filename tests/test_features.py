import numpy as np
import pytest

from classmill.models.training import TrainingSet
from classmill.operators import quality, quantiles
from classmill.operators.features import Feature, FeatureCatalog, FeatureSet
from classmill.operators.scaling import NotFittedError, Preprocessor
from classmill.plans.features import assemble_vectors, build_training_features
from classmill.project import FLORA
from classmill.sources.files import load
from tests.made_up import INF, NAN, INVALID_SPECIMENS

CATALOG = FeatureCatalog(
    [
        Feature("first", source_column="a", status="registered"),
        Feature("quotient", 2, "validated", "ignored", "ratio", ("first", "b")),
        Feature("chained", 3, derivation="product", operands=("quotient", "b", "one")),
        Feature("one", derivation="product"),
        Feature("hen", derivation="product", operands=("egg",)),
        Feature("egg", derivation="product", operands=("hen",)),
        Feature("logged", derivation="log", operands=("a",)),
        Feature("lopsided", derivation="ratio", operands=("a",)),
        Feature("unmeasured", source_column="height"),
        Feature("blank"),
    ],
    {"sound": ["chained", "quotient", "one"]},
)
PAIR_SCHEMA = "a DOUBLE, b DOUBLE"


def test_derivations_chain_and_treat_missing_values_as_null(frame):
    df = frame(
        PAIR_SCHEMA, (6.0, 3.0), (1.0, 0.0), (1.0, -1e-8), (NAN, 0.0), (1.0, INF)
    )
    derived = [tuple(row) for row in CATALOG.group("sound").select(df).collect()]
    assert derived[0] == pytest.approx((6, 2, 1))
    assert derived[1:] == [(0.0, 1e8, 1.0), *[(None, None, 1.0)] * 3]


@pytest.mark.parametrize(
    "name, complaint",
    [
        ("hen", "cycle"),
        ("logged", "unknown derivation"),
        ("lopsided", "number of operands"),
        ("unmeasured", "absent: height"),
        ("unheard of", "unknown feature"),
    ],
)
def test_rejects_invalid_feature_definitions(frame, name, complaint):
    with pytest.raises(ValueError, match=complaint):
        CATALOG.pick([name]).select(frame(PAIR_SCHEMA))


def test_feature_without_source_is_null_and_warns(frame):
    with pytest.warns(UserWarning, match="blank"):
        assert CATALOG.pick(["blank"]).select(
            frame(PAIR_SCHEMA, (1.0, 2.0))
        ).first() == (None,)


def test_rejects_unknown_groups_and_scaling_methods():
    with pytest.raises(ValueError, match="unknown feature group"):
        CATALOG.group("other")
    with pytest.raises(ValueError, match="unknown scaling method"):
        Preprocessor(CATALOG.group("sound"), "quantile")


def test_version_and_status_persist_in_column_metadata(spark, frame, tmp_path):
    features = CATALOG.group("sound")
    features.annotate(features.select(frame(PAIR_SCHEMA, (1.0, 2.0)))).write.parquet(
        f"{tmp_path}/t"
    )
    schema = spark.read.parquet(f"{tmp_path}/t").schema
    assert schema["quotient"].metadata == {"version": 2, "status": "validated"}
    assert features.version == "v3"
    assert [feature.name for feature in CATALOG.with_status("registered")] == ["first"]


def test_bundled_definitions_match_feature_specs_table(spark, data_dir):
    stored_catalog = FeatureCatalog.from_table(load(spark, data_dir, "feature_specs"))
    for group in FLORA.catalog.groups:
        assert stored_catalog.group(group) == FLORA.catalog.group(group)
    with pytest.raises(ValueError):
        stored_catalog.group("draft_v3")


@pytest.mark.parametrize(
    "method, expected",
    [
        ("standard", [-0.848528, -0.565685, -0.282843, 1.697056]),
        ("minmax", [0, 1 / 9, 2 / 9, 1]),
        ("robust", [-0.5, -1 / 6, 1 / 6, 2.5]),
    ],
)
def test_scalers_produce_expected_values(frame, method, expected):
    values = (1.0, 2.0, 3.0, 10.0, NAN, INF, None)
    df = frame(
        "x DOUBLE, constant DOUBLE, empty DOUBLE", *((x, 0.1, None) for x in values)
    )
    scaler = Preprocessor(FeatureSet.of_columns(df.columns), method).fit(df)
    x, constant, empty = zip(*scaler.transform(df).collect())
    assert list(x) == pytest.approx([*expected, None, None, None], abs=1e-6)
    assert set(constant) == {0.0} and set(empty) == {None}


def test_preprocessor_requires_fit_and_round_trips(spark, frame, tmp_path):
    df = frame(PAIR_SCHEMA, (1.0, 2.0), (3.0, 7.0))
    path = f"{tmp_path}/preprocessor.json"
    unfitted = Preprocessor(CATALOG.group("sound"))
    with pytest.raises(NotFittedError):
        unfitted.transform(df)
    with pytest.raises(NotFittedError):
        unfitted.save(spark, path)
    fitted = unfitted.fit(df)
    fitted.save(spark, path)
    assert Preprocessor.load(spark, path) == fitted


@pytest.mark.parametrize("accuracy, fetched", [(10_000, 50_000), (100, 20)])
def test_quantiles_are_exact(frame, monkeypatch, accuracy, fetched):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(quantiles, "MAX_FETCHED_VALUES", fetched)
    rng, n = np.random.default_rng(0), 30_002
    columns = {
        "spread": rng.standard_cauchy(n),
        "tied": rng.integers(0, 4, n).astype(float),
        "one_hot_value": np.where(rng.random(n) < 0.4, 0.0, rng.normal(size=n)),
        "two_halves": np.repeat([1.0, 5.0], n // 2),
    }
    df = frame(", ".join(f"{name} DOUBLE" for name in columns), *zip(*columns.values()))
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    actual = quantiles.exact_quantiles(df, list(columns), probabilities)
    np.testing.assert_allclose(
        actual, [np.quantile(v, probabilities) for v in columns.values()], 1e-12
    )


def test_holdout_rows_do_not_leak_into_scaler(spark, plants, training_set, tmp_path):
    holdout_ids = [row.sample_id for row in training_set.assignment.test.collect()]
    multiplier = plants.sample_id.isin(holdout_ids).cast("int") * 100 + 1
    perturbed_set = TrainingSet(
        plants.withColumn("petal_length", plants.petal_length * multiplier), FLORA
    )
    for name, dataset in (("original", training_set), ("edited", perturbed_set)):
        build_training_features(dataset, f"{tmp_path}/{name}", "enhanced_v1", "robust")
    original = Preprocessor.load(spark, f"{tmp_path}/original/preprocessor.json")
    assert Preprocessor.load(spark, f"{tmp_path}/edited/preprocessor.json") == original
    quarantine_df = spark.read.parquet(f"{tmp_path}/original/quarantine").orderBy(
        "sample_id"
    )
    rejection_reasons = [row.problem for row in quarantine_df.collect()]
    assert rejection_reasons == ["unknown_class"] * 2 + ["missing_value"] * 3


def test_assemble_vectors_reports_dropped_row_count(plants):
    vectors_df, n_dropped = assemble_vectors(
        plants, FLORA, FLORA.catalog.group("full_v1")
    )
    assert (vectors_df.count(), n_dropped) == (150, len(INVALID_SPECIMENS))


def test_quality_checks_report_missing_or_mistyped_columns(plants):
    with pytest.raises(ValueError, match="absent: species$"):
        quality.check_data_quality(plants, FLORA)
    mistyped_df = plants.selectExpr(
        "* EXCEPT (petal_width)", "'velmia' AS species", "1 AS petal_width"
    )
    with pytest.raises(ValueError, match="floating point: petal_width"):
        quality.check_data_quality(mistyped_df, FLORA)

"""Queries that derive, scale, store and profile features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import create_local_dataframe
from classmill.models.classifier import build_input_example, build_signature
from classmill.operators import quality
from classmill.operators.features import FeatureCatalog
from classmill.operators.scaling import Preprocessor
from classmill.plans.features import assemble_vectors, build_training_features
from classmill.project import FLORA
from classmill.queries import inputs
from classmill.sources.files import load
from classmill.sources.storage import read_json, make_scratch_path, write_json_atomic
from classmill.tracking.feature_table import FeatureTable


def feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the measurements, aliased to their versioned feature names."""
    return feature_group(spark, data_dir, "base_v1")


def feature_group(
    spark: SparkSession, data_dir: str, group: str = "shape_v2"
) -> DataFrame:
    """Compute a feature group defined in ``feature_specs``, resolving transitive dependencies."""
    features = FeatureCatalog.from_table(load(spark, data_dir, "feature_specs")).group(
        group
    )
    return features.annotate(
        features.select(load(spark, data_dir, "specimens"), [FLORA.key])
    )


def feature_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-to-width ratios, guarding against division by zero."""
    features = FLORA.catalog.pick(["flora_petal_ratio_v1", "flora_sepal_ratio_v1"])
    return features.select(load(spark, data_dir, "specimens"), [FLORA.key])


def feature_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product features with two, three and zero factors."""
    feature_names = [
        "flora_petal_area_v1",
        "flora_sepal_area_v1",
        "flora_petal_bulk_v2",
        "flora_bias_v2",
    ]
    return FLORA.catalog.pick(feature_names).select(
        load(spark, data_dir, "specimens"), [FLORA.key]
    )


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the full feature group into one training vector per valid specimen."""
    specimens_df = load(spark, data_dir, "specimens")
    vectors_df, _ = assemble_vectors(
        specimens_df, FLORA, FLORA.catalog.group("full_v1")
    )
    return vectors_df


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measurements using their mean and population standard deviation."""
    return _scale_measurements(spark, data_dir, "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the measurements to the range [0, 1]."""
    return _scale_measurements(spark, data_dir, "minmax")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the measurements using the exact median and IQR, which are robust to outliers."""
    return _scale_measurements(spark, data_dir, "robust")


def scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all features scaled by single-pass approximate quartiles, and return the quartiles."""
    specimens_df = load(spark, data_dir, "specimens")
    features = FLORA.catalog.group("full_v1")
    quartiles_df = quality.approximate_quartiles(specimens_df, features)
    quartiles = {row.feature_name: row for row in quartiles_df.collect()}
    scaler = Preprocessor(features, "robust").with_statistics(
        [(quartiles[name].q50, quartiles[name].divisor) for name in features.names]
    )
    scaler.transform(specimens_df, [FLORA.key]).write.parquet(
        make_scratch_path(spark, "scaled")
    )
    return create_local_dataframe(
        spark, (row.asDict() for row in quartiles.values()), quartiles_df.schema
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enhanced train and test features, fitting the scaler on the training set only."""
    dataset = inputs.specimens(spark, data_dir)
    return build_training_features(
        dataset, make_scratch_path(spark, "features"), "enhanced_v1"
    )


def feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the training set, save and reload it, then transform the readings."""
    train_df = inputs.specimens(spark, data_dir).assignment.train
    path = f"{make_scratch_path(spark, 'features')}/preprocessor.json"
    Preprocessor(FLORA.catalog.group("full_v1"), "minmax").fit(train_df).save(
        spark, path
    )
    readings_df = inputs.load_distinct_readings(spark, data_dir)
    return Preprocessor.load(spark, path).transform(readings_df, ["reading_id"])


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model signature and a five-row input example, and return the example rows."""
    split = inputs.specimens(spark, data_dir).assignment
    output_dir = make_scratch_path(spark, "example")
    scaler = Preprocessor(FLORA.catalog.group(FLORA.default_group)).fit(split.train)
    write_json_atomic(
        spark, f"{output_dir}/signature.json", build_signature(scaler.features)
    )
    write_json_atomic(
        spark,
        f"{output_dir}/input_example.json",
        build_input_example(scaler, split.test, FLORA.key),
    )
    schema = scaler.transform(split.test, [FLORA.key]).schema
    return create_local_dataframe(
        spark, read_json(spark, f"{output_dir}/input_example.json"), schema
    )


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the specimens into a feature table, upsert each snapshot's changes and read it back."""
    table = FeatureTable(
        spark, make_scratch_path(spark, "feature-table"), FLORA, "full_v1"
    )
    table.load(load(spark, data_dir, "specimens"))
    table.merge_snapshots(load(spark, data_dir, "specimen_changes"))
    return table.read().drop(FLORA.label)


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile training and serving features: range, missing values, distinct count and median."""
    tables = {name: load(spark, data_dir, name) for name in ("specimens", "readings")}
    return quality.profile_features(tables, FLORA.catalog.group("full_v1"))


def serving_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the readings' monthly drift from the training data, in training standard deviations."""
    train_df = quality.get_trainable_rows(load(spark, data_dir, "specimens"), FLORA)
    readings_df = inputs.load_distinct_readings(spark, data_dir, "received_at")
    return quality.compute_monthly_drift(
        train_df, readings_df, FLORA.measurements, "received_at"
    )


def _scale_measurements(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    specimens_df = load(spark, data_dir, "specimens")
    scaler = Preprocessor(FLORA.catalog.group("base_v1"), method).fit(specimens_df)
    return scaler.transform(specimens_df, [FLORA.key])

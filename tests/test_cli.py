"""CLI tests on a synthetic project with custom columns, string keys and two classes."""

import pytest

from classmill.cli import main

PROJECT_TOML = """
experiment = "/shop/parcels/sorter"
model_namespace = "depot"
key = "parcel no"
event_time = "weighed_at"
label = "size_code"
label_name = "size"
measurements = ["weight.kg", "length"]
classes = ["small", "very large"]
default_group = "all"

[groups]
all = ["weight", "bulk"]

[features.weight]
source_column = "weight.kg"

[features.bulk]
derivation = "product"
operands = ["weight", "length"]
"""


@pytest.fixture
def command(spark, tmp_path):
    (tmp_path / "parcels.toml").write_text(PROJECT_TOML)
    spark.range(0, 100, 1, 1).selectExpr(
        "concat('p', id) AS `parcel no`",
        "int(id % 2) AS size_code",
        "float(id % 2 * 5 + id / 100) AS `weight.kg`",
        "id % 7 + 1.0D AS length",
    ).write.parquet(f"{tmp_path}/parcels.parquet")
    common_args = [
        "--workspace",
        f"{tmp_path}/workspace",
        "--project",
        f"{tmp_path}/parcels.toml",
    ]
    return lambda command_line: main(
        [*command_line.replace("~", str(tmp_path)).split(), *common_args], spark
    )


def test_train_to_serve_end_to_end(spark, command, tmp_path, capsys):
    assert command("validate --data ~/parcels.parquet") == 1
    assert command("score ~/parcels.parquet ~/scored.csv") == 1
    assert command("serve production --inbox ~/parcels.parquet") == 1

    train_args = '--hyperparameters {"n_estimators":5} --folds 2'
    assert (
        command(
            f"train --data ~/parcels.parquet --release 0.1 --tag team=depot {train_args}"
        )
        == 0
    )
    assert command("promote production --approved-by lead") == 1
    assert command("promote staging") == 0
    assert command("promote production") == 2
    assert command("validate --data ~/parcels.parquet --alias staging") == 0
    assert command("promote production --approved-by lead") == 0
    assert command("serve production --inbox ~/parcels.parquet") == 0
    assert command("score ~/parcels.parquet ~/scored.csv --alias production") == 0
    scored_df = spark.read.csv(f"{tmp_path}/scored.csv", header=True)
    assert (
        scored_df.filter(
            "size_code = prediction AND size_predicted = 'very large'"
        ).count()
        == 50
    )

    assert (
        command("archive --superseded")
        == command("archive 1")
        == command("versions")
        == 0
    )
    assert "archived=true" in capsys.readouterr().out


def test_query_command_writes_output(spark, data_dir, tmp_path):
    output_path = f"{tmp_path}/checks.parquet"
    assert (
        main(["query", "data.data_checks", data_dir, "--output", output_path], spark)
        == 0
    )
    assert spark.read.parquet(output_path).count() == 9

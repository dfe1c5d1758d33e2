import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from classmill.functions.sql import literal
from classmill.project import FLORA
from classmill.sources import csv_text, files, storage, tables
from classmill.sources.catalog import CatalogTable
from classmill.sources.tables import AppendOnlyTable, UpsertTable, RunningTotalsTable
from tests.made_up import INF, MEASUREMENT_FIELDS, day

COUNTS_SCHEMA = "key STRING, n BIGINT"


def generate_special_char_texts(alphabet: str, count: int) -> list[str]:
    """Generate short random strings from ``alphabet`` to test special-character handling."""
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -(2**63),
        0.1 + 0.2,
        -1e-300,
        -INF,
        day(1e-7),
        "'\\n\n${x}%_`é",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_csv_round_trip_is_exact(spark, frame, tmp_path):
    texts = [
        *generate_special_char_texts("a,\"'\\ \t\n\r#\U0001f331", 1500),
        "x" * 100_000,
        "null",
    ]
    rows = [
        (text, i, 1 / (i + 3), day(i / 7), text[::-1]) for i, text in enumerate(texts)
    ]
    df = frame("a STRING, id BIGINT, x DOUBLE, time TIMESTAMP_NTZ, z STRING", *rows)
    path = f"{tmp_path}/new/folder/table.csv"
    files.write_file(df.limit(3), path)
    files.write_file(df, path)
    assert files.read_back(spark, path, df.schema).orderBy("id").collect() == rows


def test_write_file_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_file(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_validated_csv_matches_python_csv_module(spark, tmp_path):
    texts = generate_special_char_texts('a,"\\ \t#', 600)
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("a", "x", "z"), *((t, i, t) for i, t in enumerate(texts))]
        )
    df = csv_text.read_validated_csv(
        spark, f"{tmp_path}/in.csv", ["x"], "z STRING, x DOUBLE, a STRING"
    )
    actual = df.orderBy("x").select("a", "z", "problem").collect()
    assert actual == [(text, text, None) for text in texts]


def test_malformed_records_preserve_raw_text(spark, tmp_path):
    # Synthetic CSV lines; all but the last are intentionally invalid.
    expected_errors = {
        "a,1": "field_count",
        "a,1,2,": "field_count",
        'a,1,"2': "field_count",
        'a,"1,5",': "not_a_number",
        "a,1f,2": "not_a_number",
        "a,Infinity,2": "not_a_number",
        '"a", ,2': "missing_value",
        "a, -1e3 ,2.": None,
    }
    (tmp_path / "in.csv").write_text("\n".join(["tag,x,y", "", *expected_errors]))
    df = csv_text.read_validated_csv(
        spark, f"{tmp_path}/in.csv", ["x", "y"], "tag STRING"
    )
    assert dict(df.select("raw_text", "problem").collect()) == expected_errors


def test_raw_csv_lines_round_trip(spark, frame, tmp_path):
    # Synthetic CSV lines that cover parsing edge cases.
    expected = {
        '01,1,"a\rb"': ("01", "a\rb", None),
        "#2,2,c\r": ("#2", "c\r", None),
        "   ": (None, None, "field_count"),
        "tag,x,remark": ("tag", "remark", "not_a_number"),
    }
    header = ["tag", "x", "remark"]
    schema = "tag STRING, x DOUBLE"
    for path, lines in (
        (f"{tmp_path}/some", [*expected] * 3),
        (f"{tmp_path}/none", []),
    ):
        csv_text.write_lines(frame("line STRING", *zip(lines)), "line", header, path)
        df = csv_text.read_validated_csv(spark, path, ["x"], schema).drop("x")
        assert sorted(df.collect()) == sorted((line, *expected[line]) for line in lines)


def test_type_mismatch_is_flagged_instead_of_silently_nulled(spark, tmp_path):
    (tmp_path / "in.csv").write_text("site,x\nnorth,1\n,2\n")
    df = csv_text.read_validated_csv(
        spark, str(tmp_path), ["x"], "site BIGINT, x DOUBLE"
    )
    assert dict(df.select("x", "problem").collect()) == {1: "wrong_type", 2: None}


def test_types_are_inferred_only_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text("tag,x\n007,1\n")
    for schema, tag in ((None, 7), ("tag STRING, x DOUBLE", "007")):
        assert (
            csv_text.read_validated_csv(spark, str(tmp_path), ["x"], schema).first().tag
            == tag
        )
        assert files.read_file(spark, str(tmp_path), schema).first().tag == tag


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header"):
        csv_text.read_validated_csv(
            spark, str(tmp_path), ["x", "y"], "x DOUBLE, y DOUBLE"
        ).collect()


def test_catalog_table_overwrites_and_rejects_unknown_name(spark, tmp_path):
    table = CatalogTable("spark_catalog", "greenhouse", "plants")
    table.store(spark.range(3), f"{tmp_path}/first")
    table.store(spark.range(5).selectExpr("id", "id AS copy"), f"{tmp_path}/second")
    source, *_, n_rows, n_columns = table.describe(spark).first()
    assert (source, n_rows, n_columns) == ("spark_catalog.greenhouse.plants", 5, 2)
    with pytest.raises(AnalysisException, match="TIME_TRAVEL"):
        table.load(spark, snapshot=0)
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        CatalogTable("spark_catalog", "greenhouse", "weeds").load(spark)


def test_catalog_table_loads_state_as_of_snapshot(spark, frame, tmp_path):
    state_schema = f"sample_id INT, species_encoded INT, event_timestamp TIMESTAMP_NTZ, {MEASUREMENT_FIELDS}"
    change_schema = (
        f"change_id BIGINT, snapshot_version INT, is_delete BOOLEAN, {state_schema}"
    )
    changes_df = frame(
        change_schema, (1, 1, False, 1, 2), (2, 3, True, 2), (3, 3, False, 9, 1)
    )
    table = CatalogTable("spark_catalog", "greenhouse", "history")
    table.store_history(frame(state_schema, (5, 5)), changes_df, str(tmp_path))
    table.store_history(frame(state_schema, (1, 0), (2, 0)), changes_df, str(tmp_path))
    for snapshot, labels in {
        0: {1: 0, 2: 0},
        2: {1: 2, 2: 0},
        None: {1: 2, 9: 1},
    }.items():
        state_df = table.load_state(spark, FLORA, snapshot)
        assert dict(state_df.select("sample_id", "species_encoded").collect()) == labels
    for unknown_snapshot in (-1, 4):
        with pytest.raises(ValueError, match="snapshot"):
            table.load_state(spark, FLORA, unknown_snapshot)


def test_append_is_atomic_and_idempotent(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/a table", COUNTS_SCHEMA)
    assert table.read().collect() == []
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id < 7, id, raise_error('stop')) AS n"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "first")
    assert not table.has("first") and table.read().collect() == []
    table.append(frame(COUNTS_SCHEMA, ("a", 1)), "first")
    table.append(frame(COUNTS_SCHEMA, ("a", 2)), "first")
    assert table.read().collect() == [("a", 1)]


@pytest.mark.parametrize("kind, expected", [(UpsertTable, 1), (RunningTotalsTable, 10)])
def test_compaction_preserves_merge_results(
    spark, frame, tmp_path, monkeypatch, kind, expected
):
    monkeypatch.setattr(tables, "MAX_UNCOMPACTED_BATCHES", 2)
    table = kind(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for n in (4, 3, 2, 1, 4):
        table.append(
            frame(COUNTS_SCHEMA, ("shared", n), (f"only {n}", n)), f"batch {n}"
        )
    assert dict(table.read().collect()) == {
        "shared": expected,
        **{f"only {n}": n for n in (1, 2, 3, 4)},
    }
    assert table.stored_rows().count() == 6


def test_single_key_batch_reads_and_compacts_one_bucket(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNCOMPACTED_BATCHES", 2)
    table = RunningTotalsTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], buckets=4)
    table.append(frame(COUNTS_SCHEMA, *((str(key), 1) for key in range(40))), "load")
    for batch_name in ("first", "second", "third", "third"):
        table.append(frame(COUNTS_SCHEMA, ("7", 10)), batch_name)
    assert dict(table.read().collect()) == {str(key): 1 for key in range(40)} | {
        "7": 31
    }

    (bucket,) = {
        Path(file).parent.name for file in table.stored_beside("third").inputFiles()
    }
    assert [
        bucket_dir.name for bucket_dir in tmp_path.glob("*compacted*/table_bucket=*")
    ] == [bucket]
    assert (
        table.stored_beside("third").filter("key = '7'").groupBy().sum("n").first()[0]
        == 31
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch_tables(spark, "short-lived") as materialize:
        assert materialize(spark.range(3)).count() == 3
    assert not any(
        storage.glob(spark, storage.get_checkpoint_dir(spark), "short-lived-*")
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert storage.make_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_write_json_atomic_never_overwrites(spark, tmp_path):
    path = f"{tmp_path}/deep/note.json"
    assert storage.read_json(spark, path) is None
    storage.write_json_atomic(spark, path, {"größe": 0.1})
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, path, {})
    assert storage.read_json(spark, path) == {"größe": 0.1}

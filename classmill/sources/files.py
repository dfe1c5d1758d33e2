"""Parquet and CSV file I/O. Paths ending in ``.parquet`` use Parquet; all others use CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.sources import schemas
from classmill.sources.csv_text import read_csv, write_csv
from classmill.sources.storage import validate_overwrite_path


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_file(
    spark: SparkSession, path: str, csv_schema: str | None = None
) -> DataFrame:
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else read_csv(spark, path, csv_schema)
    )


def write_file(df: DataFrame, path: str) -> None:
    """Write a directory of part files, creating parents and overwriting previous output."""
    if is_parquet(path):
        validate_overwrite_path(df.sparkSession, path)
        df.write.mode("overwrite").parquet(path)
    else:
        write_csv(df, path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_file` with its original schema."""
    if is_parquet(path):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema, line_end="\n")


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory.

    Metadata tables are read with their declared schema. All others use the schema of their files,
    so that a missing or mistyped column is detected instead of being filled with nulls.
    """
    declared_schema = schemas.SCHEMAS_BY_TABLE.get(table_name)
    reader = spark.read.schema(declared_schema) if declared_schema else spark.read
    return reader.parquet(table_path(data_dir, table_name))

"""Utilities for creating, sizing, caching and collecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.functions.sql import literal, quoted

# Approximate maximum size of a Parquet row group, which is always read by a single task.
ROW_GROUP_BYTES = 128 << 20
MIN_BYTES_PER_TASK = 128 << 10


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. Missing fields are set to null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(struct.names, r)) for r in records
    ]
    table = pa.Table.from_pylist(row_dicts, schema=to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def require_columns(rows: DataFrame, required_columns: Iterable[str]) -> None:
    existing_columns = set(rows.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"required column is absent: {', '.join(missing_columns)}")


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising rather than truncating if they exceed ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected


def hash_sample(
    rows: DataFrame, columns: Sequence[str], sample_size: int, n_rows: int
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` of ``n_rows`` rows by hashing ``columns``."""
    # Pre-filter so tasks send about twice the sample size in total, not a full sample each.
    row_hash = f"xxhash64({', '.join(map(quoted, columns))})"
    max_hash = min(2**64 * (2 * sample_size + 20) // max(n_rows, 1) - 2**63, 2**63 - 1)
    return (
        rows.where(f"{row_hash} <= {literal(max_hash)}")
        .orderBy(expr(row_hash))
        .limit(sample_size)
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, without running a job.

    Spark reports a very large size for sources without statistics, so the estimate is conservative.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition before costly per-row work if the input may have fewer row groups than cores."""
    n_bytes = estimate_input_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    return (
        rows.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * ROW_GROUP_BYTES
        else rows
    )


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows, forcing each column to be evaluated once at this point in the plan.

    Spark otherwise inlines a column's expression into each filter that uses it, and collapses
    consecutive projections into one generated method that can exceed the JVM's compilation limit.
    """
    return rows.selectExpr("array(struct(*)) AS _row").selectExpr("inline_outer(_row)")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

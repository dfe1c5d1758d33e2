"""Grouped operations that reduce data map-side, before the shuffle, to limit skew from hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from classmill.functions.sql import array_of, literal, quoted, struct_of


def aggregate(df: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Group by ``keys`` and evaluate SQL aggregates such as ``"sum(x) AS total"``."""
    return df.groupBy(*keys).agg(*map(expr, expressions))


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    statistics: Mapping[str, str],
) -> DataFrame:
    """Compute the same statistics for many columns in one pass, with one row per group and column.

    ``{0}`` in a statistic is a placeholder for the column, whose name is returned in ``name_col``.
    """

    def build_stats_struct(column: str) -> str:
        fields = (
            f"{sql.format(quoted(column))} AS {alias}"
            for alias, sql in statistics.items()
        )
        return struct_of([f"{literal(column)} AS {name_col}", *fields])

    wide_df = aggregate(
        df, keys, f"{array_of(map(build_stats_struct, columns))} AS _summaries"
    )
    return wide_df.selectExpr(*keys, "inline(_summaries)")


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``; nulls sort lowest."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_expr = (
        f"max_by({struct_of(value_cols)}, {struct_of(map(quoted, order_by))}) AS _row"
    )
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return aggregate(df, keys, latest_expr).selectExpr(*columns)


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. A task shuffles at most ``k`` per key."""
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}").filter(
        f"{rank} <= {k:d}"
    )

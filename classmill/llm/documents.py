"""Shared helpers for document DataFrames: keys, column passthrough and word-level SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

from classmill.functions.sql import quoted

# Join key for operator results. It is never null and distinguishes texts that share a doc_id.
DOC_KEY = "xxhash64(doc_id, text)"
# Document sort key. Ties are broken by DOC_KEY.
DOC_ORDER = f"coalesce(bigint(doc_id), {2**63 - 1}L)"


class ColumnPassthrough:
    """Pass input columns through an operator under temporary aliases to avoid name collisions.

    In ``rows``, the columns listed in ``used`` keep their names and all others are aliased.
    """

    def __init__(self, docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")):
        self._names = docs.columns
        aliases = (
            name if name in used else f"_carried_{i}"
            for i, name in enumerate(docs.columns)
        )
        self.rows = docs.toDF(*aliases)

    def keyed(self) -> DataFrame:
        return self.rows.selectExpr("*", f"{DOC_KEY} AS doc_key")

    def restore(self, df: DataFrame, *result_columns: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``result_columns``."""
        passthrough_columns = [
            col(quoted(alias)).alias(name)
            for name, alias in zip(self._names, self.rows.columns)
            if name.lower() not in result_columns
        ]
        return df.select(*passthrough_columns, *result_columns)


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Append a struct's fields as top-level columns. The struct must depend only on ``text``."""
    passthrough = ColumnPassthrough(docs)
    df = passthrough.rows.withColumn("found", struct_column)
    field_names = df.schema["found"].dataType.names
    return passthrough.restore(df.select("*", "found.*"), *field_names)


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning zero for null."""
    return coalesce(regexp_count(text_column, lit(r"\S+")), lit(0)).cast("long")


def in_fold(fold: int, *, of: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % of`` equals ``fold``. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def evaluate_once(expr: str) -> str:
    """Wrap a SQL expression so that Spark evaluates it only once per row.

    Spark may otherwise inline the expression into a filter or a lambda and re-evaluate it for
    every element of an array.
    """
    return f"explode(array({expr}))"


def indices(count: str) -> str:
    """Return SQL for the array 0 to ``count - 1``, which is empty unless ``count`` is positive."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def sliding_windows(array: str, length: int) -> str:
    """Return SQL for all sliding windows of ``length`` elements over an array, each as a struct."""
    n_windows = f"greatest(size({array}) - {length - 1}, 0)"
    shifted = (f"slice({array}, {start + 1}, {n_windows})" for start in range(length))
    return f"arrays_zip({', '.join(shifted)})"

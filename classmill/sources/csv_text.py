"""CSV I/O in a fixed dialect: UTF-8, header row, quotes escaped by doubling, literal backslashes."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from classmill.frames import add_optimizer_barrier
from classmill.functions.numeric import finite_or_null, is_finite
from classmill.functions.sql import literal, quoted
from classmill.operators.grouping import aggregate
from classmill.sources.storage import validate_overwrite_path

RAW_TEXT = "raw_text"
PROBLEM = "problem"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_END_SENTINEL = "\ufffe"
# monotonically_increasing_id() starts each partition at a multiple of this value.
_ROWS_PER_PARTITION = 2**33


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV, preserving precision and whitespace. NaN and infinity become empty fields."""
    validate_overwrite_path(df.sparkSession, path)
    select_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, FloatType | DoubleType)
        select_exprs.append(
            f"IF({is_finite(name)}, {name}, NULL) AS {name}" if is_float else name
        )
    writer = df.selectExpr(*select_exprs).write.options(
        **_CSV_OPTIONS, **_TIMESTAMP_FORMATS
    )
    writer.csv(path, mode="overwrite", lineSep="\n", emptyValue="")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read well-formed CSV files in multiline mode, so each file is read by a single task.

    The schema and line separator are each inferred only when not provided.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=True,
        lineSep=line_end,
        mode="FAILFAST",
    )


def write_lines(
    lines_df: DataFrame, column: str, header: Sequence[str], path: str
) -> None:
    """Write preformatted CSV lines unchanged, with the header at the top of every part file.

    Lines end in CRLF so that a record's trailing carriage return is preserved on read.
    """
    header_literal = literal(",".join(header))
    line_col = quoted(column)
    header_expr = f"IF(monotonically_increasing_id() % {_ROWS_PER_PARTITION} = 0, {header_literal}, NULL)"
    if lines_df.isEmpty():
        output_df = lines_df.sparkSession.range(1).selectExpr(header_literal)
    else:
        # Without the barrier, Spark would assign row IDs to a local DataFrame before partitioning it.
        output_df = add_optimizer_barrier(lines_df).selectExpr(
            rf"concat_ws('\r\n', {header_expr}, {line_col})"
        )
    output_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\r\n")


def read_validated_csv(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    schema: str | None = None,
) -> DataFrame:
    """Read untrusted CSV with one record per line, flagging bad records via :func:`parse_lines`.

    Columns are matched by header name, and all files must have the same header. Large files are
    split across tasks. Lines end in LF or CRLF; any other carriage return is part of the record,
    and only empty lines are skipped. Types are inferred only if no schema is given.
    """
    header, records_df = _read_header_and_records(spark, path)
    if schema is None:
        base_schema = (
            spark.read.options(**_CSV_OPTIONS).csv(path, inferSchema=True).schema
        )
    else:
        base_schema = StructType.fromDDL(schema)
    missing_cols = [name for name in required_cols if name not in header]
    if missing_cols:
        raise ValueError(f"required column is absent: {', '.join(missing_cols)}")
    fields = [
        base_schema[n] if n in base_schema.names else StructField(n, StringType())
        for n in header
    ]
    return parse_lines(records_df, StructType(fields), required_cols)


def _read_header_and_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    line_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            f"{line_expr} AS {RAW_TEXT}",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        .filter(f"{RAW_TEXT} <> ''")
    )
    first_row = lines_df.filter("file_block_start = 0").first()
    header_literal = literal(first_row[RAW_TEXT] if first_row else "")
    file_stats_df = aggregate(
        lines_df.selectExpr(
            "*", "IF(file_block_start = 0, monotonically_increasing_id(), NULL) AS n"
        ),
        ["file_path"],
        f"min_by({RAW_TEXT} = {header_literal}, n) AS agrees",
        f"count_if({RAW_TEXT} = {header_literal}) - 1 AS lookalikes",
    )
    n_mismatched_files, n_header_duplicates = file_stats_df.selectExpr(
        "count_if(NOT agrees)", "sum(lookalikes)"
    ).first()
    if n_mismatched_files:
        raise ValueError(f"the files in {path} do not all have the same header")
    # Filtering headers by value also drops data rows identical to the header, so add those back.
    records_df = lines_df.filter(f"{RAW_TEXT} <> {header_literal}").select(RAW_TEXT)
    records_df = records_df.union(
        spark.range(n_header_duplicates or 0).selectExpr(header_literal)
    )
    return next(csv.reader(first_row[:1])) if first_row else [], records_df


def parse_lines(
    lines_df: DataFrame, schema: StructType, required_cols: Sequence[str]
) -> DataFrame:
    """Parse ``raw_text`` into typed columns and flag invalid records in a ``problem`` column.

    Values in ``required_cols`` must be finite decimal numbers. ``problem`` is the first failed
    check, in order: ``field_count`` (all fields are then null), ``not_a_number``,
    ``missing_value`` and ``wrong_type`` (an optional field cannot be cast to its type).
    """
    # Append a sentinel as an extra field. It is parsed into the last position only if the line has
    # the expected number of fields and no unclosed quotes.
    n_fields = len(schema)
    raw_schema = ", ".join(f"c{i} STRING" for i in range(n_fields + 1))
    line_with_sentinel = f"concat({RAW_TEXT}, {literal(',' + _END_SENTINEL)})"
    parse_expr = (
        f"""from_csv({line_with_sentinel}, '{raw_schema}', map('escape', '"'))"""
    )
    raw_cols = {field.name: f"_cells.c{i}" for i, field in enumerate(schema)}

    def build_cast_expr(field: StructField) -> str:
        raw_col = raw_cols[field.name]
        if field.name in required_cols:
            number_expr = finite_or_null(f"try_cast({raw_col} AS DOUBLE)")
            return (
                f"IF({raw_col} RLIKE {literal(_DECIMAL_NUMBER)}, {number_expr}, NULL)"
            )
        return f"try_cast(nullif({raw_col}, '') AS {field.dataType.simpleString()})"

    def build_cast_failed_expr(names: Iterable[str]) -> str:
        conditions = (
            f"({quoted(name)} IS NULL AND trim({raw_cols[name]}) <> '')"
            for name in names
        )
        return " OR ".join(["FALSE", *conditions])

    missing_value_expr = " OR ".join(f"{quoted(n)} IS NULL" for n in required_cols)
    parsed_df = lines_df.selectExpr(
        "*",
        f"{parse_expr} AS _parsed",
        f"IF(_parsed.c{n_fields} = {literal(_END_SENTINEL)}, _parsed, NULL) AS _cells",
        *(f"{build_cast_expr(field)} AS {quoted(field.name)}" for field in schema),
        f"""CASE WHEN _cells IS NULL THEN 'field_count'
                 WHEN {build_cast_failed_expr(required_cols)} THEN 'not_a_number'
                 WHEN {missing_value_expr} THEN 'missing_value'
                 WHEN {build_cast_failed_expr(name for name in raw_cols if name not in required_cols)} THEN 'wrong_type'
            END AS {PROBLEM}""",
    )
    return add_optimizer_barrier(parsed_df.drop("_parsed", "_cells"))

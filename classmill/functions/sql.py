"""Identifier quoting and literal formatting for Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

# The dollar sign is escaped because Spark substitutes ${...} in SQL text before parsing it.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column or table name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a value as a SQL literal. Floats keep full precision; datetimes use TIMESTAMP_NTZ."""
    match value:
        case None:
            return "NULL"
        case bool():
            return "TRUE" if value else "FALSE"
        case int():
            return f"{value}L"
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case str():
            return "'" + value.translate(_STRING_ESCAPES) + "'"
        case datetime():
            return f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'"
        case list() | tuple():
            return array_of(map(literal, value))
    raise TypeError(f"no SQL constant for a value of type {type(value).__name__}")


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct_of(items: Iterable[str]) -> str:
    return f"struct({', '.join(items)})"

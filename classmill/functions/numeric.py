"""Numeric SQL expressions. Null, NaN and infinite values are all treated as missing."""

from __future__ import annotations

from collections.abc import Iterable

from classmill.functions.sql import literal

# Added to every ratio's denominator, so a zero denominator gives a large value instead of an error.
RATIO_EPSILON = 1e-8


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one test excludes both."""
    return f"(abs({value}) < double('inf'))"


def all_finite(values: Iterable[str]) -> str:
    return "(" + " AND ".join(map(is_finite, values)) + ")"


def finite_or_null(value: str) -> str:
    """Cast a value to double, or return null if it is not finite."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def is_finite_vector(vector: str, length: str) -> str:
    """Check that an array has exactly ``length`` elements, all finite. Never evaluates to null."""
    return f"((size({vector}) = {length} AND forall({vector}, x -> {is_finite('x')})) IS TRUE)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / (denominator + epsilon)``, or null if that divisor is exactly zero."""
    return f"try_divide({numerator}, {denominator} + {literal(RATIO_EPSILON)})"


def product(*factors: str) -> str:
    """Multiply the factors from left to right. An empty product is 1."""
    return "(" + " * ".join(factors or ["1.0D"]) + ")"


def share(part: str, total: str) -> str:
    """Return ``part / total``, or 0 if ``total`` is zero or either operand is null."""
    return f"coalesce(try_divide({part}, {total}), 0.0D)"

"""Exact quantiles of columns of any size, without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value in one task. Here a sketch first brackets each
target rank, the brackets are narrowed until they are known to contain few values, and only those
values are collected. This takes two passes for up to about fifty million rows, and two more for
every further factor of a thousand.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from classmill.functions.sql import array_of, literal, quoted

SKETCH_ACCURACY = 10_000
MAX_FETCHED_VALUES = 50_000


@dataclass(frozen=True)
class _QuantileBracket:
    """Inclusive lower and upper bounds on one quantile of a column."""

    column: str
    position: float
    low: float
    high: float
    max_inside: int

    @property
    def inside(self) -> str:
        """SQL for values strictly between the bounds. Ties at a bound are counted, not collected."""
        in_range = f"{self.column} > {literal(self.low)} AND {self.column} < {literal(self.high)}"
        return f"IF({in_range}, {self.column}, NULL)"

    @property
    def count_up_to_low(self) -> str:
        return f"count_if({self.column} <= {literal(self.low)})"

    @property
    def holds_position(self) -> str:
        return (
            f"count_if({self.column} < {literal(self.low)}) <= {math.floor(self.position)} AND "
            f"count_if({self.column} <= {literal(self.high)}) > {math.ceil(self.position)}"
        )


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[list[float] | None]:
    """Return the quantiles of each column's non-null values, or None for a column that has none.

    Quantile p lies at position p(n - 1) of the sorted values, interpolated linearly. The columns
    must be doubles without NaN or infinite values.
    """
    quoted_cols = [quoted(column) for column in columns]
    percentiles_sql = literal(
        [
            bound
            for p in probabilities
            for bound in _clamped_interval(p, 3 / SKETCH_ACCURACY)
        ]
    )
    sketch_sql = "struct(count({0}) AS n, percentile_approx({0}, {1}, {2}) AS ends)"
    sketches = _collect_aggregates(
        rows,
        [
            sketch_sql.format(name, percentiles_sql, SKETCH_ACCURACY)
            for name in quoted_cols
        ],
    )

    brackets = []
    for name, (n, bounds) in zip(quoted_cols, sketches):
        for i, p in enumerate(probabilities if n else ()):
            if n < 2 * SKETCH_ACCURACY:
                brackets.append(
                    _QuantileBracket(name, p * (n - 1), -math.inf, math.inf, n)
                )
            else:
                brackets.append(
                    _QuantileBracket(
                        name,
                        p * (n - 1),
                        *bounds[2 * i : 2 * i + 2],
                        _max_bracket_size(n),
                    )
                )
    while any(bracket.max_inside > MAX_FETCHED_VALUES for bracket in brackets):
        brackets = _narrow_brackets(rows, brackets)

    quantiles = iter(_resolve_quantiles(rows, brackets))
    return [
        [next(quantiles) for _ in probabilities] if n else None for n, _ in sketches
    ]


def _clamped_interval(probability: float, margin: float) -> tuple[float, float]:
    return min(max(probability - margin, 0.0), 1.0), max(
        min(probability + margin, 1.0), 0.0
    )


def _max_bracket_size(n: int) -> int:
    """Return the maximum number of values inside a bracket derived from a sketch of n values."""
    return 8 * n // SKETCH_ACCURACY + 8


def _collect_aggregates(rows: DataFrame, agg_exprs: Sequence[str]) -> list:
    return rows.selectExpr(array_of(agg_exprs)).first()[0] if agg_exprs else []


def _narrow_brackets(
    rows: DataFrame, brackets: list[_QuantileBracket]
) -> list[_QuantileBracket]:
    counts = _collect_aggregates(
        rows, [f"array({b.count_up_to_low}, count({b.inside}))" for b in brackets]
    )
    prob_ranges = [
        _clamped_interval(
            (b.position - n_below) / max(n, 1), 2 / SKETCH_ACCURACY + 3 / max(n, 1)
        )
        for b, (n_below, n) in zip(brackets, counts)
    ]
    sketch_exprs = [
        f"percentile_approx({b.inside}, {literal(prob_range)}, {SKETCH_ACCURACY})"
        for b, prob_range in zip(brackets, prob_ranges)
    ]
    narrowed = []
    for b, (_, n), (p_low, p_high), bounds in zip(
        brackets, counts, prob_ranges, _collect_aggregates(rows, sketch_exprs)
    ):
        low = bounds[0] if n and p_low > 0 else b.low
        high = bounds[1] if n and p_high < 1 else b.high
        narrowed.append(replace(b, low=low, high=high, max_inside=_max_bracket_size(n)))
    return narrowed


def _resolve_quantiles(
    rows: DataFrame, brackets: list[_QuantileBracket]
) -> list[float]:
    agg_exprs = [
        f"""struct({b.count_up_to_low} AS below, sort_array(collect_list({b.inside})) AS inside,
                   {b.holds_position} AS holds_position)"""
        for b in brackets
    ]
    quantiles = []
    for b, (n_below, inner_values, contains_rank) in zip(
        brackets, _collect_aggregates(rows, agg_exprs)
    ):
        if not contains_rank:
            raise RuntimeError(
                f"a quantile of {b.column} left its bracket; did the rows change?"
            )
        values = [b.low, *inner_values, b.high]
        lower, upper = (
            values[min(max(rank - n_below + 1, 0), len(values) - 1)]
            for rank in (math.floor(b.position), math.ceil(b.position))
        )
        quantiles.append(lower + (upper - lower) * (b.position % 1))
    return quantiles

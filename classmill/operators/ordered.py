"""Skew-resistant running counts, previous/next values and as-of joins.

A standard window sorts all rows of a key in one task. Here a large input is range-partitioned on
sampled (key, order) bounds into slices of about ``ROWS_PER_SLICE`` rows. Windows run within each
slice, and values carried over from other slices of the same key come from a summary with at most
two rows per bound. The bounds only affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from classmill.frames import hash_sample, estimate_input_bytes
from classmill.functions.sql import array_of, literal, quoted, struct_of
from classmill.operators.grouping import aggregate
from classmill.operators.joins import LookupTable
from classmill.sources.storage import materialize

UNSLICED_SOURCE_BYTES = 64 << 20
ROWS_PER_SLICE = 500_000
MAX_RANGE_BOUNDS = 32_767

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value``, with SQL templates to evaluate it slice by slice."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str


def running_count(condition: str = "TRUE") -> WindowFunction:
    """Count the rows that match the condition, up to and including the current row."""
    return WindowFunction(
        condition,
        within_slice="count_if({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        slice_summary="count_if({value})",
        across_slices=f"sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        combined="{own} + coalesce({inherited}, 0)",
    )


def previous_value(value: str) -> WindowFunction:
    """Return the last non-null value among the preceding rows."""
    last_sql = f"last({{value}}, TRUE) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
    summary_sql = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowFunction(
        value, last_sql, summary_sql, last_sql, "coalesce({own}, {inherited})"
    )


def next_value(value: str) -> WindowFunction:
    """Return the value from the next row. The value must never be null."""
    lead_sql = "lead({value}) OVER ({window})"
    return WindowFunction(
        value,
        lead_sql,
        "min_by({value}, {order})",
        lead_sql,
        "coalesce({own}, {inherited})",
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys`` and sorted ascending by ``order``."""
    if estimate_input_bytes(rows) > UNSLICED_SOURCE_BYTES:
        rows = materialize(rows, "ordered")
        bounds_sql = _sample_range_bounds(rows, [*keys, *order])
        if bounds_sql:
            return _apply_windows_by_range(rows, keys, order, bounds_sql, window_funcs)
    window_spec = _window_spec_sql(keys, order)
    window_exprs = [
        f"{func.within_slice.format(value=func.value, window=window_spec)} AS {name}"
        for name, func in window_funcs.items()
    ]
    return rows.selectExpr("*", *window_exprs)


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct holding the latest history row with the same keys at or before each probe time.

    ``history_order`` is the history's time column followed by tiebreaker columns. Both sides are
    unioned and sorted once, so the work is linear however many rows on each side share a key.
    """
    time_col, *tiebreakers = history_order
    tie_aliases = [f"_tie{i}" for i in range(len(tiebreakers))]
    entries_df = history_df.selectExpr(
        *map(quoted, keys),
        f"{quoted(time_col)} AS _time",
        *(
            f"{quoted(column)} AS {alias}"
            for column, alias in zip(tiebreakers, tie_aliases)
        ),
        f"{struct_of(quoted(c) for c in history_df.columns if c not in keys)} AS _entry",
    ).dropna(subset=[*keys, "_time"])
    # History rows sort before probes with the same time. The hash lets tied probes span slices.
    hashed_probe_df = probe_df.selectExpr(
        "*", f"{quoted(probe_time)} AS _time", "hash(*) AS _probe"
    )
    timeline_df = hashed_probe_df.unionByName(entries_df, allowMissingColumns=True)
    order = ["_time", "_probe", *tie_aliases]
    matched_df = with_window_columns(
        timeline_df, keys, order, **{name: previous_value("_entry")}
    )
    return matched_df.filter("_probe IS NOT NULL").selectExpr(
        *map(quoted, probe_df.columns), name
    )


def as_of_lookup(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_order: Sequence[str],
) -> DataFrame:
    """Like :func:`as_of_join`, for a much smaller history; adds its remaining columns directly.

    The probe side is never sorted, and is not shuffled if the history can be broadcast. Each key's
    time range is split into as many buckets as it has history rows, and a probe row is joined only
    to the validity periods that overlap its bucket.
    """
    start_col = quoted(history_order[0])
    as_of_col = quoted(probe_time)
    entries_df = history_df.dropna(subset=[*keys, history_order[0]])
    periods_df = with_window_columns(
        entries_df, keys, history_order, _end=next_value(start_col)
    )
    periods_df = materialize(periods_df, "periods")
    width_sql = f"greatest((max({start_col}) - min({start_col})) / count(*), INTERVAL 1 SECOND) AS _width"
    time_ranges = aggregate(
        periods_df,
        keys,
        f"min({start_col}) AS _first",
        f"max({start_col}) AS _last",
        width_sql,
    )
    time_ranges = LookupTable(time_ranges, keys)

    def bucket_sql(time_col: str) -> str:
        return f"(least({time_col}, _last) - _first) div _width"

    explode_sql = (
        f"explode(sequence({bucket_sql(start_col)}, {bucket_sql('_end')})) AS _bucket"
    )
    bucketed_periods_df = time_ranges.join(periods_df).selectExpr(
        *map(quoted, periods_df.columns), explode_sql
    )
    bucketed_probe_df = time_ranges.join(probe_df, one_pass=True).selectExpr(
        *map(quoted, probe_df.columns),
        f"IF({as_of_col} >= _first, {bucket_sql(as_of_col)}, NULL) AS _bucket",
    )
    joined_df = LookupTable(bucketed_periods_df, [*keys, "_bucket"]).join(
        bucketed_probe_df, one_pass=True
    )
    matched_df = joined_df.filter(
        f"({as_of_col} < {start_col} OR {as_of_col} >= _end) IS NOT TRUE"
    )
    return matched_df.drop("_bucket", "_end", *history_order)


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(map(quoted, order))}"


def _sample_range_bounds(rows: DataFrame, columns: Sequence[str]) -> str | None:
    """Return a sorted SQL array of about one range bound per slice, or None if one slice suffices."""
    n_rows = rows.count()
    n_bounds = min(n_rows // ROWS_PER_SLICE, MAX_RANGE_BOUNDS)
    if not n_bounds:
        return None
    quoted_cols = [quoted(column) for column in columns]
    sort_keys_df = rows.selectExpr(*quoted_cols)
    sample_df = hash_sample(sort_keys_df, columns, n_bounds, n_rows)
    sampled_rows = sample_df.selectExpr(
        *(f"string({name})" for name in quoted_cols)
    ).collect()
    bounds_sql = array_of(struct_of(map(literal, row)) for row in sampled_rows)
    fields_ddl = ", ".join(
        f"{quoted(name)}: {dtype}" for name, dtype in sort_keys_df.dtypes
    )
    return f"sort_array(CAST({bounds_sql} AS ARRAY<STRUCT<{fields_ddl}>>))"


def _apply_windows_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bounds_sql: str,
    window_funcs: dict[str, WindowFunction],
) -> DataFrame:
    sort_key = struct_of(map(quoted, [*keys, *order]))
    steps = array_of(
        str(1 << bit) for bit in reversed(range(MAX_RANGE_BOUNDS.bit_length()))
    )
    binary_search = (
        f"(n, step) -> IF(get({bounds_sql}, n + step - 1) <= {sort_key}, n + step, n)"
    )
    key_sql = f"{struct_of(map(quoted, keys))} AS _key"
    sliced_df = rows.selectExpr(
        "*", key_sql, f"aggregate({steps}, 0, {binary_search}) AS _slice"
    )

    local_window = _window_spec_sql(["_key", "_slice"], order)
    carry_window = _window_spec_sql(["_key"], ["_slice"])
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, func in window_funcs.items():
        summary_sql = func.slice_summary.format(value=func.value, order=sort_key)
        local_sql = func.within_slice.format(value=func.value, window=local_window)
        carry_col = f"_carry_{name}"
        summary_exprs.append(f"{summary_sql} AS {name}")
        carry_exprs.append(
            f"{func.across_slices.format(value=name, window=carry_window)} AS {carry_col}"
        )
        result_exprs.append(
            f"{func.combined.format(own=local_sql, inherited=carry_col)} AS {name}"
        )

    boundary_keys_df = (
        rows.sparkSession.range(1)
        .selectExpr(f"inline({bounds_sql})")
        .selectExpr(key_sql)
    )
    multi_slice_df = sliced_df.join(broadcast(boundary_keys_df), "_key", "left_semi")
    carry_df = aggregate(multi_slice_df, ["_key", "_slice"], *summary_exprs)
    carry_df = carry_df.selectExpr("_key", "_slice", *carry_exprs)
    joined_df = sliced_df.join(broadcast(carry_df), ["_key", "_slice"], "left")
    return joined_df.selectExpr(*map(quoted, rows.columns), *result_exprs)

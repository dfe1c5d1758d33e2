"""Mix sources by weights that change during training, using only SQL functions.

A source's *schedule* is its weight at evenly spaced knots from the start of training (position 0)
to the end (position 1), linearly interpolated. The area under it determines how much of the source
is sampled. Its documents are queued in a seeded order that repeats every epoch, and each is
assigned the position at which the source's cumulative demand reaches that document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, sqrt

from classmill.functions.sql import literal
from classmill.llm.documents import ColumnPassthrough, indices
from classmill.operators.joins import LookupTable
from classmill.sources.storage import materialize

# Wrapping the source in a struct makes the join key null-safe.
_QUEUE_KEY = "struct(source) AS queue"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources in ``docs``, in code point order, nulls last."""
    schedules_sql = literal(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    index_sql = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(schedules)}"
    )
    return (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"{schedules_sql}[{index_sql}] AS weights")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times each document is sampled, and at which training positions.

    ``docs`` requires ``doc_id``, ``source`` and ``size``, in words or tokens. ``schedules`` has one
    row per ``source`` with an array of ``weights``; a single weight is a constant schedule. The
    budget, ``share`` of the total size, is split between sources by mean weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document.

    Appends ``source_size``, ``target``, ``taken`` (size times copies) and ``positions``, one per
    copy. Null is treated as a regular source, and a source without a schedule has weight 0.
    Documents with a zero or null size are not sampled. Every row counts as a document, even if it
    is a duplicate or has no id.
    """
    passthrough = ColumnPassthrough(docs, used=("doc_id", "source", "size"))
    rows = _assign_slices(passthrough.rows, seed)
    slices = rows.groupBy("queue", "slice").agg(F.sum("units").alias("slice_size"))
    slices = materialize(slices, "mix-slices")
    sources = _compute_target_sizes(
        slices, _integrate_schedules(schedules), share, max_epochs
    )
    slice_starts = slices.selectExpr(
        "queue",
        "slice",
        f"{_exclusive_running_sum('slice_size', 'queue', 'slice')} AS slice_start",
    )
    offset_in_slice = _exclusive_running_sum("units", "queue, slice", "draw, doc_id")
    queued = rows.selectExpr("*", f"{offset_in_slice} + units / 2 AS middle")
    queued = LookupTable(slice_starts.join(sources, "queue"), ["queue", "slice"]).join(
        queued
    )

    copies = (
        "if(units > 0, int(ceil((target - slice_start - middle) / source_size)), 0)"
    )
    demands = f"""transform({indices("copies")},
        epoch -> (epoch * source_size + slice_start + middle) / target * element_at(areas, -1))"""
    plan = queued.selectExpr("*", f"greatest({copies}, 0) AS copies").selectExpr(
        "*",
        "copies * units AS taken",
        f"transform({demands}, demand -> {_position_at_area('demand')}) AS positions",
    )
    return passthrough.restore(plan, "source_size", "target", "taken", "positions")


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Explode a :func:`plan_mix` result into one row per copy, with ``epoch`` and ``position``.

    Rows are sorted and range-partitioned by ``position``, so output files hold consecutive segments
    of the training run.
    """
    passthrough = ColumnPassthrough(plan, used=("doc_id", "positions"))
    copies = passthrough.rows.selectExpr(
        "*", "posexplode(positions) AS (epoch, position)"
    )
    result = passthrough.restore(copies, "epoch", "position").drop("positions")
    return result.orderBy("position", "doc_id")


def _assign_slices(rows: DataFrame, seed: int) -> DataFrame:
    """Split each source of n documents into sqrt(n) slices, so no task sums an entire source."""
    rows = rows.selectExpr(
        "*",
        _QUEUE_KEY,
        "bigint(greatest(size, 0)) AS units",
        f"shiftrightunsigned(xxhash64({literal(seed)}, doc_id, size), 11) AS draw",
    )
    slice_counts = rows.groupBy("queue").agg(ceil(sqrt(count("*"))).alias("n_slices"))
    joined = LookupTable(slice_counts, ["queue"]).join(rows)
    return joined.selectExpr("*", f"floor(draw / {2**53} * n_slices) AS slice")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate schedules, then add the cumulative area at each knot and the mean weight."""
    validated_weights = """CASE
        WHEN exists(weights, w -> w IS NULL OR NOT (w >= 0 AND w < double('inf')))
            THEN raise_error('weights must be finite and not negative')
        WHEN size(weights) = 1 THEN concat(weights, weights)
        ELSE weights END"""
    areas = f"""transform(weights, (w, moment) -> aggregate(
        {indices("moment")}, 0D, (area, i) -> area + (weights[i] + weights[i + 1]) / 2))"""
    return (
        schedules.filter("size(weights) > 0")
        .selectExpr(
            _QUEUE_KEY, f"CAST({validated_weights} AS array<double>) AS weights"
        )
        .selectExpr("*", f"{areas} AS areas")
        .selectExpr("*", "element_at(areas, -1) / (size(areas) - 1) AS weight")
    )


def _compute_target_sizes(
    slices: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate target sizes by water-filling: equal size per unit weight, up to each source's cap.

    Sources are ordered by the level at which they reach their cap. Each gives a lower bound on the
    level by assuming that only the sources before it are capped. The largest bound is the level.
    """
    sources = (
        slices.groupBy("queue")
        .agg(F.sum("slice_size").alias("source_size"))
        .join(schedules, "queue", "left")
        .fillna(0.0, ["weight"])
        .selectExpr("*", f"double({literal(max_epochs)} * source_size) AS most")
    )
    order = "ORDER BY try_divide(most, weight) NULLS LAST, queue"
    level = f"""try_divide(
        {literal(float(share))} * sum(source_size) OVER ()
            - coalesce(sum(most) OVER ({order} {_PRECEDING_ROWS_FRAME}), 0),
        sum(weight) OVER () - coalesce(sum(weight) OVER ({order} {_PRECEDING_ROWS_FRAME}), 0))"""
    return sources.selectExpr("*", f"if(weight > 0, {level}, 0) AS level").selectExpr(
        "queue",
        "source_size",
        "weights",
        "areas",
        "least(most, weight * max(level) OVER ()) AS target",
    )


def _position_at_area(area: str) -> str:
    """Build SQL that solves a quadratic for the position where a schedule's integral is ``area``."""
    segment = (
        f"size(filter(slice(areas, 2, size(areas) - 2), reached -> reached < {area}))"
    )
    remaining = f"({area} - areas[{segment}])"
    left = f"weights[{segment}]"
    right = f"weights[{segment} + 1]"
    interpolated_weight = (
        f"sqrt(greatest(pow({left}, 2) + 2 * ({right} - {left}) * {remaining}, 0))"
    )
    return f"({segment} + 2 * {remaining} / ({left} + {interpolated_weight})) / (size(areas) - 1)"


def _exclusive_running_sum(value: str, partition_by: str, order_by: str) -> str:
    return f"coalesce(sum({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}), 0)"

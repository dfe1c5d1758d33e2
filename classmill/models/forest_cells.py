"""Aggregate a forest's training rows into cells, with a sample count per cell and tree.

Rows are sampled individually. As in :mod:`classmill.models.cells`, rows with the same label and
feature bins take the same path through every tree, so only their summed sample counts matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.models.draws import (
    DrawTable,
    RowDraws,
    SamplingConfig,
    get_block_ids,
    sample_for_thresholds,
)
from classmill.models.partial_sums import as_array
from classmill.operators.grouping import aggregate

# As in Spark ML, thresholds are quantiles of about this many rows, or of n_bins**2 rows if larger.
THRESHOLD_SAMPLE_ROWS = 10_000

# Aggregation buffer size per task. A cell may span several output rows, which does not affect sums.
MERGED_BYTES = 100 << 20
BYTES_PER_BATCH = 4 << 20

BIN = np.dtype(np.uint16)
COUNT = np.dtype(np.uint32)

# Two arrays with one row per cell: its label and feature bins, and its sample count per tree.
CellChunk = tuple[np.ndarray, np.ndarray]


class SampledCells(NamedTuple):
    """Encoded cells (see :func:`unpack`), per-feature thresholds and the total example weight."""

    rows: DataFrame
    thresholds: list[np.ndarray]
    total_weight: float


def count_cells(
    df: DataFrame, max_bins: int, sampling: SamplingConfig, draws: RowDraws
) -> SampledCells:
    """Aggregate deterministically partitioned rows into cells.

    The columns of ``df`` must be ``weight``, ``label`` and then the features.
    """
    weights_df = df.selectExpr("spark_partition_id() AS part", "weight")
    agg_exprs = "count(*) AS n", "count(weight) AS labelled", "sum(weight) AS weight"
    partition_stats = {
        row.part: row for row in aggregate(weights_df, ["part"], *agg_exprs).collect()
    }
    if any(stats.labelled < stats.n for stats in partition_stats.values()):
        raise ValueError("a training row has no known label")
    sizes = [
        partition_stats[i].n if i in partition_stats else 0
        for i in range(max(partition_stats) + 1)
    ]
    n_bins = min(max_bins, sum(sizes))
    total_weight = sum(stats.weight for stats in partition_stats.values())

    fraction = min(max(n_bins**2, THRESHOLD_SAMPLE_ROWS) / sum(sizes), 1.0)
    weights, _, *features = as_array(
        sample_for_thresholds(df, fraction, sampling.seed).toArrow().columns
    )
    thresholds = [
        _thresholds(values, weights, fraction * total_weight, n_bins)
        for values in features
    ]
    draw_table = draws.covering(df.sparkSession, sampling, sizes)
    return SampledCells(
        _aggregate_draws_by_cell(df.drop("weight"), thresholds, sampling, draw_table),
        thresholds,
        total_weight,
    )


def unpack(batch: pa.RecordBatch) -> CellChunk:
    """Decode an Arrow batch of cells into NumPy arrays."""
    return _from_binary(batch["cell"], BIN), _from_binary(batch["draws"], COUNT)


def _thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that split a sample into bins of roughly equal weight.

    Any shortfall from ``total_weight`` is assigned to the value 0.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := total_weight - weights.sum()) > np.finfo(float).eps * len(
        values
    ) * 100:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    thresholds, target = [], total_weight / n_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            thresholds.append(midpoint)
            target += total_weight / n_bins
    return np.array(thresholds)


def _aggregate_draws_by_cell(
    df: DataFrame,
    thresholds: Sequence[np.ndarray],
    sampling: SamplingConfig,
    draw_table: DrawTable,
) -> DataFrame:
    """Join blocks of binned rows to sample counts, and sum by cell before and after a shuffle."""
    block_size = sampling.rows_per_block
    n_columns = 1 + len(thresholds)

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        labels, *features = as_array(batch.columns)
        return np.column_stack(
            [labels, *map(np.searchsorted, thresholds, features)]
        ).astype(BIN)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if binned_batches := list(map(bin_batch, batches)):
            cells = np.concatenate(binned_batches)
            blocks = [
                cells[start : start + block_size].tobytes()
                for start in range(0, len(cells), block_size)
            ]
            yield pa.record_batch(
                {"block": get_block_ids(len(blocks)), "cells": blocks}
            )

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[CellChunk]:
        for batch in batches:
            for block, draws in zip(
                batch["cells"].to_pylist(), batch["draws"].to_pylist()
            ):
                cells = np.frombuffer(block, BIN).reshape(-1, n_columns)
                yield cells, sampling.unpack(draws)[: len(cells)]

    schema = "cell BINARY, draws BINARY"
    return (
        df.mapInArrow(pack_blocks, "block BIGINT, cells BINARY")
        .repartition(draw_table.tasks, "block")
        .hint("shuffle_hash")
        .join(draw_table.blocks, "block")
        .mapInArrow(lambda batches: _merged(unpack_blocks(batches)), schema)
        .repartition(draw_table.tasks, "cell")
        .mapInArrow(lambda batches: _merged(map(unpack, batches)), schema)
    )


def _merged(chunks: Iterable[CellChunk]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for cells, draws in chunks:
        buffer.append((cells, draws))
        buffered_bytes += max(cells.nbytes, draws.nbytes)
        if buffered_bytes >= MERGED_BYTES:
            yield from _sum_by_cell(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _sum_by_cell(buffer)


def _sum_by_cell(chunks: Sequence[CellChunk]) -> Iterator[pa.RecordBatch]:
    cells, draws = map(np.concatenate, zip(*chunks))
    order = np.lexsort(cells.T)
    batch_size = max(1, BYTES_PER_BATCH // (draws.shape[1] * COUNT.itemsize))
    for start in range(0, len(order), batch_size):
        indices = order[start : start + batch_size]
        keys = cells[indices]
        group_starts = np.flatnonzero(
            np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        )
        sums = np.add.reduceat(draws[indices], group_starts, dtype=COUNT)
        yield pa.record_batch(
            {"cell": _to_binary(keys[group_starts]), "draws": _to_binary(sums)}
        )


def _to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row as a binary value, grouping the mostly zero high bytes to aid compression."""
    byte_planes = matrix[..., None].view(np.uint8).swapaxes(1, 2)
    arrow_type = pa.binary(matrix[0].nbytes)
    buffers = [None, pa.py_buffer(byte_planes.tobytes())]
    return pa.Array.from_buffers(arrow_type, len(matrix), buffers).cast(pa.binary())


def _from_binary(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    raw_bytes = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    byte_planes = raw_bytes.reshape(len(values), dtype.itemsize, -1).swapaxes(0, 1)
    return np.stack(list(byte_planes), axis=-1).view(dtype)[..., 0]

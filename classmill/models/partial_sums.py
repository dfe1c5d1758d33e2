"""Sum NumPy statistics over a DataFrame in one pass, emitting one short vector per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.operators.grouping import aggregate


def as_array(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert numeric columns to a float array of shape (n_columns, n_rows), with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def sum_over(
    rows: DataFrame, statistics: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``statistics`` to each batch, converted by :func:`as_array`, and return the flat sum."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.ravel(sum(statistics(as_array(batch.columns)) for batch in batches))
        yield pa.record_batch(
            {"place": np.arange(len(total)), "value": total.astype(float)}
        )

    partial_df = rows.mapInArrow(aggregate_partition, "place BIGINT, value DOUBLE")
    totals = aggregate(partial_df, ["place"], "sum(value) AS value").toArrow()
    return totals.sort_by("place")["value"].to_numpy()

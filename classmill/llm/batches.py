"""Run vectorised functions on executors, splitting Arrow batches into chunks to limit memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from classmill.llm.arrays import lengths_to_offsets, find_run_offsets

# Target bytes of text per chunk. Individual texts are never split, so a task's peak memory depends
# on both this value and its longest text.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 8192


def get_chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``CHUNK_BYTES``."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // CHUNK_BYTES).tolist())
    ]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. The first column must be the text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = get_chunk_slices(columns[0])
        return pa.concat_arrays(
            [func(*(c[chunk] for c in columns)) for chunk in chunks]
        )

    # Marked nondeterministic only so Spark does not rerun the UDF for each filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Flat-map ``func`` over chunks sized by ``text`` bytes. It must return a dict of columns."""

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in get_chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(apply_in_chunks, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. The caller must limit the group size."""

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield pa.record_batch(func(batch))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_to_groups, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            chunk = pa.concat_batches([*pending, batch.slice(start, CHUNK_ROWS)])
            last_group_start = int(find_run_offsets(chunk[key].to_numpy())[-2])
            if last_group_start:
                yield chunk[:last_group_start]
            pending = [chunk[last_group_start:]]
    yield from pending

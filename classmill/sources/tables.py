"""File-based tables written incrementally by batch and streaming jobs.

Each batch is a regular Spark write to a new directory and is committed once its ``_SUCCESS``
marker exists. An interrupted write therefore leaves the table unchanged, and a batch replayed
under the same name is skipped. Data is never overwritten. Only one job may write at a time.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from classmill.frames import create_local_dataframe
from classmill.functions.sql import quoted
from classmill.operators.grouping import aggregate, latest
from classmill.sources.storage import exists, glob

# A merge-on-read bucket is compacted once a read would scan more than this many batches.
MAX_UNCOMPACTED_BATCHES = 24
# Sufficient for tables of a few gigabytes. For larger tables, use about one bucket per gigabyte.
DEFAULT_BUCKETS = 8

_BATCH_COL = "table_batch"
_BUCKET_COL = "table_bucket"
_COMPACTED_LABEL = "compacted"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class AppendOnlyTable:
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema).toNullable()
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self._writing = threading.RLock()
        self._complete: set[str] = set()

    def has(self, name: str) -> bool:
        return any(self._folders(_encode_batch_name(name)))

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append rows as a new batch, unless a batch with this name is already committed.

        Columns are matched by name. Extra columns are dropped and missing ones are set to null.
        """
        with self._writing:
            if name is None or not self.has(name):
                self._write(rows, _encode_batch_name(name or uuid.uuid4().hex))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Batches appended later are not visible in it."""
        return self.stored_rows()

    def read_batch(self, name: str) -> DataFrame:
        return self._scan(list(self._folders(_encode_batch_name(name)))).drop(
            _BATCH_COL
        )

    def stored_rows(self) -> DataFrame:
        return self._scan(self._live_folders()).drop(_BATCH_COL)

    def _folders(self, label: str = "*") -> Iterator[str]:
        """Yield committed batch directories, newest first, checking ``_SUCCESS`` markers lazily."""
        for batch_dir in glob(self.spark, self.path, f"{_BATCH_COL}=*-{label}-*"):
            if batch_dir in self._complete or exists(
                self.spark, f"{batch_dir}/_SUCCESS"
            ):
                self._complete.add(batch_dir)
                yield batch_dir

    def _live_folders(self) -> list[str]:
        return list(self._folders())

    def _write(self, rows: DataFrame, label: str) -> None:
        latest_dir = next(self._folders(), None)
        batch_no = int(_parse_batch_path(latest_dir)[0]) + 1 if latest_dir else 0
        batch_dir = (
            f"{self.path}/{_BATCH_COL}={batch_no:010d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        writer = self._writer(rows.to(self.schema))
        writer.option(_SUCCESS_MARKER_KEY, "true").save(
            batch_dir, format=self.file_format
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(self.partition_by)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COL, StringType())])
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        df = self.spark.read.load(
            list(paths), self.file_format, schema, basePath=self.path
        )
        return df.drop(_BUCKET_COL)


class _MergeOnReadTable(AppendOnlyTable, ABC):
    """Base class for tables that merge appended batches into one row per key on read.

    Write cost depends only on the batch size: rows are merged by key at read time, and
    :meth:`compact` persists the merged result. With multiple ``buckets``, rows are
    hash-partitioned on the first key column, so the bucket count must never change. Buckets are
    read and compacted independently, and those with no new rows are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        buckets: int = 1,
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self.keys = list(keys)
        self.buckets = buckets
        self._buckets_in: dict[str, list[str]] = {}

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        super().append(rows, name)
        self.compact(MAX_UNCOMPACTED_BATCHES)

    def read(self) -> DataFrame:
        return self._merged(self._live_folders())

    def stored_beside(self, name: str) -> DataFrame:
        """Return the unmerged rows of only the buckets that the named batch wrote to."""
        affected_buckets = {
            bucket
            for batch_dir in self._folders(_encode_batch_name(name))
            for bucket in self._parts(batch_dir)
        }
        paths_by_bucket = self._live_by_bucket()
        return self._scan(
            [path for bucket in affected_buckets for path in paths_by_bucket[bucket]]
        ).drop(_BATCH_COL)

    def compact(self, max_batches: int = 1) -> None:
        """Compact each bucket with more than ``max_batches`` active batches to one row per key."""
        with self._writing:
            buckets_to_compact = [
                paths
                for paths in self._live_by_bucket().values()
                if len(paths) > max_batches
            ]
            if buckets_to_compact:
                self._write(
                    self._merged(list(chain(*buckets_to_compact))), _COMPACTED_LABEL
                )

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        df = self._scan(paths)
        return (df if all(map(_is_compacted, paths)) else self._combine(df)).drop(
            _BATCH_COL
        )

    def _live_folders(self) -> list[str]:
        return list(chain(*self._live_by_bucket().values()))

    def _live_by_bucket(self) -> dict[str, list[str]]:
        """Return each bucket's directories, from the newest back to its latest compaction."""
        paths_by_bucket = defaultdict(list)
        for batch_dir in self._folders():
            for bucket in self._parts(batch_dir):
                if not (
                    paths_by_bucket[bucket]
                    and _is_compacted(paths_by_bucket[bucket][-1])
                ):
                    paths_by_bucket[bucket].append(batch_dir + bucket)
            if (
                sum(_is_compacted(paths[-1]) for paths in paths_by_bucket.values())
                == self.buckets
            ):
                break
        return paths_by_bucket

    def _parts(self, batch_dir: str) -> list[str]:
        """Return bucket paths relative to ``batch_dir``, cached because batches are immutable."""
        if self.buckets > 1 and batch_dir not in self._buckets_in:
            bucket_dirs = glob(self.spark, batch_dir, f"{_BUCKET_COL}=*")
            self._buckets_in[batch_dir] = [
                path.removeprefix(batch_dir) for path in bucket_dirs
            ]
        return self._buckets_in.get(batch_dir, [""])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.buckets == 1:
            return super()._writer(rows)
        bucket_expr = (
            f"pmod(xxhash64({quoted(self.keys[0])}), {self.buckets}) AS {_BUCKET_COL}"
        )
        bucketed_df = rows.selectExpr("*", bucket_expr).hint("rebalance", _BUCKET_COL)
        return bucketed_df.write.partitionBy(_BUCKET_COL, *self.partition_by)

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame: ...


class UpsertTable(_MergeOnReadTable):
    """A table that upserts on append, keeping each key's latest row by ``order`` (default: write order)."""

    def __init__(self, *table, order: Sequence[str] = (_BATCH_COL,), **layout):
        super().__init__(*table, **layout)
        self.order = list(order)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return latest(rows, self.keys, self.order)


class RunningTotalsTable(_MergeOnReadTable):
    """A table that maintains running totals per key by summing all non-key columns."""

    def _combine(self, rows: DataFrame) -> DataFrame:
        value_cols = (
            quoted(name) for name in self.schema.names if name not in self.keys
        )
        return aggregate(
            rows, self.keys, *(f"sum({name}) AS {name}" for name in value_cols)
        )


def _encode_batch_name(name: str) -> str:
    """Encode a batch name for safe use in directory names and glob patterns."""
    sanitized = "".join(c if c.isascii() and c.isalnum() else "_" for c in name)[:48]
    return f"{sanitized}.{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def _parse_batch_path(folder: str) -> list[str]:
    """Parse the batch number, label and attempt ID from a batch directory or a path under it."""
    return folder.rsplit(f"{_BATCH_COL}=", 1)[1].split("/")[0].split("-")


def _is_compacted(folder: str) -> bool:
    return _parse_batch_path(folder)[1] == _COMPACTED_LABEL

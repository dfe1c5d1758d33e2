"""Shared infrastructure for streaming jobs: a file source, checkpointing and backfill."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from classmill.frames import cached
from classmill.functions.sql import literal, quoted

# Duplicates can arrive arbitrarily late, so no watermark bounds the state. Use RocksDB to keep it
# on disk instead of in executor memory, unless the session overrides these settings.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class Inbox:
    """A streaming source that reads Parquet files from a directory with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType | str
    max_files_per_batch: int = 10_000

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        return reader.schema(self.schema).parquet(self.path)


class StreamJob(ABC):
    """Base class for checkpointed jobs that write a stream to tables under ``base_dir``.

    Writes are idempotent: each micro-batch is named after its batch ID, so if Spark replays it
    after a restart, tables that already committed it skip it.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of :meth:`plan` output to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering at an interval (e.g. ``"1 minute"``) or ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.keeps_state:
                self.absorb(batch_df, f"batch {batch_id}")
                return
            # count() evaluates the whole batch, committing state even if all writes are skipped.
            with cached(batch_df):
                if batch_df.count():
                    self.absorb(batch_df, f"batch {batch_id}")

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.plan(stream_df).writeStream.trigger(**trigger)
        with (
            _use_rocksdb_state_store(self.spark) if self.keeps_state else nullcontext()
        ):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def replay(self, df: DataFrame, order_col: str, num_batches: int = 2) -> DataFrame:
        """Backfill a new job from a table, in batches split at quantiles of a numeric column."""
        source = Inbox(self.spark, f"{self.folder}/inbox", df.schema)
        probabilities = [i / num_batches for i in range(1, num_batches)]
        bounds = df.approxQuantile(order_col, probabilities, relativeError=0.01)
        indicators = (
            f"int(({quoted(order_col)} > {literal(bound)}) IS TRUE)" for bound in bounds
        )
        batch_index_expr = " + ".join(["0", *indicators])
        for batch_index in range(len(bounds) + 1):
            source.deliver(df.filter(f"{batch_index_expr} = {batch_index}"))
            self.catch_up(source.stream())
        return self.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults to any unset config keys.

    A query copies the session config at startup, so the settings can be reverted once it starts.
    """
    with _conf_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

"""Random forest sampling: rows per tree, rows for split thresholds, and features per node.

Uses Spark ML's own samplers and random number generators, so a given seed produces the same forest
as Spark ML. Some of those APIs are private, so the tests compare whole forests against Spark ML's.
"""

from __future__ import annotations

import json
import math
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import array_of, literal

# Sample counts are packed into blocks of about this size to avoid one Spark row per training row.
DRAWS_PER_BLOCK = 12_800
DRAWS_PER_TASK = 100_000_000

# Java serialization header for an int[], which precedes the array's length and elements.
_JAVA_INT_ARRAY_HEADER = bytes.fromhex("757200025b494dba602676eab2a50200007870")


class SamplingConfig(NamedTuple):
    """Each tree samples a fraction ``share`` of the rows, with replacement if ``bootstrap``."""

    n_trees: int
    bootstrap: bool
    share: float
    seed: int

    @property
    def rows_per_block(self) -> int:
        return max(1, DRAWS_PER_BLOCK // self.n_trees)

    def unpack(self, block: bytes) -> np.ndarray:
        """Decompress a block into sample counts of shape ``(rows_per_block, n_trees)``."""
        counts = pa.decompress(block, self.rows_per_block * self.n_trees, "zstd")
        return np.frombuffer(counts, np.uint8).reshape(-1, self.n_trees)


class DrawTable(NamedTuple):
    """Sample counts (``draws``) per ``block`` for input partitions of the given ``sizes``.

    The blocks are distributed across ``tasks`` partitions.
    """

    blocks: DataFrame
    sizes: Sequence[int]
    tasks: int

    def covers(self, sizes: Sequence[int]) -> bool:
        return all(
            size >= required
            for size, required in zip_longest(self.sizes, sizes, fillvalue=0)
        )


class RowDraws:
    """Sample counts per row and tree, cached on the executors until :meth:`close` is called.

    A row's counts depend only on its partition and its position within it. Forests trained on
    different rows, such as cross-validation folds, can therefore share one table and still get the
    samples they would have drawn independently.
    """

    def __init__(self):
        self._tables: dict[SamplingConfig, list[DrawTable]] = defaultdict(list)
        self._lock = threading.Lock()

    def covering(
        self, spark: SparkSession, sampling: SamplingConfig, sizes: Sequence[int]
    ) -> DrawTable:
        """Get or create a table of sample counts with at least the given partition sizes."""
        with self._lock:
            tables = self._tables[sampling]
            if not any(table.covers(sizes) for table in tables):
                # Partition sizes vary randomly between folds, so add headroom for the next fold.
                padded_sizes = [size + 6 * math.isqrt(size) + 1 for size in sizes]
                tables.append(_draw_rows(spark, sampling, padded_sizes))
                tables[-1].blocks.persist().count()
            return next(table for table in tables if table.covers(sizes))

    def close(self) -> None:
        while self._tables:
            for table in self._tables.popitem()[1]:
                table.blocks.unpersist()


def get_block_ids(count: int) -> np.ndarray:
    """Return the first ``count`` block IDs of the current partition. Must run inside a task."""
    return (TaskContext.get().partitionId() << 32) + np.arange(count)


def sample_for_thresholds(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows whose quantiles become the forest's candidate split thresholds."""
    if fraction >= 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
    )


class FeatureSampler:
    """Samples ``count`` candidate features for each successive node."""

    def __init__(self, spark: SparkSession, n_features: int, count: int, seed: int):
        self.spark = spark
        self.n_features = n_features
        self.count = count
        self._seeds = spark._jvm.java.util.Random(seed)

    def deal(self, n_nodes: int) -> np.ndarray:
        """Reservoir-sample one row of candidate features for each of the next ``n_nodes`` nodes."""
        reservoirs = np.tile(np.arange(self.count), (n_nodes, 1))
        if self.count == self.n_features:
            return reservoirs
        seeds = self.spark._jvm.java.util.Arrays.toString(
            self._seeds.longs(n_nodes).toArray()
        )
        rand_sql = array_of(f"rand({seed}L)" for seed in json.loads(seeds))
        remaining_features = ", ".join(map(str, range(self.count, self.n_features)))
        random_df = self.spark.sql(
            f"SELECT *, {rand_sql} AS chances FROM VALUES {remaining_features}"
        )
        for feature, random_values in random_df.collect():
            slots = (np.array(random_values) * (feature + 1)).astype(np.intp)
            nodes = np.flatnonzero(slots < self.count)
            reservoirs[nodes, slots[nodes]] = feature
        return reservoirs

    def turns(self, trees: Iterable[int]) -> dict[int, int]:
        """Map each tree to its processing position in a level. Spark ML uses Scala map order."""
        scala_map = self.spark._jvm.PythonUtils.toScalaMap(
            dict.fromkeys(sorted(trees), 0)
        )
        tree_ids = scala_map.keysIterator().mkString(" ").split()
        return {int(tree_id): position for position, tree_id in enumerate(tree_ids)}


def _draw_rows(
    spark: SparkSession, sampling: SamplingConfig, sizes: Sequence[int]
) -> DrawTable:
    """Generate compressed blocks of sample counts for partitions of the given sizes.

    Spark ML's bagging samples row by row and tree by tree, so one wide bagged point fills a block.
    """
    n_blocks = [math.ceil(size / sampling.rows_per_block) for size in sizes]
    block_size = sampling.rows_per_block * sampling.n_trees

    def compress_counts(bagged_point: pa.Scalar) -> bytes:
        _, header, payload = bagged_point.as_py().partition(
            _JAVA_INT_ARRAY_HEADER + block_size.to_bytes(4)
        )
        if not header:
            raise RuntimeError(
                "this version of Spark ML keeps its draws in an unknown form"
            )
        counts = np.frombuffer(payload, ">i4", block_size).astype(np.uint8)
        return pa.compress(counts, "zstd", asbytes=True)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressed = [
            compress_counts(point) for batch in batches for point in batch.column(0)
        ]
        yield pa.record_batch(
            {"block": get_block_ids(len(compressed)), "draws": compressed}
        )

    partition_ids = spark.range(len(sizes), numPartitions=len(sizes))
    block_rows = partition_ids.selectExpr(
        f"explode(sequence(1L, {literal(n_blocks)}[int(id)]))"
    )
    blocks = _draw_bagged_samples(block_rows, block_size, sampling).mapInArrow(
        build_blocks, "block BIGINT, draws BINARY"
    )
    n_cores = min(len(sizes), spark.sparkContext.defaultParallelism)
    n_tasks = n_cores * math.ceil(
        sum(n_blocks) * block_size / (n_cores * DRAWS_PER_TASK)
    )
    return DrawTable(blocks.repartition(n_tasks, "block"), sizes, n_tasks)


def _draw_bagged_samples(
    block_rows: DataFrame, block_size: int, sampling: SamplingConfig
) -> DataFrame:
    """Return a serialized ``BaggedPoint`` with ``block_size`` sample counts for each row.

    Calls the JVM directly because PySpark has no wrapper for this.
    """
    spark = block_rows.sparkSession
    point_cls = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    unit_weight_fn = getattr(point_cls, "convertToBaggedRDD$default$5")()
    bagged_rdd = point_cls.convertToBaggedRDD(
        block_rows._jdf.rdd(),
        sampling.share,
        block_size,
        sampling.bootstrap,
        unit_weight_fn,
        sampling.seed,
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.javaSerialization(
        point_cls._java_lang_class
    )
    return DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )

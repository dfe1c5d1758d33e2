"""Shared storage for intermediate results, and small JSON file I/O on any Hadoop file system."""

from __future__ import annotations

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="classmill-")
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and reload it, so it is computed once and survives executor loss."""
    return _write_and_reload(
        df, make_scratch_path(df.sparkSession, purpose), partition_by
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path from :func:`make_scratch_path` and delete it on exit."""
    scratch_dir = make_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{uuid.uuid4().hex[:16]}")


def overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = [_get_fs_and_path(spark, path) for path in (path_a, path_b)]
    a, b = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in resolved
    )
    return a.startswith(b) or b.startswith(a)


def validate_overwrite_path(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")) or ())

    if not fs.exists(hadoop_path):
        return
    n_partitions = count_matches(f"{partition_by}=*") if partition_by else 0
    if (
        fs.isFile(hadoop_path)
        or count_matches("*") > count_matches(_SPARK_OUTPUT_GLOB) + n_partitions
    ):
        raise FileExistsError(f"{path} is not earlier output, so it is not replaced")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> Iterator[str]:
    """Return the paths in ``base_dir`` that match ``pattern``, in descending name order."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{base_dir}/{pattern}")
    matches = fs.globStatus(hadoop_path) or ()
    return (matches[i].getPath().toString() for i in reversed(range(len(matches))))


def write_json_atomic(spark: SparkSession, path: str, document: object) -> None:
    """Write a new JSON file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, allow_nan=False).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str):
    """Parse a JSON file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

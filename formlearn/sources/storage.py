"""File, table and checkpoint utilities for the cluster's shared storage.

Writes never overwrite existing data. Intermediate results are stored under `spark.checkpoint.dir`,
so they survive executor loss. All paths are resolved through Spark's Hadoop configuration, so every
file system that Spark supports behaves the same way.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlearn.session import run_concurrently, temporary_settings

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`, which is required except in local mode.

    Local sessions fall back to a new temporary folder that is deleted when Spark exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="formlearn-")
        _remove_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/formlearn-output/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently to `<folder>/<name>` and return DataFrames that read them."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, writes)))


def write_by_condition(df: DataFrame, folder: str, **conditions: Column) -> None:
    """Write tables to a new folder in one pass, routing rows by their first matching condition."""
    spark = df.sparkSession
    target_table = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    routed_df = df.withColumn("table", target_table).dropna(subset="table")
    # One concurrent writer per table lets tasks skip the sort before a partitioned write.
    with temporary_settings(spark, {_MAX_WRITERS_KEY: len(conditions) + 1}):
        routed_df.write.partitionBy("table").parquet(folder)
    for name in conditions:
        file_system, partition_path = _get_fs_and_path(spark, f"{folder}/table={name}")
        if file_system.exists(partition_path):
            rename(spark, f"{folder}/table={name}", f"{folder}/{name}")
        else:
            write_table(df.limit(0), f"{folder}/{name}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as scratch Parquet, so later passes benefit from column pruning."""
    spark = df.sparkSession
    scratch_folder = _get_scratch_folder(get_shared_folder(spark))
    table_path = f"{scratch_folder}/{uuid.uuid4().hex}"
    _scoped_tables.get([]).append(table_path)
    materialized_df = write_table(df, table_path)
    _remove_on_exit(spark, scratch_folder)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables and checkpoints created in this context and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for scratch_path in scratch_paths:
            file_system, path = _get_fs_and_path(spark, scratch_path)
            file_system.delete(path, True)


@contextmanager
def outside_scratch_scope() -> Iterator[None]:
    """Exempt data stored in this context from `scratch_scope` cleanup, so it can be reused."""
    token = _scoped_tables.set([])
    try:
        yield
    finally:
        _scoped_tables.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _scoped_tables.get([]).append(_get_checkpoint_folder(checkpointed_df))
    return checkpointed_df


def fill_cache(rows: RDD) -> None:
    """Materialize a persisted RDD. `RDD.count` would start a second Python worker per task."""
    rows._jrdd.count()


class LatestCheckpoint:
    """Holds an iterative job's state in `rows`, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession, start: RDD):
        get_shared_folder(spark)
        self._spark = spark
        self.rows = start
        self._folder = None
        self.replace(start)

    def replace(self, rows: RDD) -> RDD:
        """Checkpoint the new state before discarding the previous one, which it may depend on."""
        rows.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        fill_cache(rows)
        self.discard()
        self.rows, self._folder = rows, rows.getCheckpointFile()
        return rows

    def discard(self) -> None:
        """Unpersist the current state and delete its checkpoint."""
        if self._folder:
            self.rows.unpersist()
            file_system, path = _get_fs_and_path(self._spark, self._folder)
            file_system.delete(path, True)


def create_small_table(
    spark: SparkSession, rows: Mapping | list[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small column mapping or list of rows."""
    spark_schema = StructType.fromDDL(schema)
    to_arrow = (
        pa.Table.from_pydict if isinstance(rows, Mapping) else pa.Table.from_pylist
    )
    return spark.createDataFrame(
        to_arrow(rows, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file exists."""
    file_system, target = _get_fs_and_path(spark, path)
    stream = file_system.create(target, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as one line of JSON."""
    write_text(spark, path, json.dumps(value) + "\n")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, source = _get_fs_and_path(spark, path)
    stream = file_system.open(source)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or ()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Fails if the target exists."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def _remove_on_exit(spark: SparkSession, temp_folder: str) -> None:
    file_system, path = _get_fs_and_path(spark, temp_folder)
    file_system.deleteOnExit(path)


def _get_checkpoint_folder(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


@cache
def _get_scratch_folder(shared: str) -> str:
    """Return the per-process folder for intermediate tables, which is deleted when Spark exits."""
    return f"{shared}/formlearn-scratch-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

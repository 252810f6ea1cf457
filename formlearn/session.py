"""Spark session setup, configurable size limits and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8


@dataclass(frozen=True)
class Limit:
    """An operator size limit that can be overridden through the Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join; larger tables use a shuffle join.
BROADCAST_BYTES = Limit("spark.formlearn.broadcastBytes", 64 * 2**20)
# Maximum rows per join key sent to one task before the key is salted.
ROWS_PER_KEY = Limit("spark.formlearn.rowsPerKey", 1_000_000)
# Target number of examples per cell in the partitioned nearest-neighbour search.
ROWS_PER_CELL = Limit("spark.formlearn.rowsPerCell", 50_000)
# Maximum CSV file size parsed by a single task; larger files are split across tasks.
WHOLE_FILE_BYTES = Limit("spark.formlearn.wholeFileBytes", 32 * 2**20)
# Maximum number of weights, classes or column names collected to build a model or schema.
MODEL_ROWS = Limit("spark.formlearn.modelRows", 10_000_000)


def get_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a Spark session, preserving any `spark-submit` options."""
    builder = SparkSession.builder.appName("formlearn").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session config values within a `with` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned DataFrame across all cores before CPU-heavy per-row work.

    A DataFrame with enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    min_partitions = parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def fetch(table: DataFrame, what: str) -> pa.Table:
    """Collect a DataFrame to the driver as an Arrow table, raising if it exceeds `MODEL_ROWS`."""
    max_rows = MODEL_ROWS.of(table.sparkSession)
    arrow_table = table.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        raise ValueError(
            f"There are over {max_rows} {what}; raise {MODEL_ROWS.key} to allow that"
        )
    return arrow_table


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

"""Training examples cached as dense blocks, with distributed aggregation over the blocks."""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from formlearn.arrays import group_indices_by_value, to_matrix
from formlearn.operators.ordering import with_position
from formlearn.session import parallelism

_BLOCK_ROWS = 2048
_MIN_TASK_ROWS = 20_000
_MAX_TASK_BYTES = 128 * 2**20
# Maximum number of partial sums combined by a single task or by the driver.
_FAN_IN = 64

_BLOCK_SCHEMA = (
    "batch bigint, n_rows bigint, n_features int, n_classes int, matrix binary"
)


class Block(NamedTuple):
    """A dense block of examples. Targets are already multiplied by the row weights."""

    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


class TrainingBlocks:
    """Rows of `features`, `target`, `weight` and `batch`, packed into blocks and cached.

    Each pass copies prebuilt matrices to Python instead of converting every row again. The cache
    keeps its lineage, so lost blocks are recomputed, and query plans do not grow between passes.
    Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, rows: DataFrame):
        self._blocks = rows.mapInArrow(_pack_blocks, _BLOCK_SCHEMA).persist()
        shapes = self._blocks.groupBy("n_features", "n_classes")
        shapes = shapes.agg(F.sum("n_rows"), F.max("batch") + 1).limit(2).collect()
        if len(shapes) != 1:
            self._blocks.unpersist()
            raise ValueError(
                "Vectors differ in length" if shapes else "There are no training rows"
            )
        self.n_features, self.n_classes, self.n_rows, self.n_batches = shapes[0]
        self._n_tasks = self._blocks.rdd.getNumPartitions()

    @classmethod
    def whole(cls, rows: DataFrame) -> "TrainingBlocks":
        """Pack all rows as a single batch, repartitioning only if cores would otherwise be idle."""
        blocks = cls(rows.withColumn("batch", lit(0)))
        n_tasks = min(parallelism(rows.sparkSession), blocks.n_rows // _MIN_TASK_ROWS)
        if n_tasks > blocks._n_tasks:
            packed = blocks._blocks
            blocks._blocks, blocks._n_tasks = (
                packed.repartition(n_tasks).persist(),
                n_tasks,
            )
            blocks._blocks.count()
            packed.unpersist()
        return blocks

    @classmethod
    def consecutive(
        cls, rows: DataFrame, key: str, batch_size: int
    ) -> "TrainingBlocks":
        """Batch consecutive rows in key order and distribute each batch across all partitions."""
        indexed = with_position(rows, [key])
        parallel_tasks = min(
            parallelism(rows.sparkSession), batch_size // _MIN_TASK_ROWS
        )
        n_tasks = max(parallel_tasks, _measure(indexed).min_tasks)
        batched = indexed.withColumn("batch", expr(f"position div {batch_size}"))
        return cls(
            batched.repartition(n_tasks, "position").sortWithinPartitions("position")
        )

    @classmethod
    def shards(
        cls, rows: DataFrame, key: str, seed: int, shard_rows: int
    ) -> "TrainingBlocks":
        """Hash rows into random shards of up to about `shard_rows`, independent of the cluster."""
        stats = _measure(rows)
        n_shards = max(1, math.ceil(stats.n_rows / shard_rows))
        n_tasks = max(min(n_shards, parallelism(rows.sparkSession)), stats.min_tasks)
        key_hash = xxhash64(key, lit(seed))
        sharded = rows.withColumn("batch", pmod(key_hash, n_shards))
        partitioned = sharded.repartitionById(
            n_tasks, (col("batch") % n_tasks).cast("int")
        )
        return cls(partitioned.sortWithinPartitions("batch", key_hash, key))

    def __enter__(self) -> "TrainingBlocks":
        return self

    def __exit__(self, *error) -> None:
        self._blocks.unpersist()

    def sum_blocks(
        self, map_fn: Callable[[Block], np.ndarray], batch: int = 0
    ) -> np.ndarray:
        """Apply `map_fn` to every block in a batch and sum the resulting vectors."""
        blocks = (
            self._blocks.filter(f"batch = {batch}")
            if self.n_batches > 1
            else self._blocks
        )
        return self._sum(
            blocks, lambda partition: (map_fn(block) for _, block in partition)
        )

    def sum_shards(
        self, map_fn: Callable[[Block], np.ndarray], shards: range
    ) -> np.ndarray:
        """Sum `map_fn` over `shards`, passing each as one block. Return 0 if they have no rows."""

        def map_partition(
            partition: Iterator[tuple[int, Block]],
        ) -> Iterator[np.ndarray]:
            for _, shard in groupby(partition, itemgetter(0)):
                yield map_fn(
                    Block(*map(np.concatenate, zip(*map(itemgetter(1), shard))))
                )

        selected = self._blocks.filter(col("batch").between(shards[0], shards[-1]))
        return self._sum(
            selected if len(shards) < self.n_batches else self._blocks, map_partition
        )

    def _sum(self, blocks: DataFrame, partition_fn: Callable) -> np.ndarray:
        """Sum the vectors from `partition_fn`, pre-aggregating to one vector per partition."""
        sums = blocks.mapInArrow(
            lambda batches: _sum_vectors(partition_fn(_unpack_blocks(batches))),
            "vector binary",
        )
        return tree_sum_vectors(sums, self._n_tasks)


def tree_sum_vectors(sums: DataFrame, n_sums: int) -> np.ndarray:
    """Sum a packed `vector` column of about `n_sums` rows, using tree aggregation if needed."""
    while n_sums > _FAN_IN:
        n_sums = math.ceil(n_sums / _FAN_IN)
        sums = sums.repartition(n_sums).mapInArrow(
            lambda batches: _sum_vectors(_unpack_vectors(batches)), "vector binary"
        )
    return sum(np.frombuffer(row.vector) for row in sums.collect())


def _measure(rows: DataFrame) -> Row:
    """Return `n_rows` and the `min_tasks` needed for each partition to fit in task memory."""
    n_bytes = "8 * sum(size(features) + size(target))"
    min_tasks = f"greatest(2, ceil({n_bytes} / {_MAX_TASK_BYTES})) AS min_tasks"
    return rows.selectExpr("count(*) AS n_rows", min_tasks).first()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        features = to_matrix(rows["features"])
        targets = to_matrix(rows["target"])
        weights = rows["weight"].to_numpy()[:, None]
        matrix = np.hstack([features, targets * weights, weights])
        for batch, indices in group_indices_by_value(rows["batch"]).items():
            for block_indices in np.array_split(
                indices, math.ceil(len(indices) / _BLOCK_ROWS)
            ):
                yield pa.record_batch(
                    {
                        "batch": [batch],
                        "n_rows": [len(block_indices)],
                        "n_features": np.int32([features.shape[1]]),
                        "n_classes": np.int32([targets.shape[1]]),
                        "matrix": [matrix[block_indices].tobytes()],
                    }
                )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for blocks in batches:
        metadata = blocks.select(["batch", "n_rows", "n_features"]).to_pydict().values()
        for batch, n_rows, n_features, packed in zip(*metadata, blocks["matrix"]):
            matrix = np.frombuffer(packed.as_buffer()).reshape(n_rows, -1)
            yield batch, Block(
                matrix[:, :n_features], matrix[:, n_features:-1], matrix[:, -1]
            )


def _unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(vector.as_buffer())
        for batch in batches
        for vector in batch["vector"]
    )


def _sum_vectors(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"vector": [total.tobytes()]})

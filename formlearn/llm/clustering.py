"""Lloyd's k-means with dimensions sharded across tasks, using exact integer arithmetic.

Vectors are split into tiles of one row block by one column shard. Squared distance is a sum over
columns, so each tile needs only its own slice of the centroids. `reduceByKey` sums each row block's
partial distances, the cluster assignments are sent back to its tiles, and the per-tile sums update
each shard's centroid slice. Tiles are partitioned once, so iterations never shuffle the vectors,
regardless of their dimensionality.

Tiles are materialized as a table and centroids are passed by value, so recovering from executor
loss only requires rereading that executor's tiles.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from formlearn.arrays import to_list_array, to_matrix
from formlearn.functions.vectors import is_finite_vector
from formlearn.operators.joins import SizedTable
from formlearn.session import MODEL_ROWS, parallelism
from formlearn.sources.storage import materialize

_BLOCK_DISTANCES = 2**20
_MIN_TASK_BYTES = 4 * 2**20
_MAX_TASK_BYTES = 64 * 2**20
# Partial sums with up to this many values in total are merged on the driver to avoid a shuffle.
_FETCHED_SUMS = 2**20
# Two values below this can be added without int64 overflow. Larger values use Python integers.
_INT64_SAFE_BOUND = 2**62


@dataclass(frozen=True)
class Clustering:
    """K-means result: the centroids, and each vector's id, `cluster` and squared `distance`.

    All values are in scaled integer units. Distances that overflow 64 bits are null.
    """

    centroids: list[list[int]]
    assignments: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    n_dims: int,
    n_clusters: int = 8,
    n_rounds: int = 10,
    seed: int = 3,
    scale: int = 1024,
    shard_dims: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Run k-means on vectors with `n_dims` finite components, quantized as floor(scale * x).

    The initial centroids are the `n_clusters` vectors with the smallest SHA-256 of `<seed>:<id>`,
    or all vectors if there are fewer. Each iteration sets the centroid of every non-empty cluster
    to the floor of its mean. Distance ties go to the lowest cluster index.

    Rows with null or malformed vectors are dropped, and other columns are ignored. Duplicate rows
    are counted separately. During initialization, null ids sort last and rows with the same id are
    ordered by vector. Empty input produces no centroids and no assignments.
    """
    spark = vectors.sparkSession
    if min(n_dims, n_clusters, shard_dims) < 1 or n_clusters * n_dims > MODEL_ROWS.of(
        spark
    ):
        raise ValueError(
            f"Sizes must be positive, and the centroids must fit {MODEL_ROWS.key}"
        )
    valid_df = vectors.filter(is_finite_vector(vector_col, n_dims))
    valid_df = valid_df.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    sort_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    seeds = valid_df.orderBy(sort_key.asc_nulls_last(), "vector").take(n_clusters)
    if not seeds:
        empty_df = valid_df.selectExpr("id", "0 AS cluster", "0L AS distance")
        return Clustering([], empty_df.withColumnRenamed("id", id_col))

    split_points = list(range(shard_dims, n_dims, shard_dims))
    initial_centroids = _quantize(np.array([row.vector for row in seeds], float), scale)
    slices = [
        _to_exact_integers(part) for part in np.hsplit(initial_centroids, split_points)
    ]
    with _Tiles(
        valid_df, scale, split_points, _BLOCK_DISTANCES // len(seeds) + 1
    ) as tiles:
        for _ in range(n_rounds):
            slices, prev_slices = tiles.updated(slices), slices
            if all(map(np.array_equal, slices, prev_slices)):
                break
        assignments = tiles.assignments(slices).withColumnRenamed("id", id_col)
    return Clustering(np.hstack(slices).tolist(), assignments)


class _Tiles:
    """A cached RDD of matrix tiles, keyed and partitioned by (row block, shard)."""

    def __init__(
        self, vectors: DataFrame, scale: int, cuts: list[int], block_rows: int
    ):
        self._spark = vectors.sparkSession
        self._n_shards = len(cuts) + 1
        schema = StructType().add("ids", ArrayType(vectors.schema["id"].dataType))
        schema.add("tiles", ArrayType(BinaryType()))
        blocks_df = vectors.mapInArrow(
            partial(_pack_tiles, scale, cuts, block_rows), schema
        )
        # Block ids hash evenly as strings; as integers they differ mostly in their high bits.
        block_id = monotonically_increasing_id().cast("string")
        stored = SizedTable.store(blocks_df.withColumn("block", block_id))
        target_parallelism = min(
            parallelism(self._spark), stored.n_bytes // _MIN_TASK_BYTES
        )
        self._n_tasks = max(
            2, target_parallelism, math.ceil(stored.n_bytes / _MAX_TASK_BYTES)
        )
        self._ids = stored.rows.select("block", "ids")
        tiles = stored.rows.select("block", "tiles").rdd.flatMap(_unpack_tiles)
        self._tiles = tiles.partitionBy(self._n_tasks).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def __enter__(self) -> "_Tiles":
        return self

    def __exit__(self, *error) -> None:
        self._tiles.unpersist()

    def updated(self, slices: list[np.ndarray]) -> list[np.ndarray]:
        """Run one iteration, clean up its shuffle files and return the updated centroid slices."""
        slices_bc = self._spark.sparkContext.broadcast(slices)
        shards = range(self._n_shards)
        clusters = self._nearest(slices_bc).flatMap(
            lambda found: (((found[0], shard), found[1][0]) for shard in shards)
        )
        # In a union of co-partitioned RDDs, a task reads its partition of each RDD in order.
        clusters_and_tiles = clusters.partitionBy(self._n_tasks).union(self._tiles)
        sums = clusters_and_tiles.mapPartitions(partial(_sums_by_tile, len(slices[0])))
        if sums.getNumPartitions() * sum(part.size for part in slices) <= _FETCHED_SUMS:
            totals = sums.reduceByKeyLocally(_add_exact)
        else:
            sums = self._added_in_a_tree(sums)
            totals = sums.collectAsMap()
        sums.cleanShuffleDependencies()
        slices_bc.unpersist()
        return [
            _update_centroid_slice(slices[shard], totals[shard]) for shard in shards
        ]

    def assignments(self, slices: list[np.ndarray]) -> DataFrame:
        """Return the `id`, `cluster` and `distance` of every vector."""
        nearest = self._nearest(self._spark.sparkContext.broadcast(slices)).map(
            _assignments_to_lists
        )
        schema = "block string, cluster array<int>, distance array<bigint>"
        nearest_df = materialize(
            self._spark.createDataFrame(nearest, schema, verifySchema=False)
        )
        blocks_df = self._ids.withColumnRenamed("ids", "id").join(nearest_df, "block")
        return blocks_df.select(inline(arrays_zip("id", "cluster", "distance")))

    def _nearest(self, slices: Broadcast) -> RDD:
        """Return each row's nearest centroid and squared distance, keyed by row block."""
        partials = self._tiles.map(partial(_partial_distances, slices))
        return partials.reduceByKey(_add_exact, self._n_tasks).mapValues(
            lambda distances: (
                distances.argmin(axis=1).astype(np.int32),
                distances.min(axis=1),
            )
        )

    def _added_in_a_tree(self, sums: RDD) -> RDD:
        """Tree-reduce the sums by shard, so no single task merges results from every other task."""
        if (n_branches := math.isqrt(self._n_tasks) // 8) > 1:
            branches = sums.mapPartitionsWithIndex(
                lambda index, found: (
                    ((shard, index % n_branches), s) for shard, s in found
                )
            )
            branches = branches.reduceByKey(_add_exact, n_branches * self._n_shards)
            sums = branches.map(lambda branch: (branch[0][0], branch[1]))
        return sums.reduceByKey(_add_exact, min(self._n_shards, self._n_tasks))


def _quantize(values: np.ndarray, scale: int) -> np.ndarray:
    """Return floor(values * scale) as doubles, clamping overflow to the finite float64 range."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(values * scale))


def _to_exact_integers(values: np.ndarray) -> np.ndarray:
    if _max_abs(values) < _INT64_SAFE_BOUND:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _upcast_for_bound(bound: int, *arrays: np.ndarray) -> Iterable[np.ndarray]:
    """Cast arrays to a dtype whose arithmetic is exact up to `bound`."""
    return (
        values.astype(np.int64 if bound < _INT64_SAFE_BOUND else object, copy=False)
        for values in arrays
    )


def _add_exact(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.add(*_upcast_for_bound(max(_max_abs(one), _max_abs(other)), one, other))


def _pack_tiles(
    scale: int, cuts: list[int], block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch[start : start + block_rows]
            tiles = np.hsplit(_quantize(to_matrix(block["vector"]), scale), cuts)
            # Serialize each tile as its row count followed by its values.
            serialized = [np.append(len(tile), tile).tobytes() for tile in tiles]
            yield pa.record_batch(
                {"ids": to_list_array(block["id"], [len(block)]), "tiles": [serialized]}
            )


def _unpack_tiles(block: Row) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """Deserialize a block's tiles, downcasting each to the smallest integer dtype that fits."""
    for shard, serialized in enumerate(block.tiles):
        values = np.frombuffer(serialized)
        tile = _to_exact_integers(values[1:].reshape(int(values[0]), -1))
        yield (block.block, shard), tile.astype(np.min_scalar_type(-_max_abs(tile) - 1))


def _partial_distances(slices: Broadcast, keyed_tile: tuple) -> tuple[str, np.ndarray]:
    (block, shard), tile = keyed_tile
    centroids = slices.value[shard]
    bound = tile.shape[1] * (_max_abs(tile) + _max_abs(centroids)) ** 2
    tile, centroids = _upcast_for_bound(bound, tile, centroids)
    squared_norms = (tile * tile).sum(axis=1)[:, None] + (centroids * centroids).sum(
        axis=1
    )
    distances = squared_norms - 2 * (tile @ centroids.T)
    return block, distances.astype(np.min_scalar_type(-bound - 1))


def _sums_by_tile(
    n_clusters: int, held: Iterator[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard, sums) per tile. A tile's cluster assignments must precede it in the input."""
    clusters = {}
    for (block, shard), values in held:
        if values.ndim == 1:
            clusters[block, shard] = values
        else:
            yield shard, _tile_sums(n_clusters, values, clusters.pop((block, shard)))


def _tile_sums(n_clusters: int, tile: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Return a tile's column sums per cluster, with the row count in the last column."""
    [tile] = _upcast_for_bound(len(tile) * _max_abs(tile), tile)
    sums = np.zeros((n_clusters, tile.shape[1] + 1), tile.dtype)
    counts = np.bincount(clusters, minlength=n_clusters)
    offsets = (np.cumsum(counts) - counts)[counts > 0]
    sums[counts > 0, :-1] = np.add.reduceat(tile[clusters.argsort()], offsets)
    sums[:, -1] = counts
    return sums


def _update_centroid_slice(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    counts = sums[:, -1:]
    means = sums[:, :-1] // np.maximum(counts, 1)
    return np.where(counts > 0, means, centroids)


def _assignments_to_lists(found: tuple) -> tuple[str, list[int], list[int | None]]:
    block, (clusters, distances) = found
    return (
        block,
        clusters.tolist(),
        [d if d < 2**63 else None for d in distances.tolist()],
    )

"""Gradient descent for a network with one input per word of an unbounded vocabulary.

The first layer's word weights are sharded by word hash, so no machine holds the full matrix.
Examples are packed once into sparse blocks, which are partitioned into a few large groups. In each
epoch, a shard sends every group the weight rows for that group's words. The group processes its
blocks sequentially and returns the summed gradients, and the shard applies the optimizer to its own
rows. Each word therefore costs one row per group, regardless of how many blocks contain it. The
small dense part of the network is aggregated and updated as in `descent`.

Groups and shards are RDDs partitioned by index. In a union of co-partitioned RDDs, a task reads its
partition of each RDD in order, so only weights and gradients are shuffled, never blocks or moments.

Every epoch ends with a reliable checkpoint, so losing an executor only reruns part of that epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from formlearn.arrays import (
    compress_arrays,
    decompressed,
    coalesce_batches,
    group_indices_by_value,
    scatter_add_rows,
    to_list_array,
    to_matrix,
)
from formlearn.operators.joins import SizedTable
from formlearn.session import parallelism, temporary_settings
from formlearn.sources.storage import LatestCheckpoint, fill_cache, materialize
from formlearn.training.descent import TrainingRun
from formlearn.training.network import Network
from formlearn.training.optimizers import Sgd

_BLOCK_ROWS = 20_000
_MIN_TASK_BYTES = 2**20
# Per-task memory for words, assuming no overlap between blocks or groups. Real text needs far less.
_MAX_TASK_BYTES = 256 * 2**20
# Approximate number of shard-sized matrices held in memory at once during an update.
_UPDATE_MATRICES = 12
_WORDS_PER_CHUNK = 10_000
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**20}

_BLOCK_SCHEMA = (
    "n_rows bigint, n_words bigint, turn bigint, words binary, examples binary"
)
# Sentinel group index for records that carry the words' initial state.
_INITIAL_STATE_KEY = -1


class WordLayer:
    """The sharded word weights of a network being trained.

    `rows` has `features`, `target` and the distinct `words` of each example. `start` is a previous
    `table` result to resume from; any words or moments missing from it are initialized to zero. Use
    as a context manager to release the cache and the latest checkpoint on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        run: TrainingRun,
        start: DataFrame | None = None,
        block_rows: int = _BLOCK_ROWS,
    ):
        self._columns = ["weights", *run.optimizer.moment_names]
        self._spark = rows.sparkSession
        self._run = run
        self._width = run.network.sizes[1]
        packed = rows.mapInArrow(partial(_pack_blocks, block_rows), _BLOCK_SCHEMA)
        packed = SizedTable.store(
            packed.withColumn("turn", col("turn") + spark_partition_id())
        )
        if not packed.n_rows:
            raise ValueError("There are no training rows")
        self._n_rows, n_block_words = packed.rows.agg(
            F.sum("n_rows"), F.sum("n_words")
        ).first()

        def estimate_task_count(n_bytes: int, peak_bytes: int) -> int:
            parallel_tasks = min(parallelism(self._spark), n_bytes // _MIN_TASK_BYTES)
            return max(1, parallel_tasks, math.ceil(peak_bytes / _MAX_TASK_BYTES))

        n_bytes = max(packed.n_bytes, 8 * self._width * n_block_words)
        self._n_groups = min(packed.n_rows, estimate_task_count(n_bytes, n_bytes))
        keyed_blocks = packed.rows.rdd.map(
            lambda block: (block.turn, (block.words, block.examples))
        )
        keyed_blocks = _partition_by_index(keyed_blocks, self._n_groups)
        self._vocabularies = keyed_blocks.mapPartitionsWithIndex(
            _build_group_vocabulary, preservesPartitioning=True
        )
        self._vocabularies.persist(StorageLevel.MEMORY_AND_DISK)
        blocks = self._vocabularies.union(keyed_blocks).mapPartitions(
            _encode_block_words, preservesPartitioning=True
        )
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        # Populate the caches sequentially so that each task needs only one Python worker.
        fill_cache(self._vocabularies)
        fill_cache(self._blocks)
        n_words = self._vocabularies.values().map(len).sum()

        n_bytes = 8 * self._width * (n_words + (0 if start is None else start.count()))
        self._n_shards = estimate_task_count(n_bytes, _UPDATE_MATRICES * n_bytes)
        requests = self._vocabularies.flatMap(
            partial(_build_shard_requests, self._n_shards)
        )
        requests = _partition_by_index(requests, self._n_shards)
        if start is not None:
            zeros = lit([0.0] * self._width)
            state = concat(
                *(name if name in start.columns else zeros for name in self._columns)
            )
            initial_state = start.select("word", state.alias("state"))
            initial_state = initial_state.mapInArrow(
                partial(_partition_initial_state, self._n_shards),
                "shard bigint, words binary",
            )
            requests = requests.union(
                _partition_by_index(
                    initial_state.rdd.mapValues(decompressed), self._n_shards
                )
            )
        shards = requests.mapPartitionsWithIndex(
            partial(_initialize_shard, self._width, len(run.state)),
            preservesPartitioning=True,
        )
        self._shards = LatestCheckpoint(self._spark, shards)

    def __enter__(self) -> "WordLayer":
        return self

    def __exit__(self, *error) -> None:
        self._blocks.unpersist()
        self._vocabularies.unpersist()
        self._shards.discard()

    def descend(self) -> None:
        """Run one epoch as a single exact, full-batch update of all weights."""
        run, shards = self._run, self._shards.rows
        group_weights = _partition_by_index(
            shards.flatMap(_emit_group_weights), self._n_groups
        )
        compute_gradients = partial(
            _compute_group_gradients, run.network, self._n_shards
        )
        gradients = group_weights.union(self._blocks).mapPartitionsWithIndex(
            compute_gradients
        )
        gradients = _partition_by_index(gradients, self._n_shards)
        step_count = run.progress.n_updates + 1
        step = _ShardStep(
            run.network, run.optimizer, run.rate, step_count, self._n_rows
        )
        updated = shards.union(gradients).mapPartitions(
            step.apply, preservesPartitioning=True
        )
        updated = self._shards.replace(updated)
        gradients.cleanShuffleDependencies()

        sums = updated.values().map(lambda shard: shard.sums)
        sums = sums.treeReduce(np.add, depth=1 + int(math.log(self._n_shards, 64)))
        run.record(0, self._n_rows, run.update(sums, self._n_rows))
        run.progress.epochs_done += 1

    def table(self) -> DataFrame:
        """Materialize and return each `word` with its `weights` and optimizer moments."""
        width, names = self._width, self._columns

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunks in batches:
                for words, state in zip(chunks["words"], chunks["values"]):
                    matrices = np.frombuffer(state.as_py()).reshape(len(names), -1)
                    columns = (
                        to_list_array(matrix, np.full(len(words), width))
                        for matrix in matrices
                    )
                    yield pa.record_batch(
                        [words.values, *columns], names=["word", *names]
                    )

        chunks = self._shards.rows.values().flatMap(_Shard.pieces)
        chunks = self._spark.createDataFrame(
            chunks, "words array<string>, values binary"
        )
        schema = ", ".join(
            ["word string", *(f"{name} array<double>" for name in names)]
        )
        with temporary_settings(self._spark, _SMALL_ARROW_BATCH_CONF):
            return materialize(chunks.mapInArrow(unpack, schema))


@dataclass
class _Shard:
    """A vocabulary partition whose `state` holds word weights followed by optimizer moments.

    `slots` maps each group to the indices of the words it uses. `sums` is the shard's contribution
    to the last epoch's loss and dense gradient.
    """

    words: pa.Array
    state: np.ndarray
    slots: dict[int, np.ndarray]
    sums: np.ndarray | None = None

    def pieces(self) -> Iterator[tuple[list[str], bytes]]:
        """Yield chunks of up to `_WORDS_PER_CHUNK` words with their serialized state."""
        for offset in range(0, len(self.words), _WORDS_PER_CHUNK):
            chunk = slice(offset, offset + _WORDS_PER_CHUNK)
            yield self.words[chunk].to_pylist(), self.state[:, chunk].tobytes()


@dataclass(frozen=True)
class _ShardStep:
    """A single optimizer step for a shard."""

    network: Network
    optimizer: Sgd
    rate: float
    count: int
    n_rows: int

    def apply(self, records: Iterator[tuple]) -> Iterator[tuple[int, _Shard]]:
        """Update a shard from the gradient records after it, adding the penalty to its loss sum."""
        shard_index, shard = next(records)
        weights, *moments = shard.state
        gradient, shard.sums = np.zeros_like(weights), np.zeros(
            1 + len(self.network.weights)
        )
        for group, group_gradient, sums in sorted(message for _, message in records):
            gradient[shard.slots[group]] += group_gradient
            shard.sums += sums
        shard.sums[0] += (
            self.n_rows * self.network.regularization * np.square(weights).sum() / 2
        )
        gradient = gradient / self.n_rows + self.network.regularization * weights
        moments = dict(zip(self.optimizer.moment_names, moments))
        weights += self.optimizer.step(gradient, self.rate, moments, self.count)
        yield shard_index, shard


def _partition_by_index(pairs: RDD, n_partitions: int) -> RDD:
    partitioned = pairs.partitionBy(n_partitions)
    # Both serializers read the same batches, but unless they match, a union would start a second
    # Python worker to reserialize the data.
    partitioned._jrdd_deserializer = partitioned.context.serializer
    return partitioned


def _hash_words(words: pa.Array) -> np.ndarray:
    return (
        pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) >> 32
    )


def _assign_shards(words: pa.Array, n_shards: int) -> np.ndarray:
    return (_hash_words(words) * n_shards >> 32).astype(np.int64)


def _pack_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack examples into compressed blocks, dictionary-encoding the words within each block."""
    for block_index, rows in enumerate(coalesce_batches(batches, block_rows)):
        word_lists = rows["words"].combine_chunks()
        encoded = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().to_numpy()
        words = encoded.dictionary
        word_indices = encoded.indices.to_numpy()
        examples = (
            to_matrix(rows["features"]),
            to_matrix(rows["target"]),
            lengths,
            word_indices,
        )
        columns = [
            [len(rows)],
            [len(words)],
            [block_index],
            [compress_arrays(words)],
            [compress_arrays(examples)],
        ]
        yield pa.record_batch(
            columns, names=["n_rows", "n_words", "turn", "words", "examples"]
        )
        pa.default_memory_pool().release_unused()


def _build_group_vocabulary(
    group: int, blocks: Iterator[tuple]
) -> Iterator[tuple[int, pa.Array]]:
    """Yield a group's distinct words, sorted by hash so that each shard's words are contiguous.

    The result is independent of block order, so a recomputed group still lines up with the shards.
    """
    block_words = pa.chunked_array(
        [decompressed(words) for _, (words, _) in blocks], pa.string()
    )
    words = pc.unique(block_words).sort()
    yield group, words.take(_hash_words(words).argsort(kind="stable"))


def _encode_block_words(held: Iterator[tuple]) -> Iterator[tuple]:
    """Replace each block's words with indices into the vocabulary, the first record in `held`."""
    group, vocabulary = next(held)
    for _, (words, examples) in held:
        yield group, (pc.index_in(decompressed(words), vocabulary).to_numpy(), examples)


def _build_shard_requests(
    n_shards: int, vocabulary: tuple[int, pa.Array]
) -> Iterator[tuple]:
    """Yield one request per shard listing the words a group needs, even if the list is empty."""
    group, words = vocabulary
    split_points = np.searchsorted(
        _assign_shards(words, n_shards), np.arange(1, n_shards)
    )
    for shard, indices in enumerate(np.split(np.arange(len(words)), split_points)):
        yield shard, (group, words.take(indices), None)


def _partition_initial_state(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, states = batch["word"], to_matrix(batch["state"])
        rows_by_shard = group_indices_by_value(_assign_shards(words, n_shards))
        payloads = [
            compress_arrays((_INITIAL_STATE_KEY, words.take(rows), states[rows]))
            for rows in rows_by_shard.values()
        ]
        yield pa.record_batch({"shard": list(rows_by_shard), "words": payloads})


def _initialize_shard(
    width: int, n_matrices: int, number: int, requests: Iterator[tuple]
) -> Iterator[tuple[int, _Shard]]:
    groups, words, initial_states = zip(*(request for _, request in requests))
    encoded = pa.concat_arrays(words).dictionary_encode()
    indices_by_request = np.split(
        encoded.indices.to_numpy(), np.cumsum(list(map(len, words)))[:-1]
    )
    state = np.zeros((n_matrices, len(encoded.dictionary), width))
    slots = {}
    for group, word_indices, initial_state in zip(
        groups, indices_by_request, initial_states
    ):
        if group == _INITIAL_STATE_KEY:
            state[:, word_indices] = initial_state.reshape(
                -1, n_matrices, width
            ).swapaxes(0, 1)
        else:
            slots[group] = word_indices
    yield number, _Shard(encoded.dictionary, state, slots)


def _emit_group_weights(numbered: tuple[int, _Shard]) -> Iterator[tuple]:
    shard_index, shard = numbered
    # Epochs run in NumPy, which cannot reuse the memory Arrow pooled after encoding the words.
    pa.default_memory_pool().release_unused()
    for group, word_indices in shard.slots.items():
        yield group, (shard_index, shard.state[0, word_indices])


def _compute_group_gradients(
    network: Network, n_shards: int, group: int, held: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the gradients for each shard's weights, summed over the group's blocks.

    `held` contains one weight record per shard, followed by the blocks. The summed loss and dense
    gradient are sent to exactly one shard.
    """
    shard_weights = [
        chunk for _, chunk in sorted(message for _, message in islice(held, n_shards))
    ]
    weights = np.concatenate(shard_weights)
    split_points = np.cumsum(list(map(len, shard_weights)))[:-1]
    del shard_weights
    gradients = np.zeros_like(weights)
    total = np.zeros(1 + len(network.weights))
    for _, (vocab_indices, examples) in held:
        features, targets, lengths, word_indices = decompressed(examples)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        word_indices = word_indices.astype(np.intp)
        inputs = scatter_add_rows(
            weights[vocab_indices], word_indices, row_indices, len(lengths)
        )
        sums, errors = network.backward(features, targets, inputs)
        gradients[vocab_indices] += scatter_add_rows(
            errors, row_indices, word_indices, len(vocab_indices)
        )
        total += sums
    for shard, shard_gradient in enumerate(np.split(gradients, split_points)):
        yield shard, (
            group,
            shard_gradient,
            total if shard == group % n_shards else 0.0,
        )

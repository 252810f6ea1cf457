"""Tests for word feature hashing and the word layer's checkpoint size and memory usage."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from formlearn.form import ALL_OPTIONS, ALL_RATINGS, SELECTIONS
from formlearn.models.encoders import WordHasher
from formlearn.sources.storage import checkpoint, create_small_table
from formlearn.streaming.results_sql import LABEL_PER_RESPONSE
from formlearn.training import word_layer
from formlearn.training.descent import TrainingState, TrainingRun
from formlearn.training.network import Network, initialize_weights
from formlearn.training.optimizers import Sgd
from tests import brute_force as plain
from tests.helpers import collect_rows

SCHEMA = (
    "row_id bigint, features array<double>, target array<double>, words array<string>"
)


def examples(n_rows, seed):
    """Generate rows with one common word and many rare ones; some word lists are empty or null."""
    rng = np.random.default_rng(seed)
    rows = []
    for row_id in range(n_rows):
        words = ["the", "the", None, *(f"w{n}" for n in rng.zipf(1.3, 4))]
        row = {"row_id": row_id, "features": rng.normal(size=2).tolist()}
        row["target"] = rng.dirichlet([0.2] * 3).tolist()
        rows.append(row | {"words": [words, words, [], None][row_id % 4]})
    return rows


def append_word_indicators(rows, vocabulary):
    indicators = [[word in (row["words"] or ()) for word in vocabulary] for row in rows]
    return np.hstack([[row["features"] for row in rows], indicators])


def test_hashing_encodes_every_word_and_preserves_distances_on_average(spark):
    documents = [[f"w{n}"] for n in range(1000)] + [
        [f"{n}.{i}" for i in range(20)] for n in range(200)
    ]
    rows = [
        {"row_id": n, "features": [7.0], "words": words}
        for n, words in enumerate(documents)
    ]
    hashed_df = (
        WordHasher()
        .transform(create_small_table(spark, rows, SCHEMA))
        .orderBy("row_id")
    )
    vectors = np.array([row["features"] for row in collect_rows(hashed_df)])
    assert (vectors[:, 0] == 7).all() and (
        np.abs(vectors[:1000, 1:]).sum(axis=1) == 1
    ).all()
    assert np.square(np.diff(vectors[1000:], axis=0)).sum(
        axis=1
    ).mean() == pytest.approx(40, 0.05)


def collect_encoded_rows(responses):
    rows = [
        r
        for r in responses
        if None not in map(plain.value_of, r.values()) and plain.features(r)
    ]
    for row in rows:
        indicators = [
            option in row[name] for name in SELECTIONS for option in sorted(ALL_OPTIONS)
        ]
        row["features"] = indicators + [
            plain.parse_rating(row[name]) or 0 for name in ALL_RATINGS
        ]
        row["words"] = set(plain.tokenize_answers(row))
    return sorted(
        {row["row_id"]: row for row in rows}.values(), key=lambda row: row["row_id"]
    )


def test_epoch_checkpoints_each_word_once_across_blocks(spark):
    n_words, sizes = 2000, (2, 8, 3)
    rows = [
        row | {"words": [f"w{n}" for n in range(n_words)]} for row in examples(40, 0)
    ]
    train_df = checkpoint(create_small_table(spark, rows, SCHEMA).repartition(40))
    initial_weights_df = spark.range(n_words).selectExpr(
        "'w' || id AS word",
        "transform(sequence(1, 8), unit -> sin(8 * id + unit) / 99) AS weights",
    )
    run = TrainingRun(
        Network(sizes, initialize_weights(sizes, 0), "tanh"),
        TrainingState(),
        Sgd(),
        [0.1],
    )
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    with word_layer.WordLayer(train_df, run, initial_weights_df) as layer:
        layer.descend()
        bytes_written = sum(
            part.stat().st_size
            for part in set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files
        )
    assert 0 < bytes_written < 1.5 * n_words * 8 * sizes[1]


def test_shard_is_written_one_chunk_at_a_time(spark, monkeypatch):
    n_words, sizes = 50_000, (2, 16, 3)
    rows = [
        row | {"words": [f"w{n}" for n in range(n_words)]} for row in examples(1, 0)
    ]
    train_df = create_small_table(spark, rows, SCHEMA)
    run = TrainingRun(
        Network(sizes, initialize_weights(sizes, 0), "tanh"),
        TrainingState(),
        Sgd(),
        [0.1],
    )
    map_in_arrow = type(train_df).mapInArrow

    def require_single_chunk(batch):
        if len(batch) > 1:
            raise MemoryError(f"{len(batch)} pieces at once")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(require_single_chunk, batches)), schema
        )

    monkeypatch.setattr(word_layer, "parallelism", lambda spark: 1)
    with word_layer.WordLayer(train_df, run) as layer:
        monkeypatch.setattr(type(train_df), "mapInArrow", checked_map_in_arrow)
        assert layer.table().count() == n_words


def test_group_gradient_peak_memory_is_independent_of_block_count():
    rows = [row | {"words": [f"w{n}" for n in range(500)]} for row in examples(50, 0)]
    [block] = word_layer._pack_blocks(50, iter([pa.RecordBatch.from_pylist(rows)]))
    network = Network((2, 16, 3), initialize_weights((2, 16, 3), 0), "tanh")
    weights = np.zeros((500, 16))

    def compute_gradients_and_peak_memory(n_blocks):
        blocks = [(0, (np.arange(500), block["examples"][0].as_py()))] * n_blocks
        group_records = iter([(0, (0, weights)), *blocks])
        tracemalloc.start()
        [(_, result)] = word_layer._compute_group_gradients(
            network, 1, 0, group_records
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return result[1], peak_bytes

    (small_grads, small_peak), (large_grads, large_peak) = (
        compute_gradients_and_peak_memory(2),
        compute_gradients_and_peak_memory(100),
    )
    np.testing.assert_allclose(large_grads, 50 * small_grads)
    assert large_peak < 1.1 * small_peak

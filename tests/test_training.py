"""Tests for activations, optimizers, learning rate schedules and the distributed training loop."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from formlearn.models.network import NetworkModel
from formlearn.models.trainers import NetworkClassifier, SoftmaxRegression
from formlearn.sources.storage import create_small_table
from formlearn.training.lbfgs import NotConvergedError
from formlearn.training.network import ACTIVATIONS, Network, initialize_weights
from formlearn.training.optimizers import make_optimizer
from formlearn.training.schedules import compute_epoch_rates
from tests.brute_force import ReferenceNetwork, to_matrices
from tests.helpers import collect_rows


@pytest.fixture(scope="module")
def examples(spark):
    features = np.random.default_rng(0).normal(size=(200, 3))
    targets = np.eye(2)[(features[:, 0] * features[:, 1] > 0).astype(int)]
    columns = {
        "row_id": np.arange(200),
        "features": features.tolist(),
        "target": targets.tolist(),
    }
    return create_small_table(
        spark, columns, "row_id bigint, features array<double>, target array<double>"
    )


@pytest.mark.parametrize(
    ("name", "outputs", "slopes"),
    [
        ("sigmoid", [0, 0.119203, 0.5, 0.880797], [0, 0.104994, 0.25, 0.104994]),
        ("tanh", [-1, -0.964028, 0, 0.964028], [0, 0.070651, 1, 0.070651]),
        ("relu", [0, 0, 0, 2], [0, 0, 0, 1]),
        ("leaky_relu", [-10, -0.02, 0, 2], [0.01, 0.01, 0.01, 1]),
    ],
)
def test_activations(name, outputs, slopes):
    actual = ACTIVATIONS[name](np.array([-1000.0, -2.0, 0.0, 2.0]), 0.01)
    np.testing.assert_allclose(actual, [outputs, slopes], atol=1e-6)


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_gradients_match_finite_differences(activation):
    rng = np.random.default_rng(1)
    sizes = (4, 5, 5, 3)
    network = Network(
        sizes, rng.normal(size=len(initialize_weights(sizes, 0))), activation, 0.2, 0.3
    )
    features = rng.normal(size=(20, 4))
    soft_targets = rng.random((20, 3))

    def objective(weights):
        perturbed = replace(network, weights=weights)
        return perturbed.loss_sums(features, soft_targets) + perturbed.penalty()

    perturbations = 1e-6 * np.eye(len(network.weights))
    loss_diffs = [
        objective(network.weights + d)[0] - objective(network.weights - d)[0]
        for d in perturbations
    ]
    np.testing.assert_allclose(
        objective(network.weights)[1:], np.divide(loss_diffs, 2e-6), atol=1e-6
    )


@pytest.mark.parametrize(
    ("setting", "expected"),
    [
        ("sgd", [0.95, 0.975, 0.975]),
        ("momentum", [0.95, 0.93, 0.912]),
        ({"name": "momentum", "momentum": 0.5}, [0.95, 0.95, 0.95]),
        ("adam", [0.9, 0.873366, 0.852778]),
        ("rmsprop", [0.683772, 0.831214, 0.831214]),
    ],
)
def test_optimizer_updates(setting, expected):
    optimizer = make_optimizer(setting)
    weight = np.ones(1)
    moments = {name: np.zeros(1) for name in optimizer.moment_names}
    for step, (gradient, expected_weight) in enumerate(
        zip([0.5, -0.25, 0.0], expected), start=1
    ):
        weight += optimizer.step(np.array([gradient]), 0.1, moments, step)
        assert weight[0] == pytest.approx(expected_weight, abs=1e-6)


@pytest.mark.parametrize(
    ("schedule", "expected"),
    [
        ({"name": "constant"}, [0.1] * 5),
        ({"name": "step", "every": 3}, [0.1, 0.1, 0.1, 0.05, 0.0125]),
        ({"name": "exponential"}, [0.1, 0.095, 0.09025, 0.077378, 0.063025]),
        ({"name": "cosine", "final": 0.01}, [0.1, 0.097798, 0.091406, 0.055, 0.012202]),
        ({"name": "polynomial", "final": 0.01}, [0.1, 0.0829, 0.0676, 0.0325, 0.0109]),
        (
            {"name": "warmup_cosine", "warmup": 2, "final": 0.01},
            [0.05, 0.1, 0.1, 0.072221, 0.013425],
        ),
        ({"name": "warmup_cosine"}, [0.0002, 0.0004, 0.0006, 0.0012, 0.002]),
    ],
)
def test_learning_rate_schedules(schedule, expected):
    rates = compute_epoch_rates(schedule | {"initial": 0.1}, 10)
    assert len(rates) == 10
    np.testing.assert_allclose(np.take(rates, [0, 1, 2, 5, 9]), expected, atol=1e-6)


def test_schedule_accepts_callable():
    assert compute_epoch_rates(lambda epoch, n_epochs: (n_epochs - epoch) / 8, 2) == [
        0.25,
        0.125,
    ]


def test_weights_are_independent_of_partition_count(examples):
    classifier = NetworkClassifier(
        num_hidden_layers=1, hidden_size=4, learning_rate=0.5, n_epochs=1
    )
    baseline = classifier.fit(examples)
    repartitioned = classifier.fit(examples.repartition(70))
    np.testing.assert_allclose(repartitioned.weights, baseline.weights, atol=1e-12)


def test_sample_weights_are_equivalent_to_duplicated_rows(examples):
    weighted_df = examples.withColumn("n", expr("200 + 20 * (row_id % 3)"))
    duplicated_df = weighted_df.withColumn("copy", explode(sequence(lit(1), "n")))
    classifier = NetworkClassifier(learning_rate=0.5, n_epochs=2)
    weighted_model = classifier.fit(weighted_df, {classifier.weight_col: "n"})
    np.testing.assert_allclose(
        weighted_model.weights, classifier.fit(duplicated_df).weights, atol=1e-12
    )


def test_averaging_single_batch_shards_matches_full_batch_training(examples):
    classifier = NetworkClassifier(learning_rate=0.5, n_epochs=2, regularization=0.1)
    sharded, full_batch = classifier.fit(
        examples, [{classifier.shard_rows: 40, classifier.batch_size: 200}, {}]
    )
    np.testing.assert_allclose(sharded.weights, full_batch.weights, atol=1e-12)
    np.testing.assert_allclose(sharded.progress.history, full_batch.progress.history)


def test_sharded_training_is_independent_of_input_partitioning(examples):
    classifier = NetworkClassifier(
        num_hidden_layers=1, optimizer="adam", batch_size=8, shard_rows=25, n_epochs=2
    )
    baseline = classifier.fit(examples)
    repartitioned = classifier.fit(examples.repartition(3, "features"))
    np.testing.assert_array_equal(baseline.weights, repartitioned.weights)


@pytest.mark.parametrize(
    ("n_rounds", "turns"), [(2, [[0, 1], [2, 3, 4]]), (99, [[0], [1], [2], [3], [4]])]
)
def test_sharded_training_rounds_match_sequential_reference(
    examples, output, n_rounds, turns
):
    row_hash = xxhash64("row_id", lit(0))
    rows = collect_rows(
        examples.withColumn("shard", pmod(row_hash, 5)).orderBy(row_hash)
    )
    weights = np.zeros((4, 2))
    for epoch in range(2):
        for round_shards in turns:
            replicas, shard_sizes = [
                ReferenceNetwork([weights]) for _ in round_shards
            ], []
            for shard, net in zip(round_shards, replicas):
                features, targets = to_matrices(
                    [row for row in rows if row["shard"] == shard]
                )
                order = np.random.default_rng(epoch).permutation(len(features))
                for batch in np.split(order, range(8, len(features), 8)):
                    net.train(features[batch], targets[batch], [0.3])
                shard_sizes.append(len(features))
            weights = np.average(
                [net.layers[0] for net in replicas], axis=0, weights=shard_sizes
            )

    settings = {"batch_size": 8, "shard_rows": 40, "rounds_per_epoch": n_rounds}
    NetworkClassifier(learning_rate=0.3, n_epochs=2, **settings).fit(examples).save(
        output
    )
    model = NetworkModel.load(output)
    np.testing.assert_allclose(model.weights, weights.ravel(), atol=1e-12)
    assert [step.batch for step in model.progress.history] == [*range(len(turns))] * 2
    assert model.progress.settings["rounds_per_epoch"] == n_rounds


def test_resumed_training_matches_uninterrupted_training(examples):
    settings = {
        "optimizer": "momentum",
        "learning_rate": {"name": "exponential", "initial": 0.2},
    }
    partial_model = NetworkClassifier(n_epochs=2, **settings).fit(examples)
    original_weights = partial_model.weights.copy()
    resumed = NetworkClassifier.continuing(partial_model, n_epochs=4, **settings).fit(
        examples
    )
    uninterrupted = NetworkClassifier(n_epochs=4, **settings).fit(examples)
    assert resumed.progress.history == uninterrupted.progress.history
    np.testing.assert_array_equal(partial_model.weights, original_weights)


@pytest.mark.parametrize(
    ("settings", "problem"),
    [
        ({"optimizer": "lbfgs"}, "Unknown optimizer"),
        ({"learning_rate": {"name": "zigzag"}}, "Unknown schedule"),
        ({"num_hidden_layers": 1, "activation": "none"}, "Unknown activation"),
        ({"batching": "random"}, "Unknown batching"),
        ({"batch_size": 0}, "at least one row"),
        ({"rounds_per_epoch": 0}, "at least one round"),
        ({"classes": ["a", "b", "c"]}, "3 classes"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(examples, settings, problem):
    with pytest.raises(ValueError, match=problem):
        NetworkClassifier(**settings).fit(examples)


def test_training_rejects_empty_input(examples):
    with pytest.raises(ValueError, match="no training rows"):
        NetworkClassifier().fit(examples.filter("row_id < 0"))


def test_training_rejects_malformed_vectors(examples):
    with pytest.raises(Exception, match="filter out malformed rows"):
        NetworkClassifier().fit(
            examples.withColumn("features", expr("array(double('NaN'))"))
        )


def test_failure_to_converge_is_reported(examples):
    with pytest.raises(NotConvergedError, match="after 1 passes"):
        SoftmaxRegression(max_passes=1).fit(examples)


def test_converges_with_unobserved_class(examples):
    padded_df = examples.withColumn("target", array_append("target", 0.0))
    model = SoftmaxRegression(regularization=0.01).fit(padded_df)
    assert model.transform(padded_df).agg(avg(col("probability")[2])).first()[0] <= 1e-5


def test_resume_requires_matching_settings(examples, output):
    base_settings = {
        "num_hidden_layers": 1,
        "batch_size": 16,
        "progress_folder": output,
    }
    NetworkClassifier(n_epochs=1, **base_settings).fit(examples)
    with pytest.raises(ValueError, match=r"differs in \['activation', 'optimizer'\]"):
        NetworkClassifier(activation="tanh", optimizer="adam", **base_settings).fit(
            examples
        )
    resumed = NetworkClassifier(n_epochs=2, **base_settings).fit(examples).progress
    assert [step.epoch for step in resumed.history] == [0, 1]
    assert (resumed.settings["batch_size"], resumed.settings["shard_rows"]) == (
        16,
        4096,
    )


def test_softmax_regression_supports_many_weights(spark):
    train_df = spark.range(200, numPartitions=1).selectExpr(
        "transform(sequence(1, 64), i -> sin(id * i) / 4) AS features",
        "transform(sequence(0, 7), c -> double(id % 8 = c)) AS target",
    )
    assert len(SoftmaxRegression(regularization=0.1).fit(train_df).weights) == 65 * 8

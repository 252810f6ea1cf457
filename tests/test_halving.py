"""Test successive halving against a local reference that trains each candidate from the start."""

import copy

import numpy as np
import pytest

from formlearn.models import trainers
from formlearn.models.halving import successive_halving
from formlearn.models.network import NetworkModel
from formlearn.models.trainers import NetworkClassifier
from formlearn.plans import tuning
from formlearn.plans.inputs import select_labelled_rows
from formlearn.sources.tables import read_table
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_json

RATES = (0.001, 0.003, 0.01, 0.03)


def reference_losses(data_dir, candidates, n_epochs):
    """Return the validation loss per (model name, rate index) after uninterrupted training."""
    train, validation = (
        plain.to_matrices(plain.vectors(data_dir, s)) for s in ("train", "validation")
    )
    initial_networks = plain.ReferenceNetwork.stored(data_dir)
    losses = {}
    for name, index in candidates or [
        (name, n) for name in sorted(initial_networks) for n in range(4)
    ]:
        net = copy.deepcopy(initial_networks[name])
        net.train(*train, [RATES[index]] * n_epochs, "adam")
        net.regularization = 0
        losses[name, index] = net.loss(*validation)
    return losses


def test_promoted_candidates_match_uninterrupted_training(
    spark, data_dir, output, monkeypatch
):
    expected, remaining = [], None
    for epochs, n_promoted in [(5, 12), (10, 6), (20, 3), (40, 1)]:
        losses = reference_losses(data_dir, remaining, epochs)
        remaining = sorted(losses, key=lambda key: (losses[key], key))[:n_promoted]
        expected += [
            {"model_name": name, "rate_index": index, "learning_rate": RATES[index]}
            | {
                "epochs": epochs,
                "validation_loss": loss,
                "kept": (name, index) in remaining,
            }
            for (name, index), loss in losses.items()
        ]

    def spy_on_descend(blocks, runs):
        run_counts.append(len(runs))
        original_descend(blocks, runs)

    run_counts = []
    original_descend = trainers.descend_in_step
    monkeypatch.setattr(trainers, "descend_in_step", spy_on_descend)
    assert_same_rows(
        tuning.tune_successive_halving(spark, data_dir, output), expected, 1e-6
    )
    assert run_counts == [24] * 5 + [12] * 5 + [6] * 10 + [3] * 20
    best_settings = read_json(f"{output}/best_settings.json")
    assert [(best_settings["model_name"], best_settings["rate_index"])] == remaining
    assert NetworkModel.load(f"{output}/model").progress.epochs_done == 40


def test_best_candidate_matches_full_grid_search(spark, learning_dir):
    losses = reference_losses(learning_dir, None, 40)
    best_df = tuning.tune_successive_halving(spark, learning_dir).filter(
        "kept AND epochs = 40"
    )
    assert best_df.select("model_name", "rate_index").collect() == [
        min(losses, key=losses.get)
    ]


def test_handles_ties_schedules_and_mixed_batch_sizes(spark, awkward_dir):
    vectors_df = read_table(spark, awkward_dir, "feature_vectors")
    train_df = select_labelled_rows(vectors_df, "train")
    validation_df = select_labelled_rows(vectors_df, "validation")
    cosine_params = {
        "learning_rate": {"name": "cosine", "initial": 1e-4},
        "max_gradient_norm": 1.0,
    }
    trainable = NetworkClassifier(**cosine_params, batch_size=32, n_epochs=2)
    frozen = NetworkClassifier(learning_rate=0.0)
    result = successive_halving(
        {"c": frozen, "b": frozen, "z": trainable, "a": frozen}, train_df, train_df, 1
    )
    promoted = [
        (evaluation.epochs, evaluation.candidate)
        for evaluation in result.judgings
        if evaluation.kept
    ]
    assert promoted == [(1, "c"), (1, "z"), (2, "z")]
    np.testing.assert_array_equal(
        result.models["z"].weights, trainable.fit(train_df).weights
    )
    with pytest.raises(ValueError, match="no validation rows"):
        successive_halving({"only": frozen}, train_df, validation_df.limit(0))

"""Tests comparing the network, training and tuning jobs with a single-machine reference."""

import math
from pathlib import Path

import numpy as np
import pytest

from formlearn.form import CLASSES
from formlearn.models.network import NetworkModel
from formlearn.plans import experiments, networks, training, tuning
from formlearn.plans.inputs_sql import WITH_BASELINE_SPLIT
from tests import brute_force as plain
from tests.brute_force import ReferenceNetwork
from tests.helpers import assert_same_rows, read_json, collect_rows, compute_accuracy


def load_train_set(data_dir):
    return plain.to_matrices(plain.vectors(data_dir, "train"))


def test_scores_match_reference(spark, data_dir):
    expected = []
    rows = plain.table(data_dir, "feature_vectors")
    for name, net in ReferenceNetwork.stored(data_dir).items():
        for row in rows:
            probs = prediction = None
            if plain.is_finite_vector(row["features"], 16):
                probs = np.exp(net.log_probabilities([row["features"]]))[0].tolist()
                prediction = CLASSES[np.argmax(probs)]
            expected.append(
                {
                    "model_name": name,
                    "row_id": row["row_id"],
                    "probability": probs,
                    "prediction": prediction,
                }
            )
    assert_same_rows(networks.network_scores(spark, data_dir), expected)


def test_evaluation_matches_reference(spark, data_dir):
    expected = []
    for set_name in {
        row["set_name"] for row in plain.table(data_dir, "feature_vectors")
    }:
        x, y = plain.to_matrices(plain.vectors(data_dir, set_name))
        for name, net in ReferenceNetwork.stored(data_dir).items() if len(x) else ():
            net.regularization = 0
            n_correct = int((net.log_probabilities(x).argmax(1) == y.argmax(1)).sum())
            metrics = {
                "n": len(x),
                "loss": net.loss(x, y),
                "n_correct": n_correct,
                "accuracy": n_correct / len(x),
            }
            expected.append({"model_name": name, "set_name": set_name, **metrics})
    assert_same_rows(networks.network_evaluation(spark, data_dir), expected)


def test_gradients_match_reference(spark, data_dir):
    x, y = load_train_set(data_dir)
    expected = [
        row
        for name, net in ReferenceNetwork.stored(data_dir).items()
        for row in plain.layers_to_rows(name, net.gradients(x, y), "gradient")
    ]
    assert_same_rows(networks.network_gradients(spark, data_dir), expected)


def test_hidden_unit_activity_matches_reference(spark, data_dir):
    x = np.array(
        [row["features"] for row in plain.vectors(data_dir, "train", labelled=False)]
    )
    expected = []
    for name, net in ReferenceNetwork.stored(data_dir).items():
        for layer, (_, z) in enumerate(net.trace(x)[:-1], start=1):
            for j, pre_activations in enumerate(z.T, start=1):
                output, slope = net.activate(pre_activations)
                unit = {"model_name": name, "layer": layer, "j": j, "n": len(x)}
                means = {
                    "mean_output": float(output.mean()),
                    "mean_slope": float(slope.mean()),
                }
                expected.append(
                    {**unit, "n_positive": int((pre_activations > 0).sum()), **means}
                )
    assert_same_rows(networks.hidden_unit_activity(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "name", "rule", "rates"),
    [
        (training.train_sgd, "linear", "sgd", [0.01] * 10),
        (
            training.train_momentum,
            "sigmoid_small",
            "momentum",
            [0.03 * 0.95**s for s in range(10)],
        ),
        (training.train_adam, "relu_deep", "adam", [0.001] * 10),
        (training.train_rmsprop, "leaky_deep", "rmsprop", [0.001] * 10),
    ],
)
def test_optimizers_match_reference(spark, data_dir, output, job, name, rule, rates):
    net = ReferenceNetwork.stored(data_dir)[name]
    assert_same_rows(
        job(spark, data_dir, output), net.train(*load_train_set(data_dir), rates, rule)
    )
    expected = np.concatenate([layer.ravel() for layer in net.layers])
    np.testing.assert_allclose(
        NetworkModel.load(f"{output}/model").weights, expected, atol=1e-9
    )


def test_learning_rate_schedules_match_reference(spark, data_dir):
    schedules = {
        "constant": lambda step: 0.1,
        "step": lambda step: 0.1 / 2 ** (step // 3),
        "exponential": lambda step: 0.1 * 0.95**step,
        "cosine": lambda step: 0.01 + 0.09 * math.cos(math.pi * step / 20) ** 2,
        "polynomial": lambda step: 0.01 + 0.0009 * (10 - step) ** 2,
        "warmup_cosine": lambda step: (
            0.01 + 0.09 * math.cos(math.pi * max(step - 2, 0) / 16) ** 2
            if step
            else 0.05
        ),
    }
    x, y = load_train_set(data_dir)
    expected = [
        {"schedule": name, **row}
        for name, schedule in schedules.items()
        for row in ReferenceNetwork.stored(data_dir)["linear"].train(
            x, y, map(schedule, range(10))
        )
    ]
    assert_same_rows(training.train_schedules(spark, data_dir), expected)


def test_optimizer_comparison_matches_reference(spark, data_dir):
    x, y = load_train_set(data_dir)
    expected = [
        {"optimizer": optimizer, **row}
        for optimizer in ("sgd", "momentum", "rmsprop", "adam")
        for row in ReferenceNetwork.stored(data_dir)["relu_deep"].train(
            x, y, [0.01] * 10, optimizer
        )
    ]
    assert_same_rows(training.train_optimizers(spark, data_dir), expected)


def test_mini_batch_training_matches_reference(spark, data_dir, output):
    (x, y), net, expected = (
        load_train_set(data_dir),
        ReferenceNetwork.stored(data_dir)["relu_wide"],
        [],
    )
    batch_size = math.ceil(len(x) / 4)
    for epoch in range(3):
        for batch, start in enumerate(range(0, len(x), batch_size)):
            batch_slice = slice(start, start + batch_size)
            [metrics] = net.train(x[batch_slice], y[batch_slice], [0.01])
            expected.append(
                {
                    "epoch": epoch,
                    "batch": batch,
                    "n": len(x[batch_slice]),
                    "loss": metrics["loss"],
                }
            )
    assert_same_rows(training.train_mini_batch(spark, data_dir, output), expected)
    first_epoch_loss = sum(
        row["n"] * row["loss"] for row in expected if row["epoch"] == 0
    ) / len(x)
    assert collect_rows(f"{output}/history")[0]["loss"] == pytest.approx(
        first_epoch_loss
    )


def test_resumed_training_recovers_from_checkpoint_failure(
    spark, data_dir, output, monkeypatch
):
    moments = plain.table(data_dir, "adam_moments")
    m, v = (plain.rows_to_layers(moments, name) for name in "mv")
    learning_rates = [
        0.01 * math.cos(math.pi * epoch / 20) ** 2 for epoch in range(4, 10)
    ]
    expected = ReferenceNetwork.stored(data_dir)["tanh_small"].train(
        *load_train_set(data_dir), learning_rates, "adam", 4, m, v
    )
    original_save = NetworkModel.save
    saved_epochs = []

    def save_and_crash_once(model, path):
        original_save(model, path)
        saved_epochs.append(model.progress.epochs_done)
        if saved_epochs == [5, 6, 7]:
            raise OSError("stopped")

    monkeypatch.setattr(NetworkModel, "save", save_and_crash_once)
    with pytest.raises(OSError, match="stopped"):
        training.train_resume(spark, data_dir, output)
    assert_same_rows(training.train_resume(spark, data_dir, output), expected)
    assert_same_rows(training.train_resume(spark, data_dir, output), expected)
    assert saved_epochs == [5, 6, 7, 7, 8, 9, 10, 10]


def test_training_converges(spark, data_dir):
    rows = collect_rows(training.train_to_convergence(spark, data_dir))
    net = ReferenceNetwork(
        plain.rows_to_layers([{"layer": 1, **row} for row in rows], "weight"),
        regularization=0.01,
    )
    assert len(rows) == 51
    assert np.abs(net.gradients(*load_train_set(data_dir))[0]).max() <= 1e-5
    assert [row["loss"] for row in rows] == pytest.approx(
        [net.loss(*load_train_set(data_dir))] * 51
    )


def test_trained_weights_round_trip(spark, data_dir):
    expected = []
    for name, net in ReferenceNetwork.stored(data_dir).items():
        net.train(*load_train_set(data_dir), [0.1] * 3)
        expected += plain.layers_to_rows(name, net.layers, "weight")
    assert_same_rows(training.network_train_save_load(spark, data_dir), expected)


def test_regularization_search_matches_reference(spark, data_dir, output):
    x, y = plain.to_matrices(plain.vectors(data_dir, "validation"))
    expected = []
    for index, strength in enumerate([0.0, 0.01, 0.1, 1.0]):
        net = ReferenceNetwork([np.zeros((17, 3))], regularization=strength)
        net.train(*load_train_set(data_dir), [0.2] * 10)
        n_correct = int((net.log_probabilities(x).argmax(1) == y.argmax(1)).sum())
        expected.append(
            {"grid_index": index, "regularization": strength, "n": len(x)}
            | {
                "validation_loss": ReferenceNetwork(net.layers).loss(x, y),
                "n_correct": n_correct,
            }
            | {"accuracy": n_correct / len(x), "is_best": False}
        )
    best = max(expected, key=lambda row: row["n_correct"])
    best["is_best"] = True
    assert_same_rows(tuning.tune_regularization(spark, data_dir, output), expected)
    assert read_json(f"{output}/best_settings.json") == {
        "regularization": best["regularization"]
    }


def test_softmax_and_model_comparison_match_reference(spark, data_dir, duck):
    train_rows, test_rows = (
        collect_rows(duck.sql(f"{WITH_BASELINE_SPLIT} FROM {split} ORDER BY row_id"))
        for split in ("train", "test")
    )
    classes = sorted({row["label"] for row in train_rows})
    targets = np.array(
        [[row["label"] == name for name in classes] for row in train_rows], float
    )
    net = ReferenceNetwork([np.zeros((11, len(classes)))])
    net.train(
        np.array([row["features"] for row in train_rows]), targets, [0.05] * 20, "adam"
    )
    test_features = [row["features"] for row in test_rows]
    expected = [
        {"row_id": row["row_id"], "label": row["label"]}
        | {"prediction": classes[probs.argmax()], "confidence": float(probs.max())}
        for row, probs in zip(test_rows, np.exp(net.log_probabilities(test_features)))
    ]
    assert_same_rows(
        experiments.softmax_predictions(spark, data_dir), expected, tolerance=1e-7
    )

    labels = np.array([row["label"] for row in test_rows], object)
    correct = {
        "majority": labels
        == plain.most_common_label(row["label"] for row in train_rows),
        "knn": labels == plain.knn_predict(train_rows, test_features),
        "softmax": labels == [row["prediction"] for row in expected],
    }
    expected_comparison = [
        {
            "model": name,
            "n": len(mask),
            "n_correct": int(mask.sum()),
            "accuracy": float(mask.mean()),
        }
        | {
            "n_gained": int((mask > correct["knn"]).sum()),
            "n_lost": int((mask < correct["knn"]).sum()),
        }
        for name, mask in correct.items()
    ]
    assert_same_rows(experiments.model_comparison(spark, data_dir), expected_comparison)


def test_architecture_search_selects_and_saves_best_model(spark, learning_dir, output):
    scores = collect_rows(tuning.tune_architecture(spark, learning_dir, output))
    [best] = [row for row in scores if row["is_best"]]
    assert len(scores) == 8
    assert best == max(scores, key=lambda row: row["n_correct"])
    assert best["accuracy"] >= 0.75

    saved_net = ReferenceNetwork(
        plain.rows_to_layers(collect_rows(f"{output}/model/weights"), "weight"),
        best["activation"],
    )
    x, y = plain.to_matrices(plain.vectors(learning_dir, "validation"))
    assert (saved_net.log_probabilities(x).argmax(1) == y.argmax(1)).sum() == best[
        "n_correct"
    ]
    assert read_json(f"{output}/best_settings.json").items() <= best.items()


def test_learning_rate_and_batch_size_search_selects_best_settings(
    spark, tables_root, output
):
    scores = collect_rows(
        tuning.tune_rate_and_batch(spark, str(tables_root / "sf0.1"), output)
    )
    [best] = [row for row in scores if row["is_best"]]
    grid = [
        (schedule, size)
        for schedule in ("constant", "exponential")
        for size in (32, 64)
    ]
    assert [(row["schedule"], row["batch_size"]) for row in scores] == grid
    assert best == max(scores, key=lambda row: row["n_correct"])
    assert best["accuracy"] >= 0.5
    assert len(collect_rows(f"{output}/histories")) == 12


def test_network_lifecycle_end_to_end(spark, learning_dir, output):
    predictions = {
        row["row_id"]: row
        for row in collect_rows(tuning.network_lifecycle(spark, learning_dir, output))
    }
    assert set(predictions) == {
        row["row_id"] for row in plain.vectors(learning_dir, "test", labelled=False)
    }
    for row in predictions.values():
        assert sum(row["probability"]) == pytest.approx(1)
        assert row["prediction"] == CLASSES[np.argmax(row["probability"])]
    scored_rows = [
        row | predictions[row["row_id"]] for row in plain.vectors(learning_dir, "test")
    ]
    assert compute_accuracy(scored_rows) >= 0.75

    n_valid = len(predictions) + len(plain.vectors(learning_dir, "train", "validation"))
    n_assigned = sum(
        row["set_name"] is not None
        for row in plain.table(learning_dir, "feature_vectors")
    )
    assert len(collect_rows(f"{output}/quarantine")) == n_assigned - n_valid
    assert len(collect_rows(f"{output}/scores")) == 4
    assert {"best_settings.json", "history", "model"} <= {
        path.name for path in Path(output).iterdir()
    }


def test_early_stopping_restores_best_weights(spark, data_dir, output):
    net = ReferenceNetwork.stored(data_dir)["relu_deep"]
    losses = []
    layers_by_epoch = []
    train = load_train_set(data_dir)
    validation = plain.to_matrices(plain.vectors(data_dir, "validation"))
    m, v = ([np.zeros_like(layer) for layer in net.layers] for _ in range(2))
    while not losses or len(losses) < min(np.argmin(losses) + 4, 200):
        net.train(*train, [0.03], "adam", len(losses), m, v)
        losses.append(ReferenceNetwork(net.layers, net.activation).loss(*validation))
        layers_by_epoch.append(list(net.layers))
    best = int(np.argmin(losses))
    summary = {
        "best_epoch": best,
        "last_epoch": len(losses) - 1,
        "validation_loss": losses[best],
    }
    expected = [
        row | summary
        for row in plain.layers_to_rows("", layers_by_epoch[best], "weight")
    ]
    weights_df = training.train_early_stopping(spark, data_dir, output)
    assert_same_rows(
        weights_df.selectExpr("'' AS model_name", "*"), expected, tolerance=1e-6
    )
    history = collect_rows(f"{output}/history")
    assert [row["validation_loss"] for row in history] == pytest.approx(losses)

"""Load networks stored as rows in shared tables rather than in per-model directories."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formlearn.models.network import NetworkModel, to_weight_vectors
from formlearn.session import fetch, run_concurrently
from formlearn.training.descent import TrainingState

_SETTINGS = ("num_hidden_layers", "hidden_size", "activation", "regularization")


def load_networks(
    networks: DataFrame, weights: DataFrame, n_features: int, classes: Sequence
) -> dict[str, NetworkModel]:
    """Build a model with a fresh training state from each row of a settings table.

    Raises `ValueError` if a network's weights do not exactly match its configured architecture.
    """
    settings_table, weights_table = _fetch_tables(networks, weights)
    return {
        row["model_name"]: _build_model(row, weights_table, n_features, classes)
        for row in settings_table.sort_by("model_name").to_pylist()
    }


def load_checkpoint(
    network: DataFrame,
    weights: DataFrame,
    moments: DataFrame,
    n_features: int,
    classes: Sequence,
) -> NetworkModel:
    """Restore a full-batch training run from its settings row, weights and optimizer moments."""
    settings_table, weights_table, moments_table = _fetch_tables(
        network, weights, moments
    )
    [row] = settings_table.to_pylist()
    model = _build_model(row, weights_table, n_features, classes)
    if n_epochs := row["epochs_done"]:
        vectors = to_weight_vectors(
            _filter_by_model(moments_table, row["model_name"]), model.sizes
        )
        model.progress = TrainingState(
            epochs_done=n_epochs, n_updates=n_epochs, moments=vectors
        )
    return model


def _build_model(
    row: dict, weights: pa.Table, n_features: int, classes: Sequence
) -> NetworkModel:
    settings = {name: row[name] for name in _SETTINGS}
    model_weights = _filter_by_model(weights, row["model_name"])
    return NetworkModel(
        model_weights, n_features=n_features, classes=list(classes), **settings
    )


def _filter_by_model(table: pa.Table, model_name: str) -> pa.Table:
    return table.filter(pc.equal(table["model_name"], model_name)).drop_columns(
        "model_name"
    )


def _fetch_tables(*tables: DataFrame) -> list[pa.Table]:
    return run_concurrently(
        tables[0].sparkSession, (partial(fetch, t, "weights") for t in tables)
    )

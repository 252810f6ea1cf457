"""Dense softmax network model: scoring and tabular serialization of weights and optimizer state."""

from collections.abc import Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from formlearn.functions.vectors import top_class
from formlearn.models.stage import Setting, Stage
from formlearn.operators.networks import class_probabilities
from formlearn.sources.storage import create_small_table
from formlearn.training.descent import TrainingState, HistoryEntry
from formlearn.training.network import Network, initialize_weights, weight_coordinates

COORDINATES = ("layer", "i", "j")
HISTORY_SCHEMA = "epoch int, learning_rate double, loss double"


class NetworkStage(Stage):
    """Network settings shared by the model and its estimators."""

    num_hidden_layers = Setting(
        "hidden layers; 0 gives multinomial logistic regression", 0
    )
    hidden_size = Setting("units in each hidden layer", 32)
    activation = Setting("sigmoid, tanh, relu or leaky_relu", "relu")
    leak = Setting("the slope of leaky_relu below zero", 0.01)
    regularization = Setting(
        "strength of the L2 penalty on all weights but the biases", 0.0
    )
    classes = Setting("the class of each output; if None, outputs are numbered from 0")
    features_col = Setting("the input vectors", "features")
    probability_col = Setting("the column of class probabilities to add", "probability")
    prediction_col = Setting("the column of most probable classes to add", "prediction")

    def network_settings(self) -> dict[str, Any]:
        """Return the values of only the settings declared on `NetworkStage`."""
        settings = vars(self.settings)
        return {
            name: settings[name] for name in settings if hasattr(NetworkStage, name)
        }


class NetworkModel(NetworkStage, Model):
    """Add class probabilities and a prediction to every row, without a shuffle.

    Both are null if the feature vector has the wrong length or contains a non-finite value.
    """

    n_features = Setting("the length of the input vectors")

    def __init__(
        self,
        weights: np.ndarray | pa.Table,
        progress: TrainingState | None = None,
        **settings: Any,
    ):
        """Initialize from a flat weight vector or a weight table validated against the settings."""
        super().__init__(**settings)
        self.progress = progress or TrainingState()
        if isinstance(weights, pa.Table):
            vectors = to_weight_vectors(weights, self.sizes)
            weights = vectors.pop("weight")
            self.progress.moments |= vectors
        self.weights = weights

    @classmethod
    def untrained(cls, seed: int = 0, **settings: Any) -> "NetworkModel":
        """Create a model with freshly initialized weights."""
        model = cls(np.empty(0), **settings)
        model.weights = initialize_weights(model.sizes, seed)
        return model

    @property
    def sizes(self) -> tuple[int, ...]:
        """The number of units in each layer, from input to output."""
        s = self.settings
        return (s.n_features, *[s.hidden_size] * s.num_hidden_layers, len(s.classes))

    @property
    def network(self) -> Network:
        """The underlying `Network` used for computation in Spark tasks."""
        s = self.settings
        return Network(self.sizes, self.weights, s.activation, s.leak, s.regularization)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per (`layer`, `i`, `j`) with its `weight` and any optimizer moments."""
        vectors = {"weight": self.weights, **self.progress.moments}
        fields = [f"{name} int" for name in COORDINATES] + [
            f"{name} double" for name in vectors
        ]
        return create_small_table(
            spark, weight_coordinates(self.sizes) | vectors, ", ".join(fields)
        )

    def epoch_history(self) -> list[dict]:
        """Return the `learning_rate` and mean `loss`, weighted by batch size, for each `epoch`."""
        epochs = [
            list(steps)
            for _, steps in groupby(self.progress.history, lambda s: s.epoch)
        ]
        return [
            {
                "epoch": steps[0].epoch,
                "learning_rate": steps[0].learning_rate,
                "loss": _mean_loss(steps),
            }
            for steps in epochs
        ]

    def history(self, spark: SparkSession) -> DataFrame:
        """Return `epoch_history` as a DataFrame."""
        return create_small_table(spark, self.epoch_history(), HISTORY_SCHEMA)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        probabilities = class_probabilities(s.features_col, self.network)
        scored_df = dataset.withColumn(s.probability_col, probabilities)
        return scored_df.withColumn(
            s.prediction_col, top_class(s.probability_col, s.classes)
        )

    def _tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {"weights": self.weight_table(spark)}

    def _facts(self) -> dict[str, Any]:
        return {
            name: value
            for name, value in vars(self.progress).items()
            if name != "moments"
        }

    @classmethod
    def _restore(
        cls, settings: dict, tables: dict[str, DataFrame], state: dict
    ) -> "NetworkModel":
        progress = TrainingState(
            **state | {"history": [HistoryEntry(*entry) for entry in state["history"]]}
        )
        return cls(tables["weights"].toArrow(), progress, **settings)


def to_weight_vectors(table: pa.Table, sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Convert each value column of a table keyed by (`layer`, `i`, `j`) to a flat vector.

    Each column must have exactly one finite value per weight for the given layer sizes.
    """
    table = table.sort_by([(name, "ascending") for name in COORDINATES])
    expected = weight_coordinates(sizes)
    if not all(
        np.array_equal(table[name].to_numpy(), expected[name]) for name in COORDINATES
    ):
        raise ValueError(
            f"The {len(table)} stored rows don't match the {len(expected['i'])} weights "
            f"of a network with layers of sizes {sizes}"
        )
    vectors = {
        name: np.array(table[name], float)
        for name in table.drop_columns(COORDINATES).column_names
    }
    if not all(np.isfinite(vector).all() for vector in vectors.values()):
        raise ValueError(
            f"The stored {' and '.join(vectors)} values are not all finite"
        )
    return vectors


def _mean_loss(steps: Sequence[HistoryEntry]) -> float:
    n_rows = sum(step.n for step in steps)
    return sum(step.loss * (step.n / n_rows) for step in steps)

"""Linear softmax classifier with per-word weights stored in a distributed table.

It is trained as a network with no hidden layers, using a `WordLayer` for the word weights.
"""

from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    lit,
)

from formlearn.functions.vectors import constant_array, one_hot, softmax, top_class
from formlearn.models.encoders import class_counts
from formlearn.models.stage import Setting, Stage
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.sources.storage import create_small_table
from formlearn.training.descent import TrainingState, TrainingRun
from formlearn.training.network import Network
from formlearn.training.optimizers import Momentum
from formlearn.training.word_layer import WordLayer

# The empty string is added to every row's words, so its weights act as the biases.
BIAS_WORD = ""

_BLOCK_ROWS = 20_000
_WEIGHT_SCHEMA = "word string, weights array<double>"


class _WordStage(Stage):
    words_col = Setting("each row's words; a word counts once", "words")
    id_col = Setting(
        "identifies a row to predict; rows with equal ids must be copies", "row_id"
    )
    probability_col = Setting("the column of class probabilities to add", "probability")
    prediction_col = Setting("the column of most probable classes to add", "prediction")

    def _words(self) -> Column:
        words = array_compact(coalesce(self.settings.words_col, array()))
        return array_union(words, lit([BIAS_WORD]))


class WordSoftmax(_WordStage, Estimator):
    """Minimise L2-regularised mean cross-entropy by full-batch gradient descent with momentum."""

    label_col = Setting("the labels", "label")
    n_epochs = Setting("the number of updates", 20)
    learning_rate = Setting("the rate of every update", 0.5)
    momentum = Setting("the part of the velocity that an update keeps", 0.9)
    regularization = Setting(
        "strength of the L2 penalty on all weights but the biases", 0.001
    )

    def _fit(self, dataset: DataFrame) -> "WordSoftmaxModel":
        s = self.settings
        classes = list(class_counts(dataset, s.label_col))
        if not classes:
            raise ValueError("There are no training rows")
        # Network requires a dense input. It is always zero here, so only the biases contribute.
        layer_sizes = (1, len(classes))
        initial_weights = np.zeros(2 * len(classes))
        network = Network(layer_sizes, initial_weights, regularization=s.regularization)
        run = TrainingRun(
            network,
            TrainingState(),
            Momentum(s.momentum),
            [s.learning_rate] * s.n_epochs,
        )
        with WordLayer(
            self._examples(dataset, classes), run, block_rows=_BLOCK_ROWS
        ) as layer:
            while not run.finished:
                layer.descend()
            weights = layer.table().select("word", "weights")
        biases = {"word": [BIAS_WORD], "weights": [network.weights[: len(classes)]]}
        weights = weights.union(
            create_small_table(dataset.sparkSession, biases, _WEIGHT_SCHEMA)
        )
        losses = [step.loss for step in run.progress.history]
        shared = {
            name: value for name, value in vars(s).items() if hasattr(_WordStage, name)
        }
        return WordSoftmaxModel(weights, classes=classes, losses=losses, **shared)

    def _examples(self, dataset: DataFrame, classes: list) -> DataFrame:
        label = col(self.settings.label_col)
        class_index = (array_position(constant_array(classes), label) - 1).cast("int")
        return dataset.filter(label.isNotNull()).select(
            lit([0.0]).alias("features"),
            one_hot(class_index, len(classes)).alias("target"),
            array_remove(self._words(), BIAS_WORD).alias("words"),
        )


class WordSoftmaxModel(_WordStage, Model):
    """Add class probabilities and a prediction. `weights` has columns `word` and `weights`."""

    classes = Setting("the classes, in the order of the weights", ())
    losses = Setting("the loss before each update", ())

    def __init__(self, weights: DataFrame, **settings: Any):
        super().__init__(**settings)
        self.weights = weights

    def _tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {"weights": self.weights}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        distinct_df = dataset.select(s.id_col, self._words().alias("words")).distinct()
        words_df = distinct_df.select(s.id_col, explode("words").alias("word"))
        logits = array(*(expr(f"sum(weights[{i}])") for i in range(len(s.classes))))
        joined_df = lookup_join(
            words_df, SizedTable.of_stored(self.weights), ["word"], "inner"
        )
        probabilities_df = joined_df.groupBy(s.id_col).agg(
            softmax(logits).alias(s.probability_col)
        )
        scored_df = lookup_join(dataset, probabilities_df, [s.id_col])
        return scored_df.withColumn(
            s.prediction_col, top_class(s.probability_col, s.classes)
        )

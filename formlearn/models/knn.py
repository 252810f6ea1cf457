"""The k-nearest-neighbour classifier."""

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    isnull,
    lit,
    raise_error,
    size,
)

from formlearn.models.encoders import class_counts
from formlearn.models.stage import Setting, Stage
from formlearn.operators.joins import SizedTable
from formlearn.operators.neighbours.search import (
    NeighbourSearch,
    SearchSpec,
    compact_examples,
)
from formlearn.operators.neighbours.voting import (
    majority_label,
    require_k_examples,
    vote_shares,
)
from formlearn.session import run_concurrently


class _KnnStage(Stage):
    k = Setting("the number of neighbours that vote", 3)
    effort = Setting(
        "None searches exactly; a number sets the effort of the approximate search"
    )
    features_col = Setting("the vectors", "features")
    label_col = Setting("the labels, as strings or integers", "label")
    tie_break = Setting(
        "columns that identify an example and order equal distances", ("row_id",)
    )
    prediction_col = Setting("the column to add", "prediction")
    probability_col = Setting(
        "if set, a column for each class's share of the neighbours"
    )
    votes_col = Setting(
        "if set, a column for the number of neighbours with the predicted label"
    )
    fallback_col = Setting("if set, a column that says whether the row had no vector")

    def _spec(self) -> SearchSpec:
        s = self.settings
        return SearchSpec(
            s.k, s.features_col, s.tie_break, carry=(s.label_col,), effort=s.effort
        )


class KnnClassifier(_KnnStage, Estimator):
    """Fit a k-NN model that stores only the first k examples per distinct feature vector.

    Further duplicates can never be neighbours, so predictions match those from the full training
    set, while model size grows only with the number of distinct vectors.
    """

    count_alike = Setting(
        "whether examples get `n_alike`, the rows that share their vector", False
    )

    def _fit(self, dataset: DataFrame) -> "KnnModel":
        settings = vars(self.settings)
        examples = compact_examples(dataset, self._spec())
        if settings.pop("count_alike"):
            vector_counts_df = dataset.groupBy(settings["features_col"]).agg(
                count("*").alias("n_alike")
            )
            examples = examples.join(vector_counts_df, settings["features_col"], "left")
        sized_table, counts = run_concurrently(
            dataset.sparkSession,
            [
                lambda: SizedTable.compute(
                    _require_non_null_features(examples, settings["features_col"])
                ),
                lambda: class_counts(dataset, settings["label_col"]),
            ],
        )
        majority_class = max(counts, key=counts.get, default=None)
        return KnnModel(
            sized_table, classes=list(counts), fallback_label=majority_class, **settings
        )


class KnnModel(_KnnStage, Model):
    """Predict by unweighted majority vote; ties resolve to the smallest label.

    Every row gets a prediction: rows with null features fall back to the most frequent training
    label, with null scores. Predicting with fewer than k examples raises an error.

    An approximate model is saved with its index to avoid rebuilding it after loading.
    Its `effort` can be changed at any time.
    """

    classes = Setting(
        "the training labels in ascending order, which is that of the scores", ()
    )
    fallback_label = Setting("the prediction for a row without a vector")

    def __init__(
        self,
        examples: DataFrame | SizedTable,
        index: DataFrame | None = None,
        **settings: Any
    ):
        super().__init__(**settings)
        sized_table = (
            examples
            if isinstance(examples, SizedTable)
            else SizedTable.of_stored(examples)
        )
        self.search = NeighbourSearch(sized_table, self._spec(), index)

    @property
    def examples(self) -> DataFrame:
        """The training examples stored in the model."""
        return self.search.examples.rows

    def _tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        index = self.search.index
        return {"examples": self.examples} | ({} if index is None else {"index": index})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        if s.effort != self.search.spec.effort:
            self.search = self.search.with_effort(s.effort)
        if self._spec() != self.search.spec:
            raise ValueError(
                "k and the input columns are fixed by fitting; fit a new model"
            )
        labels = col("neighbours")[s.label_col]
        prediction = majority_label(labels)
        out_cols = [prediction.alias(s.prediction_col)]
        if s.probability_col:
            out_cols.append(vote_shares(s.classes, labels).alias(s.probability_col))
        if s.votes_col:
            out_cols.append(
                (s.k - size(array_remove(labels, prediction))).alias(s.votes_col)
            )
        fallback_cols = {
            s.prediction_col: coalesce(s.prediction_col, lit(s.fallback_label))
        }
        if s.fallback_col:
            fallback_cols[s.fallback_col] = isnull(s.features_col)
        search = require_k_examples(self.search)
        return search.annotate(dataset, *out_cols).withColumns(fallback_cols)


def _require_non_null_features(examples: DataFrame, features_col: str) -> DataFrame:
    error_expr = raise_error(
        "A training row has no features; leave out unreadable ratings first"
    )
    return examples.withColumn(features_col, coalesce(features_col, error_expr))

"""Baseline classifiers for benchmarking models, and a wrapper for user-defined predictors."""

import secrets
from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, get, lit, pmod, struct, xxhash64

from formlearn.models.stage import Setting, Stage


class RandomClassifier(Stage, Transformer):
    """Predict a class uniformly at random.

    The class is chosen by hashing the seed and the row's key, so predictions are deterministic
    regardless of partitioning or task retries.
    """

    classes = Setting("the classes to choose from", ())
    key_cols = Setting("columns that identify a row", ("row_id",))
    seed = Setting("the seed; if None, one is drawn and kept")
    prediction_col = Setting("the column to add", "prediction")

    def __init__(self, seed: int | None = None, **settings: Any):
        super().__init__(
            seed=secrets.randbits(63) if seed is None else seed, **settings
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        class_idx = pmod(
            xxhash64(lit(s.seed).cast("bigint"), *s.key_cols), len(s.classes)
        )
        return dataset.withColumn(
            s.prediction_col, get(lit(list(s.classes)), class_idx.cast("int"))
        )


class MajorityClassifier(Stage, Estimator):
    """Learn the most frequent label, breaking ties by the smallest label."""

    label_col = Setting("the labels", "label")
    prediction_col = Setting("the column to add", "prediction")

    def _fit(self, dataset: DataFrame) -> "ConstantModel":
        s = self.settings
        return ConstantModel(
            label=most_frequent_label(dataset, s.label_col),
            prediction_col=s.prediction_col,
        )


class ConstantModel(Stage, Model):
    """Predict the same label for every row."""

    label = Setting("the label")
    prediction_col = Setting("the column to add", "prediction")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.settings.prediction_col, lit(self.settings.label)
        )


class FunctionPredictor(Transformer):
    """Add a `prediction` column by running a user-defined function on the executors.

    The function receives a batch of rows as a pandas DataFrame and returns one label per row.
    Null labels or a wrong label count fail the job instead of misaligning predictions.
    """

    def __init__(
        self,
        predict: Callable[[pd.DataFrame], Sequence[str]],
        input_cols: Sequence[str] = (),
    ):
        super().__init__()
        self._predict = predict
        self._input_cols = input_cols

    @classmethod
    def per_row(
        cls, predict: Callable[[dict], str], input_cols: Sequence[str] = ()
    ) -> "FunctionPredictor":
        """Wrap a function that labels one row, passed as a dict. Slower than batch prediction."""
        return cls(lambda pdf: list(map(predict, pdf.to_dict("records"))), input_cols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self._predict

        def predict_and_validate(batch: pa.Array) -> pa.Array:
            pdf = pa.RecordBatch.from_struct_array(batch).to_pandas(
                integer_object_nulls=True
            )
            labels = pa.array(predict(pdf), pa.string(), from_pandas=True)
            if len(labels) != len(batch) or labels.null_count:
                n_non_null = len(labels) - labels.null_count
                raise ValueError(
                    f"The predictor gave {n_non_null} labels for {len(batch)} rows"
                )
            return labels

        inputs = struct(*(self._input_cols or ["*"]))
        return dataset.withColumn(
            "prediction", arrow_udf(predict_and_validate, "string")(inputs)
        )


def most_frequent_label(dataset: DataFrame, label_col: str) -> Any:
    """Return the most frequent label (the smallest on a tie), or None if the dataset is empty."""
    top_row = (
        dataset.groupBy(label_col).count().orderBy(desc("count"), label_col).first()
    )
    return top_row[label_col] if top_row else None

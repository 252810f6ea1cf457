"""Jobs for k-NN model export, scoring, evaluation and refitting."""

from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first, lit

from formlearn.form import SCORING_COLUMNS
from formlearn.models.encoders import AnswerEncoder
from formlearn.models.knn import KnnClassifier, KnnModel
from formlearn.operators.evaluation import accuracy, precision_recall
from formlearn.operators.labels import current_labels, latest_report
from formlearn.operators.neighbours.voting import (
    require_k_examples,
    count_by,
    predict_on_counts,
)
from formlearn.plans.inputs import (
    answer_encoder,
    load_baseline_split,
    encode_responses,
    filter_usable_responses,
)
from formlearn.session import run_concurrently
from formlearn.sources.batches import BatchFolder, UpsertTable
from formlearn.sources.storage import materialize, resolve_output_folder, write_table
from formlearn.sources.tables import read_table

# `origin` is "added" or "original"; it also breaks distance ties, with "added" first.
_TRAINING_SCHEMA = "row_id bigint, origin string, features array<bigint>, label string, labelled_at timestamp_ntz"


def fit_on_responses(
    spark: SparkSession,
    data_dir: str,
    encoder: AnswerEncoder | None = None,
    **settings: Any,
) -> PipelineModel:
    """Fit a k-NN model on all usable labelled responses; return it in a pipeline with its encoder."""
    encoder = encoder or answer_encoder()
    examples = encode_responses(read_table(spark, data_dir, "responses"), encoder)
    classifier = KnnClassifier(fallback_col="fallback", **settings)
    return PipelineModel([encoder, classifier.fit(examples.rows)])


def knn_compact_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a compact model that predicts exactly like the full one, and return its examples."""
    model_path = f"{resolve_output_folder(spark, output)}/model"
    encoder = answer_encoder(value_type="double")
    fit_on_responses(spark, data_dir, encoder, count_alike=True).save(model_path)
    _, model = PipelineModel.load(model_path).stages
    return model.examples.select("row_id", "features", "label", "n_alike")


def knn_score_new_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, and write one prediction for every new response.

    A response without valid ratings gets the most frequent label and is flagged as `fallback`.
    """
    output = resolve_output_folder(spark, output)
    fit_on_responses(spark, data_dir).save(f"{output}/model")
    encoder, model = PipelineModel.load(f"{output}/model").stages
    encoded = encoder.transform(_read_new_answers(spark, data_dir)).select(
        "row_id", "features"
    )
    predictions = model.transform(materialize(encoded))
    return write_table(
        predictions.select("row_id", "prediction", "fallback"), f"{output}/predictions"
    )


def grade_new_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on new responses against late-arriving labels."""
    predictions = fit_on_responses(spark, data_dir).transform(
        _read_new_answers(spark, data_dir)
    )
    labels = current_labels(read_table(spark, data_dir, "late_labels"))
    labelled_predictions = (
        predictions.select("row_id", "prediction").distinct().join(labels, "row_id")
    )
    return precision_recall(labelled_predictions)


def merge_examples(spark: SparkSession, folder: str, examples: DataFrame) -> DataFrame:
    """Upsert examples into a stored training table and return the full table.

    A later label replaces an earlier one, and the merge is idempotent.
    """

    def deduplicate_examples(df: DataFrame) -> DataFrame:
        merged = df.groupBy("row_id", "origin").agg(
            first("features").alias("features"), latest_report().alias("latest")
        )
        return merged.select("row_id", "origin", "features", "latest.*")

    table = UpsertTable(
        BatchFolder(spark, folder), "examples", _TRAINING_SCHEMA, deduplicate_examples
    )
    with table.batches.commit() as batch:
        table.upsert(examples, batch)
    return table.read()


def knn_refit_with_late_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add newly labelled responses to the training table, refit, and compare test accuracy.

    The job can be rerun on the same output; each run saves its model as a new batch of `models`.
    """
    output = resolve_output_folder(spark, output)
    split = load_baseline_split(spark, data_dir)
    original_train = split.train.withColumn("origin", lit("original"))
    examples = _load_newly_labelled_examples(spark, data_dir).unionByName(
        original_train, allowMissingColumns=True
    )
    merged_train = merge_examples(spark, f"{output}/training", examples)
    test_counts = count_by(split.test, "features", "label")

    def fit_and_predict(name: str, train: DataFrame) -> tuple[KnnModel, DataFrame]:
        model = KnnClassifier(
            tie_break=("origin", "row_id"), fallback_col="fallback"
        ).fit(train)
        predictions = predict_on_counts(test_counts, require_k_examples(model.search))
        metadata_cols = {
            "model": lit(name),
            "n_examples": lit(train.count()).cast("bigint"),
        }
        return model, predictions.withColumns(metadata_cols)

    fit_tasks = [
        partial(fit_and_predict, "before", original_train),
        partial(fit_and_predict, "after", merged_train),
    ]
    (_, predictions_before), (refitted_model, predictions_after) = run_concurrently(
        spark, fit_tasks
    )
    with BatchFolder(spark, f"{output}/models").commit() as batch:
        PipelineModel([answer_encoder(), refitted_model]).save(batch.folder)
    return accuracy(
        predictions_before.union(predictions_after), ["model", "n_examples"], weight="n"
    )


def _load_newly_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and deduplicate the usable new responses, then join them to their latest labels."""
    usable_responses = filter_usable_responses(
        read_table(spark, data_dir, "new_responses")
    )
    encoded = (
        answer_encoder()
        .transform(usable_responses)
        .selectExpr("row_id", "'added' origin", "features")
    )
    labels = current_labels(read_table(spark, data_dir, "late_labels"))
    return encoded.distinct().join(labels, "row_id")


def _read_new_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_responses").select(
        "row_id", *SCORING_COLUMNS
    )

"""Streaming inference jobs that score rows as they arrive."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formlearn.form import SCORING_COLUMNS
from formlearn.plans.inputs import has_valid_features, load_stored_network
from formlearn.plans.scoring import fit_on_responses
from formlearn.sources.batches import Batch, BatchFolder, UpsertTable, write_once
from formlearn.sources.storage import resolve_output_folder, write_tables
from formlearn.sources.tables import stream_table
from formlearn.streaming.sink import run_stream


def load_or_fit_model(spark: SparkSession, data_dir: str, output: str) -> PipelineModel:
    """Load the stream's nearest-neighbour model, fitting and saving it on the first run."""
    folder = f"{output}/model"
    write_once(
        spark,
        folder,
        lambda temp_path: fit_on_responses(spark, data_dir).save(temp_path),
    )
    return PipelineModel.load(folder)


def stream_knn_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score new responses as they arrive, deduplicating to one prediction per response."""
    store = BatchFolder(spark, resolve_output_folder(spark, output))
    model = load_or_fit_model(spark, data_dir, store.folder)
    # The model is fixed and redelivered responses are identical, so `distinct` is sufficient.
    schema = "row_id bigint, prediction string, fallback boolean"
    predictions = UpsertTable(store, "predictions", schema, merge=DataFrame.distinct)

    def upsert_predictions(responses: DataFrame, batch: Batch) -> None:
        scored = model.transform(responses)
        predictions.upsert(scored.select("row_id", "prediction", "fallback"), batch)

    stream = stream_table(spark, data_dir, "new_responses").select(
        "row_id", *SCORING_COLUMNS
    )
    run_stream(stream, store, upsert_predictions, poll_seconds)
    return predictions.read()


def stream_network_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_seconds: int | None = None,
    model_name: str = "relu_wide",
) -> DataFrame:
    """Score incoming feature rows with a stored network and quarantine malformed rows."""
    store = BatchFolder(spark, resolve_output_folder(spark, output))
    model = load_stored_network(spark, data_dir, model_name)

    def append_predictions(batch_df: DataFrame, batch: Batch) -> None:
        scored = model.transform(batch_df.filter(has_valid_features()))
        predictions = scored.selectExpr(
            "row_id", "prediction", "array_max(probability) confidence"
        )
        malformed = batch_df.filter(~has_valid_features()).withColumn(
            "reason", lit("malformed_features")
        )
        write_tables(batch.folder, predictions=predictions, quarantine=malformed)

    stream = stream_table(spark, data_dir, "feature_vectors").select(
        "row_id", "features"
    )
    run_stream(stream, store, append_predictions, poll_seconds)
    return store.read(
        "predictions", "row_id bigint, prediction string, confidence double"
    )

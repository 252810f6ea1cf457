"""Online training of a neural network on a stream of labelled rows."""

from pyspark.sql import DataFrame, SparkSession

from formlearn.models.network import NetworkModel
from formlearn.models.trainers import NetworkClassifier
from formlearn.plans.inputs import (
    select_scorable_rows,
    select_labelled_rows,
    load_stored_network,
)
from formlearn.sources.batches import Batch, BatchFolder
from formlearn.sources.storage import resolve_output_folder
from formlearn.sources.tables import read_table, stream_table
from formlearn.streaming.sink import run_stream


def train_online(
    stream: DataFrame,
    start: NetworkModel,
    output: str,
    poll_seconds: int | None = None,
    epochs_per_batch: int = 2,
) -> NetworkModel:
    """Train on the "train" rows of each micro-batch of features and return the latest model.

    Weights and Adam moments are committed after every batch, so each batch is applied exactly
    once across restarts.
    """
    store = BatchFolder(stream.sparkSession, output)
    committed_batches = store.committed()
    model = (
        NetworkModel.load(store.path(committed_batches[-1]))
        if committed_batches
        else start
    )

    def train_on_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal model
        if not batch_df.isEmpty():
            model = NetworkClassifier.continuing(
                model,
                optimizer="adam",
                learning_rate=0.01,
                n_epochs=model.progress.epochs_done + epochs_per_batch,
                batch_size=16,
                max_gradient_norm=1.0,
            ).fit(batch_df)
        model.save(batch.folder)

    examples = select_labelled_rows(stream, "train").select(
        "row_id", "features", "target"
    )
    run_stream(examples, store, train_on_batch, poll_seconds)
    return model


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_seconds: int | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Train the wide ReLU network on a stream of feature rows, then score the test set.

    `arrivals` defaults to a file stream over the `feature_vectors` table.
    """
    stream = (
        stream_table(spark, data_dir, "feature_vectors")
        if arrivals is None
        else arrivals
    )
    initial_model = load_stored_network(spark, data_dir, "relu_wide")
    model = train_online(
        stream, initial_model, resolve_output_folder(spark, output), poll_seconds
    )
    test_df = select_scorable_rows(
        read_table(spark, data_dir, "feature_vectors"), "test"
    )
    return model.transform(test_df).select("row_id", "prediction")

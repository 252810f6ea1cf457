"""Jobs that apply the stored networks to the feature table without retraining."""

from pyspark.sql import DataFrame, SparkSession

from formlearn.form import CLASSES
from formlearn.functions.vectors import top_class
from formlearn.operators.networks import (
    class_probabilities,
    evaluate_networks,
    loss_gradients,
    unit_activity,
)
from formlearn.plans.inputs import (
    has_valid_features,
    has_valid_target,
    select_scorable_rows,
    select_labelled_rows,
    load_stored_networks,
)
from formlearn.session import ensure_parallelism
from formlearn.sources.storage import resolve_output_folder, write_table
from formlearn.sources.tables import read_table
from formlearn.training.network import Network


def network_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each network's probabilities and prediction per row, or nulls for malformed rows."""
    networks = _load_networks(spark, data_dir)
    probability_cols = (
        class_probabilities("features", networks[name]).alias(name) for name in networks
    )
    scores = (
        ensure_parallelism(read_table(spark, data_dir, "feature_vectors"))
        .select("row_id", *probability_cols)
        .unpivot("row_id", None, "model_name", "probability")
        .select("model_name", "row_id", "probability")
        .withColumn("prediction", top_class("probability", CLASSES))
    )
    return write_table(scores, f"{resolve_output_folder(spark, output)}/scores")


def network_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loss and accuracy of each network per `set_name`."""
    examples = read_table(spark, data_dir, "feature_vectors").filter(
        has_valid_features() & has_valid_target()
    )
    return evaluate_networks(
        ensure_parallelism(examples), _load_networks(spark, data_dir), by=["set_name"]
    )


def network_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss gradient of every network over the whole training set."""
    train = select_labelled_rows(
        read_table(spark, data_dir, "feature_vectors"), "train"
    )
    if train.isEmpty():
        raise ValueError("There are no training rows")
    return loss_gradients(ensure_parallelism(train), _load_networks(spark, data_dir))


def hidden_unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead or saturated hidden units from activations and derivatives on the training set."""
    train = select_scorable_rows(
        read_table(spark, data_dir, "feature_vectors"), "train"
    )
    return unit_activity(ensure_parallelism(train), _load_networks(spark, data_dir))


def _load_networks(spark: SparkSession, data_dir: str) -> dict[str, Network]:
    return {
        name: model.network
        for name, model in load_stored_networks(spark, data_dir).items()
    }

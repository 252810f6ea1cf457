"""Jobs that train networks on the "train" split of the feature table.

Unless stated otherwise, a job saves the trained `model` and its `history`, and returns the history:
the learning rate and pre-update loss of each epoch.
"""

import math
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formlearn.form import CLASSES
from formlearn.models.catalog import load_checkpoint
from formlearn.models.network import COORDINATES, HISTORY_SCHEMA, NetworkModel
from formlearn.models.trainers import NetworkClassifier, SoftmaxRegression, fit_networks
from formlearn.plans.inputs import (
    select_labelled_rows,
    load_stored_network,
    load_stored_networks,
)
from formlearn.session import run_concurrently
from formlearn.sources.batches import write_once
from formlearn.sources.storage import (
    resolve_output_folder,
    create_small_table,
    write_table,
)
from formlearn.sources.tables import FEATURE_SIZE, read_table
from formlearn.training.lbfgs import NotConvergedError
from formlearn.training.optimizers import OPTIMIZERS

# Learning rate schedules compared by `train_schedules`, scaled down for a ten-epoch run.
COMPARED_SCHEDULES = (
    {"name": "constant", "initial": 0.1},
    {"name": "step", "initial": 0.1, "every": 3},
    {"name": "exponential", "initial": 0.1},
    {"name": "cosine", "initial": 0.1, "final": 0.01},
    {"name": "polynomial", "initial": 0.1, "final": 0.01},
    {"name": "warmup_cosine", "initial": 0.1, "final": 0.01, "warmup": 2},
)


def train_stored_network(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    output: str | None = None,
    **settings: Any,
) -> DataFrame:
    """Continue training a stored network, passing `settings` to `NetworkClassifier`."""
    initial_model = load_stored_network(spark, data_dir, model_name)
    classifier = NetworkClassifier.continuing(initial_model, **settings)
    return _save_model_and_history(
        spark, classifier.fit(_read_training_rows(spark, data_dir)), output
    )


def train_sgd(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the linear model for ten epochs of plain gradient descent."""
    return train_stored_network(spark, data_dir, "linear", output, learning_rate=0.01)


def train_momentum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the sigmoid network for ten epochs with momentum and exponential learning rate decay."""
    schedule = {"name": "exponential", "initial": 0.03}
    return train_stored_network(
        spark,
        data_dir,
        "sigmoid_small",
        output,
        optimizer="momentum",
        learning_rate=schedule,
    )


def train_adam(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the deep ReLU network for ten epochs with Adam at its default settings."""
    return train_stored_network(spark, data_dir, "relu_deep", output, optimizer="adam")


def train_rmsprop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the deep leaky-ReLU network for ten epochs with RMSprop at its default settings."""
    return train_stored_network(
        spark, data_dir, "leaky_deep", output, optimizer="rmsprop"
    )


def train_schedules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the linear model with all six schedules in shared data passes; write `histories`."""
    classifier = NetworkClassifier.continuing(
        load_stored_network(spark, data_dir, "linear")
    )
    param_maps = {
        schedule["name"]: {classifier.learning_rate: schedule}
        for schedule in COMPARED_SCHEDULES
    }
    return _compare_variants(
        classifier, _read_training_rows(spark, data_dir), "schedule", param_maps, output
    )


def train_optimizers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = "relu_deep",
    learning_rate: float = 0.01,
) -> DataFrame:
    """Train one network with all four optimizers in shared data passes; write `histories`."""
    initial_model = load_stored_network(spark, data_dir, model_name)
    classifier = NetworkClassifier.continuing(
        initial_model, learning_rate=learning_rate
    )
    param_maps = {name: {classifier.optimizer: name} for name in OPTIMIZERS}
    return _compare_variants(
        classifier,
        _read_training_rows(spark, data_dir),
        "optimizer",
        param_maps,
        output,
    )


def train_mini_batch(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Train the wide ReLU network on consecutive mini-batches and return the loss per batch."""
    train = _read_training_rows(spark, data_dir)
    classifier = NetworkClassifier.continuing(
        load_stored_network(spark, data_dir, "relu_wide"),
        learning_rate=0.01,
        n_epochs=3,
        batch_size=max(1, math.ceil(train.count() / n_batches)),
        batching="consecutive",
    )
    model = classifier.fit(train)
    _save_model_and_history(spark, model, output)
    steps = [step._asdict() | {"n": int(step.n)} for step in model.progress.history]
    return create_small_table(
        spark, steps, "epoch int, batch int, n bigint, loss double"
    )


def train_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = "tanh_small",
) -> DataFrame:
    """Resume an interrupted ten-epoch Adam run from its checkpointed weights and moments.

    Each epoch is committed to `epochs`. If the job is interrupted again, rerunning it with the
    same output resumes from the last completed epoch.
    """
    output = resolve_output_folder(spark, output)
    table_names = ("networks", "network_weights", "adam_moments")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    checkpoint_dfs = (table.filter(col("model_name") == model_name) for table in tables)
    classifier = NetworkClassifier.continuing(
        load_checkpoint(*checkpoint_dfs, FEATURE_SIZE, CLASSES),
        optimizer="adam",
        learning_rate={"name": "cosine", "initial": 0.01},
        progress_folder=f"{output}/epochs",
    )
    model = classifier.fit(_read_training_rows(spark, data_dir))
    write_once(spark, f"{output}/model", model.save)
    return model.history(spark)


def train_to_convergence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a regularized linear model to a max-norm gradient tolerance of 1e-5; return its weights.

    If training does not converge, only the history is written and `NotConvergedError` is raised.
    """
    output = resolve_output_folder(spark, output)
    regression = SoftmaxRegression(classes=CLASSES, regularization=0.01, tolerance=1e-5)
    try:
        model = regression.fit(_read_training_rows(spark, data_dir))
    except NotConvergedError as exc:
        history_rows = [step._asdict() for step in exc.progress.history]
        write_table(
            create_small_table(spark, history_rows, HISTORY_SCHEMA), f"{output}/history"
        )
        raise
    _save_model_and_history(spark, model, output)
    loss = lit(model.progress.history[-1].loss).alias("loss")
    return model.weight_table(spark).select("i", "j", "weight", loss)


def train_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience: int = 3,
    max_epochs: int = 200,
) -> DataFrame:
    """Train the deep ReLU network with Adam and early stopping on validation loss.

    Saves the best epoch's `model` and the training and validation loss `history`, and returns
    that model's weights.
    """
    output = resolve_output_folder(spark, output)
    classifier = NetworkClassifier.continuing(
        load_stored_network(spark, data_dir, "relu_deep"),
        optimizer="adam",
        learning_rate=0.03,
        n_epochs=max_epochs,
    )
    validation = select_labelled_rows(
        read_table(spark, data_dir, "feature_vectors"), "validation"
    )
    result = classifier.fit_early_stopping(
        _read_training_rows(spark, data_dir), validation, patience
    )
    result.model.save(f"{output}/model")
    history_df = create_small_table(
        spark, result.history, f"{HISTORY_SCHEMA}, validation_loss double"
    )
    write_table(history_df, f"{output}/history")
    return result.model.weight_table(spark).select(
        *COORDINATES,
        "weight",
        lit(result.best_epoch).alias("best_epoch"),
        lit(result.history[-1]["epoch"]).alias("last_epoch"),
        lit(result.history[result.best_epoch]["validation_loss"]).alias(
            "validation_loss"
        ),
    )


def network_train_save_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train all stored networks together for three epochs, save them and return reloaded weights."""
    output = resolve_output_folder(spark, output)
    networks = load_stored_networks(spark, data_dir)
    classifiers = [
        NetworkClassifier.continuing(m, learning_rate=0.1, n_epochs=3)
        for m in networks.values()
    ]
    models = fit_networks(classifiers, _read_training_rows(spark, data_dir))

    def save_and_load(name: str, model: NetworkModel) -> DataFrame:
        model.save(f"{output}/{name}")
        weights_df = NetworkModel.load(f"{output}/{name}").weight_table(spark)
        return weights_df.select(lit(name).alias("model_name"), "*")

    weight_dfs = run_concurrently(
        spark, (partial(save_and_load, *pair) for pair in zip(networks, models))
    )
    return reduce(DataFrame.unionByName, weight_dfs)


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_rows(read_table(spark, data_dir, "feature_vectors"), "train")


def _compare_variants(
    classifier: NetworkClassifier,
    train: DataFrame,
    variant_col: str,
    param_maps: dict[str, dict],
    output: str | None,
) -> DataFrame:
    spark = train.sparkSession
    models = dict(zip(param_maps, classifier.fit(train, list(param_maps.values()))))
    history_rows = [
        {variant_col: name, **row}
        for name in models
        for row in models[name].epoch_history()
    ]
    histories_df = create_small_table(
        spark, history_rows, f"{variant_col} string, {HISTORY_SCHEMA}"
    )
    return write_table(
        histories_df, f"{resolve_output_folder(spark, output)}/histories"
    )


def _save_model_and_history(
    spark: SparkSession, model: NetworkModel, output: str | None
) -> DataFrame:
    output, history_df = resolve_output_folder(spark, output), model.history(spark)
    run_concurrently(
        spark,
        [
            lambda: model.save(f"{output}/model"),
            lambda: write_table(history_df, f"{output}/history"),
        ],
    )
    return history_df

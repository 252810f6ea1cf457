"""Jobs that tune hyperparameters on the "validation" split of the feature table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from formlearn.form import CLASSES
from formlearn.functions.vectors import is_finite_vector, top_class
from formlearn.models.halving import successive_halving
from formlearn.models.network import HISTORY_SCHEMA, NetworkModel
from formlearn.models.trainers import NetworkClassifier
from formlearn.models.tuning import SearchResult, Trial, grid_search, search_k
from formlearn.operators.networks import evaluate_networks
from formlearn.plans.inputs import (
    ValidationResult,
    select_labelled_rows,
    load_stored_network,
    load_stored_networks,
)
from formlearn.sources.storage import (
    resolve_output_folder,
    create_small_table,
    write_json,
    write_table,
    write_tables,
    write_text,
)
from formlearn.sources.tables import FEATURE_SIZE, read_table

SCORE_SCHEMA = "n bigint, n_correct bigint, accuracy double, is_best boolean"


def build_default_network(**overrides: Any) -> NetworkClassifier:
    """Build a classifier that trains well from scratch in few epochs, even with extreme inputs."""
    defaults = {
        "classes": CLASSES,
        "num_hidden_layers": 1,
        "optimizer": "adam",
        "learning_rate": {"name": "cosine", "initial": 0.03},
        "n_epochs": 6,
        "batch_size": 32,
        "max_gradient_norm": 1.0,
    }
    return NetworkClassifier(**defaults | overrides)


def report_search(
    spark: SparkSession, result: SearchResult, schema: str, output: str
) -> DataFrame:
    """Write `best_settings.json` and the given columns of all `scores`, and return these."""
    write_text(spark, f"{output}/best_settings.json", result.best.settings_json())
    return write_table(
        create_small_table(spark, result.scores(), schema), f"{output}/scores"
    )


def tune_architecture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune depth, width and activation, and save the best `model`; smaller networks win ties."""
    output = resolve_output_folder(spark, output)
    grid = {
        "num_hidden_layers": [1, 2],
        "hidden_size": [8, 32],
        "activation": ["relu", "tanh"],
    }
    result = grid_search(
        build_default_network(), grid, *_read_train_and_validation(spark, data_dir)
    )
    result.best.model.save(f"{output}/model")
    schema = (
        f"num_hidden_layers int, hidden_size int, activation string, {SCORE_SCHEMA}"
    )
    return report_search(spark, result, schema, output)


def tune_rate_and_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the linear model's learning rate schedule and batch size; write all trial `histories`."""
    output = resolve_output_folder(spark, output)
    initial_model = load_stored_network(spark, data_dir, "linear")
    classifier = NetworkClassifier.continuing(initial_model, n_epochs=3)
    schedules = [
        {"name": "constant", "initial": 0.01},
        {"name": "exponential", "initial": 0.03},
    ]
    grid = {"learning_rate": schedules, "batch_size": [32, 64]}
    result = grid_search(classifier, grid, *_read_train_and_validation(spark, data_dir))

    key_schema = "schedule string, batch_size int"
    history_rows = []
    for trial in result.trials:
        trial.details["schedule"] = trial.settings["learning_rate"]["name"]
        history_rows += [
            trial.settings | trial.details | row for row in trial.model.epoch_history()
        ]
    write_table(
        create_small_table(spark, history_rows, f"{key_schema}, {HISTORY_SCHEMA}"),
        f"{output}/histories",
    )
    return report_search(spark, result, f"{key_schema}, {SCORE_SCHEMA}", output)


def tune_regularization(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strengths: Sequence[float] = (0.0, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Tune a linear model's regularization strength by accuracy; also report validation loss."""
    train, validation = _read_train_and_validation(spark, data_dir)
    classifier = NetworkClassifier(classes=CLASSES, learning_rate=0.2)
    models = classifier.fit(
        train, [{classifier.regularization: value} for value in strengths]
    )
    networks = {str(index): model.network for index, model in enumerate(models)}
    metrics = evaluate_networks(validation, networks).collect()
    metrics.sort(key=lambda row: int(row.model_name))
    trials = [
        Trial(
            {"regularization": value},
            row.n,
            row.n_correct,
            model,
            {"validation_loss": row.loss},
        )
        for value, model, row in zip(strengths, models, metrics)
    ]
    schema = (
        "grid_index int, regularization double, n bigint, validation_loss double, "
        "n_correct bigint, accuracy double, is_best boolean"
    )
    return report_search(
        spark, SearchResult(trials), schema, resolve_output_folder(spark, output)
    )


def tune_successive_halving(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rates: Sequence[float] = (0.001, 0.003, 0.01, 0.03),
    first_epochs: int = 5,
) -> DataFrame:
    """Select a stored network and an Adam learning rate by successive halving.

    Returns each candidate's validation loss for every round it reaches. Also writes
    `best_settings.json` and saves the best `model`. Ties are broken by model name, then rate index.
    """
    output = resolve_output_folder(spark, output)
    candidates = {
        (name, index, rate): NetworkClassifier.continuing(
            model, optimizer="adam", learning_rate=rate
        )
        for name, model in load_stored_networks(spark, data_dir).items()
        for index, rate in enumerate(rates)
    }
    result = successive_halving(
        candidates, *_read_train_and_validation(spark, data_dir), first_epochs
    )
    columns = (
        "model_name",
        "rate_index",
        "learning_rate",
        "epochs",
        "validation_loss",
        "kept",
    )
    best, *rows = (
        dict(zip(columns, (*score[0], *score[1:])))
        for score in [result.best, *result.judgings]
    )
    write_json(spark, f"{output}/best_settings.json", best)
    result.models[result.best.candidate].save(f"{output}/model")
    schema = (
        "model_name string, rate_index int, learning_rate double, epochs int, "
        "validation_loss double, kept boolean"
    )
    return write_table(create_small_table(spark, rows, schema), f"{output}/scores")


def tune_dense_knn_k(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    choices: Sequence[int] = (1, 3, 7, 15),
) -> DataFrame:
    """Tune k for the k-NN classifier, which provides a baseline accuracy for the networks."""
    result = search_k(choices, *_read_train_and_validation(spark, data_dir))
    return report_search(
        spark, result, f"k int, {SCORE_SCHEMA}", resolve_output_folder(spark, output)
    )


def tune_and_predict(
    train: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    grid: Mapping[str, Sequence],
    model_folder: str,
    n_features: int = FEATURE_SIZE,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Validate the inputs, tune a network, save and reload it, and predict on the test set.

    All inputs need `row_id` and `features`; `train` and `validation` also need `target`. Writes
    `model`, `history`, `scores`, `best_settings.json`, `predictions` and `quarantine` to
    `model_folder`.
    """
    spark = train.sparkSession
    vector_sizes = {"features": n_features, "target": len(classes)}
    train, invalid_train = _validate_shapes(train, "train", vector_sizes)
    validation, invalid_validation = _validate_shapes(
        validation, "validation", vector_sizes
    )
    test, invalid_test = _validate_shapes(test, "test", {"features": n_features})

    validation = validation.withColumn("label", top_class("target", classes))
    result = grid_search(
        build_default_network(classes=classes), grid, train, validation
    )
    result.best.model.save(f"{model_folder}/model")
    for trial in result.trials:
        trial.details["settings"] = trial.settings_json()
    report_search(spark, result, f"settings string, {SCORE_SCHEMA}", model_folder)

    model = NetworkModel.load(f"{model_folder}/model")
    return write_tables(
        model_folder,
        predictions=model.transform(test).select("row_id", "probability", "prediction"),
        history=model.history(spark),
        quarantine=invalid_train.union(invalid_validation).union(invalid_test),
    )["predictions"]


def network_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `tune_and_predict` on the feature table with a grid of two depths and two widths."""
    features_df = read_table(spark, data_dir, "feature_vectors")
    splits = (
        features_df.filter(col("set_name") == name)
        for name in ("train", "validation", "test")
    )
    grid = {"num_hidden_layers": [1, 2], "hidden_size": [16, 32]}
    return tune_and_predict(*splits, grid, resolve_output_folder(spark, output))


def _read_train_and_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    features_df = read_table(spark, data_dir, "feature_vectors")
    return select_labelled_rows(features_df, "train"), select_labelled_rows(
        features_df, "validation"
    )


def _validate_shapes(
    rows: DataFrame, set_name: str, sizes: Mapping[str, int]
) -> ValidationResult:
    errors = (
        when(~is_finite_vector(name, size), f"malformed_{name}")
        for name, size in sizes.items()
    )
    reason = coalesce(*errors)
    quarantine_df = rows.select(
        "row_id", lit(set_name).alias("set_name"), reason.alias("reason")
    )
    return ValidationResult(
        rows.filter(reason.isNull()), quarantine_df.filter("reason IS NOT NULL")
    )

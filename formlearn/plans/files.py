"""End-to-end jobs that turn raw CSV files into accuracy reports, models, predictions or a vocabulary.

The entry points accept a folder of CSV files, a plain or compressed file of any name, or a list of
such paths. The `*_from_files` jobs run them on the same files packed into a table, which is the
preferred way to ingest millions of small files.
"""

import pkgutil
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from formlearn.form import (
    ALL_OPTIONS,
    ALL_RATINGS,
    CLASSES,
    FREE_TEXTS,
    NEUTRAL_RATING,
    SCORING_COLUMNS,
    SELECTIONS,
)
from formlearn.functions.text import concat_text_answers
from formlearn.models.baselines import FunctionPredictor, RandomClassifier
from formlearn.models.encoders import (
    AnswerEncoder,
    QuestionEncoder,
    TargetLabelEncoder,
    WordHasher,
)
from formlearn.models.knn import KnnClassifier
from formlearn.models.word_network import WordNetworkClassifier
from formlearn.operators.evaluation import accuracy
from formlearn.operators.neighbours.search import SearchSpec
from formlearn.operators.splitting import file_order_split
from formlearn.operators.vocabulary import build_vocabulary
from formlearn.plans.baseline import report_accuracy, split_accuracy
from formlearn.plans.deliveries import (
    POSITION_COLUMNS,
    Files,
    read_valid_records,
    read_training_examples,
    read_whole_records,
)
from formlearn.plans.inputs import ValidationResult, answer_encoder, read_packed_files
from formlearn.plans.tuning import build_default_network
from formlearn.session import run_concurrently, ensure_parallelism
from formlearn.sources.storage import (
    materialize,
    resolve_output_folder,
    write_table,
    write_tables,
)
from formlearn.sources.tables import ANSWER_SCHEMA

Predictor = Callable[[pd.DataFrame], Sequence[str]]
RecordPredictor = Callable[[dict[str, str | None]], str]


def evaluate_files(
    spark: SparkSession,
    folder: Files,
    output: str | None = None,
    k: int = 3,
    encoder: AnswerEncoder | None = None,
) -> DataFrame:
    """Report the baseline's train and test accuracy on training files, split in file order.

    For a different questionnaire, pass an encoder whose column names match its CSV headers.
    """
    examples = read_training_examples(spark, folder, encoder)
    split = file_order_split(examples.rows, *POSITION_COLUMNS)
    scores = split_accuracy(split, SearchSpec(k, tie_break=POSITION_COLUMNS))
    return report_accuracy(
        scores, resolve_output_folder(spark, output), quarantine=examples.quarantine
    )


def fit_knn(
    spark: SparkSession,
    folder: Files,
    output: str,
    k: int = 3,
    encoder: AnswerEncoder | None = None,
) -> str:
    """Fit a k-NN model on training files and return the saved model's path.

    `encoder` selects the questions and options, and defaults to the baseline encoder. Free-text
    tokens are feature-hashed by a `WordHasher`, so all of them contribute to distances.
    """
    encoder = encoder or answer_encoder()
    examples = _examples(spark, folder, encoder)
    hashing_stages = [WordHasher()] if _has_text_columns(encoder) else []
    train = PipelineModel(hashing_stages).transform(examples.rows)
    classifier = KnnClassifier(k=k, tie_break=POSITION_COLUMNS, fallback_col="fallback")
    model, _ = run_concurrently(
        spark,
        [
            lambda: classifier.fit(train),
            lambda: write_table(examples.quarantine, f"{output}/quarantine"),
        ],
    )
    PipelineModel([encoder, *hashing_stages, model]).save(f"{output}/model")
    return f"{output}/model"


def fit_network(
    spark: SparkSession,
    folder: Files,
    output: str,
    hidden_size: int = 16,
    encoder: AnswerEncoder | None = None,
) -> str:
    """Train a network on the first 70% of the training records and return the saved model's path.

    `encoder` selects the questions and options, and defaults to the baseline encoder. Every
    free-text token in those records becomes an input feature. Also writes the training `history`
    and the saved model's `accuracy` and `test_predictions`. Unless the encoder sets `fill_rating`,
    the model imputes missing or invalid ratings with the midpoint of the scale.
    """
    encoder = encoder or answer_encoder()
    examples = _examples(spark, folder, encoder)
    split = file_order_split(examples.rows, *POSITION_COLUMNS)
    label_encoder = TargetLabelEncoder().fit(split.train)
    architecture = {
        "classes": label_encoder.settings.classes,
        "num_hidden_layers": 1,
        "hidden_size": hidden_size,
    }
    if _has_text_columns(encoder):
        classifier = WordNetworkClassifier(
            **architecture, activation="tanh", regularization=0.003
        )
    else:
        classifier = build_default_network(**architecture)
    model = classifier.fit(
        label_encoder.transform(split.train).withColumn(
            "row_id", struct(*POSITION_COLUMNS)
        )
    )
    if encoder.settings.fill_rating is None:
        encoder = encoder.copy({encoder.fill_rating: NEUTRAL_RATING})
    PipelineModel([encoder, model]).save(f"{output}/model")

    network = PipelineModel.load(f"{output}/model").stages[-1]
    predictions = network.transform(split.rows).select(
        *POSITION_COLUMNS, "split", "label", "prediction"
    )
    predictions = materialize(predictions)
    report_accuracy(
        accuracy(predictions, ["split"]),
        output,
        history=network.history(spark),
        test_predictions=predictions.where("split = 'test'").drop("split"),
        quarantine=examples.quarantine,
    )
    return f"{output}/model"


def score_files(
    spark: SparkSession,
    folder: Files,
    model: Transformer | str,
    output: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write one prediction per record; sort by `file_name` and `record_no` to restore input order.

    `model` is the path of a saved pipeline, or any transformer that adds `prediction`. It receives
    a unique `row_id` and the given `columns`, which default to its encoder's input columns, or else
    all answer columns. Incomplete records are scored too; only malformed ones are quarantined.
    """
    if isinstance(model, str):
        model = PipelineModel.load(model)
    records = read_valid_records(
        spark, folder, _input_columns(model) if columns is None else columns
    )
    scored = model.transform(
        records.rows.withColumn("row_id", struct(*POSITION_COLUMNS))
    )
    output_cols = [
        name for name in ("prediction", "fallback") if name in scored.columns
    ]
    tables = {
        "predictions": scored.select(*POSITION_COLUMNS, *output_cols),
        "quarantine": records.quarantine,
    }
    return write_tables(resolve_output_folder(spark, output), **tables)["predictions"]


def guess_files(
    spark: SparkSession, folder: Files, seed: int = 42, output: str | None = None
) -> DataFrame:
    """Predict a uniformly random class for each record, deterministically for a given seed."""
    model = RandomClassifier(classes=CLASSES, key_cols=POSITION_COLUMNS, seed=seed)
    return score_files(spark, folder, model, output, columns=())


def score_files_with(
    spark: SparkSession,
    folder: Files,
    predictor: Predictor | str,
    output: str | None = None,
) -> DataFrame:
    """Score every record with a custom predictor, given as a callable or as `module:function`.

    It receives batches as pandas DataFrames with all answer columns; see `rule_of_thumb`.
    """
    predict = (
        pkgutil.resolve_name(predictor) if isinstance(predictor, str) else predictor
    )
    model = FunctionPredictor(predict, StructType.fromDDL(ANSWER_SCHEMA).names)
    return score_files(spark, folder, model, output)


def rule_of_thumb(records: pd.DataFrame) -> Sequence[str]:
    """Example batch predictor: classify by the coding option, then by a high academic rating."""
    selected_coding = records["best_tasks"].str.contains(
        "Writing or debugging code", regex=False, na=False
    )
    high_academic_use = records["academic_use"].str.startswith(("4", "5"), na=False)
    return np.select(
        [selected_coding, high_academic_use], ["Claude", "ChatGPT"], "Gemini"
    )


def score_whole_records(
    spark: SparkSession,
    folder: Files,
    predictor: RecordPredictor | str,
    output: str | None = None,
) -> DataFrame:
    """Score every record with a predictor that can read any column, even outside the known schema.

    The predictor, given as a callable or as `module:function`, receives a dict mapping the file's
    raw headers to cell text or None. The `predictions` table includes these `headers` and `cells`.
    """
    predict = (
        pkgutil.resolve_name(predictor) if isinstance(predictor, str) else predictor
    )
    model = FunctionPredictor.per_row(
        lambda row: predict(dict(zip(row["headers"], row["cells"]))),
        ["headers", "cells"],
    )
    records = read_whole_records(spark, folder)
    tables = {
        "predictions": model.transform(records.rows),
        "quarantine": records.quarantine,
    }
    return write_tables(resolve_output_folder(spark, output), **tables)["predictions"]


def most_named_assistant(record: dict[str, str | None]) -> str:
    """Example record predictor: return the assistant mentioned most often across all fields."""
    text = " ".join(filter(None, record.values())).lower()
    return max(CLASSES, key=lambda name: text.count(name.lower()))


def build_file_vocabulary(
    spark: SparkSession, folder: Files, output: str | None = None
) -> DataFrame:
    """Write a vocabulary of the free-text answers of all records, including incomplete ones."""
    records = read_valid_records(spark, folder, FREE_TEXTS)
    vocabulary = build_vocabulary(records.rows, concat_text_answers(*FREE_TEXTS))
    output = resolve_output_folder(spark, output)
    return write_tables(output, vocabulary=vocabulary, quarantine=records.quarantine)[
        "vocabulary"
    ]


def baseline_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `evaluate_files` on the packed training files."""
    return evaluate_files(spark, read_packed_files(spark, data_dir, "training"), output)


def random_predictions_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `guess_files` on the packed scoring files."""
    return guess_files(
        spark, read_packed_files(spark, data_dir, "scoring"), output=output
    )


def custom_predictions_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predictor: Predictor | str = rule_of_thumb,
) -> DataFrame:
    """Run `score_files_with` on the packed scoring files."""
    return score_files_with(
        spark, read_packed_files(spark, data_dir, "scoring"), predictor, output
    )


def knn_predictions_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `fit_knn` on the packed training files, then score the packed scoring files."""
    output = resolve_output_folder(spark, output)
    model_path = fit_knn(
        spark, read_packed_files(spark, data_dir, "training"), f"{output}/training"
    )
    return score_files(
        spark,
        read_packed_files(spark, data_dir, "scoring"),
        model_path,
        f"{output}/scoring",
    )


def network_predictions_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `fit_network` on the packed training files, then score the packed scoring files.

    Returns the predictions of both steps, with `role` set to "test" or "scoring".
    """
    return _fit_and_score_network(spark, data_dir, output, answer_encoder()).drop(
        "label"
    )


def chosen_features_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `network_predictions_from_files`, but using all rating, option and text features."""
    encoder = QuestionEncoder(
        rating_cols=ALL_RATINGS,
        options=dict.fromkeys(SELECTIONS, ALL_OPTIONS),
        text_cols=FREE_TEXTS,
        required_cols=SCORING_COLUMNS,
        fill_rating=NEUTRAL_RATING,
    )
    return _fit_and_score_network(spark, data_dir, output, encoder)


def whole_records_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predictor: RecordPredictor | str = most_named_assistant,
) -> DataFrame:
    """Run `score_whole_records` on the packed scoring files."""
    return score_whole_records(
        spark, read_packed_files(spark, data_dir, "scoring"), predictor, output
    )


def vocabulary_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `build_file_vocabulary` on the packed training files."""
    return build_file_vocabulary(
        spark, read_packed_files(spark, data_dir, "training"), output
    )


def _examples(
    spark: SparkSession, folder: Files, encoder: AnswerEncoder
) -> ValidationResult:
    """Read and encode the usable records. A `QuestionEncoder` allows missing optional answers."""
    if not isinstance(encoder, QuestionEncoder):
        return read_training_examples(spark, folder, encoder)
    input_cols = encoder.input_columns()
    raw = read_training_examples(spark, folder, encoder.required_answers(), input_cols)
    return raw._replace(
        rows=materialize(
            encoder.transform(ensure_parallelism(raw.rows)).drop(*input_cols)
        )
    )


def _has_text_columns(encoder: AnswerEncoder) -> bool:
    return isinstance(encoder, QuestionEncoder) and bool(encoder.settings.text_cols)


def _fit_and_score_network(
    spark: SparkSession, data_dir: str, output: str | None, encoder: AnswerEncoder
) -> DataFrame:
    output = resolve_output_folder(spark, output)
    training_files, scoring_files = (
        read_packed_files(spark, data_dir, kind) for kind in ("training", "scoring")
    )
    model_path = fit_network(
        spark, training_files, f"{output}/training", encoder=encoder
    )
    scored = score_files(spark, scoring_files, model_path, f"{output}/scoring")
    return (
        spark.read.parquet(f"{output}/training/test_predictions")
        .withColumn("role", lit("test"))
        .unionByName(
            scored.withColumn("role", lit("scoring")), allowMissingColumns=True
        )
        .select(*POSITION_COLUMNS, "role", "label", "prediction")
    )


def _input_columns(model: Transformer) -> list[str]:
    first_stage = model.stages[0] if isinstance(model, PipelineModel) else model
    if hasattr(first_stage, "input_columns"):
        return first_stage.input_columns()
    return StructType.fromDDL(ANSWER_SCHEMA).names

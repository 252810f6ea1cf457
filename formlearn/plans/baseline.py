"""KNN baseline that predicts the assistant from two ratings and two multi-select answers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from formlearn.form import ALL_OPTIONS, ALL_RATINGS, CLASSES
from formlearn.models.baselines import RandomClassifier
from formlearn.models.encoders import AnswerEncoder
from formlearn.models.knn import KnnClassifier, KnnModel
from formlearn.operators.evaluation import accuracy, confusion_matrix
from formlearn.operators.neighbours.search import NeighbourSearch, SearchSpec, knn_join
from formlearn.operators.neighbours.voting import (
    knn_outcomes,
    count_by,
    predict_on_counts,
)
from formlearn.operators.splitting import (
    TRAIN_FRACTION,
    Split,
    ordered_split,
    ranked_split,
)
from formlearn.plans.inputs import (
    answer_encoder,
    load_baseline_examples,
    load_baseline_split,
    encode_responses,
    filter_usable_responses,
)
from formlearn.sources.storage import (
    materialize,
    resolve_output_folder,
    write_tables,
    write_text,
)
from formlearn.sources.tables import read_table, table_path

_log = logging.getLogger(__name__)


def evaluate_responses(
    responses: DataFrame,
    output: str | None = None,
    encoder: AnswerEncoder | None = None,
    k: int = 3,
    fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Clean, encode and split a response table, and report KNN train and test accuracy.

    The table needs `row_id`, `label` and the encoder's answer columns. Pass an encoder to evaluate
    another questionnaire. Writes `accuracy`, `report.txt` and `quarantine`.
    """
    examples = encode_responses(responses, encoder)
    scores = split_accuracy(
        ordered_split(examples.rows, fraction=fraction), SearchSpec(k)
    )
    output = resolve_output_folder(responses.sparkSession, output)
    return report_accuracy(scores, output, quarantine=examples.quarantine)


def split_accuracy(split: Split, spec: SearchSpec = SearchSpec()) -> DataFrame:
    """Compute train and test accuracy in one search. A training row may be its own neighbour."""
    outcomes = knn_outcomes(split.rows, split.train, spec, keep=["split"])
    return accuracy(outcomes, ["split"], weight="n")


def report_accuracy(
    scores: DataFrame, output: str, **other_tables: DataFrame
) -> DataFrame:
    """Write the per-split accuracy table, then write and log a text report to three decimals."""
    saved_scores = write_tables(output, accuracy=scores, **other_tables)["accuracy"]
    scores_by_split = sorted(
        saved_scores.select("split", "accuracy").collect(), reverse=True
    )
    report = "".join(
        f"{split} accuracy: {score:.3f}\n" for split, score in scores_by_split
    )
    write_text(scores.sparkSession, f"{output}/report.txt", report)
    _log.info("%s", report.rstrip())
    return saved_scores


def baseline_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the train and test accuracy of the 3-nearest-neighbour baseline."""
    # Infer the schema from the files, since an explicit schema would hide missing columns.
    return evaluate_responses(
        spark.read.parquet(table_path(data_dir, "responses")), output
    )


def knn_all_choices_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline with all of the form's ratings and options as features."""
    responses = read_table(spark, data_dir, "responses")
    examples = encode_responses(responses, answer_encoder(ALL_RATINGS, ALL_OPTIONS))
    return split_accuracy(ordered_split(examples.rows))


def baseline_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit and evaluate each cohort independently in a single run.

    Cohorts with fewer than three training rows are excluded.
    """
    split = ranked_split(
        load_baseline_examples(spark, data_dir, "cohort"), ["row_id"], by=["cohort"]
    )
    search = NeighbourSearch.over(split.train, SearchSpec(by=["cohort"]))
    outcomes = predict_on_counts(
        count_by(split.rows, "cohort", "features", "split", "label"), search
    )
    return accuracy(outcomes, ["cohort", "split"], weight="n")


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label and its vote count for every train and test response."""
    split = load_baseline_split(spark, data_dir)
    predictions = (
        KnnClassifier(votes_col="votes").fit(split.train).transform(split.rows)
    )
    return predictions.select("row_id", "split", "label", "prediction", "votes")


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each test response's three nearest training responses, to explain its prediction."""
    split = load_baseline_split(spark, data_dir)
    return knn_join(split.test, split.train, carry=["label"])


def knn_class_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Save and reload the KNN `model`, and return per-class vote shares for each test response."""
    model_path = f"{resolve_output_folder(spark, output)}/model"
    split = load_baseline_split(spark, data_dir)
    KnnClassifier(k=k, probability_col="scores").fit(split.train).save(model_path)
    return (
        KnnModel.load(model_path)
        .transform(split.test)
        .select("row_id", "label", "scores")
    )


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix on the test set."""
    split = load_baseline_split(spark, data_dir)
    return confusion_matrix(knn_outcomes(split.test, split.train), weight="n")


def random_baseline_accuracy(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Evaluate a uniform random classifier, the chance baseline that every model must beat."""
    valid_responses = filter_usable_responses(read_table(spark, data_dir, "responses"))
    split = ordered_split(materialize(valid_responses.select("row_id", "label")))
    return accuracy(
        RandomClassifier(classes=CLASSES, seed=seed).transform(split.rows), ["split"]
    )

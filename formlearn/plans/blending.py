"""Soft-voting ensemble that averages the class scores of models trained on different features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline, lit, struct, transform

from formlearn.form import FREE_TEXTS, SCORING_COLUMNS
from formlearn.functions.vectors import top_class
from formlearn.models.bayes import NaiveBayesClassifier
from formlearn.models.encoders import TermEncoder
from formlearn.models.knn import KnnClassifier
from formlearn.operators.evaluation import accuracy
from formlearn.operators.splitting import ordered_split
from formlearn.plans.experiments import fit_softmax
from formlearn.plans.inputs import answer_encoder, encode_responses
from formlearn.session import run_concurrently, ensure_parallelism
from formlearn.sources.storage import resolve_output_folder, write_table
from formlearn.sources.tables import read_table

MODELS = ("knn", "softmax", "text")


def blend_class_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each test response by the mean class scores of the KNN, softmax and text models.

    Each model is saved under its name with its encoder and class order, then reloaded for scoring.
    Writes the `predictions`, and the test `accuracy` of each model and of the blend.
    """
    output = resolve_output_folder(spark, output)
    responses = read_table(spark, data_dir, "responses")
    split = ordered_split(
        encode_responses(responses, keep=[*SCORING_COLUMNS, *FREE_TEXTS]).rows
    )
    _fit_and_save_models(split.train, output)

    scored = split.test.select("row_id", "label")
    score_cols = [f"{name}_scores" for name in MODELS]
    for name, column in zip(MODELS, score_cols):
        model = PipelineModel.load(f"{output}/{name}")
        scored = scored.join(
            model.transform(split.test).select("row_id", column), "row_id"
        )
    classes = model.stages[-1].settings.classes
    zipped_scores = arrays_zip(*score_cols)
    mean_scores = transform(
        zipped_scores,
        lambda scores: sum(scores[column] for column in score_cols) / len(MODELS),
    )
    blended = scored.withColumn("probability", mean_scores)
    blended = blended.withColumn("prediction", top_class("probability", classes))
    predictions = write_table(blended, f"{output}/predictions")

    prediction_structs = (
        struct(lit(name).alias("model"), top_class(column, classes).alias("prediction"))
        for name, column in [*zip(MODELS, score_cols), ("blend", "probability")]
    )
    predictions_by_model = predictions.select(
        "label", inline(array(*prediction_structs))
    )
    write_table(accuracy(predictions_by_model, ["model"]), f"{output}/accuracy")
    return predictions


def _fit_and_save_models(train: DataFrame, output: str) -> None:
    """Fit and save the three models concurrently. All order classes by sorted training label."""

    def fit_and_save_knn() -> None:
        model = KnnClassifier(probability_col="knn_scores").fit(train)
        PipelineModel([answer_encoder(), model]).save(f"{output}/knn")

    def fit_and_save_softmax() -> None:
        model = fit_softmax(train, probability_col="softmax_scores")
        PipelineModel([answer_encoder(), model]).save(f"{output}/softmax")

    def fit_and_save_text() -> None:
        classifier = NaiveBayesClassifier(probability_col="text_scores")
        pipeline = Pipeline(stages=[TermEncoder(text_cols=FREE_TEXTS), classifier])
        pipeline.fit(ensure_parallelism(train)).save(f"{output}/text")

    run_concurrently(
        train.sparkSession, [fit_and_save_knn, fit_and_save_softmax, fit_and_save_text]
    )

"""Jobs that clean, encode and split responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, expr, lit, map_from_arrays

from formlearn.form import BASELINE_RATINGS, CLASSES, TARGET_OPTIONS, TRAINING_COLUMNS
from formlearn.functions.answers import is_missing
from formlearn.models.encoders import (
    AnswerEncoder,
    MultiHotEncoder,
    MultiHotModel,
    TargetLabelEncoder,
    TargetModel,
)
from formlearn.operators.cleaning import drop_incomplete_rows, missing_value_report
from formlearn.operators.encoding import with_ratings, with_selections
from formlearn.operators.splitting import ordered_split_wide_rows
from formlearn.plans.inputs import (
    answer_encoder,
    load_baseline_split,
    flag_invalid_ratings,
    quarantine_invalid_ratings,
    filter_usable_responses,
)
from formlearn.sources.storage import (
    materialize,
    resolve_output_folder,
    write_json,
    write_table,
    write_tables,
)
from formlearn.sources.tables import read_table

_FLAG_COLUMNS = {"best_tasks": "best_flags", "subopt_tasks": "subopt_flags"}


def complete_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the responses that have no missing value in any column, unchanged."""
    cleaned = drop_incomplete_rows(read_table(spark, data_dir, "responses"))
    return write_table(cleaned, f"{resolve_output_folder(spark, output)}/responses")


def missing_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per question, to show which ones cause responses to be dropped."""
    responses = read_table(spark, data_dir, "responses")
    return missing_value_report(responses, responses.drop("row_id").columns)


def rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response's rating answers, such as `3 - Sometimes`, into integers or null."""
    column_mapping = {
        "academic_use": "academic_rating",
        "subopt_freq": "subopt_rating",
        "check_freq": "check_rating",
    }
    responses = read_table(spark, data_dir, "responses")
    return with_ratings(responses, column_mapping).select(
        "row_id", *column_mapping.values()
    )


def selected_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target options selected in each response's two multi-select answers."""
    column_mapping = {"best_tasks": "best_options", "subopt_tasks": "subopt_options"}
    responses = read_table(spark, data_dir, "responses")
    return with_selections(responses, column_mapping, TARGET_OPTIONS).select(
        "row_id", *column_mapping.values()
    )


def multi_hot_new_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a multi-hot encoder for multi-select questions, then encode new responses."""
    encoder_path = f"{resolve_output_folder(spark, output)}/encoder"
    _fit_multi_hot_encoder(
        drop_incomplete_rows(read_table(spark, data_dir, "responses"))
    ).save(encoder_path)
    encoded = MultiHotModel.load(encoder_path).transform(
        read_table(spark, data_dir, "new_responses")
    )
    return encoded.select("row_id", *_FLAG_COLUMNS.values())


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled feature table and its feature names, quarantining invalid ratings.

    Only options selected in at least one complete response get a flag.
    """
    output = resolve_output_folder(spark, output)
    complete = drop_incomplete_rows(read_table(spark, data_dir, "responses"))
    answers = materialize(complete.select("row_id", *TRAINING_COLUMNS))
    observed_options = _fit_multi_hot_encoder(answers).settings.options
    encoder = AnswerEncoder(rating_cols=BASELINE_RATINGS, options=observed_options)
    write_json(spark, f"{output}/feature_names.json", encoder.feature_names())
    encoded, invalid_rows = quarantine_invalid_ratings(
        flag_invalid_ratings(encoder, answers)
    )
    valid_rows = encoded.select("row_id", "features", "label")
    return write_tables(output, features=valid_rows, quarantine=invalid_rows)[
        "features"
    ]


def label_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode labels as target vectors, and save the class order."""
    responses = read_table(spark, data_dir, "responses")
    labels = responses.select("row_id", "label").filter(~is_missing("label"))
    label_encoder = TargetLabelEncoder().fit(labels)
    label_encoder.save(f"{resolve_output_folder(spark, output)}/classes")
    return label_encoder.transform(labels)


def decode_class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feature table's target vectors into class labels (assistant names)."""
    decoded = TargetModel(classes=CLASSES).decode(
        read_table(spark, data_dir, "feature_vectors")
    )
    return decoded.select("row_id", "label", "top_value", "tied")


def split_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, error: float = 0.0
) -> DataFrame:
    """Write the first 70% of the usable responses as the table `train`, and the rest as `test`."""
    usable_responses = filter_usable_responses(read_table(spark, data_dir, "responses"))
    split = ordered_split_wide_rows(usable_responses, error=error)
    tables = write_tables(
        resolve_output_folder(spark, output), train=split.train, test=split.test
    )
    return split.applied_to(tables["train"].union(tables["test"])).rows.select(
        "row_id", "split"
    )


def split_responses_roughly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Approximate `split_responses` in fewer passes, with a boundary error of at most 0.1%."""
    return split_responses(spark, data_dir, output, error=0.001)


def split_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean by split and label, to see whether the split is biased."""
    feature_names = answer_encoder().feature_names()
    means = array(
        *(expr(f"avg(features[{index}])") for index in range(len(feature_names)))
    )
    return (
        load_baseline_split(spark, data_dir)
        .rows.groupBy("split", "label")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(feature_names), means).alias("means"),
        )
        .select("*", explode("means").alias("feature", "mean"))
        .select("split", "label", "feature", "n", "mean")
    )


def _fit_multi_hot_encoder(complete: DataFrame) -> MultiHotModel:
    return MultiHotEncoder(columns=_FLAG_COLUMNS, candidates=TARGET_OPTIONS).fit(
        complete
    )

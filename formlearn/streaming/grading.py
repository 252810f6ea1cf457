"""Streaming jobs that process incoming labels and label corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, try_divide

from formlearn.form import SCORING_COLUMNS
from formlearn.operators.joins import filter_by_key_ranges
from formlearn.operators.labels import current_labels, latest_report, reported_labels
from formlearn.sources.batches import Batch, BatchFolder, UpsertTable
from formlearn.sources.storage import checkpoint, resolve_output_folder
from formlearn.sources.tables import SCHEMAS, stream_table
from formlearn.streaming.predicting import load_or_fit_model
from formlearn.streaming.sink import run_stream

# Per-response state. Prediction and label fields are null until the corresponding event arrives.
_RESPONSE_SCHEMA = "row_id bigint, submitted_day date, prediction string, label string, labelled_at timestamp_ntz"
_DAILY_SCHEMA = (
    "submitted_day date, n_scored bigint, n_labelled bigint, n_correct bigint"
)
_DAILY_COUNT_COLUMNS = ("n_scored", "n_labelled", "n_correct")


def stream_label_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest label for each response; an older label never overwrites a newer one."""
    store = BatchFolder(spark, resolve_output_folder(spark, output))
    labels = UpsertTable(store, "labels", SCHEMAS["late_labels"], merge=current_labels)
    run_stream(
        stream_table(spark, data_dir, "late_labels"), store, labels.upsert, poll_seconds
    )
    return labels.read()


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the deployed model's accuracy per submission day as responses and labels stream in.

    Each batch looks up only the affected responses, retracts their previous counts from the `days`
    table and adds the updated ones. This handles early, late and corrected labels.
    """
    store = BatchFolder(spark, resolve_output_folder(spark, output))
    model = load_or_fit_model(spark, data_dir, store.folder)
    responses = UpsertTable(store, "responses", _RESPONSE_SCHEMA, _merge_responses)
    daily_counts = UpsertTable(store, "days", _DAILY_SCHEMA, _sum_daily_counts)

    def update_accuracy(events: DataFrame, batch: Batch) -> None:
        scored = model.transform(events.filter("label IS NULL"))
        updates = scored.unionByName(
            events.filter("label IS NOT NULL"), allowMissingColumns=True
        )
        updates = checkpoint(_merge_responses(updates))
        candidates = filter_by_key_ranges(responses.versions(), updates, "row_id")
        before = _merge_responses(candidates.join(updates, "row_id", "left_semi"))
        after = _merge_responses(before.unionByName(updates))
        daily_counts.upsert(
            _compute_count_deltas(after, 1).union(_compute_count_deltas(before, -1)),
            batch,
        )
        responses.upsert(updates, batch)

    submissions = stream_table(spark, data_dir, "new_responses").select(
        "row_id", to_date("submitted_at").alias("submitted_day"), *SCORING_COLUMNS
    )
    labels = reported_labels(stream_table(spark, data_dir, "late_labels"))
    run_stream(
        submissions.unionByName(labels, allowMissingColumns=True),
        store,
        update_accuracy,
        poll_seconds,
    )
    return daily_counts.read().withColumn(
        "accuracy", try_divide("n_correct", "n_labelled")
    )


def _merge_responses(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("row_id").agg(
        F.max("submitted_day").alias("submitted_day"),
        F.max("prediction").alias("prediction"),
        latest_report().alias("latest"),
    )
    return merged.select("row_id", "submitted_day", "prediction", "latest.*")


def _compute_count_deltas(responses: DataFrame, sign: int) -> DataFrame:
    return responses.filter("prediction IS NOT NULL").selectExpr(
        "submitted_day",
        f"{sign}L AS n_scored",
        f"if(label IS NOT NULL, {sign}L, 0) AS n_labelled",
        f"if(label = prediction, {sign}L, 0) AS n_correct",
    )


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("submitted_day").agg(
        *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
    )

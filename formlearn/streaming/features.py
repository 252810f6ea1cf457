"""Streaming jobs that incrementally update model inputs: a feature table and a vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, expr, now

from formlearn.form import FREE_TEXTS
from formlearn.functions.text import concat_text_answers, words
from formlearn.operators.vocabulary import assign_word_ids
from formlearn.plans.deliveries import read_training_examples
from formlearn.plans.inputs import answer_encoder
from formlearn.sources.batches import Batch, BatchFolder, UpsertTable
from formlearn.sources.storage import (
    checkpoint,
    resolve_output_folder,
    read_json,
    write_json,
    write_tables,
)
from formlearn.sources.tables import stream_table
from formlearn.streaming.arrivals import get_batch_manifest, watch_folder
from formlearn.streaming.sink import run_stream, stream_checkpoint_path

FEATURES_SCHEMA = (
    "file_name string, record_no bigint, features array<double>, label string"
)
VOCABULARY_SCHEMA = "word string, word_id bigint, n_responses bigint"

# Per-batch file that stores the vocabulary size, which is also the next available word id.
_SIZE_FILE = "vocabulary_size.json"


def watch_training_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Encode complete records from incoming CSV files and append them to the `features` table.

    Files may be plain or compressed. Files missing required columns, malformed records and
    unparseable ratings are written to `quarantine`.
    """
    store = BatchFolder(spark, resolve_output_folder(spark, output))

    def append_features(_: DataFrame, batch: Batch) -> None:
        manifest = get_batch_manifest(
            spark, stream_checkpoint_path(store), batch.number
        )
        examples = read_training_examples(
            spark, manifest, answer_encoder(value_type="double")
        )
        write_tables(
            batch.folder, features=examples.rows, quarantine=examples.quarantine
        )

    run_stream(watch_folder(spark, folder), store, append_features, poll_seconds)
    return store.read("features", FEATURES_SCHEMA)


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally build a vocabulary with stable ids and per-word response counts.

    Seen response ids and word counts are keyed state in Spark's state store, so redelivered
    responses are deduplicated and each batch looks up only its own words. A word is assigned its
    id in the batch where it first appears, when its earliest and latest batch times are equal.
    """
    store = BatchFolder(spark, resolve_output_folder(spark, output))
    vocabulary = UpsertTable(store, "vocabulary", VOCABULARY_SCHEMA, _get_latest_counts)

    def upsert_vocabulary(updates: DataFrame, batch: Batch) -> None:
        updates = checkpoint(updates)
        new_words = updates.filter("is_new")
        known_words = updates.filter("NOT is_new")
        previous_size_path = f"{store.path(batch.number - 1)}/{_SIZE_FILE}"
        next_id = read_json(spark, previous_size_path) if batch.number else 0
        rows = assign_word_ids(new_words, next_id).unionByName(
            known_words, allowMissingColumns=True
        )
        vocabulary.upsert(rows.drop("is_new"), batch)
        write_json(spark, f"{batch.folder}/{_SIZE_FILE}", next_id + new_words.count())

    stream = stream_table(spark, data_dir, "new_responses")
    texts = stream.select("row_id", concat_text_answers(*FREE_TEXTS).alias("text"))
    # In a streaming query, `now()` returns the batch timestamp, which is stable across replays.
    occurrences = texts.dropDuplicates(["row_id"]).select(
        explode(array_distinct(words("text"))).alias("word"), now().alias("batch_time")
    )
    counts = occurrences.groupBy("word").agg(
        expr("count(*) AS n_responses"),
        expr("min(batch_time) = max(batch_time) AS is_new"),
    )
    run_stream(counts, store, upsert_vocabulary, poll_seconds, stateful=True)
    return vocabulary.read()


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Merge each word's rows with `max`: only the first has an id, and counts never decrease."""
    return rows.groupBy("word").agg(
        *(F.max(c).alias(c) for c in ("word_id", "n_responses"))
    )

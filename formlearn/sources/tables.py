"""The input tables of the ready-made jobs: `<data_dir>/<name>.parquet`, a file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

ANSWER_SCHEMA = (
    "respondent_id bigint, cohort string, submitted_at timestamp_ntz, usage_text string, "
    "academic_use string, best_tasks string, subopt_freq string, subopt_tasks string, "
    "problem_text string, check_freq string"
)

SCHEMAS = {
    "responses": f"row_id bigint, {ANSWER_SCHEMA}, label string",
    "new_responses": f"row_id bigint, {ANSWER_SCHEMA}",
    "late_labels": "row_id bigint, label string, labelled_at timestamp_ntz",
    "response_files": "file_name string, kind string, content string",
    "feature_vectors": (
        "row_id bigint, set_name string, features array<double>, target array<double>"
    ),
    "networks": (
        "model_name string, num_hidden_layers int, hidden_size int, activation string, "
        "regularization double, epochs_done int"
    ),
    "network_weights": "model_name string, layer int, i int, j int, weight double",
    "adam_moments": "model_name string, layer int, i int, j int, m double, v double",
    "known_words": "word string, word_id bigint",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Expected vector lengths in `feature_vectors` and `embeddings`.
FEATURE_SIZE = 16
EMBEDDING_SIZE = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    # The file stream source rejects a literal path to a single file but accepts it as a glob.
    glob = table_path(data_dir, "{" + name + "}")
    return file_stream(spark, SCHEMAS[name], files_per_batch).parquet(glob)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader without Spark's default one-week `maxFileAge` limit."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")

"""Discover new CSV files in a folder using the metadata log of Spark's file stream source.

The source lists the folder and logs the files in each micro-batch. Its rows cannot replace that
log, because they omit empty files and hold each remaining file in a single cell. Each batch
therefore reads its own log entries, which also avoids listing the folder a second time.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from formlearn.sources.manifest import CSV_NAME_PATTERN, build_manifest
from formlearn.sources.storage import read_text
from formlearn.sources.tables import file_stream

_FILES_PER_BATCH = 100_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the paths of new CSV files in a folder. Move files in only once fully written."""
    reader = file_stream(spark, _BINARY_FILE_SCHEMA, _FILES_PER_BATCH).format(
        "binaryFile"
    )
    return (
        reader.option("pathGlobFilter", "*.[cC][sS][vV]*").load(folder).select("path")
    )


def get_batch_manifest(
    spark: SparkSession, stream_checkpoint: str, batch_number: int
) -> DataFrame:
    """Return the manifest of a micro-batch's CSV files, including compressed and empty ones."""

    def read_log_offset(batch_id: int) -> int:
        offsets = read_text(spark, f"{stream_checkpoint}/offsets/{batch_id}")
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    # After a crash a batch can span several log entries. Every tenth one compacts all earlier ones.
    first = read_log_offset(batch_number - 1) + 1 if batch_number else 0
    last = read_log_offset(batch_number)
    logs = [
        f"{stream_checkpoint}/sources/0/{{{n},{n}.compact}}"
        for n in range(first, last + 1)
    ]
    entries = spark.read.schema("path string, batchId bigint").json(logs)
    paths = entries.filter(col("batchId").between(first, last)).selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path"
    )
    files = paths.withColumn("file_name", substring_index("path", "/", -1))
    return build_manifest(
        files.filter(col("file_name").rlike(CSV_NAME_PATTERN)), _FILES_PER_BATCH
    )

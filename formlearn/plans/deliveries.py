"""CSV ingestion: validate and load delivered files, and quarantine invalid records.

File arguments accept a folder, a plain or compressed file with any name, a list of such paths,
or a DataFrame of `file_name` and `content`.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructType

from formlearn.form import QUESTION_HEADERS, TRAINING_COLUMNS
from formlearn.models.encoders import AnswerEncoder
from formlearn.plans.inputs import ValidationResult, answer_encoder
from formlearn.sources.batches import BatchFolder
from formlearn.sources.csv_files import Files, open_files, read_records
from formlearn.sources.storage import (
    materialize,
    resolve_output_folder,
    write_by_condition,
    write_table,
)
from formlearn.sources.tables import ANSWER_SCHEMA

POSITION_COLUMNS = ("file_name", "record_no")
RECORD_SCHEMA = f"{ANSWER_SCHEMA}, label string"
LOADED_SCHEMA = f"file_name string, record_no bigint, kind string, {RECORD_SCHEMA}"


def read_valid_records(
    spark: SparkSession, files: Files, columns: Sequence[str]
) -> ValidationResult:
    """Read the given columns, keeping incomplete records and quarantining malformed ones."""
    records = _read_file_records(spark, files, columns).filter("record_no > 0")
    return _quarantine_invalid_records(records, columns, _shape_error_reason())


def read_whole_records(spark: SparkSession, files: Files) -> ValidationResult:
    """Read each record's `cells` with its file's `headers`, quarantining malformed records."""
    records = _read_file_records(spark, files, []).filter("record_no > 0")
    return _quarantine_invalid_records(
        records, ["headers", "cells"], _shape_error_reason()
    )


def read_training_examples(
    spark: SparkSession,
    files: Files,
    encoder: AnswerEncoder | None = None,
    keep: Sequence[str] = (),
) -> ValidationResult:
    """Return `features`, `label` and any available `keep` columns for each complete record.

    Files missing a required column, malformed records and unparseable ratings are quarantined. A
    skipped file is represented in the quarantine by its header row only.
    """
    encoder = encoder or answer_encoder()
    required_columns = lit([*encoder.input_columns(), "label"])
    records = _read_file_records(
        spark, files, dict.fromkeys([*encoder.input_columns(), "label", *keep])
    )
    records = records.withColumn(
        "absent_columns", array_intersect("absent_columns", required_columns)
    )
    is_invalid_header = expr("record_no = 0 AND size(absent_columns) > 0")
    is_complete = expr("complete AND size(absent_columns) = 0")
    records = records.filter(
        is_invalid_header | is_complete | _shape_error_reason().isNotNull()
    )
    reason = coalesce(
        when(
            is_invalid_header,
            expr("'missing_columns: ' || array_join(absent_columns, ', ')"),
        ),
        _shape_error_reason(),
        when(isnull("features"), "unreadable_rating"),
    )
    return _quarantine_invalid_records(
        encoder.transform(records), ["features", "label", *keep], reason
    )


def check_files(
    spark: SparkSession,
    training: Files | None = None,
    scoring: Files | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a validation report with each file's `status`, missing columns and record counts.

    The status is "unreadable" (it cannot be fully decompressed), "empty", "missing_columns" or
    "ok". An invalid file does not fail the job.
    """
    delivery = _open_new_files(spark, training, scoring)
    records = _read_delivery_records(
        spark, delivery, TRAINING_COLUMNS, report_unreadable=True
    )
    missing_columns_sql = "sort_array(filter(absent_columns, name -> kind = 'training' OR name != 'label'))"
    status_sql = """CASE WHEN broken THEN 'unreadable'
                     WHEN n_records = 0 THEN 'empty'
                     WHEN size(absent_columns) > 0 THEN 'missing_columns'
                     ELSE 'ok' END"""
    report = (
        records.groupBy("file_name", "kind", "absent_columns")
        .agg(
            expr("count_if(record_no > 0) AS n_records"),
            expr("count_if(shape = 'short') AS n_short"),
            expr("count_if(shape = 'overlong') AS n_overlong"),
            expr("count_if(complete) AS n_complete"),
            expr("bool_or(shape = 'unreadable') AS broken"),
        )
        .withColumn("absent_columns", expr(missing_columns_sql))
        .selectExpr(
            "file_name", f"{status_sql} AS status", "* EXCEPT (file_name, kind, broken)"
        )
    )
    return write_table(report, f"{resolve_output_folder(spark, output)}/report")


def load_files(
    spark: SparkSession,
    training: Files | None = None,
    scoring: Files | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load files into a typed table with short column names; return the full table.

    Each run commits its `records`, its `quarantine` and the names of its `files` as one batch,
    and skips files loaded by earlier batches. Reruns are idempotent, even after a crash.
    """
    store = BatchFolder(spark, resolve_output_folder(spark, output))
    loaded = (
        store.read("files", "file_name string, kind string")
        if store.committed()
        else None
    )
    new_files = _open_new_files(spark, training, scoring, loaded)
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    parsed = _with_quarantine_reason(
        _read_delivery_records(spark, new_files, columns),
        ["kind", *columns],
        _shape_error_reason(),
    )
    with store.commit() as batch:
        is_header = col("record_no") == 0
        is_invalid = isnotnull("reason")
        write_by_condition(
            parsed,
            batch.folder,
            files=is_header,
            quarantine=is_invalid,
            records=~is_invalid,
        )
    return store.read("records", LOADED_SCHEMA)


def _open_new_files(
    spark: SparkSession,
    training: Files | None,
    scoring: Files | None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Union the files not yet loaded, naming them `<kind>/<name>` to avoid name collisions."""

    def get_loaded_files(kind: str) -> DataFrame | None:
        return (
            None
            if loaded is None
            else loaded.filter(col("kind") == kind).select("file_name")
        )

    file_dfs = [
        open_files(spark, files, get_loaded_files(kind)).withColumn("kind", lit(kind))
        for kind, files in [("training", training), ("scoring", scoring)]
        if files is not None
    ]
    if not file_dfs:
        raise ValueError("Give training files, scoring files or both")
    new_files = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), file_dfs
    )
    return new_files.withColumn("file_name", _qualified_name())


def _qualified_name() -> Column:
    return concat_ws("/", "kind", "file_name").alias("file_name")


def _read_delivery_records(
    spark: SparkSession, delivery: DataFrame, columns: Sequence[str], **options: bool
) -> DataFrame:
    records = _read_file_records(spark, delivery, columns, **options)
    name_parts = split("file_name", "/", 2)
    return records.withColumns({"kind": name_parts[0], "file_name": name_parts[1]})


def _read_file_records(
    spark: SparkSession, files: Files, columns: Iterable[str], **options: bool
) -> DataFrame:
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(RECORD_SCHEMA)
    }
    schema = StructType()
    for name in columns:
        schema.add(name, column_types.get(name, "string"))
    return read_records(open_files(spark, files), schema, QUESTION_HEADERS, **options)


def _shape_error_reason() -> Column:
    return expr("if(shape IN ('overlong', 'malformed'), shape, NULL)")


def _with_quarantine_reason(
    records: DataFrame, columns: Sequence[str], reason: Column
) -> DataFrame:
    """Add the quarantine `reason`, keeping the raw `record` text only for invalid records."""
    raw_record = expr("if(reason IS NULL, NULL, record) AS record")
    return records.withColumn("reason", reason).select(
        *POSITION_COLUMNS, *columns, "reason", raw_record
    )


def _quarantine_invalid_records(
    records: DataFrame, columns: Sequence[str], reason: Column
) -> ValidationResult:
    """Split records into valid and quarantined rows, materializing first to parse only once."""
    materialized = materialize(_with_quarantine_reason(records, columns, reason))
    return ValidationResult(
        materialized.filter("reason IS NULL").drop("reason", "record"),
        materialized.filter("reason IS NOT NULL").select(
            *POSITION_COLUMNS, "reason", "record"
        ),
    )

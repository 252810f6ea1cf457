"""Read CSV exports using each file's own header, tracking each record's position in its file.

Spark's CSV source cannot do this: it applies one column order to all files, reports neither
record numbers nor field counts, reads a file with quoted line breaks in a single task, and skips
file names that start with an underscore.

Input files are represented as one of two kinds of DataFrame, both with a `file_name` column. A
manifest (see `manifest`) has the `path` and `size` of files in storage, which `record_runs`
streams. A packed table stores many small files inline in a `content` column. Fields are extracted
with regular expressions in the JVM.

Files are UTF-8 with RFC 4180 quoting. An unclosed quote turns everything up to the next quote into
one malformed record, and each record must fit in a task's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, expr, lit, when
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from formlearn.functions.answers import MISSING_MARKERS, null_if_missing, quoted
from formlearn.session import fetch, parallelism
from formlearn.sources.manifest import list_files
from formlearn.sources.record_runs import RUN_RECORDS, UNREADABLE, read_record_runs

# One or more file or folder paths, a manifest, or a table of packed files.
Files = str | Sequence[str] | DataFrame

# A record ends at the first unquoted line break; empty lines do not match.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))++'
# A field and its trailing comma. Matching stops at the first field with malformed quoting.
_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^",]*+),'
_BYTE_ORDER_MARK = "\ufeff"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_CELL_OR_NULL_SQL = f"if(get(cells, i) IN {MISSING_MARKERS}, NULL, get(cells, i))"
_SHAPE_SQL = f"""CASE
    WHEN first_no = {UNREADABLE} THEN 'unreadable'
    WHEN first_no + offset = 0 THEN 'header'
    WHEN size(raw) = 0 OR concat_ws(',', raw) != record THEN 'malformed'
    WHEN size(raw) > width THEN 'overlong'
    WHEN size(raw) < width THEN 'short'
    ELSE 'regular' END"""


def open_files(
    spark: SparkSession, files: Files, exclude_df: DataFrame | None = None
) -> DataFrame:
    """Resolve paths to a manifest. Files whose `file_name` is in `exclude_df` are never opened."""
    files_df = files if isinstance(files, DataFrame) else list_files(spark, files)
    return (
        files_df
        if exclude_df is None
        else files_df.join(exclude_df, "file_name", "left_anti")
    )


def read_records(
    files: DataFrame,
    schema: StructType | str,
    headers: Mapping[str, str] | None = None,
    report_unreadable: bool = False,
) -> DataFrame:
    """Parse files into the columns of `schema`, matched by exact header name in any order.

    `headers` maps column names to CSV header names where they differ. Missing columns, missing
    cells in short records, missing-value markers and values of the wrong type all become null.
    These metadata columns come first:

    - `file_name` and the 1-based `record_no`. Every file, even an empty one, also has a header
      row with `record_no` 0 and no data values.
    - `absent_columns`: the columns of `schema` that are missing from the file.
    - `shape`: "header", "regular", "short", "overlong" or "malformed" (a stray quote).
    - `complete`: true for a regular record with no missing values, even outside `schema`.
    - `record`: the raw text.
    - `headers` and `cells`: all of the file's headers, and the record's string or null for each.

    A file that cannot be read or decompressed raises an error. With `report_unreadable`, its output
    instead ends with a row that has shape "unreadable", a negative `record_no` and the error
    message in `record`.
    """
    fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    header_names = ((headers or {}).get(field.name, field.name) for field in fields)
    positions = array(*(array_position("header", name) for name in header_names)).cast(
        "array<int>"
    )
    column_names = lit([field.name for field in fields]).cast("array<string>")
    runs_df = _read_record_runs(files, report_unreadable)
    runs_df = runs_df.withColumn("header", expr(_cells(_raw_fields_sql("header"))))
    records_df = runs_df.withColumns(
        {"places": positions, "names": column_names}
    ).selectExpr(
        "* EXCEPT (names)",
        "size(header) AS width",
        "filter(names, (name, i) -> places[i] = 0) AS absent_columns",
    )
    # Generator functions block predicate pushdown, which would otherwise repeat the parsing.
    parsed_df = (
        records_df.selectExpr(
            "* EXCEPT (records)", "posexplode(records) AS (offset, record)"
        )
        .selectExpr("*", f"explode(array({_raw_fields_sql('record')})) AS raw")
        .selectExpr(
            "*",
            f"inline(array(struct({_SHAPE_SQL} AS shape, {_cells('raw')} AS cells)))",
        )
        .selectExpr(
            "file_name",
            "first_no + offset AS record_no",
            "absent_columns",
            "shape",
            f"shape = 'regular' AND NOT exists(cells, cell -> cell IN {MISSING_MARKERS}) AS complete",
            "record",
            "header AS headers",
            f"transform(header, (_, i) -> {_CELL_OR_NULL_SQL}) AS cells",
            *(
                f"if(shape = 'header', NULL, get(cells, places[{i}] - 1)) AS {quoted(field.name)}"
                for i, field in enumerate(fields)
            ),
        )
    )
    return parsed_df.withColumns({field.name: _strict_cast(field) for field in fields})


def read_csv(
    spark: SparkSession,
    files: Files,
    schema: StructType | str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return regular and short records with `file_name`, `record_no` and the columns of `schema`.

    Without a schema, an extra pass finds the union of all files' columns, which are read as strings.
    """
    files, headers = open_files(spark, files), headers or {}
    if schema is None:
        column_by_header = {header: name for name, header in headers.items()}
        columns = (
            column_by_header.get(header, header) for header in _collect_headers(files)
        )
        schema = StructType([StructField(name, StringType()) for name in columns])
    records_df = read_records(files, schema, headers)
    valid_df = records_df.filter("shape IN ('regular', 'short')")
    return valid_df.drop(
        "absent_columns", "shape", "complete", "record", "headers", "cells"
    )


def _collect_headers(files: DataFrame) -> list[str]:
    """Return the distinct headers across all files, ordered by average column position."""
    first_runs_df = _read_record_runs(files).filter("first_no = 0")
    headers_df = first_runs_df.selectExpr(
        f"posexplode({_cells(_raw_fields_sql('header'))}) AS (place, text)"
    )
    positions_df = (
        headers_df.filter("text != ''").groupBy("text").agg(avg("place").alias("place"))
    )
    positions = fetch(positions_df, "different headers")
    return positions.sort_by([("place", "ascending"), ("text", "ascending")])[
        "text"
    ].to_pylist()


def _read_record_runs(files: DataFrame, report_unreadable: bool = False) -> DataFrame:
    """Read runs of consecutive `records` starting at `first_no`, with their file's raw `header`."""
    if "path" not in files.columns:
        return _split_packed_files(files)
    runs_df = read_record_runs(files.filter("path IS NOT NULL"), report_unreadable)
    if "content" not in files.columns:
        return runs_df
    return runs_df.unionByName(_split_packed_files(files.filter("path IS NULL")))


def _split_whole_files(files: DataFrame) -> DataFrame:
    content_sql = (
        f"if(startswith(content, '{_BYTE_ORDER_MARK}'), substr(content, 2), content)"
    )
    records_sql = f"regexp_extract_all({content_sql}, r'{_RECORD_PATTERN}', 0)"
    return (
        files.selectExpr("file_name", f"explode(array({records_sql})) AS found")
        .selectExpr("file_name", "if(size(found) > 0, found, array('')) AS records")
        .selectExpr("file_name", "records[0] AS header", "0L AS first_no", "records")
    )


def _split_packed_files(files: DataFrame) -> DataFrame:
    """Split packed files into runs in one scan, then repartition to parse each file in parallel."""
    runs_sql = (
        f"transform(starts, i -> (bigint(i), slice(records, i + 1, {RUN_RECORDS})))"
    )
    n_partitions = max(parallelism(files.sparkSession), files.rdd.getNumPartitions())
    return (
        _split_whole_files(files)
        .withColumn("starts", expr(f"sequence(0, size(records) - 1, {RUN_RECORDS})"))
        .selectExpr("file_name", "header", f"inline({runs_sql}) AS (first_no, records)")
        .repartition(n_partitions, "file_name", "first_no")
    )


def _raw_fields_sql(record_sql: str) -> str:
    """Build SQL that splits a record into fields, preserving their quotes."""
    return f"regexp_extract_all({record_sql} || ',', r'{_FIELD_PATTERN}', 1)"


def _cells(fields_sql: str) -> str:
    """Build SQL that strips enclosing quotes from fields and unescapes doubled quotes."""
    unquoted_sql = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform({fields_sql}, field -> if(startswith(field, '"'), {unquoted_sql}, field))"""


def _strict_cast(field: StructField) -> Column:
    """Cast a column strictly; a plain cast would accept padding and partial timestamps."""
    for dtype, pattern in [
        (IntegralType, _INTEGER_PATTERN),
        (TimestampNTZType, _TIMESTAMP_PATTERN),
    ]:
        if isinstance(field.dataType, dtype):
            column = col(quoted(field.name))
            return when(column.rlike(pattern), column.try_cast(field.dataType))
    return null_if_missing(field.name).try_cast(field.dataType)

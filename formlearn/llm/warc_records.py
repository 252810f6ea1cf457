"""Read, write and build WARC records (ISO 28500) as DataFrame rows.

A record consists of header lines, an empty line and a content block. It excludes the two trailing
CRLFs that terminate it in a file.
"""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    transform,
    translate,
)

LINE_END = "\r\n"

_VERSION_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_DECLARED_LENGTH = re.compile(rb"\nContent-Length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as `file` and binary `record` without buffering whole files.

    Uncompressed files are split across tasks. A payload containing nested WARC records is
    reassembled using its Content-Length, but is returned as multiple rows if it spans input splits.
    """
    separator = (_RECORD_END + _VERSION_START).decode()
    fragments_df = spark.read.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS file", "CAST(value AS binary) AS record"
    )
    return fragments_df.mapInArrow(_reassemble_records, "file string, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of `record` to a new directory of WARC files."""
    lines = records.select(col("record").cast("string")).dropna()
    lines.write.text(path, compression=compression, lineSep=_RECORD_END.decode())


def compose_record(headers: Mapping[str, Column | str], block: Column) -> Column:
    """Build a record from a text block, adding its digest and length and omitting null headers."""
    fields = {**headers, "WARC-Block-Digest": sha1_label(block)}
    fields["Content-Length"] = octet_length(block).cast("string")
    header_lines = (
        concat(lit(f"{name}: "), translate(lit(value), LINE_END, "  "))
        for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit("WARC/1.1"), *header_lines, lit(""), block)


def sha1_label(data: Column) -> Column:
    """Return a digest in the usual WARC format: `sha1:` followed by 32 base32 characters."""

    def hex_to_base32(hex_digits: Column) -> Column:
        return lpad(conv(hex_digits, 16, 32), 8, "0")

    groups = transform(regexp_extract_all(sha1(data), lit(".{10}"), 0), hex_to_base32)
    digest = translate(array_join(groups, ""), _SPARK_DIGITS, _BASE32_DIGITS)
    return concat(lit("sha1:"), digest)


def record_id(*key_cols: Column) -> Column:
    """Build a deterministic record id from `key_cols`, so that it is stable across task retries."""
    digest = md5(concat_ws("\n", *key_cols))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"file": pa.string(), "record": pa.binary()})
    current_file, fragments, remaining_bytes = None, [], 0

    def build_row() -> dict:
        record = _RECORD_END.join(fragments)
        has_terminator = remaining_bytes <= -len(_RECORD_END)
        record = record.removesuffix(_RECORD_END) if has_terminator else record
        return {"file": current_file, "record": record}

    for batch in batches:
        rows = []
        for file_path, fragment in zip(*batch.to_pydict().values()):
            fragment = _VERSION_START + fragment.removeprefix(_VERSION_START)
            if file_path == current_file and remaining_bytes > 0:
                fragments.append(fragment)
                remaining_bytes -= len(_RECORD_END) + len(fragment)
                continue
            rows += [build_row()] if fragments else []
            header, _, block = fragment.partition(_RECORD_END)
            length_match = _DECLARED_LENGTH.search(header)
            current_file, fragments, remaining_bytes = (
                file_path,
                [fragment],
                int(length_match[1]) - len(block) if length_match else 0,
            )
        yield pa.RecordBatch.from_pylist(rows, schema)
    yield pa.RecordBatch.from_pylist([build_row()] if fragments else [], schema)

"""Read a manifest's files as numbered runs of CSV records, without loading whole files into memory.

A record ends at the first unquoted newline. Each small file is streamed by a single task. A large
uncompressed file is read in parallel splits. A split cannot tell whether it starts inside a quoted
field, so a first pass counts its records for both cases; one summary row per split then determines
its quote state and record offset. A large compressed file is not splittable, so it is streamed by
a single task and its runs are repartitioned across the cluster for parsing.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit, when

from formlearn.session import WHOLE_FILE_BYTES, parallelism
from formlearn.sources.storage import checkpoint
from formlearn.sources.stores import FileSystemCache
from formlearn.sources.unpacking import (
    COMPRESSED_SUFFIX_PATTERN,
    READ_ERRORS,
    open_unpacked,
)

RUN_RECORDS = 1000
# Sentinel `first_no` that marks a file as unreadable. The run's only record is the error message.
UNREADABLE = -1

_RUN_SCHEMA = "file_name string, header string, first_no bigint, records array<string>"
_MAX_RUN_CHARS = 2**20
_BYTE_ORDER_MARK = "\ufeff".encode()
# Task sizing estimates: the cost of opening a file, in bytes, and the expansion on decompression.
_HEADER_READ_BYTES = 2**16
_COMPRESSION_RATIO = 5


def read_record_runs(manifest: DataFrame, report_unreadable: bool = False) -> DataFrame:
    """Return runs of consecutive `records`, numbered from `first_no`, with the raw file `header`.

    The header is record 0, or an empty string if the file has none. A read failure raises an error
    naming the file, unless `report_unreadable` is set, which emits a run numbered `UNREADABLE`.
    """
    spark = manifest.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_compressed = col("path").rlike(COMPRESSED_SUFFIX_PATTERN)
    mode = when(col("size") <= WHOLE_FILE_BYTES.of(spark), "whole").when(
        is_compressed, "streamed"
    )
    files = manifest.select(
        "file_name", "path", "size", mode.otherwise("split").alias("way")
    )
    estimated_bytes = F.sum(
        col("size") * when(is_compressed, _COMPRESSION_RATIO).otherwise(1)
    )
    totals = files.groupBy("way").agg(count("*"), estimated_bytes).collect()

    runs = spark.createDataFrame([], _RUN_SCHEMA).limit(0)
    for mode, n_files, n_bytes in totals:
        n_splits = math.ceil(
            (n_bytes + n_files * min(_HEADER_READ_BYTES, split_bytes)) / split_bytes
        )
        n_tasks = max(n_splits, min(n_files, parallelism(spark)))
        parts = files.filter(col("way") == mode)
        if mode == "split":
            parts = _plan_splits(parts, split_bytes, n_tasks)
        else:
            parts = parts.selectExpr(
                "*", "0L AS first_no", "CAST(NULL AS bigint) AS start"
            )
        parts = checkpoint(
            parts.repartition(n_tasks if mode == "split" else min(n_tasks, n_files))
        )
        mode_runs = parts.mapInArrow(
            partial(_read_parts, report_unreadable), _RUN_SCHEMA
        )
        if mode == "streamed":
            mode_runs = mode_runs.repartition(
                max(n_splits, parallelism(spark)), "file_name", "first_no"
            )
        runs = runs.union(mode_runs)
    return runs


def _plan_splits(files: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    """Compute each split's `start` and `end` offsets, initial `quoted` state and `first_no`."""
    splits = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {split_bytes})) AS start"
    )
    splits = splits.withColumn("end", col("start") + split_bytes).repartition(n_tasks)
    counts = arrow_udf(_count_split_records, "array<bigint>")("path", "start", "end")
    with_counts = splits.withColumn("counts", counts)
    preceding = Window.partitionBy("file_name").orderBy("start")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    n_quotes = coalesce(expr("sum(counts[2])").over(preceding), lit(0))
    n_records = coalesce(expr("sum(counts[quoted])").over(preceding), lit(0))
    with_quote_state = with_counts.withColumn("quoted", (n_quotes % 2).cast("int"))
    return with_quote_state.withColumn("first_no", n_records).drop("counts")


def _count_split_records(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Count per split: [records if it starts unquoted, records if quoted, quote characters]."""
    fs_cache, split_counts = FileSystemCache(), []
    for path, start, end in zip(
        paths.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        counts = [0, 0, 0]
        with open_unpacked(fs_cache, path) as stream:
            for offset, line in _iter_lines(stream, start):
                if offset >= end:
                    break
                counts[counts[2] % 2] += bool(_strip_line_ending(line))
                counts[2] += line.count(b'"')
        split_counts.append(counts)
    return pa.array(split_counts, pa.list_(pa.int64()))


def _read_parts(
    report_unreadable: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    parts = (part for batch in batches for part in batch.to_pylist())
    runs = (
        run for part in parts for run in _read_part(fs_cache, part, report_unreadable)
    )
    for chunk in _batch_by_size((run, sum(map(len, run["records"]))) for run in runs):
        yield pa.RecordBatch.from_pylist(chunk)


def _read_part(
    fs_cache: FileSystemCache, part: dict, report_unreadable: bool
) -> Iterator[dict]:
    """Yield the record runs of a split, or of the whole file if `start` is null."""
    run = {"file_name": part["file_name"], "header": "", "first_no": part["first_no"]}
    try:
        with open_unpacked(fs_cache, part["path"]) as stream:
            records = _iter_records(_iter_lines(stream))
            run["header"] = next(records, "")
            if part["start"] is None or not (part["start"] or run["header"]):
                records = chain([run["header"]], records)
            else:
                records = _iter_records(
                    _iter_lines(stream, part["start"]), part["end"], part["quoted"]
                )
            for chunk in _batch_by_size((record, len(record)) for record in records):
                yield run | {"records": chunk}
                run["first_no"] += len(chunk)
    except READ_ERRORS as error:
        message = f"Cannot read {part['path']}: {error}"
        if not report_unreadable:
            raise OSError(message) from error
        yield run | {"first_no": UNREADABLE, "records": [message]}


def _iter_lines(
    stream: BinaryIO, start: int | None = None
) -> Iterator[tuple[int, bytes]]:
    """Yield (byte offset, line) for each line that begins at or after `start`."""
    offset = 0
    if start is not None:
        stream.seek(max(start - 1, 0))
        offset = start and start - 1 + len(stream.readline())
    for line in stream:
        yield offset, line if offset else line.removeprefix(_BYTE_ORDER_MARK)
        offset += len(line)


def _iter_records(
    lines: Iterable[tuple[int, bytes]], end: float = math.inf, in_quotes: int = 0
) -> Iterator[str]:
    """Yield the records that start before `end`, skipping any leading partial record."""
    buffer = []
    for offset, line in lines:
        if offset >= end and not buffer:
            return
        if buffer or not in_quotes:
            buffer.append(line)
        in_quotes ^= line.count(b'"') % 2
        if buffer and not in_quotes:
            record = _strip_line_ending(b"".join(buffer))
            buffer = []
            if record:
                yield record.decode(errors="replace")
    if buffer:
        yield b"".join(buffer).decode(errors="replace")


def _strip_line_ending(line: bytes) -> bytes:
    return line.removesuffix(b"\n").removesuffix(b"\r")


def _batch_by_size(sized_items: Iterable[tuple[object, int]]) -> Iterator[list]:
    """Group items into batches bounded by item count and total size."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if len(batch) == RUN_RECORDS or total_size >= _MAX_RUN_CHARS:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch

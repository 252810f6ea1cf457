"""Build file manifests (`file_name`, `path` and `size`) by listing storage on the executors.

File listings are never collected to the driver. Explicit file paths are looked up in parallel, and
folders are traversed breadth-first, with each level distributed across the cluster.
"""

import os
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlearn.session import parallelism
from formlearn.sources.storage import checkpoint, create_small_table
from formlearn.sources.stores import FileSystemCache, qualify_paths
from formlearn.sources.unpacking import COMPRESSED_SUFFIX_PATTERN

# Matches non-hidden plain or compressed CSV files in a folder. Also valid as a Spark regex.
CSV_NAME_PATTERN = rf"(?s)^[^._].*(?i:\.csv)(?:$|{COMPRESSED_SUFFIX_PATTERN})"

_ENTRY_SCHEMA = "file_name string, path string, size bigint, kind string"
_PATHS_PER_TASK = 100
_BATCH_ROWS = 10_000


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the manifest for one or more files or folders. Paths are literal, not glob patterns.

    An explicit file path is always included, under its base name. Folders are searched recursively
    for plain and compressed `.csv` files, including empty ones, which are named by their relative
    path; entries starting with `.` or `_` are skipped. Raises if a path does not exist, or if
    different files share a name, since `file_name` identifies their records.
    """
    unique_paths = list(
        dict.fromkeys(
            qualify_paths(spark, [paths] if isinstance(paths, str) else paths)
        )
    )
    columns = {
        "file_name": [path.rpartition("/")[2] for path in unique_paths],
        "path": unique_paths,
    }
    manifest_df = build_manifest(
        create_small_table(spark, columns, "file_name string, path string"),
        len(unique_paths),
    )
    if len(unique_paths) == 1:
        return manifest_df
    manifest_df = manifest_df.distinct()
    paths_by_name_df = manifest_df.groupBy("file_name").agg(
        F.min("path").alias("a"), F.max("path").alias("b")
    )
    if collision := paths_by_name_df.where("a <> b").first():
        raise ValueError(f"{collision.a} and {collision.b} have the same name")
    return manifest_df


def build_manifest(paths: DataFrame, n_paths: int) -> DataFrame:
    """Build a manifest from `file_name` and `path` rows. `n_paths` only affects the task count."""
    spark, levels = paths.sparkSession, []
    n_tasks = n_paths // _PATHS_PER_TASK + 1
    while n_tasks:
        observation = Observation()
        entries_df = _expand_paths(
            paths.repartition(min(n_tasks, parallelism(spark))), not levels
        ).observe(
            observation,
            expr("count_if(kind = 'folder') AS n_folders"),
            expr("min(if(kind = 'absent', path, NULL)) AS absent"),
        )
        levels.append(checkpoint(entries_df))
        if observation.get["absent"]:
            raise FileNotFoundError(
                f"There is no file or folder {observation.get['absent']}"
            )
        paths = levels[-1].where("kind = 'folder'")
        n_tasks = observation.get["n_folders"]
    return reduce(DataFrame.union, levels).where("kind = 'file'").drop("kind")


def _expand_paths(paths: DataFrame, is_top: bool) -> DataFrame:
    """Look up metadata for file paths and expand folders into their direct children."""
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def expand_path(fs_cache: FileSystemCache, name: str, uri: str) -> Iterator[tuple]:
        fs, path = fs_cache.locate(uri)
        if (info := fs.get_file_info(path)).type != FileType.Directory:
            yield name, uri, info.size, "file" if info.is_file else "absent"
            return
        prefix = "" if is_top else f"{name}/"
        for child in _list_children(fs, path):
            name_and_uri = prefix + child.base_name, f"{uri}/{child.base_name}"
            if child.type == FileType.Directory and not child.base_name.startswith(
                (".", "_")
            ):
                yield *name_and_uri, None, "folder"
            elif child.is_file and re.match(CSV_NAME_PATTERN, child.base_name):
                yield *name_and_uri, child.size, "file"

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        input_rows = (row for batch in batches for row in batch.to_pylist())
        entries = (
            entry
            for row in input_rows
            for entry in expand_path(fs_cache, row["file_name"], row["path"])
        )
        for rows in batched(entries, _BATCH_ROWS):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return paths.select("file_name", "path").mapInArrow(expand_partition, schema)


def _list_children(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's direct children. Local folders are streamed because Arrow lists eagerly."""
    if not isinstance(fs, LocalFileSystem):
        yield from fs.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        yield from (fs.get_file_info(entry.path) for entry in entries)

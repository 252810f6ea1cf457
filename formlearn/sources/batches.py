"""Incremental Parquet tables with batch commits that are idempotent across reruns and restarts.

Each batch writes its tables to its own staging folder, which is then renamed to `batch-<number>`.
On a file system with atomic renames, readers therefore never see a partial batch. Each folder
supports one writer at a time and is append-only: nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formlearn.sources.storage import list_names, rename, create_small_table

# The interval between full snapshots of an upsert table doubles until it reaches this cap.
_MAX_BATCHES_BETWEEN_SNAPSHOTS = 256


@dataclass(frozen=True)
class Batch:
    """An uncommitted batch and its staging folder."""

    number: int
    folder: str


@dataclass(frozen=True)
class BatchFolder:
    """A folder of numbered batches, each containing the same set of tables."""

    spark: SparkSession
    folder: str

    def committed(self) -> list[int]:
        """Return the committed batch numbers in order."""
        names = list_names(self.spark, f"{self.folder}/batch-*")
        return [int(name.removeprefix("batch-")) for name in names]

    def has(self, number: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(list_names(self.spark, self.path(number)))

    def path(self, number: int) -> str:
        """Return the path of a committed batch."""
        return f"{self.folder}/batch-{number:09d}"

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Batch]:
        """Stage a batch (the next one by default) and commit it only if the block succeeds."""
        if number is None:
            number = max(self.committed(), default=-1) + 1
        batch = Batch(number, _new_attempt_path(self.folder))
        yield batch
        rename(self.spark, batch.folder, self.path(number))

    def read(
        self, table: str, schema: str, batch_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table's rows from the given batches (all committed batches by default)."""
        batch_numbers = self.committed() if batch_numbers is None else batch_numbers
        if not batch_numbers:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path(n)}/{table}" for n in batch_numbers)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    `merge` reduces any set of the table's rows to one per key, and must be associative. Most
    batches store only a delta, which is merged with the latest full snapshot on read, so upsert
    cost scales with batch size rather than table size. Batches before that snapshot are no longer
    read and can be archived. Snapshots are range-partitioned by the first column and all files
    are sorted by it, so a lookup of a few key ranges skips most files and pages.
    """

    batches: BatchFolder
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        batch_numbers = self._live_batches()
        df = self.batches.read(self.name, self.schema, batch_numbers)
        return self.merge(df) if len(batch_numbers) > 1 else df

    def versions(self) -> DataFrame:
        """Return the unmerged row versions, so callers can filter by key before merging."""
        return self.batches.read(self.name, self.schema, self._live_batches())

    def upsert(self, changes_df: DataFrame, batch: Batch) -> None:
        """Merge rows into the table as part of a batch. Every batch must call this once."""
        if _is_snapshot(batch.number):
            merged_df = self.merge(self.versions().unionByName(changes_df))
            merged_df = merged_df.repartitionByRange(merged_df.columns[0])
        else:
            merged_df = self.merge(changes_df)
        merged_df.sortWithinPartitions(merged_df.columns[0]).write.parquet(
            f"{batch.folder}/{self.name}"
        )

    def _live_batches(self) -> list[int]:
        batch_numbers = self.batches.committed()
        latest_snapshot = max(filter(_is_snapshot, batch_numbers), default=0)
        return [number for number in batch_numbers if number >= latest_snapshot]


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call `write` on a staging folder and atomically rename it to `path`, unless `path` exists."""
    if not list_names(spark, path):
        staging_path = _new_attempt_path(path.rpartition("/")[0])
        write(staging_path)
        rename(spark, staging_path, path)


def _new_attempt_path(folder: str) -> str:
    return f"{folder}/attempt-{uuid.uuid4().hex}"


def _is_snapshot(number: int) -> bool:
    n_batches = number + 1
    return n_batches.bit_count() == 1 or n_batches % _MAX_BATCHES_BETWEEN_SNAPSHOTS == 0

"""Train/test splits in row order, without random shuffling or stratification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, struct, when

from formlearn.operators.ordering import GroupRanks, KeyRanks, with_position
from formlearn.sources.storage import materialize

TRAIN_FRACTION = 0.7


@dataclass(frozen=True)
class Split:
    """A DataFrame and the predicate that selects its training rows."""

    source: DataFrame
    in_train: Column

    @property
    def rows(self) -> DataFrame:
        """All rows, with a `split` column set to "train" or "test"."""
        return self.source.withColumn(
            "split", when(self.in_train, "train").otherwise("test")
        )

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.source.filter(self.in_train)

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.source.filter(~self.in_train)

    def applied_to(self, df: DataFrame) -> "Split":
        """Apply the predicate to another DataFrame, such as the full rows of a key-only split."""
        return Split(df, self.in_train)


def ordered_split(
    df: DataFrame,
    key: str = "row_id",
    fraction: float = TRAIN_FRACTION,
    error: float = 0.0,
) -> Split:
    """Assign the first `floor(fraction * N)` rows, ordered by a unique integer key, to training.

    Only the boundary key is computed, so no rows are shuffled and each set is a key range filter
    that can be pushed down to Parquet scans. With `error` above 0 the training set may be up to
    `error * N` rows larger, which saves histogram passes.
    """
    _check_fraction(fraction)
    ranks = KeyRanks(df, key)
    n_train = int(fraction * len(ranks))
    if n_train == 0:
        return Split(df, lit(False))
    [boundary_key] = ranks.keys_at([n_train], tolerance=int(error * len(ranks)))
    return Split(df, col(key) <= boundary_key)


def ordered_split_wide_rows(
    df: DataFrame, key: str = "row_id", **options: float
) -> Split:
    """Run `ordered_split` on a materialized key column, for rows that are expensive to scan."""
    return ordered_split(materialize(df.select(key)), key, **options).applied_to(df)


def file_order_split(
    df: DataFrame,
    file_col: str = "file_name",
    key: str = "record_no",
    fraction: float = TRAIN_FRACTION,
) -> Split:
    """Split like `ordered_split`, by file name and then by an integer key unique within each file.

    Per-file row counts identify the file containing the boundary, and only that file is searched.
    No rows are shuffled. Null file names sort first.
    """
    _check_fraction(fraction)
    file_ranks = GroupRanks(df, file_col)
    n_train = int(fraction * len(file_ranks))
    if n_train == 0:
        return Split(df, lit(False))
    boundary_file, rank = file_ranks.locate(n_train)
    [boundary_key] = KeyRanks(
        df.filter(col(file_col).eqNullSafe(boundary_file)), key
    ).keys_at([rank])
    boundary = struct(lit(boundary_file).alias(file_col), lit(boundary_key).alias(key))
    return Split(df, struct(file_col, key) <= boundary)


def ranked_split(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    fraction: float = TRAIN_FRACTION,
) -> Split:
    """Split like `ordered_split`, ordered by arbitrary columns within each `by` group.

    Requires one range shuffle, and adds `position` and `group_size` columns.
    """
    _check_fraction(fraction)
    in_train = col("position") < floor(col("group_size") * float(fraction))
    return Split(with_position(df, order_by, by), in_train)


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The training fraction must lie between 0 and 1, not {fraction}"
        )

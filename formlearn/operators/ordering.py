"""Global ranks and row positions, computed without a single-partition sort."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from formlearn.operators.joins import lookup_join
from formlearn.sources.storage import checkpoint

# Each histogram pass splits a key range into at most 2**16 + 1 buckets.
_BUCKET_BITS = 16
# The narrowest buckets span 2**6 values, so a 64-bit mask can represent all their keys.
_MASK_BITS = 6


@dataclass(frozen=True)
class _KeyRange:
    """The key range [`low`, `high`], with `size` rows in it and `before` rows below it."""

    low: int
    high: int
    size: int
    before: int = 0

    def pick(self, rank: int, mask: int) -> "_KeyRange":
        """Return the single-key range at `rank`, given a bitmask of the keys present."""
        present_keys = [
            key for key in range(self.low, self.high + 1) if mask >> (key % 64) & 1
        ]
        key = present_keys[rank - 1 - self.before]
        return _KeyRange(key, key, 1, rank - 1)


class KeyRanks:
    """Order statistics of a column of unique integers, such as row ids.

    The key at a given rank is found by iterative histogram refinement. Each pass reads only the
    key column and shuffles only bucket counts; later passes prune most files by key range.
    Four million consecutive ids need one pass, and any set of keys needs at most four.
    """

    def __init__(self, df: DataFrame, key: str):
        self._keys = df.select(col(key).cast("bigint").alias("key"))
        self._whole = _KeyRange(
            *self._keys.selectExpr("min(key)", "max(key)", "count(*)").first()
        )

    def __len__(self) -> int:
        return self._whole.size

    def keys_at(self, ranks: Iterable[int], tolerance: int = 0) -> list[int]:
        """Return the key at each 1-based rank, or at most `tolerance` ranks above it."""
        ranks = list(ranks)
        if not all(1 <= rank <= len(self) for rank in ranks):
            raise ValueError(f"Ranks must lie between 1 and {len(self)}, not {ranks}")

        def is_resolved(rank: int, bounds: _KeyRange) -> bool:
            return (
                bounds.low == bounds.high
                or bounds.before + bounds.size - rank <= tolerance
            )

        ranges_by_rank = dict.fromkeys(ranks, self._whole)
        while unresolved := {
            r: bounds
            for r, bounds in ranges_by_rank.items()
            if not is_resolved(r, bounds)
        }:
            ranges_by_rank |= self._zoom(unresolved)
        return [ranges_by_rank[rank].high for rank in ranks]

    def _zoom(self, ranges_by_rank: dict[int, _KeyRange]) -> dict[int, _KeyRange]:
        """Narrow each rank's key range to the histogram bucket containing that rank."""
        distinct_ranges = set(ranges_by_rank.values())
        max_span_bits = max(
            (bounds.high - bounds.low).bit_length() for bounds in distinct_ranges
        )
        shift = max(_MASK_BITS, max_span_bits - _BUCKET_BITS)
        mask = expr("bit_or(shiftleft(1L, int(key & 63)))")
        histogram = (
            self._keys.filter(
                " OR ".join(
                    f"key BETWEEN {r.low}L AND {r.high}L" for r in distinct_ranges
                )
            )
            .groupBy(shiftright("key", shift).alias("bucket"))
            .agg(F.min("key"), F.max("key"), count("*"), mask)
            .toArrow()
            .sort_by("bucket")
        )
        _, lows, highs, sizes, masks = (
            column.to_numpy() for column in histogram.columns
        )
        offsets = np.cumsum(sizes) - sizes
        narrowed = {}
        for rank, bounds in ranges_by_rank.items():
            rows_before = (
                offsets - offsets[np.searchsorted(lows, bounds.low)] + bounds.before
            )
            index = np.searchsorted(rows_before, rank) - 1
            bucket = _KeyRange(
                *(int(column[index]) for column in (lows, highs, sizes, rows_before))
            )
            narrowed[rank] = (
                bucket.pick(rank, int(masks[index])) if shift == _MASK_BITS else bucket
            )
        return narrowed


class GroupRanks:
    """Map a global row rank to its group, such as a file, with groups ordered by name.

    Only the per-group counts are sorted, and only one total per partition is collected.
    """

    def __init__(self, df: DataFrame, group: str):
        counts = df.groupBy(col(group).alias("name")).count().repartitionByRange("name")
        self._counts = checkpoint(counts.withColumn("task", spark_partition_id()))
        self._totals = sorted(self._counts.groupBy("task").sum("count").collect())

    def __len__(self) -> int:
        return sum(total for _, total in self._totals)

    def locate(self, rank: int) -> tuple[object, int]:
        """Return the group name and within-group rank for a global rank. Both ranks are 1-based."""
        if not 1 <= rank <= len(self):
            raise ValueError(f"The rank must lie between 1 and {len(self)}, not {rank}")
        for partition_id, total in self._totals:
            if rank <= total:
                break
            rank -= total
        rows_before = F.sum("count").over(
            Window.partitionBy("task").orderBy("name")
        ) - col("count")
        groups = self._counts.filter(col("task") == partition_id).withColumn(
            "rank", rank - rows_before
        )
        return tuple(
            groups.filter("rank BETWEEN 1 AND count").select("name", "rank").first()
        )


def with_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`.

    Rows are range-partitioned, so a large group spans many partitions. Each partition numbers its
    rows locally, and one count per partition and group gives the offsets to global positions.
    `order_by` must be unique within a group.
    """
    sort_keys = [*by, *order_by]
    numbered = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*by) if by else lit(0))
    group_window = Window.partitionBy("_group")
    offsets = (
        numbered.groupBy("_group", "_task")
        .agg(count("*").alias("n"), F.max("_serial").alias("last"))
        .select(
            "_group",
            "_task",
            (F.sum("n").over(group_window.orderBy("_task")) - 1 - col("last")).alias(
                "_offset"
            ),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    return lookup_join(numbered, offsets, ["_group", "_task"], "inner").select(
        *df.columns, expr("_serial + _offset AS position"), "group_size"
    )

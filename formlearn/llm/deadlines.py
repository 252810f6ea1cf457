"""Earliest-deadline-first (EDF) scheduling of blocks, without a sequential pass over the slots.

The slots occupied by a set of blocks do not depend on service order, and lower-priority blocks
never delay them. Each block is therefore first assigned a FIFO slot (`turn`) in release order. Each
time bucket (`stretch`) then independently reassigns these slots among its own blocks, using running
sums to recursively split the slots between the higher- and lower-priority halves.

A block whose window is longer than a bucket can only use slots that the others leave idle, until
its deadline approaches. These long-window blocks are first scheduled on the idle slots alone, using
larger buckets, which narrows each window to the bucket-sized interval in which it is served.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.operators.ordering import with_position
from formlearn.sources.storage import checkpoint

_KEY = ["lane", "block"]


def assign_slots(blocks: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """Add a `slot` column, assigning each slot to the released block with the earliest deadline.

    Blocks are keyed by `lane` and `block`, and their `release` and `deadline` times must be
    feasible. Ties are broken by lowest lane, and a slot stays idle if no block is pending.

    `bucket_sizes` must be ascending, and the last must cover every window. They do not affect the
    result. Each task sorts two buckets' worth of the blocks that exceed the next smaller size.
    """
    queue = with_running_sum(blocks, ["release", *_KEY], lit(1), less=col("release"))
    queue = queue.select(
        *_KEY,
        "release",
        "deadline",
        expr("greatest(release, total - lowest) AS turn"),
        struct(*blocks.columns).alias("given"),
    )
    return _assign_by_deadline(queue, bucket_sizes).select("given.*", "slot")


def with_running_sum(
    rows: DataFrame, order_by: Sequence[str], delta: Column, less: Column | int = 0
) -> DataFrame:
    """Add `total` (running sum of `delta`) and `lowest` (minimum `total - less` in preceding rows).

    Range partitions are summed independently. Only one summary row from each goes to a single task.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    window = Window.partitionBy("range").orderBy(*order_by)
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    local_sums = checkpoint(partitioned).withColumn(
        "total", F.sum(delta).over(cumulative)
    )
    net_total = col("total") - less

    range_stats = local_sums.groupBy("range").agg(
        F.sum(delta).alias("sum"), F.min(net_total).alias("low")
    )
    prior_ranges = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    range_stats = range_stats.withColumn(
        "carry", coalesce(F.sum("sum").over(prior_ranges), lit(0))
    )
    range_stats = range_stats.withColumn(
        "low", F.min(expr("carry + low")).over(prior_ranges)
    ).drop("sum")
    joined = lookup_join(
        local_sums.withColumn("lowest", F.min(net_total).over(preceding)),
        range_stats,
        ["range"],
    )
    return joined.select(
        *rows.columns,
        expr("carry + total AS total"),
        expr("least(carry + lowest, low) lowest"),
    )


def _assign_by_deadline(queue: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """Reassign FIFO slots by deadline. A `slot` past its deadline signals a miss but is inexact."""
    bucket_size, *larger_sizes = bucket_sizes
    if larger_sizes:
        queue = _narrow_windows(checkpoint(queue), bucket_size, larger_sizes)
    release_bucket = expr(f"release div {bucket_size}")
    candidates = queue.withColumn(
        "stretch", explode(array(release_bucket, release_bucket + 1))
    )
    deadline_rank = (
        row_number().over(Window.partitionBy("stretch").orderBy("deadline", *_KEY)) - 1
    )
    candidates = checkpoint(candidates.withColumn("urgency", deadline_rank))
    n_bits = (candidates.agg(F.max("urgency")).first()[0] or 0).bit_length()
    due_blocks = candidates.filter(f"(deadline - 1) div {bucket_size} = stretch")
    return checkpoint(
        due_blocks.join(_winners(candidates, n_bits), ["stretch", "urgency"])
    )


def _narrow_windows(
    queue: DataFrame, bucket_size: int, larger_sizes: Sequence[int]
) -> DataFrame:
    """Narrow every window to at most `bucket_size` without changing the schedule."""
    has_long_window = expr(f"deadline - release > {bucket_size}")
    slots = queue.select("turn")
    short_window_df = queue.filter(~has_long_window).drop("turn")
    events = short_window_df.selectExpr("release AS time", "false AS is_slot").union(
        slots.selectExpr("turn", "true")
    )
    # The running balance of blocks minus slots hits a new minimum exactly when no block is pending.
    balance = with_running_sum(events, events.columns, expr("if(is_slot, -1, 1)"))
    idle_slots = balance.filter("total < least(lowest, 0)").selectExpr("time AS turn")
    narrowed_df = _assign_by_deadline(
        _match_fifo(queue.filter(has_long_window).drop("turn"), idle_slots),
        larger_sizes,
    )
    new_release = least("slot", col("deadline") - bucket_size)
    narrowed_df = narrowed_df.withColumns(
        {"release": new_release, "deadline": new_release + bucket_size}
    )
    return _match_fifo(
        short_window_df.union(narrowed_df.select(*short_window_df.columns)), slots
    )


def _match_fifo(blocks: DataFrame, slots: DataFrame) -> DataFrame:
    """Pair blocks with slots in FIFO order. Both inputs must have the same row count."""
    blocks = with_position(blocks, ["release", *_KEY])
    slots = with_position(slots, ["turn"])
    return blocks.join(slots, ["position", "group_size"]).drop("position", "group_size")


def _winners(rivals: DataFrame, n_bits: int) -> DataFrame:
    """Compute, bit by bit, the `urgency` rank of the block assigned to each `slot` of a bucket."""
    events = rivals.selectExpr(
        "stretch",
        "urgency",
        "0L bits",
        "stack(2, release, false, turn, true) AS (time, is_slot)",
    )
    window = Window.partitionBy("stretch", "bits").orderBy("time", "is_slot")
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    is_slot = col("is_slot")
    for bit_index in reversed(range(n_bits)):
        bit = getbit("urgency", lit(bit_index))
        balance = F.sum(when(is_slot, -1).otherwise(1 - bit)).over(cumulative)
        is_idle = col("balance") < least(F.min("balance").over(preceding), lit(0))
        bits = 2 * col("bits") + when(is_slot, is_idle.cast("int")).otherwise(bit)
        events = events.withColumn("balance", balance).withColumn("bits", bits)
    return events.filter(is_slot).selectExpr(
        "stretch", "int(bits) AS urgency", "time AS slot"
    )

"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. Block j of a source with weight w is released at slot
floor(j / w) and due by ceil((j + 1) / w), and each slot is assigned to the released block with the
earliest deadline. After any t slots, every source's block count differs from w * t by less than
one (Baruah et al., "Proportionate progress", 1996).

The schedule is a table of blocks computed from row counts alone. Each source's rows are bucketed
(`cell`) by shuffle key, and the schedule maps buckets to output partitions (`part`). Rows are
therefore routed directly to their partition, where their exact position is computed.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    log2,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from formlearn.llm.columns import pack_row, unpack_row
from formlearn.llm.deadlines import with_running_sum, assign_slots
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import parallelism
from formlearn.sources.storage import create_small_table

_BLOCKS_PER_RUN = 100_000
# A bucket spanning two partitions is sent to both, so about one row in this many is replicated.
_CELLS_PER_PART = 16
_PARTS_PER_CORE = 4
# Minimum blocks per source in a scheduling interval, so few are deferred to longer intervals.
_BLOCKS_PER_LANE = 16
# Significant decimal digits that a double is guaranteed to preserve.
_WEIGHT_DIGITS = 15


def temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a `weight` for each `source`, including null: its row count raised to `exponent`.

    An exponent below 1 flattens the distribution across sources.
    """
    return docs.groupBy("source").agg(F.pow(count("*"), exponent).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    block_rows: int = 8,
    seed: int = 0,
    part_rows: int = 100_000,
    stretch_blocks: int = 500,
) -> DataFrame:
    """Order the rows so that sources are interleaved according to `weights`.

    Adds or overwrites the row's zero-based `position`, `target_weight`, its `block` within its
    source, and the block's `release`, `deadline` and `slot`. Once a source is exhausted, some slots
    stay empty and the remaining sources keep their relative proportions; `on_target` flags the
    rows before the first incomplete block.

    Weights need not sum to 1, and are precise to 15 digits of the largest. Pass a DataFrame of
    `source` and `weight`, or a mapping in which `None` groups the null source with all unlisted
    ones. Sources without a positive weight are dropped, and weights of sources without rows are
    ignored. Deadline ties are broken by source name. Rows with the same id are consecutive within
    their source, ordered by text; rows with a null id are shuffled by text hash. Empty input
    produces empty output.

    `part_rows` and `stretch_blocks` bound the rows and blocks per task and do not affect the result.
    """
    if min(block_rows, part_rows, stretch_blocks) < 1:
        raise ValueError("All sizes must be positive")
    spark, source = docs.sparkSession, col("source")
    if isinstance(weights, Mapping):
        source = when(
            source.isin([name for name in weights if name is not None]), source
        )
        columns = {"source": list(weights), "weight": list(weights.values())}
        weights = create_small_table(spark, columns, "source string, weight double")
    df = pack_row(docs, lane=_lane_key(source), draw=_shuffle_key(docs, seed))
    sources = _build_lanes(df, weights)
    n_rows = sources.agg(F.sum("size")).first()[0] or 1
    part_rows = min(
        part_rows, math.ceil(n_rows / (_PARTS_PER_CORE * parallelism(spark)))
    )
    n_partitions = math.ceil(n_rows / part_rows)

    blocks = assign_slots(
        _blocks(sources, block_rows, n_rows), _interval_lengths(sources, stretch_blocks)
    )
    blocks = with_running_sum(blocks, ["slot"], col("n_rows")).selectExpr(
        "* EXCEPT (total, lowest)",
        "total - n_rows AS start",
        f"int(start div {part_rows}) AS part",
    )
    blocks = SizedTable.store(blocks).rows
    first_incomplete_slot = (
        blocks.filter(col("n_rows") < block_rows).agg(F.min("slot")).first()[0]
    )

    ranked = _rank_in_parts(df, blocks, block_rows, n_partitions)
    partitioned_blocks = blocks.repartitionById(n_partitions, "part").hint(
        "shuffle_hash"
    )
    return unpack_row(
        ranked.join(partitioned_blocks, ["part", "lane", "block"]),
        **{
            name: col(name)
            for name in ("target_weight", "block", "release", "deadline", "slot")
        },
        position=col("start") + col("rank") % block_rows,
        on_target=col("slot") < lit(first_incomplete_slot),
    ).sortWithinPartitions("position")


def _lane_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(source.alias("source"))


def _shuffle_key(docs: DataFrame, seed: int) -> Column:
    """Return the sort key for shuffling rows within a source. Reads `text` only if an id is null."""
    id_hash = xxhash64("doc_id", lit(seed))
    if "text" not in docs.columns or docs.filter("doc_id IS NULL").isEmpty():
        return id_hash
    return when(isnull("doc_id"), xxhash64("text", lit(seed))).otherwise(id_hash)


def _build_lanes(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each weighted source (`lane`) with its `size` and integer `share` of each `period`."""
    weight = col("weight").cast("double")
    is_valid = coalesce((weight >= 0) & (weight < math.inf), lit(True))
    source_weights = weights.groupBy(_lane_key(col("source")).alias("lane"))
    source_weights = source_weights.agg(
        F.sum(weight).alias("weight"), every(is_valid).alias("ok")
    )
    source_weights = SizedTable.store(source_weights)
    if not source_weights.rows.filter("NOT ok").isEmpty():
        raise ValueError("Weights must be finite and not negative")
    sizes = df.groupBy("lane").agg(count("*").alias("size"))
    sources = SizedTable.store(
        lookup_join(sizes, source_weights, ["lane"], "inner").filter(weight > 0)
    ).rows

    # Integer shares make releases and deadlines exact, and their sum order-independent.
    max_weight = sources.agg(F.max(weight)).first()[0] or 1
    scaled = (
        weight / 10.0 ** math.floor(math.log10(max_weight)) * 10 ** (_WEIGHT_DIGITS - 1)
    )
    sources = sources.withColumn(
        "share", greatest(scaled, lit(1)).cast("decimal(38, 0)")
    )
    period = sources.agg(F.sum("share")).first()[0]
    return sources.withColumn("period", lit(period).cast("decimal(38, 0)"))


def _blocks(sources: DataFrame, block_rows: int, n_rows: int) -> DataFrame:
    """Generate each source's blocks, ending with its first incomplete block, which may be empty."""
    last_block = f"size div {block_rows}"
    step = _BLOCKS_PER_RUN
    batches = sources.selectExpr(
        "*", f"explode(sequence(0L, {last_block}, {step}L)) AS first"
    )
    blocks = batches.repartition(
        n_rows // (block_rows * step) + 1, "lane", "first"
    ).selectExpr(
        "*",
        f"explode(sequence(first, least(first + {step - 1}, {last_block}))) AS block",
    )
    blocks = blocks.selectExpr(
        "lane",
        "block",
        f"least({block_rows}, size - block * {block_rows}) AS n_rows",
        "double(share) / double(period) AS target_weight",
        "block * period div share AS release",
        "((block + 1) * period - 1) div share + 1 AS deadline",
    )
    return SizedTable.store(blocks).rows


def _interval_lengths(sources: DataFrame, stretch_blocks: int) -> list[int]:
    """Return increasing interval lengths, each fitting about `stretch_blocks` remaining blocks.

    Sources are grouped by window size, rounded up to a power of two, so at most 64 rows are collected.
    """
    window = expr("period div share + 2")
    groups = sources.groupBy(ceil(log2(window))).agg(
        F.max(window).alias("window"),
        count("*").alias("n_lanes"),
        expr("sum(double(share) / double(period)) AS weight"),
    )
    groups, lengths = groups.collect(), []
    while groups:
        n_blocks = max(
            stretch_blocks, _BLOCKS_PER_LANE * sum(group.n_lanes for group in groups)
        )
        lengths.append(math.ceil(n_blocks / sum(group.weight for group in groups)))
        groups = [group for group in groups if group.window > lengths[-1]]
    return lengths or [1]


def _rank_in_parts(
    df: DataFrame, blocks: DataFrame, block_rows: int, n_partitions: int
) -> DataFrame:
    """Replicate each bucket to every partition (`part`) it overlaps, then add `rank` and `block`."""
    bucket_keys = ["lane", "cell"]
    n_bits = (_CELLS_PER_PART * n_partitions).bit_length()
    df = df.withColumn("cell", shiftright("draw", 64 - n_bits))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("cell")
    ) - col("count")
    block_range = (
        f"sequence(offset div {block_rows}, (offset + count - 1) div {block_rows})"
    )
    routes = (
        df.groupBy(*bucket_keys)
        .count()
        .withColumn("offset", bucket_offset)
        .repartition(n_partitions // block_rows + 1, *bucket_keys)
        .selectExpr(*bucket_keys, "offset", f"explode({block_range}) AS block")
        .join(blocks.select("lane", "block", "part"), ["lane", "block"])
        .groupBy(*bucket_keys, "offset")
        .agg(collect_set("part").alias("parts"))
    )
    routed = lookup_join(df, SizedTable.store(routes), bucket_keys, "inner")
    routed = routed.withColumn("part", explode("parts")).repartitionById(
        n_partitions, "part"
    )
    input_cols = df.schema["row"].dataType.names
    tiebreakers = [
        col("row")[name] for name in ("doc_id", "text") if name in input_cols
    ]
    rank_in_bucket = row_number().over(
        Window.partitionBy("part", *bucket_keys).orderBy("draw", *tiebreakers)
    )
    ranked = routed.withColumn("rank", col("offset") + rank_in_bucket - 1)
    return ranked.withColumn("block", expr(f"rank div {block_rows}"))

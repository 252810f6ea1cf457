"""Selective joins on tables with wide rows that avoid shuffling unmatched rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import Limit
from formlearn.sources.storage import materialize

# Maximum size of a broadcast Bloom filter. Beyond it, more keys only raise the false positive rate.
FILTER_BYTES = Limit("spark.formlearn.filterBytes", 64 * 2**20)

_BITS_PER_KEY = 16
# Spark's bitmap aggregate holds 2**15 bits, so one hash provides up to four bit positions.
_BLOCK_BITS = 15
_BLOCK_BYTES = 2**_BLOCK_BITS // 8
_MAX_PROBES = 4


def sparse_join(
    rows: DataFrame, table: SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return the same result as `lookup_join`. Join keys must have the same types on both sides.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, at two
    bytes per key. Only the rows that pass the filter are shuffled.
    """
    if table.fits_broadcast:
        return lookup_join(rows, table, on, how)
    candidates, unmatched = _split_by_bloom_filter(rows, table, on)
    joined = lookup_join(materialize(candidates), table, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _split_by_bloom_filter(
    rows: DataFrame, table: SizedTable, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in the table and those whose key definitely is not."""
    n_bytes = min(table.n_rows * _BITS_PER_KEY // 8, FILTER_BYTES.of(rows.sparkSession))
    n_blocks = max(1, n_bytes // _BLOCK_BYTES)
    n_probes = min(_MAX_PROBES, math.ceil(n_blocks * 2**_BLOCK_BITS / table.n_rows / 2))
    block = pmod(xxhash64(*on), lit(n_blocks)).alias("_block")
    bit_positions = [
        shiftrightunsigned(xxhash64(lit(1), *on), probe * _BLOCK_BITS + 1)
        % 2**_BLOCK_BITS
        for probe in range(n_probes)
    ]
    bits = table.rows.select(block, explode(array(*bit_positions)).alias("place"))
    blocks = bits.groupBy("_block").agg(bitmap_construct_agg("place").alias("bitmap"))
    # An array is probed in place, whereas a binary value would be copied for every row.
    word_expr = "bigint(conv(hex(substring(bitmap, at, 8)), 16, -10))"
    words_expr = (
        f"transform(sequence(1, {_BLOCK_BYTES}, 8), at -> {word_expr}) AS _words"
    )
    blocks = broadcast(materialize(blocks.selectExpr("_block", words_expr)))

    # Words are big-endian, so XOR the bit position with 56 to reverse the byte order.
    probes = (
        getbit(col("_words")[shiftright(position, 6)], (position % 64).bitwiseXOR(56))
        == 1
        for position in bit_positions
    )
    may_match = coalesce(reduce(lambda acc, x: acc & x, probes), lit(False))
    probed = rows.select("*", block).join(blocks, "_block", "left")
    return tuple(
        probed.filter(cond).drop("_block", "_words") for cond in (may_match, ~may_match)
    )

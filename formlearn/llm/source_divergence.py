"""Measure term-frequency divergence between each language's sources and find overused terms.

Frequencies are integers scaled by 10**9, so results are exact regardless of partitioning. With
add-one smoothing, a term occurring c times among N tokens in a vocabulary of size V has frequency
`1 + floor(10**9 * (c + 1) / (N + V))`. A frequency p diverges from q by `floor((p - q)**2 / q)`,
and the sum over the vocabulary is Pearson's chi-squared divergence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from formlearn.llm.columns import text_or_empty
from formlearn.llm.term_counts import count_terms
from formlearn.operators.joins import SizedTable, lookup_join

_GROUP_KEY = ["lang", "source"]
_TILE_KEY = ["lang", "shard", "from_block", "to_block"]
_MATRIX_ENTRIES = 2**16


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    tile_terms: int = 2048,
    tile_sources: int = 128,
) -> DataFrame:
    """Compare each `source` of each `lang` with the other sources, and with the whole language.

    A language's vocabulary is the terms that occur in at least `min_docs` of its rows. Returns
    `lang`, `source`, `part`, `item`, `value` and `rank` (1-based, by descending value, then item):

    - part "pair": every other source as the item, with the divergence from it;
    - part "term": the `top_terms` terms most overrepresented in the source versus its language.

    A null text, language or source is treated as an empty string, and duplicate rows count each
    time. A source without terms is compared like any other, and all pairs are 0 if the vocabulary
    is empty. Empty input returns no rows, and other columns are ignored. The tile sizes bound task
    memory and do not affect the result.
    """
    counts = SizedTable.store(count_terms(docs, _GROUP_KEY)).rows
    vocabulary = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("n_docs").alias("n_docs")
    )
    vocabulary = SizedTable.store(
        vocabulary.filter(col("n_docs") >= min_docs).drop("n_docs")
    )
    vocab_counts = lookup_join(
        counts.drop("n_docs"), vocabulary, ["lang", "term"], "inner"
    )
    vocab_counts = SizedTable.store(vocab_counts).rows
    groups = _group_totals(docs, vocab_counts, vocabulary.rows)

    freqs = lookup_join(vocab_counts, groups, _GROUP_KEY, "inner").withColumn(
        "p", _scaled_frequency("count", "total")
    )
    pairs = _pair_divergences(freqs, groups.rows, tile_terms, tile_sources)
    overrepresented = freqs.withColumn(
        "q", _scaled_frequency("lang_count", "lang_total")
    ).filter("p > q")
    terms = overrepresented.selectExpr(
        *_GROUP_KEY, "term AS item", "(p - q) * (p - q) div q AS value"
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(terms, "term").filter(col("rank") <= top_terms)
    )


def _scaled_frequency(count: str, total: str) -> Column:
    """Compute the scaled, smoothed frequency, using slower decimals only on 64-bit overflow."""
    long_expr = f"try_multiply({count} + 1, 1000000000L) div ({total} + n_terms)"
    decimal_expr = (
        f"(cast({count} + 1 AS decimal(20)) * 1000000000) div ({total} + n_terms)"
    )
    return expr(f"1 + if(n_terms = 0, 0, coalesce({long_expr}, {decimal_expr}))")


def _group_totals(
    docs: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> SizedTable:
    """Compute each group's `total` and its language's `lang_total`, `n_terms` and `n_sources`."""
    keys = (text_or_empty(col(name).cast("string")).alias(name) for name in _GROUP_KEY)
    counts = docs.select(*keys, lit(0).alias("count")).union(
        vocab_counts.select(*_GROUP_KEY, "count")
    )
    groups = SizedTable.store(
        counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("total"))
    ).rows
    groups_and_terms = groups.select("lang", "total").union(
        vocabulary.selectExpr("lang", "NULL")
    )
    lang_stats = groups_and_terms.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.count("total").alias("n_sources"),
        count_if(isnull("total")).alias("n_terms"),
    )
    return SizedTable.store(
        lookup_join(groups, SizedTable.store(lang_stats), ["lang"], "inner")
    )


def _pair_divergences(
    freqs: DataFrame, groups: DataFrame, tile_terms: int, tile_sources: int
) -> DataFrame:
    """Sum pairwise divergences in tiles, each covering one vocabulary shard and two source blocks.

    Frequencies are stored only for terms observed in a source. A row with a null term gives each
    tile the source's default frequency for unseen terms.
    """
    n_shards = expr(f"n_terms div {tile_terms} + 1")
    observed = freqs.withColumn("shard", pmod(xxhash64("term"), n_shards))
    defaults = groups.withColumns(
        {"term": lit(None), "p": _scaled_frequency("0", "total")}
    )
    defaults = defaults.withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
    columns = [*_GROUP_KEY, "shard", "term", "p", "n_terms", "n_sources"]

    n_blocks = f"(n_sources div {tile_sources} + 1)"
    tiles = (
        observed.select(*columns)
        .union(defaults.select(*columns))
        .selectExpr("*", f"pmod(xxhash64(source), {n_blocks}) AS block")
        # Negative steps replicate a source across its tile row, the rest across its tile column.
        .selectExpr("*", f"explode(sequence(1 - {n_blocks}, {n_blocks} - 1)) AS step")
        .selectExpr(
            "* EXCEPT (n_sources, step)",
            f"pmod(block + greatest(step, 0), {n_blocks}) AS from_block",
            f"pmod(block + least(step, 0), {n_blocks}) AS to_block",
        )
    )
    schema = "lang string, source string, item string, value bigint"
    partial_sums = (
        tiles.groupBy(*_TILE_KEY)
        .applyInArrow(_sum_tile, schema)
        .filter("source <> item")
    )
    return partial_sums.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _sum_tile(key: tuple, rows: pa.Table) -> pa.Table:
    lang, shard, from_block, to_block = key
    sources = rows["source"].combine_chunks().dictionary_encode()
    terms = rows["term"].combine_chunks().dictionary_encode()
    source_ids = sources.indices.to_numpy()
    term_ids = terms.indices.fill_null(-1).to_numpy()
    row_freqs = rows["p"].to_numpy()
    is_default = term_ids < 0
    defaults, blocks = np.empty((2, len(sources.dictionary)), np.int64)
    defaults[source_ids[is_default]], blocks[source_ids] = (
        row_freqs[is_default],
        rows["block"].to_numpy(),
    )
    freqs = np.repeat(defaults[:, None], len(terms.dictionary), axis=1)
    freqs[source_ids[~is_default], term_ids[~is_default]] = row_freqs[~is_default]

    from_ids, to_ids = (
        np.flatnonzero(blocks == block.as_py()) for block in (from_block, to_block)
    )
    # The first shard counts all terms as unseen, and each shard corrects that for its own terms.
    n_unseen = (0 if shard.as_py() else rows["n_terms"][0].as_py()) - freqs.shape[1]
    sums = n_unseen * _divergence(defaults[from_ids, None], defaults[to_ids])
    chunk_size = _MATRIX_ENTRIES // (sums.size + 1) + 1
    for start in range(0, freqs.shape[1], chunk_size):
        chunk = freqs[:, start : start + chunk_size]
        sums += _divergence(chunk[from_ids, None], chunk[to_ids]).sum(axis=2)
    return pa.table(
        {
            "lang": pa.repeat(lang, sums.size),
            "source": sources.dictionary.take(np.repeat(from_ids, len(to_ids))),
            "item": sources.dictionary.take(np.tile(to_ids, len(from_ids))),
            "value": sums.ravel(),
        }
    )


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )

"""Vocabularies stored as DataFrames of `word` and `word_id`, so they scale to any size."""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from formlearn.arrays import to_list_array
from formlearn.functions.text import words
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.operators.ordering import with_position
from formlearn.sources.storage import checkpoint

# Pre-aggregate partition sketches into this many groups to avoid merging them all in one task.
_SKETCH_GROUPS = 256


def explode_words(df: DataFrame, text: Column | str, *keep: Column | str) -> DataFrame:
    """Explode the text into one row per `word`, retaining the `keep` columns."""
    return df.select(*keep, explode(words(text)).alias("word"))


def assign_word_ids(distinct_words: DataFrame, first_id: int = 0) -> DataFrame:
    """Add consecutive `word_id`s in code-point order, regardless of partitioning."""
    numbered = with_position(distinct_words, ["word"])
    return numbered.select(
        *distinct_words.columns, (col("position") + first_id).alias("word_id")
    )


def next_word_id(vocabulary: DataFrame) -> int:
    """Return the maximum `word_id` plus one, or 0 for an empty vocabulary."""
    return vocabulary.selectExpr("coalesce(max(word_id) + 1, 0)").first()[0]


def build_vocabulary(df: DataFrame, text: Column | str) -> DataFrame:
    """Assign a 0-based id to each distinct word in the text, in code-point order."""
    return assign_word_ids(explode_words(df, text).distinct())


def find_new_words(
    df: DataFrame, text: Column | str, vocabulary: DataFrame
) -> DataFrame:
    """Return the out-of-vocabulary words, with new ids above the current maximum."""
    new_words = explode_words(df, text).distinct().join(vocabulary, "word", "left_anti")
    return assign_word_ids(new_words, next_word_id(vocabulary))


def word_counts(
    df: DataFrame, text: Column | str, vocabulary: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Count vocabulary words per row, returning the `keep` columns, `word`, `n` and `word_id`.

    Counts come from run-length encoding each row's sorted words, which avoids a shuffle.
    """
    run_ends_sql = "filter(sequence(0, size(found)), i -> i > 0 AND NOT get(found, i) <=> found[i - 1])"
    run_sql = (
        "struct(found[stop - 1], bigint(stop - coalesce(get(run_ends, i - 1), 0)))"
    )
    counts = (
        df.select(*keep, sort_array(words(text)).alias("found"))
        .withColumn("run_ends", expr(run_ends_sql))
        .selectExpr(
            *keep, f"inline(transform(run_ends, (stop, i) -> {run_sql})) AS (word, n)"
        )
    )
    return lookup_join(counts, SizedTable.of_stored(vocabulary), ["word"], "inner")


def encode_words(df: DataFrame, text: Column | str, vocabulary: DataFrame) -> DataFrame:
    """Add `word_ids`: the id of each word in text order, or null for out-of-vocabulary words.

    A vocabulary within the broadcast limit is applied as a map-side lookup. Otherwise the words
    are exploded, joined to the vocabulary and aggregated back by row.
    """
    lookup_table = SizedTable.of_stored(
        vocabulary.select("word", "word_id").dropna(subset="word")
    )
    if lookup_table.fits_broadcast:
        broadcast_vocab = df.sparkSession.sparkContext.broadcast(
            lookup_table.rows.toArrow()
        )

        def lookup_word_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_index = pd.Index(broadcast_vocab.value["word"].to_pandas())
            vocab_ids = (
                broadcast_vocab.value["word_id"].combine_chunks().cast(pa.int64())
            )
            for batch in batches:
                tokens = batch.flatten().dictionary_encode()
                positions = word_index.get_indexer(tokens.dictionary.to_pandas())
                token_ids = vocab_ids.take(
                    pa.array(positions, mask=positions < 0)
                ).take(tokens.indices)
                yield to_list_array(token_ids, batch.value_lengths().to_numpy())

        return df.withColumn(
            "word_ids", arrow_udf(lookup_word_ids, "array<bigint>")(words(text))
        )

    indexed = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    exploded = indexed.select("_row", posexplode(words(text)).alias("place", "word"))
    ordered_ids = sort_array(collect_list(struct("place", "word_id")))["word_id"]
    encoded = (
        lookup_join(exploded, lookup_table, ["word"])
        .groupBy("_row")
        .agg(ordered_ids.alias("word_ids"))
    )
    word_ids = coalesce("word_ids", array()).cast("array<bigint>").alias("word_ids")
    return indexed.join(encoded, "_row", "left").select(*df.columns, word_ids)


def estimate_vocabulary_sizes(
    df: DataFrame, text: Column | str, by: Sequence[str]
) -> DataFrame:
    """Return each group's exact `n_words` and HyperLogLog `n_distinct` (about 1% error)."""
    sketches = _partial_sketches(df, text, by, hll_sketch_agg("word", 14))
    n_distinct = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*by).agg(
        F.sum("n").alias("n_words"), n_distinct.alias("n_distinct")
    )


def estimate_frequent_words(
    df: DataFrame, text: Column | str, support: float = 0.001
) -> DataFrame:
    """Find every word with a relative frequency of at least `support`, in a single pass.

    Returns `word`, its estimated count `n` and the exact `total`. A fixed-size frequent-items
    sketch bounds the error in `n` by `support * total / 4`, so no word below `support / 2` is
    reported. Only the sketches are shuffled.
    """
    max_tracked = math.ceil(14 / support)
    top_k = math.ceil(2 / support)
    sketch = expr(f"approx_top_k_accumulate(word, {max_tracked})")
    return (
        _partial_sketches(df, text, [], sketch)
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, n)", "total"
        )
        .where(col("n") >= 0.75 * support * col("total"))
    )


def _partial_sketches(
    df: DataFrame, text: Column | str, by: Sequence[str], sketch: Column
) -> DataFrame:
    """Pre-aggregate each group into a bounded number of rows with a `sketch` and word count `n`."""
    occurrences = explode_words(df, text, *by)
    salted = occurrences.withColumn("part", spark_partition_id() % _SKETCH_GROUPS)
    return salted.groupBy(*by, "part").agg(
        sketch.alias("sketch"), count("*").alias("n")
    )

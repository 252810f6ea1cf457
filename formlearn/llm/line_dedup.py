"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are collapsed first, so even a very common line is processed once. Distinct lines
get MinHash signatures, candidates that share a band are verified by exact Jaccard similarity, and
only the first occurrence in each connected component of verified pairs is kept.

Most lines occur once and share no band. Only the remaining lines are joined back to their documents.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from formlearn.llm.columns import document_key, pack_row, text_or_empty, unpack_row
from formlearn.llm.components import replace_with_roots
from formlearn.llm.line_links import MAX_PAIRWISE_UNMATCHED, LshBuckets
from formlearn.llm.line_similarity import LineSimilarity
from formlearn.llm.sparse_joins import sparse_join
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import temporary_settings

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_TRIM_CHARS = " \t\r"
# Hashes and lines have high cardinality, so Parquet dictionaries and Spark's small first-level
# aggregation hash map would fill up quickly and only add overhead.
_HIGH_CARDINALITY_CONF = {
    "parquet.enable.dictionary": False,
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
}


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    few_strays: int = MAX_PAIRWISE_UNMATCHED,
) -> DataFrame:
    """Deduplicate lines in `text`, keeping the first of each component by id and position.

    Lines are split on line feeds and trimmed before comparison. Blank lines are always kept, and
    null text stays null. Null ids sort last, and ties on id are broken by text hash. Rows with the
    same id and text are treated as one document and get the same result. Empty input produces
    empty output.

    Adds or overwrites `n_lines`, `n_removed` and `kept_lines` (the zero-based positions of the
    retained lines). `few_strays` is the threshold for switching from pairwise comparison to prefix
    filtering and does not affect the result; see `line_links`.
    """
    with temporary_settings(docs.sparkSession, _HIGH_CARDINALITY_CONF):
        removals = _find_lines_to_remove(docs, similarity, few_strays)
    return _apply_removals(docs, removals)


def _find_lines_to_remove(
    docs: DataFrame, similarity: LineSimilarity, few_strays: int
) -> SizedTable:
    """Return each affected `doc` with the positions of its duplicate lines in `removed`."""
    lines = _distinct_lines(docs, similarity)
    buckets = LshBuckets(lines)
    lsh_candidates = SizedTable.store(
        buckets.nodes().withColumn("is_suspect", lit(True))
    )
    candidates = lookup_join(lines, lsh_candidates, ["node"]).filter(
        "is_suspect OR is_repeated"
    )
    candidates = SizedTable.store(candidates).rows
    occurrences = _places(docs, candidates)

    texts = occurrences.select("node", "line").dropna().dropDuplicates(["node"])
    texts = texts.join(candidates.filter("is_suspect").select("node", "bands"), "node")
    forest = buckets.components(SizedTable.store(texts).rows, similarity, few_strays)

    with_roots = replace_with_roots(
        occurrences.selectExpr("place", "node AS root"), "root", forest
    )
    first_occurrences = with_roots.groupBy("root").agg(F.min("place").alias("place"))
    flagged = occurrences.selectExpr("place", "false AS stays").union(
        first_occurrences.selectExpr("place", "true")
    )
    retained = collect_set(when(col("stays"), col("place.line_no")))
    removed = array_except(collect_set("place.line_no"), retained).alias("removed")
    return SizedTable.store(
        flagged.groupBy("place.doc").agg(removed).filter("size(removed) > 0")
    )


def _split_lines(text_col: str = "text") -> Column:
    return split(text_or_empty(text_col), "\n")


def _trim_line(line: Column) -> Column:
    """Trim a line, right-trimming only when needed because Spark scans the whole line to do so."""
    trim_chars = lit(_TRIM_CHARS)
    has_trailing_space = reduce(or_, map(line.endswith, _TRIM_CHARS))
    return when(has_trailing_space, btrim(line, trim_chars)).otherwise(
        ltrim(line, trim_chars)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per trimmed `line`, with its `doc`, `line_no` and 128-bit digest."""
    digest = (xxhash64(lit(name), "line").alias(name) for name in _DIGEST_COLUMNS)
    return (
        docs.select(document_key().alias("doc"), _split_lines().alias("lines"))
        # A non-outer generator would make Spark infer a size filter that splits each text again.
        .select("doc", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", _trim_line(col("line")))
        .select("*", *digest)
    )


def _distinct_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the digest, `node` id, `bands` and `is_repeated` flag of each distinct line."""
    agg_exprs = (
        "count(*) > 1 AS is_repeated",
        "coalesce(first(doc.text_hash), 0) AS home",
    )
    distinct = _explode_lines(docs).groupBy(*_DIGEST_COLUMNS)
    distinct = distinct.agg(*map(expr, agg_exprs), first("line").alias("line"))
    banded = similarity.with_quick_bands(distinct.filter("line <> ''"))
    banded = banded.withColumns(
        {"node": monotonically_increasing_id(), "is_signed": isnotnull("bands")}
    )
    lines = SizedTable.store(banded).rows
    with_bands = lines.filter("is_signed").drop("home", "is_signed")
    missing_bands = SizedTable.store(
        lines.filter("NOT is_signed").drop("bands", "is_signed")
    )
    if not missing_bands.n_rows:
        return with_bands
    recomputed = similarity.with_bands(_with_line_text(missing_bands, docs))
    return with_bands.unionByName(SizedTable.store(recomputed).rows)


def _with_line_text(targets: SizedTable, docs: DataFrame) -> DataFrame:
    """Replace `home` (a containing text's hash) with the `line`, splitting only those texts."""
    text_hashes = SizedTable.store(targets.rows.select("home").distinct())
    texts = docs.select("doc_id", "text", document_key().text_hash.alias("home"))
    lines = _explode_lines(sparse_join(texts, text_hashes, ["home"], "inner")).select(
        *_DIGEST_COLUMNS, "line"
    )
    return (
        sparse_join(lines, targets, _DIGEST_COLUMNS, "inner")
        .drop("home")
        .dropDuplicates(_DIGEST_COLUMNS)
    )


def _places(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each occurrence (`place`) of each candidate `node`, with `line` for LSH candidates."""
    targets = SizedTable.of_stored(
        candidates.select(*_DIGEST_COLUMNS, "node", "is_suspect")
    )
    location = struct(isnull("doc.doc_id").alias("lacks_id"), "doc", "line_no").alias(
        "place"
    )
    line = when(col("is_suspect"), col("line")).alias("line")
    matched = sparse_join(_explode_lines(docs), targets, _DIGEST_COLUMNS, "inner")
    return SizedTable.store(matched.select("node", location, line)).rows


def _apply_removals(docs: DataFrame, removals: SizedTable) -> DataFrame:
    df = sparse_join(pack_row(docs, doc=document_key()), removals, ["doc"])
    lines = col("lines")
    retained = col("kept")
    removed = coalesce("removed", array())
    df = df.withColumn("lines", _split_lines("row.text"))
    df = df.withColumn(
        "kept", array_except(expr("sequence(0, size(lines) - 1)"), removed)
    )
    deduped_text = array_join(transform(retained, lambda line_no: lines[line_no]), "\n")
    return unpack_row(
        df,
        text=when(size(removed) > 0, deduped_text).otherwise(col("row.text")),
        n_lines=size(lines),
        n_removed=size(removed),
        kept_lines=retained,
    )

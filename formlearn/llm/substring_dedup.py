"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays.

Column-wise suffix array construction takes one round per byte of the longest string, so it needs
short inputs. Texts are therefore split into overlapping pieces such that identical windows have the
same anchor (`anchored_pieces`). Pieces are partitioned by anchor, and each task builds a suffix
array per batch of pieces (`columnwise_bwt`). A suffix starts a repeat if its common prefix with an
adjacent suffix is at least one window long.

Three exact optimisations keep the batches small. Pieces with a unique anchor contain no repeats and
are skipped. Identical pieces are repeats in full, so only one representative is indexed. Pieces
with a skewed anchor, such as the boundaries of a passage quoted by a third of all texts, are split
again with longer n-grams that distinguish them.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    zip_with,
)

from formlearn.llm.anchored_pieces import (
    DIGEST_COLUMNS,
    PASSAGE_KEY,
    MIN_GRAM_BYTES,
    cut_pieces,
)
from formlearn.llm.columns import document_key, let, pack_row, text_or_empty, unpack_row
from formlearn.llm.columnwise_bwt import RoundFiles, suffix_array
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import parallelism, ensure_parallelism
from formlearn.sources.storage import get_shared_folder
from formlearn.sources.stores import qualify_paths

_COLLECTION_BYTES = 2 * 2**20
_TASK_BYTES = 8 * 2**20
_MAX_TASKS_PER_CORE = 32


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = 2**18,
    buffer_bytes: int = 2**20,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Texts are compared as UTF-8 bytes, with null treated as empty. Occurrences may be in the same
    text and may overlap. All of them are removed, so a duplicate row loses its whole text unless it
    is shorter than `min_bytes`. Ids may be null or duplicated, and empty input returns no rows.

    Adds or replaces these columns: `n_bytes`, `n_removed`, `removed` (the merged spans as `start`
    and exclusive `end`), `kept_bytes`, and `kept_text`, in which partially removed characters
    become replacement characters.

    Neither tuning size affects the result. An anchor with over `anchor_bytes` of distinct pieces is
    split, and a construction round spills to a file only if it writes more than `buffer_bytes`.
    """
    if min_bytes < MIN_GRAM_BYTES:
        raise ValueError(
            f"Repeats must be at least {MIN_GRAM_BYTES} bytes long, not {min_bytes}"
        )
    passages = ensure_parallelism(docs.select("doc_id", "text")).select(
        document_key().alias("doc"),
        lit(0).cast("long").alias("offset"),
        text_or_empty().cast("binary").alias("text"),
        lit(1).alias("copies"),
    )
    spans = []
    for gram_bytes in _gram_sizes(min_bytes):
        duplicate_spans, pieces = _deduplicate_pieces(passages, min_bytes, gram_bytes)
        is_skewed = (col("anchor_bytes") > anchor_bytes) & lit(gram_bytes < min_bytes)
        window_spans = _find_repeated_windows(
            pieces.rows.filter(~is_skewed), pieces.n_bytes, min_bytes, buffer_bytes
        )
        spans += [duplicate_spans, window_spans]
        passages = pieces.rows.filter(is_skewed).select(*passages.columns)
        if passages.isEmpty():
            break
    return _without(docs, _merge_spans(reduce(DataFrame.union, spans)))


def _gram_sizes(window_bytes: int) -> list[int]:
    """Return ascending n-gram sizes. Small ones give few pieces; the last gives one per window."""
    sizes = (window_bytes // 3, window_bytes - math.isqrt(window_bytes), window_bytes)
    return sorted({max(MIN_GRAM_BYTES, size) for size in sizes})


def _deduplicate_pieces(
    passages: DataFrame, window_bytes: int, gram_bytes: int
) -> tuple[DataFrame, SizedTable]:
    """Return the spans of duplicate pieces and the distinct pieces that need a suffix array."""
    pieces = SizedTable.store(cut_pieces(passages, window_bytes, gram_bytes)).rows
    anchors = pieces.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    anchors = SizedTable.store(anchors.filter("copies > 1").select("anchor"))
    candidates = SizedTable.store(
        lookup_join(pieces, anchors, ["anchor"], "inner")
    ).rows

    first_location = F.min(struct(*PASSAGE_KEY, "start", "end")).alias("place")
    distinct = candidates.groupBy(*DIGEST_COLUMNS, "anchor").agg(
        F.sum("copies").alias("copies"), first_location
    )
    distinct = SizedTable.store(distinct).rows
    duplicate_digests = SizedTable.of_stored(
        distinct.filter("copies > 1").select(*DIGEST_COLUMNS)
    )
    duplicates = lookup_join(candidates, duplicate_digests, DIGEST_COLUMNS, "inner")

    unresolved_anchors = distinct.groupBy("anchor").agg(
        expr("sum(place.end - place.start) AS anchor_bytes"),
        F.min("copies").alias("fewest"),
    )
    unresolved_anchors = SizedTable.store(
        unresolved_anchors.filter("fewest = 1").drop("fewest")
    )
    pieces_to_index = lookup_join(
        distinct.drop(*DIGEST_COLUMNS), unresolved_anchors, ["anchor"], "inner"
    )
    spans = duplicates.selectExpr(
        "doc", "offset + start AS start", "offset + reach AS end"
    )
    return spans, _with_texts(pieces_to_index, passages)


def _with_texts(pieces: DataFrame, passages: DataFrame) -> SizedTable:
    """Extract each piece's bytes from its passage and return the pieces as new passages."""
    piece = struct("place.start", "place.end", "copies", "anchor", "anchor_bytes")
    pieces_by_passage = pieces.groupBy("place.doc", "place.offset").agg(
        collect_list(piece).alias("wanted")
    )
    joined = lookup_join(
        passages.drop("copies"),
        SizedTable.store(pieces_by_passage),
        PASSAGE_KEY,
        "inner",
    )
    extracted = joined.select(*PASSAGE_KEY, "text", inline("wanted")).selectExpr(
        "doc",
        "offset + start AS offset",
        "substring(text, int(start + 1), int(end - start)) AS text",
        "copies",
        "anchor",
        "anchor_bytes",
    )
    return SizedTable.store(extracted.distinct())


def _find_repeated_windows(
    pieces: DataFrame, n_bytes: int, window_bytes: int, buffer_bytes: int
) -> DataFrame:
    """Return the spans of windows that occur more than once among pieces with the same anchor."""
    spark = pieces.sparkSession
    [spill_dir] = qualify_paths(spark, [get_shared_folder(spark)])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece_batch in _batch_by_anchor(batches):
            with RoundFiles(spill_dir, buffer_bytes) as files:
                spans = _repeated_spans(piece_batch, window_bytes, files)
            yield from spans.to_batches()

    n_cores = parallelism(spark)
    n_tasks = n_cores * min(n_bytes // (n_cores * _TASK_BYTES) + 1, _MAX_TASKS_PER_CORE)
    partitioned = pieces.select(*PASSAGE_KEY, "text", "anchor").repartition(
        n_tasks, "anchor"
    )
    schema = pieces.selectExpr("doc", "offset AS start", "offset AS end").schema
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_partition, schema
    )


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch anchor-sorted pieces into tables of a few megabytes, split at anchor boundaries."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if (table := pa.Table.from_batches(buffered)).nbytes >= _COLLECTION_BYTES:
            anchors = table["anchor"].to_numpy()
            if boundary := anchors.searchsorted(anchors[-1]):
                yield table[:boundary]
                buffered = table[boundary:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _repeated_spans(pieces: pa.Table, window_bytes: int, files: RoundFiles) -> pa.Table:
    lengths = pc.binary_length(pieces["text"]).to_numpy().astype(np.int64)
    index = suffix_array(
        b"".join(pieces["text"].to_pylist()), lengths, window_bytes, files
    )
    match_rows = np.flatnonzero(index.common_prefixes >= window_bytes)
    is_repeat = np.zeros(len(index.starts), bool)
    is_repeat[index.starts[match_rows]] = is_repeat[index.starts[match_rows - 1]] = True

    # No window starts in the last byte of a piece, so each run of starts lies inside one piece.
    starts, stops = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    piece_ends = np.cumsum(lengths)
    piece_idx = piece_ends.searchsorted(starts, "right")
    shifts = (pieces["offset"].to_numpy() - (piece_ends - lengths))[piece_idx]
    spans = {"start": starts + shifts, "end": stops + shifts + (window_bytes - 1)}
    return pa.table({"doc": pieces["doc"].take(piece_idx), **spans})


def _merge_spans(spans: DataFrame) -> SizedTable:
    """Merge each document's spans, sorting `starts` and `ends` independently to find the gaps."""
    sorted_bounds = (
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    )
    spans_by_doc = spans.groupBy("doc").agg(*sorted_bounds)
    starts = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS starts"
    ends = (
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1]) AS ends"
    )
    return SizedTable.store(spans_by_doc.selectExpr("doc", starts, ends))


def _without(docs: DataFrame, spans: SizedTable) -> DataFrame:
    rows = lookup_join(pack_row(docs, doc=document_key()), spans, ["doc"])
    starts, ends = (coalesce(name, array()) for name in ("starts", "ends"))
    n_bytes = octet_length(text_or_empty("row.text")).cast("long")
    removed = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )

    def remove_spans(text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return text.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
                "string"
            )

        segments = zip_with(
            concat(lit([0]), ends), array_append(starts, n_bytes), slice_text
        )
        return array_join(segments, "")

    remaining_text = let(text_or_empty("row.text").cast("binary"), remove_spans)
    return unpack_row(
        rows,
        n_bytes=n_bytes,
        n_removed=aggregate(
            removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        removed=removed,
        kept_bytes=remaining_text.cast("binary"),
        kept_text=make_valid_utf8(remaining_text),
    )

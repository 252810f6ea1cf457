"""Detect benchmark contamination in a corpus using a map-side multi-pattern search."""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from formlearn.arrays import group_indices_by_value
from formlearn.llm.columns import (
    document_key,
    let,
    pack_row,
    prefix_scan,
    text_or_empty,
    unpack_row,
)
from formlearn.llm.tasks import map_bytes, broadcast_model, expand_ranges
from formlearn.llm.wu_manber import WuManber
from formlearn.operators.joins import SizedTable, lookup_join

SHARD_BYTES = 32 * 2**20

_MATCH_SCHEMA = "struct<n_words bigint, items array<string>, spans array<struct<start int, end int>>>"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag spans matching `window_words` consecutive words of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII alphanumerics and non-ASCII characters, with only A to Z lowercased.
    A shorter item is matched as a single window. A null text has no words and never matches.
    Matching depends only on the text, so null and duplicate ids have no effect. Empty input returns
    no rows, and an empty benchmark produces no matches.

    Adds or overwrites these columns: `n_words`, `hit_spans` (maximal runs of matched words,
    zero-based, end exclusive), `n_hit`, `item_ids` (sorted distinct strings, with a null id mapped
    to the empty string) and `contaminated`.

    The benchmark is broadcast in shards of about `shard_bytes`. Each shard needs about eight times
    that in memory and one pass over the corpus. The shard size does not affect the result.
    """
    spans = col("found.spans")
    return unpack_row(
        _search(docs, benchmark, window_words, shard_bytes),
        n_words=col("found.n_words"),
        n_hit=aggregate(
            spans, lit(0), lambda acc, span: acc + span.end - span.start
        ).cast("long"),
        hit_spans=spans,
        item_ids=col("found.items"),
        contaminated=size(spans) > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input schema."""
    annotated = _search(docs, benchmark, window_words, shard_bytes)
    return unpack_row(annotated.filter(size("found.spans") == 0))


class _WindowPatterns:
    """Matches the word n-grams of benchmark items, as patterns that start and end with a space."""

    def __init__(
        self, item_ids: Sequence[str], texts: Sequence[bytes], window_words: int
    ):
        data, n_words, _ = _normalise_and_concat(texts)
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")).astype(
            np.int32
        )
        sizes = np.minimum(n_words, window_words)
        item_starts = np.cumsum(n_words + 1) - n_words - 1
        items, positions = expand_ranges(
            item_starts, item_starts + n_words - sizes + (n_words > 0)
        )
        self._sizes = sizes[items].astype(np.min_scalar_type(window_words))
        starts = spaces[positions]
        self._search = WuManber(
            data, starts, spaces[positions + self._sizes] - starts + 1
        )
        order = self._search.representatives.argsort()
        self._owned = self._search.representatives[order]
        self._owners = items[order].astype(np.int32)
        self._item_ids = item_ids

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        data, n_words, ends = _normalise_and_concat(texts)
        results = [(n, [], []) for n in n_words.tolist()]
        offsets, patterns = np.hstack([np.empty((2, 0), int), *self._search.find(data)])
        order = offsets.argsort()
        for row, hits in group_indices_by_value(
            ends.searchsorted(offsets[order], "right")
        ).items():
            start = ends[row - 1] if row else 0
            hits = order[hits]
            spans = self._spans(
                data[start : ends[row]], offsets[hits] - start, patterns[hits]
            )
            results[row] = (
                results[row][0],
                self._items(np.unique(patterns[hits])),
                spans,
            )
        return results

    def _spans(
        self, text: bytes, offsets: np.ndarray, patterns: np.ndarray
    ) -> list[tuple]:
        """Return the merged word spans covered by a text's matches. `offsets` must be sorted."""
        starts = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")).searchsorted(
            offsets
        )
        max_ends = np.maximum.accumulate(starts + self._sizes[patterns])
        is_first = np.append(True, starts[1:] > max_ends[:-1])
        return list(
            zip(starts[is_first].tolist(), max_ends[np.roll(is_first, -1)].tolist())
        )

    def _items(self, patterns: np.ndarray) -> list[str]:
        ranges = (
            self._owned.searchsorted(patterns.astype(np.int32), side)
            for side in ("left", "right")
        )
        item_indices = np.unique(self._owners[expand_ranges(*ranges)[1]])
        return sorted({self._item_ids[index] for index in item_indices.tolist()})


def _normalise_and_concat(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated normalised texts, their word counts and their end offsets.

    Every word has a space on each side. Texts end up two spaces apart, so no pattern can span two.
    """
    normalised = [
        b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""])
        for text in texts
    ]
    n_words = np.array([text.count(b" ") - 1 for text in normalised], np.int64)
    return b"".join(normalised), n_words, np.cumsum(list(map(len, normalised)))


def _search(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Return each `row` with its matches in `found`. Non-final passes materialise only hits."""
    items = benchmark.select(
        text_or_empty(col("item_id").cast("string")).alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    items = SizedTable.store(items.distinct())
    n_shards = items.n_bytes // shard_bytes + 1

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        columns = shard_items.toArrow().to_pydict().values()
        matcher = broadcast_model(
            docs.sparkSession, _WindowPatterns(*columns, window_words)
        )
        return pack_row(
            docs, doc=document_key(), found=map_bytes("text", matcher, _MATCH_SCHEMA)
        )

    if n_shards == 1:
        return search_shard(0)
    hits = None
    for shard in range(1, n_shards):
        shard_hits = SizedTable.store(
            search_shard(shard).filter("size(found.spans) > 0").drop("row")
        ).rows
        hits = shard_hits if hits is None else hits.union(shard_hits)
    prior_hits = (
        hits.distinct().groupBy("doc").agg(collect_list("found").alias("earlier"))
    )
    ids, spans = (
        sort_array(array_union(f"found.{name}", flatten(f"earlier.{name}")))
        for name in ("items", "spans")
    )
    merged = struct(
        "found.n_words", ids.alias("items"), let(spans, _merge_spans).alias("spans")
    )
    return lookup_join(
        search_shard(0), SizedTable.store(prior_hits), ["doc"]
    ).withColumn("found", when(isnull("earlier"), col("found")).otherwise(merged))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. `spans` must be sorted."""

    def split_at_gaps(max_ends: Column) -> Column:
        def is_gap(end: Column, next_start: Column) -> Column:
            return coalesce(end < next_start, lit(True))

        starts = F.filter(
            spans.start, lambda start, i: is_gap(get(max_ends, i - 1), start)
        )
        ends = F.filter(max_ends, lambda end, i: is_gap(end, get(spans, i + 1).start))
        return zip_with(
            starts, ends, lambda s, e: struct(s.alias("start"), e.alias("end"))
        )

    return let(prefix_scan(spans.end, greatest), split_at_gaps)

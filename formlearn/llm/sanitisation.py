"""Redaction of personal identifiers (PII) and of terms that could reveal them.

Identifiers are detected by pattern matching (`identifiers`), and corpus statistics determine which
terms disclose too much about one (`disclosure`). Every occurrence of such a term is redacted: it is
generalised, or removed if the generalisation also discloses too much.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collate,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    explode_outer,
    format_string,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from formlearn.functions.text import lower_case
from formlearn.llm.columns import let, pack_row, prefix_scan, text_or_empty, unpack_row
from formlearn.llm.disclosure import TERM, DisclosurePolicy, distinct_terms
from formlearn.llm.identifiers import (
    IDENTIFIERS,
    Identifier,
    find_identifiers,
    find_match_spans,
)
from formlearn.llm.sparse_joins import sparse_join
from formlearn.operators.joins import SizedTable

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def sanitise(
    docs: DataFrame,
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    disclosure: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add the `sanitised` text and `spans`, the locations of all redactions.

    A span has `start`, `end` (zero-based code points, end exclusive), `kind` and `replacement`. The
    kind is the identifier type, or `term` for a word that discloses too much about an identifier.

    Counts include all rows, even duplicates; ids are not used. An identifier that occurs in only
    one row is treated like any other. Text without identifiers or revealing terms is unchanged,
    null text stays null, and empty input produces empty output. Existing `spans` and `sanitised`
    columns are overwritten.
    """
    texts = docs.select(text_or_empty().alias("text"))
    revealing_terms = disclosure.revealing_terms(
        texts, _texts_with_identifiers(texts, identifiers)
    )
    term_spans = _term_spans(texts, revealing_terms, rank=len(identifiers))

    def mask_identifier(span: Column) -> Column:
        mask = format_string("[%s]", upper(collate(span.kind, "UNICODE")))
        return span.dropFields("entity").withField(
            "replacement", collate(mask, "UTF8_BINARY")
        )

    identifier_spans = transform(
        find_identifiers(text_or_empty("row.text"), identifiers), mask_identifier
    )
    spans = let(
        sort_array(concat(identifier_spans, coalesce("added", array()))),
        _drop_covered_terms,
    )
    df = sparse_join(pack_row(docs, key=_text_key()), term_spans, ["key"]).withColumn(
        "spans", spans
    )
    return unpack_row(
        df,
        spans=transform("spans", lambda span: span.dropFields("rank")),
        sanitised=_replace(col("row.text"), col("spans")),
    )


def _text_key() -> Column:
    return struct(
        *(xxhash64(lit(name), text_or_empty()).alias(name) for name in ("high", "low"))
    )


def _texts_with_identifiers(
    texts: DataFrame, identifiers: Sequence[Identifier]
) -> DataFrame:
    """Return `n_rows`, `entities` and surrounding `gaps` for each distinct `text` with identifiers."""
    # A generator prevents filter pushdown, which would search each text twice.
    matches = explode(array(find_identifiers(col("text"), identifiers))).alias("found")
    matched_texts = (
        texts.select("text", matches).filter("size(found) > 0").groupBy("text", "found")
    )
    matched_texts = matched_texts.agg(count("*").alias("n_rows")).select(
        "text",
        "n_rows",
        col("found.entity").alias("entities"),
        _text_between_spans(col("text"), col("found")).alias("gaps"),
    )
    return SizedTable.store(matched_texts).rows


def _term_spans(texts: DataFrame, revealing_terms: SizedTable, rank: int) -> SizedTable:
    """Return each affected text's `key` with the spans of its revealing terms in `added`.

    Computing word offsets is slow, so the input is first filtered to the few texts with such a term.
    """
    texts = texts.withColumn("key", _text_key())
    text_terms = texts.select(
        "key", explode_outer(distinct_terms(col("text"))).alias("term")
    )
    affected_keys = SizedTable.store(
        sparse_join(text_terms, revealing_terms, ["term"], "inner")[["key"]].distinct()
    )
    texts = SizedTable.store(
        sparse_join(texts, affected_keys, ["key"], "inner").distinct()
    ).rows
    words = texts.select("key", inline_outer(find_match_spans(col("text"), TERM)))
    words = sparse_join(
        words.withColumn("term", lower_case("value")),
        revealing_terms,
        ["term"],
        "inner",
    )
    fields = [
        "start",
        lit(rank).alias("rank"),
        "end",
        lit("term").alias("kind"),
        "replacement",
    ]
    term_spans = collect_list(struct(fields)).alias("added")
    return SizedTable.store(words.groupBy("key").agg(term_spans))


def _with_running_max_end(
    spans: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call `body` with a function returning the maximum `end` of the sorted spans before an index."""
    return let(
        prefix_scan(spans.end, greatest),
        lambda max_ends: body(lambda index: coalesce(get(max_ends, index - 1), lit(0))),
    )


def _drop_covered_terms(spans: Column) -> Column:
    """Drop term spans that are contained in an identifier span."""
    return _with_running_max_end(
        spans,
        lambda max_end: F.filter(
            spans, lambda s, i: (s.kind != "term") | (s.end > max_end(i))
        ),
    )


def _text_between_spans(text: Column, spans: Column) -> Column:
    """Return the text before each sorted span and after the last, using UTF-32 for O(1) indexing."""

    def extract_gaps(chars: Column, max_end: Callable[[Column], Column]) -> Column:
        def extract_gap(end: Column, index: Column) -> Column:
            segment = substring(
                chars, 4 * max_end(index) + 1, 4 * (end - max_end(index))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        return transform(array_append(spans.start, length(text)), extract_gap)

    return let(
        encode(text, "UTF-32"),
        lambda chars: _with_running_max_end(
            spans, lambda max_end: extract_gaps(chars, max_end)
        ),
    )


def _replace(text: Column, spans: Column) -> Column:
    """Apply the replacements of sorted spans, skipping any span fully covered by earlier ones."""
    replacements = _with_running_max_end(
        spans,
        lambda max_end: transform(
            spans, lambda s, i: when(s.end > max_end(i), s.replacement)
        ),
    )
    segments = zip_with(
        _text_between_spans(text, spans),
        replacements,
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(text)

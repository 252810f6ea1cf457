"""Regex-based detection of personally identifiable information (PII) spans in text.

The patterns use possessive quantifiers and only start at the beginning of a run of matching
characters. They are equivalent to their backtracking forms, but run in linear time and without
recursion, regardless of text length.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from formlearn.functions.text import lower_case
from formlearn.llm.columns import let, prefix_scan


@dataclass(frozen=True)
class Identifier:
    """A type of sensitive value, detected as the leftmost `pattern` matches that pass `is_valid`.

    `canonical` normalises variants of the same entity to one string. `sign` is a cheap prefilter
    regex: a text that does not match it is guaranteed not to match `pattern`.
    """

    kind: str
    pattern: str
    sign: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower_case


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") < 256).eqNullSafe(True))


def _is_card(match: Column) -> Column:
    def compute_luhn_term(digit: Column, index_from_end: Column) -> Column:
        value = digit.cast("int") * (index_from_end % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(
        regexp_extract_all(reverse(match), lit("[0-9]"), 0), compute_luhn_term
    )
    has_valid_checksum = (
        aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return F.length(_digits(match)).between(12, 19) & has_valid_checksum


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"

IDENTIFIERS = (
    Identifier(
        "email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_HOST}(?:\.{_HOST})++", "@"
    ),
    Identifier("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ip_address),
    Identifier("card", "[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card, _digits),
    Identifier("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone, _digits),
)


def identifier_from_terms(kind: str, terms: Iterable[str]) -> Identifier:
    """Build a case-insensitive, whole-word identifier for `terms`, preferring the longest match."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, terms), key=len, reverse=True))
    )
    return Identifier(
        kind, rf"(?iu)(?<![\pL\pN])(?:{alternation or '(?!)'})(?![\pL\pN])"
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the matches of `pattern` as structs of `start`, `end` and `value`.

    Offsets are zero-based and measured in code points; `end` is exclusive.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return zip_with(
            matches,
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda match, end: struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def find_identifiers(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return the valid matches as structs of `start`, `rank`, `end`, `kind` and `entity`.

    The array is sorted by start offset, then by the order of `identifiers`.
    """

    def find_spans(rank: int, identifier: Identifier) -> Column:
        def annotate_span(match: Column) -> Column:
            entity = concat(
                lit(f"{identifier.kind}:"), identifier.canonical(match.value)
            )
            return struct(
                match.start.alias("start"),
                lit(rank).alias("rank"),
                match.end.alias("end"),
                lit(identifier.kind).alias("kind"),
                entity.alias("entity"),
            )

        valid_spans = F.filter(
            find_match_spans(text, identifier.pattern),
            lambda m: identifier.is_valid(m.value),
        )
        return when(
            text.rlike(identifier.sign), transform(valid_spans, annotate_span)
        ).otherwise(array())

    return sort_array(concat(*(find_spans(*entry) for entry in enumerate(identifiers))))

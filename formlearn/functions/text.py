"""The tokeniser shared by every vocabulary and text model."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
)

from formlearn.functions.answers import null_if_missing

_WORD = r"[\p{L}\p{N}]++"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, since plain `lower` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: Column | str) -> Column:
    """Extract lowercase tokens of Unicode letters and numbers, in order. Never returns null."""
    return regexp_extract_all(lower_case(coalesce(text, lit(""))), lit(_WORD), 0)


def concat_text_answers(*col_names: str) -> Column:
    """Concatenate non-missing free-text answers with spaces, so no token spans two answers."""
    return concat_ws(" ", *(null_if_missing(col_name) for col_name in col_names))

"""Column expressions for parsing answers: missing values, ratings and multi-select options.

Column names are treated as literal identifiers, since questions often contain dots and spaces.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, when

# Strings that mean "no answer" in an export. These are the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(col_name: str) -> Column:
    """Check for null or an exact missing-value marker (case-sensitive, without trimming)."""
    return expr(
        f"{quoted(col_name)} IS NULL OR {quoted(col_name)} IN {MISSING_MARKERS}"
    )


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value markers with null."""
    return expr(
        f"if({quoted(col_name)} IN {MISSING_MARKERS}, NULL, {quoted(col_name)})"
    )


def parse_rating(col_name: str) -> Column:
    """Parse an answer's leading ASCII digits as an integer, e.g. 3 for `3 - Sometimes`.

    Returns null if the answer is missing, starts with a non-digit or overflows 64 bits. The digits
    are found by trimming, which costs half as much as a regular expression.
    """
    text = f"string({quoted(col_name)})"
    n_digits = (
        f"octet_length({text}) - octet_length(trim(LEADING '0123456789' FROM {text}))"
    )
    has_digits = f"{text} >= '0' AND {text} < ':' AND {text} NOT IN {MISSING_MARKERS}"
    return expr(f"if({has_digits}, try_cast(left({text}, {n_digits}) AS bigint), NULL)")


def contains_option(col_name: str, option: str) -> Column:
    """Check whether a multi-select answer contains the option as a case-sensitive substring.

    Options may contain the delimiter themselves, so answers are searched rather than split.
    """
    return expr(_contains_option_sql(col_name, option))


def option_flags(col_name: str, options: Sequence[str]) -> Column:
    """Multi-hot encode an answer in the order of `options`. A missing answer yields all zeros."""
    flags = ", ".join(
        f"int({_contains_option_sql(col_name, option)})" for option in options
    )
    return expr(f"CAST(array({flags}) AS array<int>)")


def selected_options(col_name: str, options: Sequence[str]) -> Column:
    """Return the selected options in the given order, or an empty array for a missing answer."""
    selected = (when(contains_option(col_name, option), option) for option in options)
    return array_compact(array(*selected).cast("array<string>"))


def _contains_option_sql(col_name: str, option: str) -> str:
    escaped = option.replace("\\", "\\\\").replace("'", "\\'")
    predicate = f"contains({quoted(col_name)}, '{escaped}')"
    if any(option in marker for marker in MISSING_MARKERS):
        predicate += f" AND {quoted(col_name)} NOT IN {MISSING_MARKERS}"
    return f"coalesce({predicate}, false)"

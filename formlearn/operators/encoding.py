"""Encode rating and multi-select answers as numeric features using only projections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, expr, lit, when

from formlearn.functions.answers import option_flags, parse_rating, selected_options


def with_ratings(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add parsed rating columns. `columns` maps answer columns to output column names."""
    return df.withColumns(
        {name: parse_rating(answer) for answer, name in columns.items()}
    )


def with_selections(
    df: DataFrame, columns: Mapping[str, str], options: Sequence[str]
) -> DataFrame:
    """Add arrays of the selected `options`. `columns` maps multi-select columns to output names."""
    return df.withColumns(
        {name: selected_options(answer, options) for answer, name in columns.items()}
    )


def filter_valid_ratings(df: DataFrame, rating_cols: Sequence[str]) -> DataFrame:
    """Keep rows with a valid rating in every column of `rating_cols`."""
    for rating_col in rating_cols:
        df = df.filter(parse_rating(rating_col).isNotNull())
    return df


def assemble_features(
    df: DataFrame,
    rating_cols: Sequence[str],
    options: Mapping[str, Sequence[str]],
    features_col: str = "features",
    fill_rating: float | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Add a vector of the unscaled ratings followed by each multi-select column's option flags.

    A missing or unparseable rating is imputed with `fill_rating`. If that is None, the row's
    whole vector is null.
    """
    temp_cols = {
        answer: f"_rating_{position}" for position, answer in enumerate(rating_cols)
    }
    ratings = array(*(coalesce(name, lit(fill_rating)) for name in temp_cols.values()))
    flags = (option_flags(answer, options[answer]) for answer in options)
    features = concat(ratings, *flags).cast(f"array<{value_type}>")
    if temp_cols and fill_rating is None:
        all_valid_sql = " AND ".join(
            f"{name} IS NOT NULL" for name in temp_cols.values()
        )
        features = when(expr(all_valid_sql), features)
    return (
        with_ratings(df, temp_cols)
        .withColumn(features_col, features)
        .drop(*temp_cols.values())
    )


def feature_names(
    rating_cols: Sequence[str], options: Mapping[str, Sequence[str]]
) -> list[str]:
    """Return the feature names in vector order. Option flags are named `<column>:<option>`."""
    return [
        *rating_cols,
        *(f"{answer}:{option}" for answer in options for option in options[answer]),
    ]

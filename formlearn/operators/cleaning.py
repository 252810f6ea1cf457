"""Data quality checks for response tables: required columns, incomplete rows and missing values."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnan, isnull, lit, struct
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from formlearn.functions.answers import is_missing, quoted


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast with a ValueError listing all required columns that are missing."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise ValueError(f"The table lacks the columns {', '.join(missing_cols)}")


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column, including columns that no model uses."""
    return df.filter(~reduce(or_, map(_is_missing_cell, df.schema)))


def missing_value_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows where each column is missing (`n_missing`) or is the only one missing (`n_sole`).

    One aggregation covers all columns, so each partition shuffles a single row of counts.
    """
    flags = [f"missing_{position}" for position in range(len(columns))]
    flags_df = df.select(*(_is_missing_cell(df.schema[name]) for name in columns)).toDF(
        *flags
    )
    flags_df = flags_df.withColumn(
        "n_gaps", expr(" + ".join(f"int({flag})" for flag in flags))
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            expr("count(*) AS n_rows"),
            expr(f"count_if({flag}) AS n_missing"),
            expr(f"count_if({flag} AND n_gaps = 1) AS n_sole"),
        )
        for name, flag in zip(columns, flags)
    ]
    return flags_df.agg(array(*column_stats).alias("report")).select(inline("report"))


def _is_missing_cell(field: StructField) -> Column:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return is_missing(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return isnull(name) | isnan(name)
    return isnull(name)

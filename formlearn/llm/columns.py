"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build an (id, text hash) key that identifies documents even with null or duplicate ids."""
    return F.struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def is_held_out() -> Column:
    """Check whether a row's id is in the 25% held out from training. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % 4).eqNullSafe(2)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Otherwise Spark would re-evaluate it for each element of a higher-order function in `body`.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        n_levels = log2(size(items) + 1).cast("int")
        return aggregate(sequence(lit(0), n_levels), items, scan_step)

    return let(values, scan)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting any of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    names = temp_df.schema[temp_col].dataType.names
    return temp_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Reverse `pack_row` and add `new_cols`, overwriting any columns of the same name."""
    retained = (
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    )
    columns = {name: col("row")[name] for name in retained} | new_cols
    # Use positional aliases first, or Spark could resolve one expression against another's alias.
    aliased = (
        column.alias(f"_{index}") for index, column in enumerate(columns.values())
    )
    return df.select(*aliased).toDF(*columns)

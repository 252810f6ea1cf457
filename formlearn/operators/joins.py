"""Size-aware lookup joins that broadcast small tables and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from formlearn.functions.answers import quoted
from formlearn.session import BROADCAST_BYTES, ROWS_PER_KEY, temporary_settings
from formlearn.sources.storage import checkpoint, materialize

# A key outside the top 100,000 accounts for under 1/100,000 of the rows, so it needs no salting.
_MAX_HOT_KEYS = 100_000
# A batch's keys are covered by at most 2**6 + 1 ranges.
_KEY_RANGE_BITS = 6
# Per-row overhead of a broadcast hash table.
_ENTRY_BYTES = 48
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame that is cheap to re-read, with its exact row count and uncompressed size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def compute(cls, df: DataFrame) -> "SizedTable":
        """Checkpoint a DataFrame and measure its size in the same pass."""
        observation = Observation()
        return cls(
            checkpoint(df.observe(observation, *_size_aggregates(df))),
            **observation.get,
        )

    @classmethod
    def store(cls, df: DataFrame) -> "SizedTable":
        """Write a large result to compressed temporary Parquet and clean up its shuffle files."""
        observation = Observation()
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return cls(
                materialize(df.observe(observation, *_size_aggregates(df))),
                **observation.get,
            )

    @classmethod
    def of_stored(cls, df: DataFrame) -> "SizedTable":
        """Measure the size of an already persisted table."""
        return cls(df, *df.agg(*_size_aggregates(df)).first())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        required_bytes = self.n_bytes + _ENTRY_BYTES * self.n_rows
        return required_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def named(self, *columns: str) -> "SizedTable":
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))


def lookup_join(
    df: DataFrame, lookup: DataFrame | SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a lookup table with one row per key.

    A lookup table within the broadcast threshold is broadcast, so `df` is not shuffled. A larger
    one uses a salted shuffle join that spreads each hot key over as many tasks as it needs.
    `how` is "left" or "inner".
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else SizedTable.compute(lookup)
    )
    if sized_lookup.fits_broadcast:
        joined_df = df.join(broadcast(sized_lookup.rows), list(on), how)
    else:
        joined_df = salted_join(df, sized_lookup.rows, on, how)
    value_cols = [name for name in sized_lookup.rows.columns if name not in on]
    return joined_df.selectExpr(*map(quoted, [*df.columns, *value_cols]))


def filter_by_key_ranges(stored_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to the integer key ranges present in a batch.

    The range predicates are pushed down to the Parquet scan, which skips files and pages outside
    them. An outlying old key gets its own range instead of widening the others.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    shift = max(0, ((max_key or 0) - (min_key or 0)).bit_length() - _KEY_RANGE_BITS)
    ranges = (
        batch.groupBy(shiftright(key, shift))
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    predicates = (
        f"{quoted(key)} BETWEEN {start}L AND {end}L" for _, start, end in ranges
    )
    return stored_df.filter(" OR ".join(predicates) or "false")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run the shuffle join for `lookup_join`. Reads the keys of `df` twice to detect hot keys."""
    rows_per_key = ROWS_PER_KEY.of(df.sparkSession)
    schema = df.schema.toNullable()
    key_hash = xxhash64(*(col(name).try_cast(schema[name].dataType) for name in on))
    hot_keys = checkpoint(
        df.groupBy(key_hash.alias("_key"))
        .agg(ceil(count("*") / rows_per_key).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = side_df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_key", "_salts")

    # Derive the salt from the input partition and integer columns, such as ids. Unlike a random
    # number, both are stable across task retries.
    integer_cols = (
        quoted(f.name) for f in schema if isinstance(f.dataType, IntegralType)
    )
    row_hash = spark_partition_id() + F.hash(lit(0), *integer_cols).cast("long")
    n_salts = coalesce("_salts", lit(1))
    left = add_salt(df, pmod(row_hash, n_salts))
    right = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _size_aggregates(df: DataFrame) -> list[Column]:
    row_bytes = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build SQL for a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    if isinstance(dtype, (StringType, BinaryType)):
        var_size = f"octet_length({expr})"
    elif isinstance(dtype, StructType):
        var_size = " + ".join(
            _byte_size_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in dtype
        )
    elif isinstance(dtype, MapType):
        keys_size = _byte_size_sql(f"map_keys({expr})", ArrayType(dtype.keyType))
        var_size = (
            keys_size
            + " + "
            + _byte_size_sql(f"map_values({expr})", ArrayType(dtype.valueType))
        )
    elif isinstance(dtype, ArrayType):
        item_size = _byte_size_sql("item", dtype.elementType)
        total_size = f"aggregate({expr}, 0L, (total, item) -> total + {item_size})"
        var_size = f"8L * array_size({expr})" if item_size == "8L" else total_size
    else:
        return "8L"
    return f"8L + coalesce({var_size}, 0)"

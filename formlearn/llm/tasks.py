"""Run Python functions on batches of texts inside Spark tasks, with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from formlearn.llm.columns import text_or_empty
from formlearn.session import Limit

T = TypeVar("T")
BatchFunction = Callable[[list], Sequence]

# Maximum serialised size of a broadcast model. Every Python worker holds its own copy.
MODEL_BYTES = Limit("spark.formlearn.modelBytes", 2**30)

_BATCH_BYTES = 2 * 2**20


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Check a model's size, broadcast it with its code, and return a loader to call in tasks."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MODEL_BYTES.of(spark):
        raise ValueError(
            f"The model has {len(pickled)} bytes; raise {MODEL_BYTES.key} to allow it"
        )
    broadcast = spark.sparkContext.broadcast(pickled)
    return lambda: cloudpickle.loads(broadcast.value)


def map_texts(
    column: Column | str, fn_factory: Callable[[], BatchFunction], return_type: str
) -> Column:
    """Apply a batch function to a text column, producing one `return_type` value per text.

    `fn_factory` is called once per task to create the function. Nulls are passed as empty strings,
    and invalid UTF-8 as replacement characters.
    """
    return _map_batches(make_valid_utf8(text_or_empty(column)), fn_factory, return_type)


def map_bytes(
    column: Column | str, fn_factory: Callable[[], BatchFunction], return_type: str
) -> Column:
    """Like `map_texts`, but pass the bytes of a string or binary column."""
    value = col(column) if isinstance(column, str) else column
    return _map_batches(
        coalesce(value.cast("binary"), lit(b"")), fn_factory, return_type
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx]


def _map_batches(
    values: Column, fn_factory: Callable[[], BatchFunction], return_type: str
) -> Column:
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or fn_factory()
            chunk_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy(), dtype=np.int64)
                // _BATCH_BYTES
            )
            boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            for start, end in zip(boundaries, boundaries[1:]):
                yield pa.array(batch_fn(batch[start:end].to_pylist()), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(values)

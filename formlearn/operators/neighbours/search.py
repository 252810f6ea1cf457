"""The k-nearest-neighbour join."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from formlearn.arrays import coalesce_batches, group_indices_by_value, to_list_array
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.operators.neighbours.block import QUERY_COLUMNS, ExampleBlock
from formlearn.operators.neighbours.inverted import InvertedFileIndex, build_index
from formlearn.operators.neighbours.partitioned import PartitionedExamples
from formlearn.session import parallelism
from formlearn.sources.storage import outside_scratch_scope

# Task sizing for the broadcast search: minimum queries and maximum query-example pairs per task.
_MIN_TASK_QUERIES = 250
_MAX_TASK_PAIRS = 10**10


@dataclass(frozen=True)
class SearchSpec:
    """Nearest-neighbour search settings. Distances are Euclidean, with no feature scaling.

    Attributes:
        k: The number of neighbours.
        features: The vector column in both queries and examples.
        tie_break: Columns that identify an example and break distance ties.
        carry: Additional columns to return for each neighbour.
        by: Columns on which a neighbour must match the query, such as a cohort or a fold.
        owner: A column on which a neighbour must differ from the query, such as a respondent.
            A query with a null owner excludes no examples.
        effort: None for exact search, or a positive number for approximate search. Higher values
            improve recall; see `inverted`.
    """

    k: int = 3
    features: str = "features"
    tie_break: Sequence[str] = ("row_id",)
    carry: Sequence[str] = ("label",)
    by: Sequence[str] = ()
    owner: str | None = None
    effort: float | None = None

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")
        if self.effort is not None and not self.effort > 0:
            raise ValueError(f"The effort must be positive, not {self.effort}")
        if self.effort is not None and (self.by or self.owner):
            raise ValueError("Only the exact search takes groups or an owner")

    @property
    def point(self) -> list[str]:
        """The key columns that determine a query's neighbours."""
        return [*self.by, self.features, *filter(None, [self.owner])]

    @property
    def reported(self) -> list[str]:
        """The fields that follow `dist2` in each neighbour struct."""
        return list(
            dict.fromkeys([*self.tie_break, *self.carry, *filter(None, [self.owner])])
        )


def compact_examples(examples: DataFrame, spec: SearchSpec) -> DataFrame:
    """Keep the first k examples per group and vector, as later duplicates cannot be neighbours.

    With an owner column, keep up to 2k, at most k per owner, so that excluding any owner still
    leaves k. Spark also applies these rank limits before the shuffle, so even a vector shared by
    a third of all rows shuffles only a few rows per input partition.
    """

    def limit_per_key(df: DataFrame, keys: list[str], n: int) -> DataFrame:
        # The leading hash lets the sort compare numbers instead of arrays.
        window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*spec.tie_break)
        return df.withColumn("_rank", row_number().over(window)).where(f"_rank <= {n}")

    compacted = limit_per_key(examples, spec.point, spec.k)
    if spec.owner:
        compacted = limit_per_key(compacted, [*spec.by, spec.features], 2 * spec.k)
    return compacted.select(*dict.fromkeys([*spec.reported, *spec.point]))


class NeighbourSearch:
    """A search over compacted examples, prepared once and reusable across query DataFrames.

    Pass the `index` from an earlier search over the same examples to avoid rebuilding it.
    """

    def __init__(
        self, examples: SizedTable, spec: SearchSpec, index: DataFrame | None = None
    ):
        self.examples = examples
        self.spec = spec
        self._index = index

    @classmethod
    def over(
        cls, examples: DataFrame, spec: SearchSpec = SearchSpec()
    ) -> "NeighbourSearch":
        """Create a search by compacting and materialising the examples and computing their size."""
        return cls(SizedTable.compute(compact_examples(examples, spec)), spec)

    @property
    def index(self) -> DataFrame | None:
        """The index table for approximate search, built lazily on first use."""
        if (
            self._index is None
            and self.spec.effort is not None
            and self.examples.n_rows
        ):
            with outside_scratch_scope():
                self._index = build_index(self._keyed_examples(), self.spec.tie_break)
        return self._index

    def with_effort(self, effort: float | None) -> "NeighbourSearch":
        """Return a search with the same examples and index at another effort (None for exact)."""
        return NeighbourSearch(
            self.examples, replace(self.spec, effort=effort), self.index
        )

    def attach(self, queries: DataFrame) -> DataFrame:
        """Add `neighbours`, an array of up to k structs, nearest first, to every row.

        Rows with identical vectors go to the same task, so pass distinct or pre-aggregated rows
        to avoid skew. Use `annotate` for raw rows.
        """
        return self._strategy.attach(
            queries.withColumns({**self._keys(), "_limit": lit(np.inf)})
        )

    def annotate(self, rows: DataFrame, *exprs: Column | str) -> DataFrame:
        """Add expressions over `neighbours` to every row, searching each distinct vector once.

        The added columns are null where a row's vector, group or owner is null.
        """
        join_keys = self.spec.point
        queries = (
            rows.groupBy(*join_keys)
            .agg(count(self.spec.features).alias("_n"))
            .where("_n > 0")
        )
        return lookup_join(
            rows, self.attach(queries).select(*join_keys, *exprs), join_keys
        )

    def _keys(self) -> dict[str, Column]:
        spec = self.spec
        return {
            "_group": to_json(struct(*spec.by)) if spec.by else lit(""),
            "_vector": col(spec.features).cast("array<double>"),
            "_owner": col(spec.owner) if spec.owner else lit(None).cast("int"),
        }

    def _keyed_examples(self) -> SizedTable:
        columns = {**self._keys(), "_example": struct(*self.spec.reported)}
        return replace(
            self.examples, rows=self.examples.rows.withColumns(columns).select(*columns)
        )

    @cached_property
    def _strategy(
        self,
    ) -> "_BroadcastExamples | PartitionedExamples | InvertedExamples":
        examples = self._keyed_examples()
        fields = [
            StructField("dist2", DoubleType()),
            *examples.rows.schema["_example"].dataType,
        ]
        result_field = StructField(
            "neighbours", ArrayType(StructType(fields)).toNullable()
        )
        args = (examples, self.spec.k, self.spec.tie_break, result_field)
        if self.spec.effort is not None and examples.n_rows:
            return InvertedFileIndex(*args, self.index, self.spec.effort)
        with outside_scratch_scope():
            return (
                _BroadcastExamples if examples.fits_broadcast else PartitionedExamples
            )(*args)


class _BroadcastExamples:
    """Search strategy for examples small enough to broadcast to every task."""

    def __init__(
        self,
        examples: SizedTable,
        k: int,
        tie_break: Sequence[str],
        result: StructField,
    ):
        self._examples = examples.rows.sparkSession.sparkContext.broadcast(
            examples.rows.toArrow()
        )
        self._n_examples = examples.n_rows
        self._k = k
        self._tie_break = tie_break
        self._result = result

    def attach(self, queries: DataFrame) -> DataFrame:
        """Replace the query columns with a `neighbours` column."""
        broadcast_examples = self._examples
        k = self._k
        tie_break = self._tie_break
        empty_neighbours = pa.array(
            [], to_arrow_type(self._result.dataType.elementType)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples, blocks = broadcast_examples.value, {}
            example_indices = group_indices_by_value(
                examples["_group"].combine_chunks()
            )
            for table in coalesce_batches(batches):
                for group, indices in group_indices_by_value(
                    table["_group"].combine_chunks()
                ).items():
                    group_queries = table.take(indices)
                    if group in example_indices and group not in blocks:
                        blocks[group] = ExampleBlock(
                            examples.take(example_indices[group]), tie_break
                        )
                    if group in blocks:
                        neighbours = blocks[group].nearest(group_queries, k)
                    else:
                        neighbours = to_list_array(
                            empty_neighbours, np.zeros(len(indices), int)
                        )
                    results = group_queries.drop_columns(QUERY_COLUMNS).append_column(
                        "neighbours", neighbours
                    )
                    yield from results.to_batches()

        schema = StructType([*queries.drop(*QUERY_COLUMNS).schema, self._result])
        sized_queries = SizedTable.compute(queries)
        usable_cores = min(
            parallelism(queries.sparkSession), sized_queries.n_rows // _MIN_TASK_QUERIES
        )
        n_tasks = max(
            1, usable_cores, sized_queries.n_rows * self._n_examples // _MAX_TASK_PAIRS
        )
        return sized_queries.rows.repartition(n_tasks, "_group", "_vector").mapInArrow(
            search_partition, schema
        )


def knn_join(
    queries: DataFrame,
    examples: DataFrame,
    k: int = 3,
    key: str = "row_id",
    features: str = "features",
    carry: Sequence[str] = (),
    effort: float | None = None,
) -> DataFrame:
    """Join each query row to its `k` nearest examples, or to all examples if there are fewer.

    Returns `key`, `rank` (1-based), `neighbour_id`, `neighbour_<column>` for each `carry` column
    and the squared distance `dist2`. Ties go to the smaller key. Setting `effort` makes the search
    approximate, but the returned distances are still exact.
    """
    search = NeighbourSearch.over(
        examples, SearchSpec(k, features, (key,), carry, effort=effort)
    )
    results = search.annotate(queries.select(key, features), "neighbours")
    return results.select(
        key, posexplode("neighbours").alias("place", "neighbour")
    ).select(
        key,
        expr("place + 1 AS rank"),
        col("neighbour")[key].alias("neighbour_id"),
        *(col("neighbour")[name].alias(f"neighbour_{name}") for name in carry),
        "neighbour.dist2",
    )

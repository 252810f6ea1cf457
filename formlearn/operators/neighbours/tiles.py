"""Tiled search over examples partitioned by cell, with each query routed to a subset of cells.

Queries are shuffled as packets: each row holds a serialised batch of queries for one cell. Packets
and examples are cogrouped into tiles of bounded size on both sides, and a tile returns only the
examples that improve on a query's current k-th neighbour. Searching in waves, nearest cells first,
therefore keeps intermediate results small.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.types import LongType, StructField, StructType

from formlearn.arrays import coalesce_batches, group_indices_by_value, to_matrix
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.operators.neighbours.block import QUERY_COLUMNS, ExampleBlock
from formlearn.session import ROWS_PER_CELL, parallelism
from formlearn.sources.storage import checkpoint

# Maps each of a group's vectors to its cell ID.
Locator = Callable[[str, np.ndarray], np.ndarray]
# Given a group's query vectors and distance limits, yields (cell ID, query indices) pairs.
Router = Callable[[str, np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray]]]

CELL_KEY = ["_group", "_cell"]

_TILE_KEY = [*CELL_KEY, "_block", "_chunk"]
_PACKET_SCHEMA = "_group string, _cell int, _size bigint, _first bigint, _packet binary"
_PACKET_ROWS = 4096
_ROUTED_BYTES = 4 * 2**20
_ROWS_PER_TASK = 100_000


class TiledExamples:
    """Examples keyed by `_cell`. Oversized cells are hash-partitioned into blocks."""

    def __init__(
        self,
        examples: DataFrame,
        locator: Locator,
        k: int,
        tie_break: Sequence[str],
        result: StructField,
    ):
        def assign_cells(groups: pa.Array, vectors: pa.Array) -> pa.Array:
            cell_ids = np.zeros(len(vectors), np.int32)
            for group, indices in group_indices_by_value(groups).items():
                cell_ids[indices] = locator(group, to_matrix(vectors.take(indices)))
            return pa.array(cell_ids)

        self._k = k
        self._tie_break = tie_break
        self._result = result
        self._tile_rows = ROWS_PER_CELL.of(examples.sparkSession)
        cell = arrow_udf(assign_cells, "int")("_group", "_vector")
        self.rows = checkpoint(examples.withColumn("_cell", cell))
        n_blocks = ceil(count("*") / (2 * self._tile_rows)).alias("_blocks")
        self.sizes = checkpoint(
            self.rows.groupBy(*CELL_KEY).agg(count("*").alias("_held"), n_blocks)
        )

    def attach(self, queries: DataFrame, routers: Iterable[Router]) -> DataFrame:
        """Replace the query columns with `neighbours`, running one search wave per router."""
        empty_neighbours = array().cast(self._result.dataType)
        points = queries.withColumns(
            {"_point": monotonically_increasing_id(), "neighbours": empty_neighbours}
        )
        for router in routers:
            points = self._visit(checkpoint(points), router)
        return points.drop("_point", *QUERY_COLUMNS)

    def _visit(self, points: DataFrame, router: Router) -> DataFrame:
        """Run one search wave and update each query point's `neighbours` and `_limit`."""
        candidates = self._search_tiles(points.select("_point", *QUERY_COLUMNS), router)
        candidates = candidates.groupBy("_point").agg(
            flatten(collect_list("neighbours")).alias("_found")
        )
        merged = F.slice(sort_array(concat("neighbours", "_found")), 1, self._k)
        return (
            points.join(candidates.hint("merge"), "_point", "left")
            .withColumn("neighbours", coalesce(merged, "neighbours"))
            .withColumn(
                "_limit", coalesce(get("neighbours.dist2", self._k - 1), "_limit")
            )
            .drop("_found")
        )

    def _search_tiles(self, points: DataFrame, router: Router) -> DataFrame:
        k, tie_break = self._k, self._tie_break
        packets_by_cell = _build_packets(points, router, filled=False).groupBy(
            *CELL_KEY
        )
        layout = packets_by_cell.agg(F.sum("_size").alias("_visitors")).join(
            self.sizes, CELL_KEY
        )
        n_chunks = ceil(col("_visitors") / self._tile_rows)
        layout = SizedTable.compute(layout.withColumn("_chunks", n_chunks))
        packets = lookup_join(
            _build_packets(points, router), layout, CELL_KEY, "inner"
        ).selectExpr(
            *CELL_KEY,
            "_packet",
            "explode(sequence(0L, _blocks - 1)) AS _block",
            "pmod(xxhash64(_first), _chunks) AS _chunk",
        )
        examples = lookup_join(self.rows, layout, CELL_KEY, "inner").selectExpr(
            *self.rows.columns,
            "pmod(xxhash64(_example), _blocks) AS _block",
            "explode(sequence(0L, _chunks - 1)) AS _chunk",
        )

        def search_tile(chunk: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(chunk) and len(block)):
                return pa.table({})
            # Arrow's pool retains memory freed by earlier tiles. Release it so NumPy can use it.
            pa.default_memory_pool().release_unused()
            readers = (
                pa.ipc.open_stream(packet.as_buffer()) for packet in chunk["_packet"]
            )
            queries = pa.concat_tables(reader.read_all() for reader in readers)
            neighbours = ExampleBlock(block, tie_break).nearest(queries, k)
            candidates = pa.table(
                {"_point": queries["_point"], "neighbours": neighbours}
            )
            return candidates.filter(pc.greater(pc.list_value_length(neighbours), 0))

        total_rows = (
            layout.rows.selectExpr(
                "sum(_visitors * _blocks + _held * _chunks)"
            ).first()[0]
            or 0
        )
        n_tasks = max(parallelism(points.sparkSession), total_rows // _ROWS_PER_TASK)
        chunks, blocks = (
            df.repartition(n_tasks, *_TILE_KEY).groupBy(*_TILE_KEY)
            for df in (packets, examples)
        )
        schema = StructType([StructField("_point", LongType()), self._result])
        return chunks.cogroup(blocks).applyInArrow(search_tile, schema)


def _build_packets(points: DataFrame, router: Router, filled: bool = True) -> DataFrame:
    """Batch the queries routed to each cell into packets of up to `_PACKET_ROWS` queries.

    With `filled=False`, packets contain only query IDs, which is enough for counting.
    """

    def encode_packet(group: str, cell: int, queries: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, queries.schema) as writer:
            writer.write_table(queries)
        columns = [[group], np.int32([cell]), [len(queries)], [queries["_point"][0]]]
        names = [*CELL_KEY, "_size", "_first", "_packet"]
        return pa.record_batch([*columns, [sink.getvalue().to_pybytes()]], names=names)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, n_bytes=_ROUTED_BYTES):
            payload = (
                table.drop_columns("_group") if filled else table.select(["_point"])
            )
            for group, indices in group_indices_by_value(
                table["_group"].combine_chunks()
            ).items():
                vectors = to_matrix(table["_vector"].take(indices))
                for cell, query_idx in router(
                    group, vectors, table["_limit"].to_numpy()[indices]
                ):
                    for start in range(0, len(query_idx), _PACKET_ROWS):
                        yield encode_packet(
                            group,
                            cell,
                            payload.take(indices[query_idx[start:][:_PACKET_ROWS]]),
                        )

    return points.mapInArrow(route_partition, _PACKET_SCHEMA)

"""Approximate nearest-neighbour search with a two-level inverted file (IVF) index.

The first level partitions the examples into regions around broadcast centres. The second is built
by each region's task: inverted lists of product-quantised codes (`quantised`), stored with the
region's vectors as a single row. Queries are routed once, as packets of serialised Arrow rows, to
their nearest region and any with a nearby boundary. Results are then merged per query batch.

The same algorithm runs at every scale, and results depend only on the examples, the query and
the effort. Only the first level is fitted on the driver, using a bounded sample.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, element_at
from pyspark.sql.types import StructField, StructType

from formlearn.arrays import (
    coalesce_batches,
    bind_group_function,
    group_indices_by_value,
    to_list_array,
    to_matrix,
)
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.operators.neighbours.block import QUERY_COLUMNS
from formlearn.operators.neighbours.quantised import (
    CodedLists,
    first_k_mask,
    centre_ranks,
    fit_centres,
    count_probes,
    nearest_centres,
    target_recall,
)
from formlearn.session import fetch, parallelism
from formlearn.sources.storage import checkpoint, create_small_table

# Target size of a region, a query batch and a tile's queries. The smaller limit applies.
_GROUP_ROWS = 2**15
_GROUP_BYTES = 32 * 2**20
_SAMPLE_BYTES = 64 * 2**20
_MIN_SAMPLES_PER_REGION = 16
_MIN_SAMPLE_ROWS = 4096

_PACKET_SCHEMA = "region int, block int, batch string, n_rows bigint, content binary"
_INDEX_SCHEMA = (
    "region int, block int, n_rows bigint, content binary, "
    "centre array<double>, radius double, ranks array<bigint>, lists binary"
)
# Sentinel region for the packet holding a batch's passthrough columns until results are merged.
_PASSTHROUGH_REGION = -1


def build_index(examples: SizedTable, tie_break: Sequence[str]) -> DataFrame:
    """Index rows of `_example` and `_vector` into a table with one row per `region` and `block`.

    An oversized region is hash-partitioned into blocks, each with its own `lists`. The index
    supports any k and effort, and can be saved and loaded like any other table.
    """
    group_rows = _group_rows(examples)
    hashed_df = examples.rows.selectExpr(
        "_example", "_vector", "xxhash64(_example) >>> 11 AS draw"
    )
    centres, n_blocks = _fit_regions(hashed_df, examples, group_rows)
    layout = examples.rows.sparkSession.sparkContext.broadcast((centres, n_blocks))
    packets = hashed_df.mapInArrow(
        partial(_partition_examples, layout, group_rows), _PACKET_SCHEMA
    )
    blocks = packets.repartition(int(n_blocks.sum()), "region", "block").groupBy(
        "region", "block"
    )
    build = bind_group_function(_build_block, layout, tie_break)
    return checkpoint(blocks.applyInArrow(build, _INDEX_SCHEMA))


class InvertedFileIndex:
    """Search examples through an IVF index. A higher `effort` probes more of the index."""

    def __init__(
        self,
        examples: SizedTable,
        k: int,
        tie_break: Sequence[str],
        result: StructField,
        index: DataFrame,
        effort: float,
    ):
        self._k = k
        self._tie_break = tie_break
        self._result = result
        self._effort = effort
        self._index = index
        self._group_rows = _group_rows(examples)
        depth = element_at(
            "ranks", ceil(F.size("ranks") * target_recall(effort)).cast("int")
        )
        blocks = index.select(
            "region", "block", "centre", "n_rows", "radius", depth.alias("depth")
        )
        blocks = fetch(blocks, "blocks in the index").sort_by("region")
        regions, starts = np.unique(blocks["region"], return_index=True)
        n_blocks = np.maximum.reduceat(blocks["block"].to_numpy(), starts) + 1
        self._n_blocks = dict(zip(regions.tolist(), n_blocks.tolist()))
        region_stats = (
            to_matrix(blocks["centre"])[starts],
            np.add.reduceat(blocks["n_rows"].to_numpy(), starts),
            *(
                np.maximum.reduceat(blocks[name].to_numpy(), starts)
                for name in ("radius", "depth")
            ),
        )
        self._regions = index.sparkSession.sparkContext.broadcast(
            (regions, *region_stats)
        )

    def attach(self, queries: DataFrame) -> DataFrame:
        """Replace the query columns with a `neighbours` column."""
        k, effort = self._k, self._effort
        route = partial(_route_queries, self._regions, self._group_rows, k, effort)
        packets = checkpoint(queries.mapInArrow(route, _PACKET_SCHEMA))
        probes = packets.filter("region >= 0").drop("block")
        chunks, n_tasks = self._chunks(probes)
        probes = lookup_join(probes, chunks, ["region"], "inner").selectExpr(
            "region",
            "explode(sequence(0, n_blocks - 1)) AS block",
            "int(pmod(xxhash64(batch), n_chunks)) AS chunk",
            "batch",
            "n_rows",
            "content",
        )
        blocks = lookup_join(self._index, chunks, ["region"], "inner").selectExpr(
            "region",
            "block",
            "explode(sequence(0, n_chunks - 1)) AS chunk",
            "content",
            "lists",
        )

        def search_tile(query_packets: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(k, effort, query_packets, block)

        keys = ("region", "block", "chunk")
        left, right = (
            df.repartition(n_tasks, *keys).groupBy(*keys) for df in (probes, blocks)
        )
        candidates = left.cogroup(right).applyInArrow(search_tile, _PACKET_SCHEMA)
        combined_df = candidates.union(
            packets.filter(col("region") == _PASSTHROUGH_REGION)
        )
        schema = StructType([*queries.drop(*QUERY_COLUMNS).schema, self._result])
        merge = bind_group_function(_merge_neighbours, k, self._tie_break)
        return combined_df.groupBy("batch").applyInArrow(merge, schema)

    def _chunks(self, probes: DataFrame) -> tuple[SizedTable, int]:
        """Return each probed region's block and query chunk counts, and the number of tasks."""
        rows = [
            {
                "region": region,
                "n_blocks": self._n_blocks[region],
                "n_chunks": math.ceil(n_queries / self._group_rows),
            }
            for region, n_queries in probes.groupBy("region").sum("n_rows").collect()
        ]
        table = create_small_table(
            probes.sparkSession, rows, "region int, n_blocks int, n_chunks int"
        )
        n_tiles = sum(row["n_blocks"] * row["n_chunks"] for row in rows)
        n_tasks = max(
            1, min(n_tiles, 2 * parallelism(probes.sparkSession)), n_tiles // 4
        )
        return SizedTable(table, len(rows), 8 * len(table.columns) * len(rows)), n_tasks


def _group_rows(examples: SizedTable) -> int:
    return min(_GROUP_ROWS, _GROUP_BYTES * examples.n_rows // examples.n_bytes + 1)


def _fit_regions(
    hashed_df: DataFrame, size: SizedTable, group_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit region centres on a sample and derive each region's block count from its sample share."""
    if size.n_rows <= group_rows:
        return np.zeros((1, 0)), np.ones(1, int)
    n_regions = math.ceil(size.n_rows / group_rows)
    n_samples = max(_MIN_SAMPLE_ROWS, _MIN_SAMPLES_PER_REGION * n_regions)
    rate = min(n_samples / size.n_rows, _SAMPLE_BYTES / size.n_bytes)
    sample = (
        hashed_df.filter(col("draw") < rate * 2**53).select("draw", "_vector").toArrow()
    )
    vectors = to_matrix(sample.sort_by("draw")["_vector"])
    centres = fit_centres(
        vectors, min(n_regions, len(vectors) // _MIN_SAMPLES_PER_REGION + 1)
    )
    shares = np.bincount(
        _assign_regions(centres, vectors), minlength=len(centres)
    ) / len(vectors)
    return centres, (shares * size.n_rows // (2 * group_rows)).astype(int) + 1


def _assign_regions(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if len(centres) == 1:
        return np.zeros(len(vectors), int)
    return nearest_centres(centres, vectors)[:, 0]


def _packet(region: int, block: int, batch: str, rows: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    columns = [
        *np.int32([[region], [block]]),
        [batch],
        [len(rows)],
        [bytes(sink.getvalue())],
    ]
    return pa.record_batch(
        columns, names=["region", "block", "batch", "n_rows", "content"]
    )


def _deserialize_packets(packets: pa.Table) -> pa.Table:
    readers = (pa.ipc.open_stream(content.as_py()) for content in packets["content"])
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()


def _partition_examples(
    layout: Broadcast, group_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centres, n_blocks = layout.value
    for examples in coalesce_batches(batches, group_rows):
        regions = _assign_regions(centres, to_matrix(examples["_vector"]))
        blocks = examples["draw"].to_numpy() % n_blocks[regions]
        for rows in group_indices_by_value(blocks * len(centres) + regions).values():
            block_examples = examples.drop_columns("draw").take(rows)
            yield _packet(regions[rows[0]], blocks[rows[0]], "", block_examples)


def _build_block(
    layout: Broadcast, tie_break: Sequence[str], packets: pa.Table
) -> pa.Table:
    examples = _deserialize_packets(packets)
    examples = examples.sort_by(
        [(pc.field("_example", name), "ascending") for name in tie_break]
    )
    vectors = to_matrix(examples["_vector"])
    lists = CodedLists.build(vectors)
    region, block = (packets[name][0].as_py() for name in ("region", "block"))
    centres, _ = layout.value
    # Neighbours in other regions are unavailable, so approximate them by reflecting the local ones.
    origins, targets = vectors[lists.trial]
    ranks = (
        centre_ranks(centres, origins, 2 * origins - targets)
        if len(centres) > 1
        else [1]
    )
    metadata = {"centre": centres[region], "radius": lists.radius, "ranks": ranks}
    index_row = pa.table(_packet(region, block, "", examples)).drop_columns("batch")
    for name, value in (metadata | {"lists": lists.to_bytes()}).items():
        index_row = index_row.append_column(name, pa.array([value]))
    return index_row


def _route_queries(
    regions: Broadcast,
    group_rows: int,
    k: int,
    effort: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    region_ids, *region_stats = regions.value
    for queries in coalesce_batches(batches, group_rows):
        batch = uuid.uuid4().hex
        yield _packet(
            _PASSTHROUGH_REGION, 0, batch, queries.drop_columns(QUERY_COLUMNS)
        )
        query_idx, region_idx = _visits(
            *region_stats, to_matrix(queries["_vector"]), k, effort
        )
        for position, probes in group_indices_by_value(region_idx).items():
            payload = {
                "asker": query_idx[probes],
                "vector": queries["_vector"].take(query_idx[probes]),
            }
            yield _packet(region_ids[position], 0, batch, pa.table(payload))


def _visits(
    centres: np.ndarray,
    sizes: np.ndarray,
    radii: np.ndarray,
    depths: np.ndarray,
    queries: np.ndarray,
    k: int,
    effort: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, region) pairs to probe, as two index arrays.

    Each query probes its nearest regions until they hold `k` examples. It also probes regions
    whose boundary with its own is close, relative to the radius of its own region's lists.
    The calibrated depth of its own region determines how many regions are considered.
    """
    if len(centres) == 1:
        return np.arange(len(queries)), np.zeros(len(queries), int)
    max_probes = np.array(
        [count_probes(len(centres), max(k, depth), effort) for depth in depths]
    )
    nearest = nearest_centres(centres, queries, max_probes.max())
    is_probed = sizes[nearest].cumsum(axis=1) - sizes[nearest] < k
    own_centres = centres[nearest[:, 0]]
    search_radii = radii[nearest[:, 0]] * effort / 4
    for rank in range(1, nearest.shape[1]):
        offsets = centres[nearest[:, rank]] - own_centres
        to_boundary = np.einsum(
            "ij,ij->i", own_centres + offsets / 2 - queries, offsets
        )
        is_close = to_boundary <= search_radii * np.linalg.norm(offsets, axis=1)
        is_probed[:, rank] |= is_close & (rank < max_probes[nearest[:, 0]])
    return is_probed.nonzero()[0], nearest[is_probed]


def _search_block(
    k: int, effort: float, packets: pa.Table, block: pa.Table
) -> pa.Table:
    """Find each query's nearest examples in this block and return one result packet per input."""
    if not (len(packets) and len(block)):
        return pa.table({})
    examples = _deserialize_packets(block)
    probes = _deserialize_packets(packets)
    queries = to_matrix(probes["vector"])
    vectors = to_matrix(examples["_vector"])
    lists = CodedLists.from_bytes(block["lists"][0].as_py())
    payloads = examples["_example"].combine_chunks()
    query_idx, rows, distances = lists.nearest(queries, vectors, k, effort)
    fields = [distances, *payloads.take(rows).flatten()]
    neighbours = pa.StructArray.from_arrays(fields, ["dist2", *payloads.type.names])
    candidates = pa.table(
        {"asker": probes["asker"].take(query_idx), "neighbour": neighbours}
    )
    offsets = query_idx.searchsorted(np.cumsum([0, *packets["n_rows"].to_pylist()]))
    ranges = zip(packets["batch"].to_pylist(), offsets, offsets[1:])
    return pa.Table.from_batches(
        _packet(0, 0, batch, candidates[a:b]) for batch, a, b in ranges
    )


def _merge_neighbours(k: int, tie_break: Sequence[str], packets: pa.Table) -> pa.Table:
    is_passthrough = pc.equal(packets["region"], _PASSTHROUGH_REGION)
    queries, candidates = (
        _deserialize_packets(packets.filter(m))
        for m in (is_passthrough, pc.invert(is_passthrough))
    )
    sort_keys = [
        "asker",
        *(pc.field("neighbour", name) for name in ("dist2", *tie_break)),
    ]
    candidates = candidates.sort_by([(key, "ascending") for key in sort_keys])
    top_k = candidates.filter(first_k_mask(candidates["asker"].to_numpy(), k))
    neighbours = to_list_array(
        top_k["neighbour"].combine_chunks(), np.bincount(top_k["asker"])
    )
    return queries.append_column("neighbours", neighbours)

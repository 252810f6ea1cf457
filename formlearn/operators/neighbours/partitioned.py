"""Exact nearest-neighbour search for example tables that are too large to broadcast.

Examples are partitioned into spatial cells. Each query first searches its own cell to get an upper
bound on its k-th neighbour distance. Later waves search progressively more cells, pruning those
whose bounding box lies beyond the current bound. This follows Lu et al., "Efficient Processing of
k Nearest Neighbor Joins using MapReduce" (VLDB 2012), with boxes in place of Voronoi cells.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode
from pyspark.sql.types import StructField

from formlearn.arrays import group_indices_by_value, to_matrix
from formlearn.operators.joins import SizedTable
from formlearn.operators.neighbours.cells import KdTree
from formlearn.operators.neighbours.tiles import CELL_KEY, TiledExamples
from formlearn.session import ROWS_PER_CELL

# Maximum size of the sample used to build the k-d trees. Also bounds the data shipped to tasks.
_SAMPLE_BYTES = 64 * 2**20
_SAMPLES_PER_CELL = 512
_MIN_SAMPLES_PER_CELL = 8
# Each wave covers 2**5 times as many cells as the previous one.
_WAVE_BITS = 5


class PartitionedExamples:
    """Examples partitioned by spatial cell. Groups too small to split use a single cell, 0."""

    def __init__(
        self,
        examples: SizedTable,
        k: int,
        tie_break: Sequence[str],
        result: StructField,
    ):
        self._cells = _build_kd_trees(
            examples, ROWS_PER_CELL.of(examples.rows.sparkSession)
        )
        locator = partial(_assign_cells, self._cells)
        self._tiled = TiledExamples(examples.rows, locator, k, tie_break, result)
        _compute_bounding_boxes(self._tiled.rows, self._cells)

    def attach(self, queries: DataFrame) -> DataFrame:
        """Replace the query columns with a `neighbours` column."""
        max_tree_position = max(
            (int(tree.places.max()) for tree in self._cells.values()), default=0
        )
        waves = range(1 + math.ceil(max_tree_position.bit_length() / _WAVE_BITS))
        return self._tiled.attach(
            queries, (partial(_route_queries, self._cells, wave) for wave in waves)
        )


def _build_kd_trees(examples: SizedTable, rows_per_cell: int) -> dict[str, KdTree]:
    """Build a k-d tree for each large group. Sampling affects performance, never results."""
    fraction = min(
        1.0, _SAMPLES_PER_CELL / rows_per_cell, _SAMPLE_BYTES / examples.n_bytes
    )
    sample = (
        examples.rows.select("_group", "_vector").sample(fraction, seed=0).toArrow()
    )
    leaf_size = max(fraction * rows_per_cell, _MIN_SAMPLES_PER_CELL)
    return {
        group: KdTree(to_matrix(sample["_vector"].take(indices)), leaf_size)
        for group, indices in group_indices_by_value(
            sample["_group"].combine_chunks()
        ).items()
        if len(indices) > leaf_size
    }


def _compute_bounding_boxes(examples: DataFrame, cells: dict[str, KdTree]) -> None:
    """Set each cell's bounding box from all of its examples, not just the sampled ones."""
    boxes = (
        examples.filter("_cell > 0")
        .select(*CELL_KEY, posexplode("_vector").alias("axis", "value"))
        .groupBy(*CELL_KEY, "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .toArrow()
        .sort_by([("_cell", "ascending"), ("axis", "ascending")])
    )
    for group, indices in group_indices_by_value(
        boxes["_group"].combine_chunks()
    ).items():
        shape = (-1, cells[group].low.shape[1])
        columns = boxes.select(["_cell", "low", "high"]).take(indices).columns
        cell_ids, low, high = (column.to_numpy().reshape(shape) for column in columns)
        cells[group].set_boxes(cell_ids[:, 0], low, high)


def _assign_cells(
    cells: dict[str, KdTree], group: str, vectors: np.ndarray
) -> np.ndarray:
    return (
        cells[group].locate(vectors)
        if group in cells
        else np.zeros(len(vectors), np.int32)
    )


def _route_queries(
    cells: dict[str, KdTree],
    wave: int,
    group: str,
    queries: np.ndarray,
    limits: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route queries to their own cell in wave 0, then to unsearched cells within their limits."""
    query_cells = _assign_cells(cells, group, queries)
    if wave == 0:
        yield from group_indices_by_value(query_cells).items()
    elif group in cells:
        prefixes = cells[group].places >> _WAVE_BITS * (wave - 1)
        for cell, query_idx, _ in cells[group].within(queries, limits):
            prefix_diff = prefixes[query_cells[query_idx]] ^ prefixes[cell]
            yield cell, query_idx[(prefix_diff > 0) & (prefix_diff < 2**_WAVE_BITS)]

"""Spatial partitioning into cells, which lets an exact neighbour search prune most examples.

The distance from a query to a cell's bounding box is a lower bound for every vector in the cell.
The same structure partitions examples across tasks and, at a finer granularity, within a task.
"""

from collections.abc import Iterator

import numpy as np

_SAMPLES_PER_SPLIT = 128
# Prevents floating-point error from pruning an example exactly at a query's distance limit.
_TOLERANCE = 1e-9


class KdTree:
    """A k-d tree that splits on one axis at a time until each leaf holds few sample vectors.

    Nodes are numbered from 0, the root. The leaves are the cells. `places` renumbers the cells in
    depth-first order, so the cells of any subtree are contiguous.
    """

    def __init__(self, sample: np.ndarray, leaf_size: float):
        nodes, splits = [np.arange(len(sample))], []
        for rows in nodes:
            split = _find_best_split(sample, rows) if len(rows) > leaf_size else None
            splits.append((*split, len(nodes)) if split else (0, 0.0, 0))
            if split:
                is_above = sample[rows, split[0]] > split[1]
                nodes += [rows[~is_above], rows[is_above]]
        self.axis, self.threshold, self.first_half = (
            np.array(column) for column in zip(*splits)
        )
        self.low = np.full((len(nodes), sample.shape[1]), np.inf)
        self.high = -self.low
        self.places = np.zeros(len(nodes), int)
        stack = [0]
        n_cells = 0
        while stack:
            if left := self.first_half[node := stack.pop()]:
                stack += [left, left + 1]
            else:
                self.places[node], n_cells = n_cells, n_cells + 1

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that contains each vector."""
        nodes = np.zeros(len(vectors), dtype=np.int32)
        while len(rows := np.flatnonzero(self.first_half[nodes])):
            cur = nodes[rows]
            nodes[rows] = self.first_half[cur] + (
                vectors[rows, self.axis[cur]] > self.threshold[cur]
            )
        return nodes

    def set_boxes(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding box of each cell's examples and propagate the bounds up the tree."""
        self.low[cells], self.high[cells] = low, high
        for node in np.flatnonzero(self.first_half)[::-1]:
            children = slice(self.first_half[node], self.first_half[node] + 2)
            self.low[node], self.high[node] = self.low[children].min(0), self.high[
                children
            ].max(0)

    def within(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (cell, query indices, distances) for queries within their limit of the cell's box.

        Limits and distances are squared. During traversal, distances are updated incrementally
        along the split axis only. The full bounding-box distance is computed at the leaves.
        """
        by_axis = np.ascontiguousarray(queries.T)
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, distances = stack.pop()
            if left := self.first_half[node]:
                axis = self.axis[node]
                nodes = [node, left, left + 1]
                gaps = _squared_range_distances(
                    by_axis[axis].take(query_idx),
                    self.low[nodes, axis],
                    self.high[nodes, axis],
                )
                max_distances = limits.take(query_idx) * (1 + 2 * _TOLERANCE)
                for child, distance in enumerate(
                    gaps[1:] - gaps[0] + distances, start=left
                ):
                    if len(in_range := np.flatnonzero(~(distance > max_distances))):
                        stack.append(
                            (child, query_idx.take(in_range), distance.take(in_range))
                        )
            else:
                gaps = _squared_range_distances(
                    by_axis.take(query_idx, axis=1), self.low[node], self.high[node]
                )
                distances = gaps.sum(axis=0) * (1 - _TOLERANCE)
                in_range = distances <= limits.take(query_idx)
                yield node, query_idx[in_range], distances[in_range]


def _squared_range_distances(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distances from the values to each range, or 0 for values inside it."""
    gaps = np.maximum(values, low[:, None])
    np.minimum(gaps, high[:, None], out=gaps)
    gaps -= values
    gaps *= gaps
    return gaps


def _find_best_split(sample: np.ndarray, rows: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis and the mean along it, or None if all rows are equal.

    Values are first clipped to the 5th and 95th percentiles so outliers don't dominate the split.
    """
    subsample = np.sort(
        sample[rows[:: max(1, len(rows) // _SAMPLES_PER_SPLIT)]], axis=0
    )
    values = np.clip(
        subsample, subsample[len(subsample) // 20], subsample[-1 - len(subsample) // 20]
    )
    if (values[0] == values[-1]).all():
        values = np.sort(sample[rows], axis=0)
    has_variance = values[0] < values[-1]
    if not has_variance.any():
        return None
    axis = np.where(has_variance, values.var(axis=0), -1).argmax()
    mean = values[:, axis].mean()
    return axis, mean if values[0, axis] <= mean < values[-1, axis] else values[0, axis]

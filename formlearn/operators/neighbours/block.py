"""Nearest-neighbour search within a single task, over a bounded block of examples."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formlearn.arrays import group_indices_by_value, to_list_array, to_matrix
from formlearn.operators.neighbours.cells import KdTree

QUERY_COLUMNS = ["_group", "_vector", "_owner", "_limit"]

_CELL_ROWS = 512
_MATRIX_ENTRIES = 2**17
_PENDING_CANDIDATES = 2**13
# Maximum number of vector components copied at once, for queries and candidates respectively.
_QUERY_VALUES = 2**19
_CANDIDATE_VALUES = 2**16
_NO_OWNER = np.iinfo(np.int64).max


class ExampleBlock:
    """A block of examples indexed by a k-d tree for batched queries.

    `examples` has the columns `_vector`, `_owner` and `_example`, the struct returned for each
    neighbour. `tie_break` names the fields of that struct used to break distance ties.
    """

    def __init__(self, examples: pa.Table, tie_break: Sequence[str]):
        payloads = examples["_example"].combine_chunks()
        order = pc.sort_indices(payloads, [(name, "ascending") for name in tie_break])
        self.reported = payloads.take(order)
        self.vectors = to_matrix(examples["_vector"])[order]
        self.owner_names = pc.unique(examples["_owner"])
        self.owners = pc.index_in(examples["_owner"], self.owner_names).to_numpy()[
            order
        ]

        self.cells = KdTree(self.vectors, _CELL_ROWS)
        self.members = group_indices_by_value(self.cells.locate(self.vectors))
        cell_vectors = (self.vectors[rows] for rows in self.members.values())
        self.cells.set_boxes(
            list(self.members), *zip(*((v.min(0), v.max(0)) for v in cell_vectors))
        )

    def nearest(self, queries: pa.Table, k: int) -> pa.ListArray:
        """Return up to `k` structs of `dist2` and the example's fields per query, nearest first.

        Examples that are beyond a query's `_limit` or share its `_owner` are excluded.
        """
        step = max(1, _QUERY_VALUES // self.vectors.shape[1])
        chunks = (queries.slice(start, step) for start in range(0, len(queries), step))
        return pa.concat_arrays([self._nearest(chunk, k) for chunk in chunks])

    def _nearest(self, queries: pa.Table, k: int) -> pa.ListArray:
        owners = pc.index_in(
            queries["_owner"], self.owner_names, skip_nulls=True
        ).fill_null(-1)
        query_matrix = np.column_stack(
            [queries["_limit"], owners, to_matrix(queries["_vector"])]
        )
        # Deduplicate the queries so that each is searched only once.
        row_keys = (
            np.ascontiguousarray(query_matrix)
            .view(f"V{query_matrix[0].nbytes}")
            .ravel()
        )
        _, unique_idx, inverse_idx = np.unique(
            row_keys, return_index=True, return_inverse=True
        )
        limits, owners = query_matrix[unique_idx, :2].T
        top_k = _Shortlist(self, query_matrix[unique_idx, 2:], limits, owners, k)
        self._search(top_k)

        distances = top_k.distances[inverse_idx]
        rows = top_k.rows[inverse_idx]
        is_filled = rows != _NO_OWNER
        neighbours = pa.StructArray.from_arrays(
            [distances[is_filled], *self.reported.take(rows[is_filled]).flatten()],
            names=["dist2", *self.reported.type.names],
        )
        return to_list_array(neighbours, is_filled.sum(axis=1))

    def _search(self, top_k: "_Shortlist") -> None:
        """Scan each query's own cell, then any cells that could contain closer neighbours."""
        query_cells = self.cells.locate(top_k.queries)
        for cell, query_idx in group_indices_by_value(query_cells).items():
            top_k.scan(query_idx, self.members[cell])
        # Scan adjacent cells first: they tighten the limits, which prunes most of the farther ones.
        prev_limits = np.full(len(query_cells), -1.0)
        for fraction in (1 / 8, 1):
            limits = top_k.limits() * fraction
            active_limits = np.where(limits > prev_limits, limits, -1)
            for cell, query_idx, distances in self.cells.within(
                top_k.queries, active_limits
            ):
                needs_scan = (distances > prev_limits[query_idx]) & (
                    query_cells[query_idx] != cell
                )
                top_k.scan(query_idx[needs_scan], self.members[cell])
            prev_limits = limits
        top_k.merge()


class _Shortlist:
    """The running top `k` examples per query. Empty slots hold the query's distance limit."""

    def __init__(
        self,
        block: ExampleBlock,
        queries: np.ndarray,
        limits: np.ndarray,
        owners: np.ndarray,
        k: int,
    ):
        self.block = block
        self.queries = queries
        self.owners = owners
        self.k = k
        self.has_owners = owners.max() >= 0
        self.sieve = _DistancePrefilter(queries, block.vectors)
        self.distances = np.repeat(limits[:, None], k, axis=1)
        self.rows = np.full((len(queries), k), _NO_OWNER)
        self.candidates, self.n_candidates = [], 0

    def limits(self) -> np.ndarray:
        """Return the squared distance beyond which examples can be pruned for each query."""
        self.merge()
        return self.distances[:, -1]

    def scan(self, query_idx: np.ndarray, example_idx: np.ndarray) -> None:
        """Buffer a cell's examples as candidates, skipping those the prefilter rules out."""
        step = max(1, _MATRIX_ENTRIES // len(example_idx))
        n_groups = 4 * self.k
        for start in range(0, len(query_idx), step):
            chunk = query_idx[start : start + step]
            bounds = self.sieve.floors(example_idx, chunk)
            if self.has_owners:
                bounds[self.block.owners[example_idx, None] == self.owners[chunk]] = (
                    np.inf
                )
            limits = self.distances[chunk, -1]
            if len(example_idx) >= n_groups and np.isinf(limits).any():
                # The k-th smallest group minimum is an upper bound on the k-th smallest overall.
                groups = bounds[len(example_idx) % n_groups :].reshape(
                    -1, n_groups, len(chunk)
                )
                kth = np.partition(groups.min(axis=0), self.k - 1, axis=0)[self.k - 1]
                limits = np.fmin(limits, self.sieve.ceilings(kth, chunk))
            is_pruned = bounds > self.sieve.widened(limits)
            example_pos, query_pos = np.divmod(np.flatnonzero(~is_pruned), len(chunk))
            self.candidates.append((chunk[query_pos], example_idx[example_pos]))
            self.n_candidates += len(query_pos)
            if self.n_candidates > _PENDING_CANDIDATES:
                self.merge()

    def merge(self) -> None:
        """Merge the buffered candidates into each query's top `k`.

        Distances are summed sequentially to keep ties exact. The block's rows are in tie-break
        order, so ties resolve to the lower row index.
        """
        if not self.candidates:
            return
        query_idx, rows = (np.concatenate(arrays) for arrays in zip(*self.candidates))
        self.candidates, self.n_candidates = [], 0
        distances = np.empty(len(rows))
        step = max(1, _CANDIDATE_VALUES // self.queries.shape[1])
        for start in range(0, len(rows), step):
            chunk = slice(start, start + step)
            diffs = self.queries.take(query_idx[chunk], 0) - self.block.vectors.take(
                rows[chunk], 0
            )
            distances[chunk] = np.square(diffs, out=diffs).cumsum(axis=1, out=diffs)[
                :, -1
            ]
        limits = self.distances[query_idx, -1]
        last_rows = self.rows[query_idx, -1]
        is_better = (distances < limits) | (distances == limits) & (rows < last_rows)
        is_better &= self.owners[query_idx] != self.block.owners[rows]
        query_idx = query_idx[is_better]
        rows = rows[is_better]
        distances = distances[is_better]

        updated_idx = np.flatnonzero(np.bincount(query_idx))
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, self.k)])
        rows = np.concatenate([rows, self.rows[updated_idx].ravel()])
        distances = np.concatenate([distances, self.distances[updated_idx].ravel()])
        order = np.lexsort((rows, distances, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(self.k)
        ]
        self.rows[updated_idx], self.distances[updated_idx] = (
            rows[top_idx],
            distances[top_idx],
        )


class _DistancePrefilter:
    """Cheap lower bounds on squared distances, from single-precision matrix products."""

    def __init__(self, queries: np.ndarray, examples: np.ndarray):
        origin = np.median(examples[:: max(1, len(examples) // 64)], axis=0)
        queries, examples = queries - origin, examples - origin
        self._lengths, sq_norms = (
            np.einsum("ij,ij->i", x, x) for x in (queries, examples)
        )
        self._type = (
            np.float32
            if max(self._lengths.max(), sq_norms.max()) < 1e36
            else np.float64
        )
        # Rounding error bound for a dot product, relative to the squared norms of its vectors.
        self._error = 4 * (queries.shape[1] + 4) * float(np.finfo(self._type).eps)
        scale = 1 - self._error
        left = [
            -2 * queries,
            np.ones((len(queries), 1)),
            scale * self._lengths[:, None],
        ]
        right = [examples, scale * sq_norms[:, None], np.ones((len(examples), 1))]
        self._queries = np.hstack(left, dtype=self._type)
        self._examples = np.hstack(right, dtype=self._type)

    def floors(self, examples: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return an examples-by-queries matrix of lower bounds on the squared distances."""
        return (
            self._examples.take(examples, axis=0)
            @ self._queries.take(queries, axis=0).T
        )

    def ceilings(self, lower_bounds: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Convert each query's lower bound to an upper bound on the true squared distance."""
        return (lower_bounds + 6 * self._error * self._lengths[queries]) / (
            1 - 4 * self._error
        )

    def widened(self, limits: np.ndarray) -> np.ndarray:
        """Cast limits to the dtype of the bounds, with a margin for rounding and underflow."""
        return (limits * (1 + self._error) + 1e-30).astype(self._type)

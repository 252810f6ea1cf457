"""Approximate search within one region, using inverted lists with product quantisation (IVF-PQ).

Based on Jégou, Douze and Schmid (2011). Each example is assigned to the list of its nearest centre,
and its residual is encoded as one byte per four dimensions. A query scans the codes in its nearest
lists, and only promising candidates are re-ranked by exact distance.

The number of lists to probe depends on the data, especially its dimensionality. To calibrate it,
the exact neighbours of a small sample of examples are computed when the index is built.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from formlearn.arrays import group_indices_by_value

_CODE_DIMS = 4
_CODEWORDS = 256
_SAMPLES_PER_CENTRE = 16
_KMEANS_ITERATIONS = 4
# Fraction of the sample farthest from its median, dropped so outliers do not skew the centres.
_OUTLIER_FRACTION = 0.02
_TRIAL_EXAMPLES, _TRIAL_NEIGHBOURS = 128, 4
# Each unit of effort multiplies the allowed miss rate on the calibration sample by this factor.
_MISS_RATE_PER_EFFORT = 0.15
_MATRIX_ENTRIES = 2**16
# Prevents rounding errors from pruning an example that lies exactly at the distance threshold.
_TOLERANCE = 1e-9


class Pairs(NamedTuple):
    """Query indices (`askers`) and vector indices (`rows`), with their exact squared distances."""

    askers: np.ndarray
    rows: np.ndarray
    distances: np.ndarray

    @classmethod
    def best(cls, candidates: list["Pairs"], k: int) -> "Pairs":
        """Return each query's `k` nearest distinct pairs, sorted by distance, then row index."""
        askers, rows, distances = map(np.concatenate, zip(*candidates))
        order = np.lexsort((rows, distances, askers))
        order = order[
            (np.diff(askers[order], prepend=-1) | np.diff(rows[order], prepend=-1)) != 0
        ]
        order = order[first_k_mask(askers[order], k)]
        return cls(askers[order], rows[order], distances[order])


class CodedLists(NamedTuple):
    """An IVF-PQ index. List `n` has centre `centres[n]` and holds `members[bounds[n]:bounds[n+1]]`.

    `trial` holds the calibration pairs as two rows of indices: sampled examples and an exact
    neighbour of each.
    """

    centres: np.ndarray
    bounds: np.ndarray
    members: np.ndarray
    codes: np.ndarray
    coding_errors: np.ndarray
    trial: np.ndarray
    codebooks: list[np.ndarray]
    radius: float

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CodedLists":
        """Assign vectors to lists and encode them. `radius` is the median residual norm."""
        centres = fit_centres(vectors, math.isqrt(len(vectors)))
        used_ids, list_ids = np.unique(
            nearest_centres(centres, vectors)[:, 0], return_inverse=True
        )
        members = list_ids.argsort(kind="stable")
        residuals = (vectors - centres[used_ids[list_ids]])[members]
        radius = math.sqrt(np.median(_squared_norms(residuals)))
        codes, codebooks = [], []
        for subvectors in np.array_split(
            residuals, math.ceil(residuals.shape[1] / _CODE_DIMS), axis=1
        ):
            codebooks.append(fit_centres(subvectors, _CODEWORDS))
            codes.append(
                nearest_centres(codebooks[-1], subvectors)[:, 0].astype(np.uint8)
            )
            subvectors -= codebooks[-1][codes[-1]]
        bounds = np.append(0, np.cumsum(np.bincount(list_ids)))
        encoded = np.array(codes), _squared_norms(residuals)
        return cls(
            centres[used_ids],
            bounds,
            members,
            *encoded,
            _sample_neighbour_pairs(vectors),
            codebooks,
            radius,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CodedLists":
        """Deserialise an index written by `to_bytes`."""
        radius, *arrays = np.load(io.BytesIO(data)).values()
        codebooks_start = cls._fields.index("codebooks")
        return cls(*arrays[:codebooks_start], arrays[codebooks_start:], float(radius))

    def to_bytes(self) -> bytes:
        """Serialise the index as a NumPy archive of numeric arrays, with no pickled objects."""
        *arrays, codebooks, radius = self
        np.savez(buffer := io.BytesIO(), radius, *arrays, *codebooks)
        return buffer.getvalue()

    def nearest(
        self, queries: np.ndarray, vectors: np.ndarray, k: int, effort: float
    ) -> Pairs:
        """Return `k` approximate nearest neighbours per query, or all vectors if there are fewer.

        Exact distances to the top candidates in a query's nearest list set a threshold. Examples
        in all probed lists are then re-ranked only if they could plausibly beat that threshold,
        allowing for their quantisation error.
        """
        ranks = centre_ranks(self.centres, *vectors[self.trial])
        min_probes = ranks[math.ceil(target_recall(effort) * len(ranks)) - 1]
        n_probes = count_probes(len(self.centres), max(k, min_probes), effort)
        probed_lists = nearest_centres(self.centres, queries, n_probes)
        candidates = []
        for query_idx, list_slice, residuals, decoded in self._visits(
            queries, probed_lists[:, :1]
        ):
            sq_norms = _squared_norms(decoded) + self.coding_errors[list_slice]
            estimates = sq_norms - 2 * residuals @ decoded.T
            n_best = min(2 * k, len(decoded))
            rows = self.members[list_slice][
                estimates.argpartition(n_best - 1)[:, :n_best]
            ]
            candidates.append(
                _measure(queries, vectors, query_idx.repeat(n_best), rows.ravel())
            )
        candidates = [Pairs.best(candidates, k)]
        counts = np.bincount(candidates[0].askers)
        thresholds = np.where(
            counts == k, candidates[0].distances[counts.cumsum() - 1], np.inf
        )

        # In high dimensions, quantisation error is nearly orthogonal to the query direction. This
        # is the largest cosine assumed; at 1, the triangle inequality makes pruning lossless.
        max_cosine = min(1.0, (1 + effort / 4) / math.sqrt(queries.shape[1]))
        margins = max_cosine * np.sqrt(np.nan_to_num(thresholds, posinf=0))
        for query_idx, list_slice, residuals, decoded in self._visits(
            queries, probed_lists
        ):
            errors = self.coding_errors[list_slice]
            sq_norms = _squared_norms(residuals)
            offsets = _squared_norms(decoded) + (1 - 2 * max_cosine**2) * errors
            query_terms = np.column_stack(
                [residuals, margins[query_idx], np.ones(len(residuals))]
            )
            lower_bounds = (
                query_terms
                @ np.column_stack([-2 * decoded, -2 * np.sqrt(errors), offsets]).T
            )
            limits = thresholds[query_idx] * (1 + _TOLERANCE) - sq_norms * (
                1 - _TOLERANCE
            )
            query_pos, member_pos = np.divmod(
                np.flatnonzero(lower_bounds <= limits[:, None]), len(decoded)
            )
            pairs = _measure(
                queries,
                vectors,
                query_idx[query_pos],
                self.members[list_slice][member_pos],
            )
            within_threshold = pairs.distances <= thresholds[pairs.askers]
            pairs = Pairs(*(values[within_threshold] for values in pairs))
            candidates.append(
                Pairs.best([pairs], k)
                if len(pairs.rows) > k * len(query_idx)
                else pairs
            )
        return Pairs.best(candidates, k)

    def _visits(self, queries: np.ndarray, lists: np.ndarray) -> Iterator[tuple]:
        """Yield (query indices, list slice, query residuals, decoded codes) batches per list."""
        for list_id, probe_idx in group_indices_by_value(lists.ravel()).items():
            list_slice = slice(*self.bounds[list_id : list_id + 2])
            decoded = np.hstack(
                [
                    codebook[c[list_slice]]
                    for codebook, c in zip(self.codebooks, self.codes)
                ]
            )
            for query_idx in _chunk_rows(probe_idx // lists.shape[1], len(decoded)):
                yield query_idx, list_slice, queries[query_idx] - self.centres[
                    list_id
                ], decoded


def first_k_mask(sorted_ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first `k` occurrences of each value in a sorted array."""
    return np.concatenate(
        [np.ones(min(k, len(sorted_ids)), bool), sorted_ids[k:] != sorted_ids[:-k]]
    )


def count_probes(n_centres: int, min_probes: int, effort: float) -> int:
    """Return `ceil(effort * log2(n_centres))`, at least `min_probes` but capped at `n_centres`."""
    return min(n_centres, max(min_probes, math.ceil(effort * math.log2(n_centres))))


def target_recall(effort: float) -> float:
    """Return the recall that each level of the index must reach on its calibration sample."""
    return 1 - _MISS_RATE_PER_EFFORT**effort


def centre_ranks(
    centres: np.ndarray, queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the number of probes each query needs to reach its target's centre, sorted."""
    target_centres = nearest_centres(centres, targets)
    ranks = []
    for indices in _chunk_rows(np.arange(len(queries)), len(centres)):
        probe_order = nearest_centres(centres, queries[indices], len(centres))
        ranks.append((probe_order == target_centres[indices]).argmax(axis=1) + 1)
    return np.sort(np.concatenate(ranks))


def fit_centres(vectors: np.ndarray, n_centres: int) -> np.ndarray:
    """Fit up to `n_centres` centres with a few k-means iterations on a deterministic sample."""
    sample_size = min(len(vectors), _SAMPLES_PER_CENTRE * max(n_centres, _CODEWORDS))
    sample = vectors[
        np.random.default_rng(0).choice(len(vectors), sample_size, replace=False)
    ]
    sq_distances = _squared_norms(sample - np.median(sample, axis=0))
    sample = sample[
        sq_distances
        <= np.quantile(sq_distances, 1 - _OUTLIER_FRACTION, method="higher")
    ]
    centres = sample[:n_centres].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_centres(centres, sample)[:, 0]
        sums = np.zeros_like(centres)
        counts = np.bincount(assignments, minlength=len(centres))
        np.add.at(sums, assignments, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centres, axis=0)


def nearest_centres(
    centres: np.ndarray, vectors: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each vector's `count` nearest centres, nearest first."""
    origin = np.median(centres, axis=0)
    centres, results = centres - origin, []
    half_sq_norms = _squared_norms(centres) / 2
    for chunk in _chunk_rows(vectors, len(centres)):
        scores = (origin - chunk) @ centres.T
        scores += half_sq_norms
        best = (
            scores.argpartition(count - 1)[:, :count]
            if count > 1
            else scores.argmin(1)[:, None]
        )
        results.append(
            np.take_along_axis(best, np.take_along_axis(scores, best, 1).argsort(), 1)
        )
    return np.vstack(results)


def _sample_neighbour_pairs(vectors: np.ndarray) -> np.ndarray:
    """Pair a deterministic sample with its exact neighbours. A single vector pairs with itself."""
    sample_idx = np.random.default_rng(1).permutation(len(vectors))[:_TRIAL_EXAMPLES]
    nearest_idx = nearest_centres(
        vectors, vectors[sample_idx], min(len(vectors), _TRIAL_NEIGHBOURS + 1)
    )
    neighbour_idx = nearest_idx[:, len(vectors) > 1 :]
    return np.array([sample_idx.repeat(neighbour_idx.shape[1]), neighbour_idx.ravel()])


def _measure(
    queries: np.ndarray, vectors: np.ndarray, askers: np.ndarray, rows: np.ndarray
) -> Pairs:
    differences = vectors.take(rows, axis=0) - queries.take(askers, axis=0)
    return Pairs(askers, rows, np.square(differences).sum(axis=1))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _chunk_rows(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split rows into chunks so that a chunk-by-`n_columns` matrix fits in the CPU cache."""
    chunk_size = _MATRIX_ENTRIES // n_columns + 1
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]

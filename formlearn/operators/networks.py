"""Evaluate fixed-weight networks on a DataFrame: probabilities, losses, gradients and activations.

Weights scale with the model, not the data, and are shipped in task closures. Each pass evaluates
any number of named networks in one scan, and shuffles at most one model-sized set of partial sums
per partition.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from formlearn.arrays import to_matrix
from formlearn.functions.vectors import is_finite_vector
from formlearn.operators.evaluation import with_accuracy
from formlearn.training.network import Network, weight_coordinates

# Matrix multiplication may use a different code path, with different rounding, for remainder rows.
# Scoring in fixed-size slices gives identical rows identical results regardless of position.
_SLICE_ROWS = 512
# Larger inputs are scaled to this magnitude, where sums cannot overflow and outputs are saturated.
_MAX_INPUT_MAGNITUDE = 1e280


def class_probabilities(features_col: str, network: Network) -> Column:
    """Return class probabilities, or null if the vector is non-finite or has the wrong length."""

    def score(vectors: pa.Array) -> pa.Array:
        return score_vectors(network, np.empty((len(vectors), 0)), vectors)

    return arrow_udf(score, "array<double>")(
        valid_vector_or_null(features_col, network.sizes[0])
    )


def valid_vector_or_null(features_col: str, size: int) -> Column:
    """Return the vector if it has length `size` and only finite values, otherwise null."""
    return when(is_finite_vector(features_col, size), col(features_col))


def score_vectors(
    network: Network, prefix_features: np.ndarray, vectors: pa.Array
) -> pa.ListArray:
    """Compute class probabilities within a task, prepending `prefix_features` to the vectors.

    The result is null where the vector is null or a prefix feature is not finite.
    """
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(
        prefix_features
    ).all(axis=1)
    probabilities = np.empty(0)
    if is_valid.any():
        inputs = np.hstack(
            [prefix_features[is_valid], to_matrix(vectors.filter(is_valid))]
        )
        inputs /= np.maximum(
            1, np.abs(inputs).max(axis=1, keepdims=True) / _MAX_INPUT_MAGNITUDE
        )
        probabilities = np.exp(_log_probabilities(network, inputs)).ravel()
    offsets = pa.array(
        network.sizes[-1] * np.concatenate([[0], np.cumsum(is_valid)]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, probabilities, mask=pa.array(~is_valid))


def evaluate_networks(
    examples: DataFrame, networks: Mapping[str, Network], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, mean unpenalised `loss`, `n_correct` and `accuracy` per `model_name` and group.

    A row is correct if its probabilities and target have the same argmax (first index on ties).
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            targets = to_matrix(batch["target"])
            for name, network in networks.items():
                log_probs = _log_probabilities(network, features)
                is_correct = np.exp(log_probs).argmax(axis=1) == targets.argmax(axis=1)
                columns = {column: batch[column] for column in by} | {
                    "model_name": pa.repeat(name, len(batch)),
                    "loss": -(targets * log_probs).sum(axis=1),
                    "hit": is_correct.astype(np.int64),
                }
                aggregations = [("hit", "count"), ("loss", "sum"), ("hit", "sum")]
                groups = pa.table(columns).group_by(
                    [*by, "model_name"], use_threads=False
                )
                yield from groups.aggregate(aggregations).to_batches()

    key_fields = [field.simpleString() for field in examples.select(*by).schema]
    schema = ", ".join(
        [
            *key_fields,
            "model_name:string, hit_count:long, loss_sum:double, hit_sum:long",
        ]
    )
    partial_sums = examples.select("features", "target", *by).mapInArrow(
        compute_partial_sums, schema
    )
    return with_accuracy(
        partial_sums.groupBy("model_name", *by).agg(
            expr("sum(hit_count) AS n"),
            expr("sum(loss_sum) / sum(hit_count) AS loss"),
            expr("sum(hit_sum) AS n_correct"),
        )
    )


def loss_gradients(examples: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Compute the `gradient` of mean loss plus penalty, per `model_name`, `layer`, `i` and `j`."""

    def sum_gradients(network: Network, batch: pa.RecordBatch) -> np.ndarray:
        return network.loss_sums(
            to_matrix(batch["features"]), to_matrix(batch["target"])
        )[1:]

    def to_columns(network: Network, total: np.ndarray) -> dict:
        return weight_coordinates(network.sizes) | {
            "total": total,
            "penalty": network.penalty()[1:],
        }

    schema = "layer int, i int, j int, total double, penalty double"
    return (
        _sum_by_partition(
            examples.select("features", "target"),
            networks,
            sum_gradients,
            to_columns,
            schema,
        )
        .groupBy("model_name", "layer", "i", "j")
        .agg(expr("sum(total) / sum(n) + max(penalty) AS gradient"))
    )


def unit_activity(df: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Compute row counts `n` and `n_positive` (z > 0), `mean_output` and `mean_slope` per unit.

    Only hidden units are included. A unit that is never positive is dead, and one whose mean slope
    is near 0 is saturated.
    """

    def sum_activations(network: Network, batch: pa.RecordBatch) -> np.ndarray:
        _, hidden = network.forward(to_matrix(batch["features"]))
        return np.hstack(
            [[(z > 0).sum(0), out.sum(0), slope.sum(0)] for z, out, slope in hidden]
        )

    def to_columns(network: Network, total: np.ndarray) -> dict:
        coordinates = weight_coordinates(network.sizes[:-1])
        units = {
            name: coordinates[name][coordinates["i"] == 0] for name in ("layer", "j")
        }
        return units | dict(zip(("positive", "output", "slope"), total))

    multilayer_networks = {
        name: network for name, network in networks.items() if len(network.sizes) > 2
    }
    schema = "layer int, j int, positive double, output double, slope double"
    return (
        _sum_by_partition(
            df.select("features"),
            multilayer_networks,
            sum_activations,
            to_columns,
            schema,
        )
        .groupBy("model_name", "layer", "j")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(bigint(positive)) AS n_positive"),
            expr("sum(output) / sum(n) AS mean_output"),
            expr("sum(slope) / sum(n) AS mean_slope"),
        )
    )


def _sum_by_partition(
    df: DataFrame,
    networks: Mapping[str, Network],
    sum_batch: Callable[[Network, pa.RecordBatch], np.ndarray],
    to_columns: Callable[[Network, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Accumulate `sum_batch` results for each network within each partition.

    The output contains `model_name`, the partition's row count `n` and the `to_columns` result.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = 0, {}
        for batch in batches:
            n += len(batch)
            for start in range(0, len(batch), 4 * _SLICE_ROWS):
                chunk = batch.slice(start, 4 * _SLICE_ROWS)
                for name, network in networks.items():
                    totals[name] = totals.get(name, 0) + sum_batch(network, chunk)
        for name, total in totals.items():
            size = total.shape[-1]
            common_columns = {
                "model_name": pa.repeat(name, size),
                "n": np.full(size, n),
            }
            yield pa.record_batch(common_columns | to_columns(networks[name], total))

    return df.mapInArrow(sum_partition, f"model_name string, n bigint, {schema}")


def _log_probabilities(network: Network, features: np.ndarray) -> np.ndarray:
    padded = np.pad(features, [(0, -len(features) % _SLICE_ROWS), (0, 0)])
    slices = padded.reshape(-1, _SLICE_ROWS, features.shape[1])
    return np.concatenate([network.forward(inputs)[0] for inputs in slices])[
        : len(features)
    ]

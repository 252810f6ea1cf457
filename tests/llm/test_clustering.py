"""Test dimension-sharded k-means against a reference Lloyd's algorithm using Python integers."""

import math
import pickle
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark import RDD

from formlearn.llm import clustering
from formlearn.llm.clustering import cluster_vectors
from formlearn.llm.jobs import embedding_clusters
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import make_df
from tests.test_failures import flaky

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(rows, n_dims, n_clusters=8, n_rounds=10):
    """Return the centroids and an (id, cluster, squared distance) tuple for each valid vector."""
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == n_dims
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_points = sorted(
        points, key=lambda p: (p[0] is None, digest(f"3:{p[0]}"), p[1])
    )
    centroids = [vector for _, vector in shuffled_points[:n_clusters]]

    def assign_cluster(vector):
        distances = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_rounds):
        labels = [assign_cluster(vector)[0] for _, vector in points]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [(vec_id, *assign_cluster(vector)) for vec_id, vector in points]


def digest(text):
    return sha256(text.encode()).hexdigest()


def assert_matches_reference(vectors_df, rows, n_clusters, n_rounds, shard_dims):
    result = cluster_vectors(vectors_df, 5, n_clusters, n_rounds, shard_dims=shard_dims)
    centroids, assignments = reference_kmeans(rows, 5, n_clusters, n_rounds)
    assert result.centroids == centroids
    expected = (
        (vec_id, cluster, d if d < 2**63 else None)
        for vec_id, cluster, d in assignments
    )
    assert Counter(map(tuple, result.assignments.collect())) == Counter(expected)


def edge_case_rows():
    rng = random.Random(0)
    rows = [(n, [rng.choice([-0.3, 0.0, 0.7]) for _ in range(5)]) for n in range(90)]
    rows += [(n, [0.0] * 5) for n in range(100, 160)] + [
        (7, [1.0] * 5),
        (None, [-1.0] * 5),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0] * 6,
        *([1.0] * 4 + [x] for x in (None, math.nan, -math.inf)),
    ]
    return rows + list(enumerate(invalid_vectors, 200))


@pytest.mark.parametrize("shard_dims", [2, 5])
def test_handles_ties_empty_clusters_and_invalid_rows(spark, monkeypatch, shard_dims):
    monkeypatch.setattr(clustering, "_BLOCK_DISTANCES", 200)
    vectors_df = make_df(spark, edge_case_rows(), SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS cluster"
    )
    assert_matches_reference(flaky(vectors_df), edge_case_rows(), 8, 3, shard_dims)


def test_large_values_do_not_lose_precision(spark):
    large_values = [1e6, -3e6, 8e15, 9e15, 1e30, 2e30, -1e300]
    rows = edge_case_rows() + [
        (300 + n, [x, 0.5, -x, 0.0, x]) for n, x in enumerate(large_values)
    ]
    assert_matches_reference(make_df(spark, rows, SCHEMA), rows, 4, 2, 2)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_vectors_than_clusters(spark, n_rows):
    rows = edge_case_rows()[:n_rows]
    assert_matches_reference(make_df(spark, rows, SCHEMA), rows, 8, 10, 3)


def test_sums_over_collect_limit_are_aggregated_on_executors(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_FETCHED_SUMS", 0)
    assert_matches_reference(
        make_df(spark, edge_case_rows(), SCHEMA), edge_case_rows(), 8, 2, 2
    )


def test_iteration_uses_two_shuffles_without_shuffling_vectors(spark, monkeypatch):
    rng = random.Random(0)
    rows = [(n, [rng.random() for _ in range(500)]) for n in range(100)]
    original_partition_by = RDD.partitionBy
    shuffle_sizes = []

    def spy_partition_by(pair_rdd, *args):
        shuffle_sizes.append(n_bytes := spark.sparkContext.accumulator(0))
        instrumented_rdd = pair_rdd.map(
            lambda pair: n_bytes.add(len(pickle.dumps(pair))) or pair
        )
        return original_partition_by(instrumented_rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    cluster_vectors(
        make_df(spark, rows, SCHEMA), 500, n_clusters=2, n_rounds=1, shard_dims=250
    )
    tile_bytes, *iteration_bytes, _ = (n_bytes.value for n_bytes in shuffle_sizes)
    assert len(iteration_bytes) == 2 and sum(iteration_bytes) < tile_bytes / 5


def test_embedding_clusters_job_matches_reference(spark, tables_root):
    rows = collect_rows(tables_root / "sf0.001" / "embeddings.parquet")
    centroids, assignments = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in rows], 64
    )
    expected = [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": distance,
            "cluster_inertia": sum(
                d for _, label, d in assignments if label == cluster
            ),
            "inertia": sum(d for _, _, d in assignments),
            "centroid_sha256": digest(",".join(map(str, centroids[cluster]))),
        }
        for vec_id, cluster, distance in assignments
    ]
    assert_same_rows(embedding_clusters(spark, str(tables_root / "sf0.001")), expected)

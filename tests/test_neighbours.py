"""Tests comparing local and distributed nearest-neighbour search with a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from formlearn.models.knn import KnnClassifier, KnnModel
from formlearn.operators.neighbours import inverted, quantised, search
from formlearn.operators.neighbours.block import ExampleBlock
from formlearn.operators.neighbours.quantised import CodedLists
from formlearn.operators.neighbours.recall import recall_by_effort
from formlearn.operators.neighbours.search import knn_join
from formlearn.operators.neighbours.voting import predict_leave_owner_out
from formlearn.plans import dense
from formlearn.sources.storage import create_small_table
from tests import brute_force as plain
from tests.helpers import force_large_scale_strategies
from tests.test_failures import flaky

VECTOR_GENERATORS = {
    "gaussian": lambda rng, n: rng.normal(size=(n, 6)),
    "lattice": lambda rng, n: rng.integers(0, 3, (n, 7)).astype(float),
    "tenths": lambda rng, n: rng.integers(0, 9, (n, 4)) / 10,
    "line": lambda rng, n: rng.exponential(size=(n, 1)) ** 8,
    "all equal": lambda rng, n: np.full((n, 3), 0.1),
    "sparse": lambda rng, n: (rng.random((n, 5)) < 0.01) * rng.random((n, 5)),
    "far from the origin": lambda rng, n: 1e9 + rng.normal(size=(n, 5)),
    "distant clusters": lambda rng, n: 1e6 * rng.integers(0, 3, (n, 1))
    + rng.normal(size=(n, 5)),
    "tiny": lambda rng, n: 1e-25 * rng.normal(size=(n, 5)),
    "some huge": lambda rng, n: rng.normal(size=(n, 5))
    * rng.choice([1, 1, 1, 1e3, 9e18], (n, 1)),
}


def make_vectors_df(spark, vectors):
    columns = {"row_id": np.arange(len(vectors)), "features": vectors.tolist()}
    return create_small_table(spark, columns, "row_id bigint, features array<double>")


def make_arrow_table(vectors, owners):
    return pa.table(
        {
            "_vector": vectors.tolist(),
            "_owner": pa.array(owners, pa.int64()),
            "_example": [{"row": row} for row in range(len(vectors))],
            "_limit": np.full(len(vectors), np.inf),
        }
    )


@pytest.mark.parametrize("k", [1, 3, 200])
@pytest.mark.parametrize("cloud", VECTOR_GENERATORS)
def test_block_search_matches_brute_force(cloud, k):
    rng = np.random.default_rng(1)
    examples = VECTOR_GENERATORS[cloud](rng, 4000)
    queries = VECTOR_GENERATORS[cloud](rng, 120)
    owners = rng.choice([0, 0, 0, 1], len(examples))
    query_owners = [None, 0, 1] * 40
    block = ExampleBlock(
        make_arrow_table(examples, owners).take(rng.permutation(4000)), ["row"]
    )
    results = block.nearest(make_arrow_table(queries, query_owners), k).to_pylist()
    for query, query_owner, neighbours in zip(queries, query_owners, results):
        eligible_ids = np.flatnonzero(owners != query_owner)
        indices, distances = plain.nearest(examples[eligible_ids], query, k)
        assert [(n["row"], n["dist2"]) for n in neighbours] == list(
            zip(eligible_ids[indices], distances)
        )


@pytest.mark.parametrize("cloud", ["gaussian", "lattice", "some huge"])
def test_knn_join_is_exact_with_heavily_duplicated_vector(spark, any_strategy, cloud):
    rng = np.random.default_rng(3)
    examples = VECTOR_GENERATORS[cloud](rng, 900)
    queries = VECTOR_GENERATORS[cloud](rng, 300)
    examples[::3] = queries[::3] = examples[1]
    joined_df = knn_join(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, examples).repartition(3),
        k=4,
    )
    expected = [
        (row_id, rank, *neighbour)
        for row_id, query in enumerate(queries)
        for rank, neighbour in enumerate(
            zip(*plain.nearest(examples, query, 4)), start=1
        )
    ]
    assert sorted(joined_df.collect()) == expected


@pytest.mark.parametrize("cloud", ["gaussian", "lattice"])
def test_approximate_join_recall_is_independent_of_size_thresholds(spark, cloud):
    rng = np.random.default_rng(4)
    examples = VECTOR_GENERATORS[cloud](rng, 3000)
    queries = VECTOR_GENERATORS[cloud](rng, 1500)
    dfs = make_vectors_df(spark, queries), make_vectors_df(spark, examples)
    results = sorted(knn_join(*dfs, effort=1.0).collect())
    with force_large_scale_strategies(spark):
        assert (
            sorted(knn_join(dfs[0], dfs[1].repartition(3), effort=1.0).collect())
            == results
        )
    kth_distances = [plain.nearest(examples, query)[1][-1] for query in queries]
    assert len(results) == 3 * len(queries)
    assert np.mean([row.dist2 <= kth_distances[row.row_id] for row in results]) >= 0.93
    assert results != sorted(knn_join(*dfs).collect())


@pytest.mark.parametrize("cloud", VECTOR_GENERATORS)
def test_quantised_search_has_high_recall(cloud):
    rng = np.random.default_rng(2)
    examples = VECTOR_GENERATORS[cloud](rng, 4000)
    queries = VECTOR_GENERATORS[cloud](rng, 200)
    query_ids, _, distances = CodedLists.build(examples).nearest(
        queries, examples, 3, effort=2.0
    )
    assert query_ids.tolist() == np.repeat(np.arange(200), 3).tolist()
    kth_distances = np.array(
        [plain.nearest(examples, query)[1][-1] for query in queries]
    )
    assert np.mean(distances <= kth_distances[query_ids]) >= 0.9


@pytest.mark.parametrize("n_dims", [16, 64])
def test_quantised_search_maintains_recall_on_unclustered_vectors(n_dims):
    examples, queries = np.split(
        np.random.default_rng(3).normal(size=(12_200, n_dims)), [12_000]
    )
    query_ids, _, distances = CodedLists.build(examples).nearest(
        queries, examples, 3, effort=2.0
    )
    kth_distances = np.array(
        [plain.nearest(examples, query)[1][-1] for query in queries]
    )
    assert np.mean(distances <= kth_distances[query_ids]) >= 0.92


def test_quantised_index_is_compact_and_skips_most_exact_distances(monkeypatch):
    rng = np.random.default_rng(2)
    measure = quantised._measure
    sizes = []
    monkeypatch.setattr(
        quantised, "_measure", lambda *a: sizes.append(len(a[-1])) or measure(*a)
    )
    examples = rng.normal(size=(20_000, 16))
    index = CodedLists.build(examples)
    assert index.codes.nbytes == 4 * 20_000 and sorted(index.members) == list(
        range(20_000)
    )
    index.nearest(rng.normal(size=(100, 16)), examples, 3, effort=2.0)
    assert 3 <= sum(sizes) / 100 < 0.01 * 20_000


def test_approximate_join_over_many_regions_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(inverted, "_GROUP_ROWS", 300)
    monkeypatch.setattr(inverted, "_MIN_SAMPLES_PER_REGION", 700)
    rng = np.random.default_rng(5)
    examples = VECTOR_GENERATORS["gaussian"](rng, 6000)
    queries = VECTOR_GENERATORS["gaussian"](rng, 2000)
    examples[::3], examples[1], queries[1] = queries[0], 1e3, -1e3
    dfs = make_vectors_df(spark, queries), make_vectors_df(spark, examples)
    results = sorted(knn_join(*dfs, effort=2.0).collect())
    with force_large_scale_strategies(spark):
        assert sorted(knn_join(*map(flaky, dfs), effort=2.0).collect()) == results
    assert [row[:2] for row in results] == [
        (n, rank) for n in range(2000) for rank in (1, 2, 3)
    ]
    assert len({(row.row_id, row.neighbour_id) for row in results}) == len(results)
    exact_dist2 = [
        np.square(examples[row.neighbour_id] - queries[row.row_id]).sum()
        for row in results
    ]
    assert [row.dist2 for row in results] == exact_dist2
    kth_distances = [plain.nearest(examples, query)[1][-1] for query in queries]
    assert np.mean([row.dist2 <= kth_distances[row.row_id] for row in results]) >= 0.95


def test_saved_index_is_reused_at_any_search_effort(spark, monkeypatch, output):
    monkeypatch.setattr(inverted, "_GROUP_ROWS", 500)
    rng = np.random.default_rng(6)
    train_df, query_df = (
        make_vectors_df(spark, rng.normal(size=(n, 8))) for n in (1500, 400)
    )
    train_df = train_df.withColumn("label", col("row_id") % 7)
    model = KnnClassifier(effort=0.5).fit(train_df)
    expected = sorted(model.transform(query_df).collect())
    model.save(output)

    monkeypatch.delattr(search, "build_index")
    loaded = KnnModel.load(output)
    assert loaded.search.index.count() > 1
    assert sorted(loaded.transform(query_df).collect()) == expected
    exact = sorted(KnnClassifier().fit(train_df).transform(query_df).collect())
    assert (
        sorted(loaded.transform(query_df, {loaded.effort: 50.0}).collect())
        == exact
        != expected
    )


def test_recall_report_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    examples = rng.normal(size=(1500, 8))
    queries = rng.normal(size=(100, 8)).repeat(2, axis=0)[1:]
    dfs = make_vectors_df(spark, queries), make_vectors_df(spark, examples)
    results = np.reshape(sorted(knn_join(*dfs, effort=0.5).collect()), (-1, 3, 4))[
        :, :, 2:
    ]
    true_ids, true_distances = map(
        np.array, zip(*(plain.nearest(examples, q) for q in queries))
    )
    # Labels are unique, so every vote is a tie that resolves to the smallest neighbour ID.
    recall = np.mean(results[:, :, 1] <= true_distances[:, -1:])
    agreement = np.mean(results[:, :, 0].min(axis=1) == true_ids.min(axis=1))
    report_df = recall_by_effort(
        dfs[0], dfs[1].withColumn("label", col("row_id")), [0.5, 50]
    )
    assert 0.5 < recall < 1
    assert report_df.collect() == [(0.5, 199, recall, agreement), (50.0, 199, 1.0, 1.0)]


def test_tuning_selects_lowest_effort_meeting_min_recall(spark, awkward_dir):
    rows = dense.tune_search_effort(
        spark, awkward_dir, [50, 0.1], min_recall=1.0
    ).collect()
    assert [row.effort for row in rows] == [0.1, 50.0] and rows[1].recall == 1.0
    assert [row.chosen for row in rows] == [rows[0].recall == 1.0, rows[0].recall < 1.0]


@pytest.mark.parametrize(("n_queries", "n_examples"), [(3, 2), (3, 0), (0, 5)])
def test_knn_join_handles_small_and_empty_inputs(
    spark, any_strategy, n_queries, n_examples
):
    queries, examples = (
        make_vectors_df(spark, np.eye(5)[:n]) for n in (n_queries, n_examples)
    )
    for effort in (None, 1.0):
        assert knn_join(queries, examples, effort=effort).count() == n_queries * min(
            3, n_examples
        )


@pytest.fixture
def tied_examples(spark):
    rows = zip(range(1, 7), [[0.0], [2.0], [2.0], [2.0], [2.0], [9.0]], "bacacc")
    return spark.createDataFrame(
        rows, "row_id long, features array<double>, label string"
    )


def test_loaded_model_preserves_tie_breaking_and_fallback(spark, tied_examples, output):
    KnnClassifier(votes_col="votes").fit(tied_examples).save(output)
    model = KnnModel.load(output)
    query_df = spark.createDataFrame(
        enumerate([[1.0], [2.0], [8.0], None]), "id long, features array<double>"
    )
    predictions = sorted(model.transform(query_df).drop("features").collect())
    assert predictions == [(0, "a", 1), (1, "a", 2), (2, "c", 2), (3, "c", None)]
    assert sorted(row.row_id for row in model.examples.collect()) == [1, 2, 3, 4, 6]


def test_knn_requires_at_least_k_training_rows(tied_examples):
    with pytest.raises(ValueError, match="needs as many training rows"):
        KnnClassifier(k=7).fit(tied_examples).transform(tied_examples)


def test_fit_rejects_null_features(tied_examples):
    with pytest.raises(Exception, match="has no features"):
        KnnClassifier().fit(
            tied_examples.withColumn("features", expr("if(row_id = 1, NULL, features)"))
        )


def test_leave_owner_out_predicts_null_when_too_few_rows_remain(
    tied_examples, any_strategy
):
    df = tied_examples.withColumn(
        "owner", expr("if(row_id < 5, 'guest', string(row_id))")
    )
    predictions = sorted(
        predict_leave_owner_out(df, "owner").select("row_id", "prediction").collect()
    )
    assert [label for _, label in predictions] == [None, None, None, None, "a", "a"]


def test_block_search_limits_peak_memory_for_large_query_sets():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(50, 64))
    queries = rng.normal(size=(60_000, 64))
    block = ExampleBlock(make_arrow_table(examples, [None] * len(examples)), ["row"])
    query_table = make_arrow_table(queries, [None] * len(queries))
    tracemalloc.start()
    results = block.nearest(query_table, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * queries.nbytes
    expected_ids = (np.square(examples).sum(axis=1) - 2 * queries @ examples.T).argmin(
        axis=1
    )
    assert results.flatten().field("row").to_pylist() == expected_ids.tolist()

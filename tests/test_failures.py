"""Test that mid-task failures and cache loss do not change results."""

import numpy as np
import pytest
from pyspark import TaskContext

from formlearn.models.trainers import NetworkClassifier
from formlearn.operators.joins import SizedTable
from formlearn.operators.neighbours.search import knn_join
from formlearn.operators.ordering import with_position
from formlearn.session import run_concurrently
from formlearn.sources.storage import checkpoint, list_names, materialize, scratch_scope
from formlearn.training.blocks import TrainingBlocks
from tests.helpers import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(300, numPartitions=3).selectExpr(
        "id * 7 % 300 AS row_id",
        "array(sin(id), double(id % 3)) AS features",
        "array(double(id % 2), double(1 - id % 2)) AS target",
    )


def flaky(df):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def fail_once(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(fail_once, df.schema)


def test_retried_rows_are_counted_once(rows):
    assert (
        SizedTable.compute(flaky(rows)).n_rows
        == SizedTable.store(flaky(rows)).n_rows
        == 300
    )


def test_positions_are_unchanged_by_task_retries(rows):
    numbered_df = with_position(flaky(rows), ["row_id"]).select("row_id", "position")
    assert sorted(numbered_df.collect()) == [(n, n) for n in range(300)]


def test_knn_join_is_unchanged_by_task_retries(rows):
    assert_same_rows(knn_join(flaky(rows), flaky(rows)), knn_join(rows, rows))


def test_training_recomputes_evicted_blocks(spark, rows, monkeypatch):
    classifier = NetworkClassifier(
        learning_rate=0.1, n_epochs=3, batch_size=16, shard_rows=100
    )
    baseline_model = classifier.fit(rows)
    sum_shards = TrainingBlocks.sum_shards

    def clear_cache_and_sum(blocks, term, shards):
        spark.catalog.clearCache()
        return sum_shards(blocks, term, shards)

    monkeypatch.setattr(TrainingBlocks, "sum_shards", clear_cache_and_sum)
    np.testing.assert_array_equal(
        classifier.fit(flaky(rows)).weights, baseline_model.weights
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = checkpoint(materialize(spark.range(1)))
    checkpoint_glob = f"{spark.sparkContext.getCheckpointDir()}/*"
    checkpoints_before = list_names(spark, checkpoint_glob)
    with scratch_scope(spark):
        run_concurrently(spark, [lambda: checkpoint(spark.range(1))])
        [scratch_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert list_names(spark, scratch_file) == []
    assert list_names(spark, checkpoint_glob) == checkpoints_before
    assert outer_df.count() == 1

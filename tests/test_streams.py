"""Test streaming and idempotent jobs against out-of-order data, batch boundaries and crashes."""

import gzip
import os
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from formlearn.form import CLASSES
from formlearn.models.network import NetworkModel
from formlearn.operators.joins import filter_by_key_ranges
from formlearn.plans import deliveries, scoring
from formlearn.sources import batches
from formlearn.sources.batches import BatchFolder, UpsertTable
from formlearn.sources.storage import checkpoint, list_names
from formlearn.streaming import (
    arrivals,
    features,
    grading,
    learning,
    predicting,
    results_sql,
)
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    duck_tables,
    force_large_scale_strategies,
    recorded_plans,
    collect_rows,
    compute_accuracy,
)


class IncrementalSource:
    """Copy source tables, delivering streamed ones in three shuffled parts, oldest mtime last."""

    def __init__(self, source, folder, *streamed_tables):
        self.source, self.folder = Path(source), folder
        for table_path in self.source.glob("*.parquet"):
            if table_path.stem in streamed_tables:
                (folder / table_path.name).mkdir()
            else:
                shutil.copyfile(table_path, folder / table_path.name)

    def deliver(self, table_name, part):
        table = pq.read_table(self.source / f"{table_name}.parquet")
        row_indices = np.random.default_rng(0).permutation(len(table))[part::3]
        path = self.folder / f"part-{part}.parquet"
        pq.write_table(table.take(row_indices), path)
        mtime = time.time() - part * timedelta(days=30).total_seconds()
        os.utime(path, (mtime, mtime))
        path.rename(self.folder / f"{table_name}.parquet" / path.name)


@pytest.fixture
def crash(monkeypatch):
    """Run a job and inject a failure just before or just after its next batch commit."""
    original_rename = batches.rename

    def run(job, *args, committed):
        def failing_rename(*rename_args):
            if committed:
                original_rename(*rename_args)
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            (StreamingQueryException, OSError)
        ):
            patch.setattr(batches, "rename", failing_rename)
            job(*args)

    return run


def run_with_restarts(deliver, crash, job, *args):
    """Yield the job's rows after each of three deliveries, crashing and restarting on the last two."""
    for part in range(3):
        deliver(part)
        if part:
            crash(job, *args, committed=part == 2)
        yield collect_rows(job(*args))


@pytest.fixture
def replay(spark, tmp_path, output, crash):
    """Stream one table through a job in three runs and return the output rows after each."""

    def run(job, source, table_name):
        feed = IncrementalSource(source, tmp_path, table_name)
        args = (spark, str(tmp_path), output)
        return list(
            run_with_restarts(
                lambda part: feed.deliver(table_name, part), crash, job, *args
            )
        )

    return run


def test_label_upsert_matches_reference_sql(awkward_dir, replay):
    *_, final_rows = replay(grading.stream_label_upsert, awkward_dir, "late_labels")
    assert_same_rows(
        final_rows, duck_tables(awkward_dir).sql(results_sql.LABEL_PER_RESPONSE)
    )


def test_polling_stream_ingests_new_files_while_running(
    spark, awkward_dir, tmp_path, output
):
    feed = IncrementalSource(awkward_dir, tmp_path, "late_labels")
    store = BatchFolder(spark, output)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            grading.stream_label_upsert, spark, str(tmp_path), output, 1
        )
        deadline = time.monotonic() + 120
        for part in range(3):
            feed.deliver("late_labels", part)
            while (
                not (store.has(part) or future.done()) and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_same_rows(
        future.result(), duck_tables(awkward_dir).sql(results_sql.LABEL_PER_RESPONSE)
    )


def test_knn_scoring(awkward_dir, replay):
    *_, final_rows = replay(predicting.stream_knn_scoring, awkward_dir, "new_responses")
    assert_same_rows(
        final_rows, duck_tables(awkward_dir).sql(results_sql.PREDICTION_PER_RESPONSE)
    )


def test_daily_accuracy_with_early_late_and_corrected_labels(
    spark, awkward_dir, tmp_path, output, crash
):
    feed = IncrementalSource(awkward_dir, tmp_path, "new_responses", "late_labels")

    def deliver(part):
        feed.deliver("late_labels", part)
        for response_part in [[], [0, 1], [2]][part]:
            feed.deliver("new_responses", response_part)

    first_rows, _, final_rows = run_with_restarts(
        deliver, crash, grading.stream_daily_accuracy, spark, str(tmp_path), output
    )
    assert first_rows == []
    assert_same_rows(
        final_rows, duck_tables(awkward_dir).sql(results_sql.DAILY_ACCURACY)
    )


def test_vocabulary_has_stable_ids_and_leaks_no_checkpoints(spark, awkward_dir, replay):
    checkpoint(spark.range(1))
    # List only this session's checkpoints, as others may write to the shared folder concurrently.
    checkpoint_glob = f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
    existing_checkpoints = list_names(spark, checkpoint_glob)
    assert existing_checkpoints
    *earlier_results, final_rows = replay(
        features.stream_vocabulary, awkward_dir, "new_responses"
    )
    assert list_names(spark, checkpoint_glob) == existing_checkpoints
    responses = {
        row["row_id"]: row for row in plain.table(awkward_dir, "new_responses")
    }
    counts = Counter(
        word for row in responses.values() for word in set(plain.tokenize_answers(row))
    )
    assert sorted((row["word"], row["n_responses"]) for row in final_rows) == sorted(
        counts.items()
    )
    word_ids = {row["word"]: row["word_id"] for row in final_rows}
    assert sorted(word_ids.values()) == list(range(len(word_ids)))
    assert all(
        word_ids[row["word"]] == row["word_id"]
        for rows in earlier_results
        for row in rows
    )


def test_small_batch_avoids_full_vocabulary_scan(spark, tmp_path, output, monkeypatch):
    def ingest_response(row_id, text):
        table = pa.table({"row_id": [row_id], "usage_text": [text]})
        pq.write_to_dataset(table, tmp_path / "new_responses.parquet")
        return features.stream_vocabulary(spark, str(tmp_path), output)

    run_stream, queries = features.run_stream, []
    monkeypatch.setattr(
        features, "run_stream", lambda *a, **k: queries.append(run_stream(*a, **k))
    )
    ingest_response(1, " ".join(f"w{n}" for n in range(20_000)))
    ingest_response(2, "w7")
    with recorded_plans() as plans:
        vocabulary_df = ingest_response(3, "w7 w19999 new")
    state_operators = queries[-1].lastProgress.stateOperators
    assert sum(op.numRowsTotal for op in state_operators) == 20_001 + 3
    assert 3 <= sum(op.customMetrics["rocksdbGetCount"] for op in state_operators) < 50
    assert not sum(
        op.customMetrics["rocksdbTotalBytesReadThroughIterator"]
        for op in state_operators
    )
    assert plans and not [
        plan for plan in plans if "FileScan" in plan and "word_id" in plan
    ]
    changed_df = vocabulary_df.filter("n_responses > 1 OR word_id = 20000").drop(
        "word_id"
    )
    assert sorted(changed_df.collect()) == [("new", 1), ("w19999", 2), ("w7", 3)]


def test_network_scoring(spark, awkward_dir, replay, output):
    *_, final_rows = replay(
        predicting.stream_network_scoring, awkward_dir, "feature_vectors"
    )
    all_rows = plain.table(awkward_dir, "feature_vectors")
    network = plain.ReferenceNetwork.stored(awkward_dir)["relu_wide"]
    valid_rows = [
        row for row in all_rows if plain.is_finite_vector(row["features"], 16)
    ]
    expected = [
        {
            "row_id": row["row_id"],
            "prediction": CLASSES[probabilities.argmax()],
            "confidence": float(probabilities.max()),
        }
        for row, probabilities in zip(
            valid_rows,
            np.exp(network.log_probabilities([row["features"] for row in valid_rows])),
        )
    ]
    assert_same_rows(final_rows, expected)
    assert spark.read.parquet(f"{output}/batch-*/quarantine").count() == len(
        all_rows
    ) - len(valid_rows)


def test_online_training_ingests_each_row_exactly_once(
    spark, learning_dir, replay, output
):
    *_, final_rows = replay(
        learning.stream_online_training, learning_dir, "feature_vectors"
    )
    predictions = {row["row_id"]: row for row in final_rows}
    assert set(predictions) == {
        row["row_id"] for row in plain.vectors(learning_dir, "test", labelled=False)
    }
    scored_rows = [
        row | predictions[row["row_id"]] for row in plain.vectors(learning_dir, "test")
    ]
    assert compute_accuracy(scored_rows) >= 0.6

    progress = NetworkModel.load(BatchFolder(spark, output).path(2)).progress
    assert set(progress.moments) == {"m", "v"}
    assert progress.epochs_done == 6
    assert sum(step.n for step in progress.history[::2]) == len(
        plain.vectors(learning_dir, "train")
    )


def test_file_stream_ingests_csv_and_quarantines_bad_records(
    spark, awkward_dir, any_strategy, tmp_path, output, crash
):
    folder = tmp_path / "landing"
    folder.mkdir()
    training_files = [
        file
        for file in plain.table(awkward_dir, "response_files")
        if file["kind"] == "training"
    ]

    def deliver(part):
        for file in training_files[part::3]:
            (folder / file["file_name"]).write_bytes(file["content"].encode())
        (folder / f"nothing {part}+.csv").touch()
        (folder / f"packed {part}.csv.gz").write_bytes(gzip.compress(b"label\na,b"))
        (folder / f"partial {part}.csv.tmp").write_text("label\na,b")

    *_, final_rows = run_with_restarts(
        deliver, crash, features.watch_training_files, spark, str(folder), output
    )
    assert_same_rows(final_rows, plain.read_file_examples(awkward_dir))
    reason_counts = Counter(
        row.reason
        for row in spark.read.parquet(f"{output}/batch-*/quarantine").collect()
    )
    assert reason_counts["overlong"] == 3 + sum(
        row["overlong"] for row in plain.read_file_records(awkward_dir, "training")
    )
    assert (
        reason_counts["missing_columns: academic_use"] == 1
        and reason_counts["unreadable_rating"]
    )

    (folder / "nothing_else.csv").touch()
    features.watch_training_files(spark, str(folder), output)
    batch_quarantine_df = deliveries.read_training_examples(
        spark, str(folder)
    ).quarantine
    assert_same_rows(
        spark.read.parquet(f"{output}/batch-*/quarantine"), batch_quarantine_df
    )


def test_batch_manifest_is_read_from_stream_log(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(arrivals, "_FILES_PER_BATCH", 1)
    folder = tmp_path / "in 100%"
    file_names = [f"{n} é+%20.CSV.gz" for n in range(11)]
    folder.mkdir()
    for mtime, name in enumerate(file_names, int(time.time()) - 100):
        (folder / name).write_bytes(
            gzip.compress(b"a\n1") if name != file_names[9] else b""
        )
        os.utime(folder / name, (mtime, mtime))
    writer = arrivals.watch_folder(spark, str(folder)).writeStream.foreachBatch(
        lambda *_: None
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=output
    ).awaitTermination()
    # A directory listing would also return this file and the files from other batches.
    (folder / "later.csv").touch()
    for batch_id in (0, 9, 10):
        [file] = arrivals.get_batch_manifest(spark, output, batch_id).collect()
        assert (file.file_name, file.size == 0) == (file_names[batch_id], batch_id == 9)


def test_upsert_table_skips_batches_before_latest_snapshot(spark, output):
    store = BatchFolder(spark, output)
    totals = UpsertTable(
        store,
        "totals",
        "key long, n long",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert totals.read().collect() == []
    for n_keys in range(1, 7):
        with store.commit() as batch:
            totals.upsert(spark.range(n_keys).selectExpr("id AS key", "1L AS n"), batch)
    assert sorted(totals.read().collect()) == [(key, 6 - key) for key in range(6)]
    assert {Path(file).parts[-3][-1] for file in totals.read().inputFiles()} == set(
        "345"
    )


def test_key_range_filter_skips_state_between_distant_keys(spark, output):
    store = BatchFolder(spark, output)
    state = UpsertTable(store, "state", "id long", merge=lambda df: df.distinct())
    with force_large_scale_strategies(spark), store.commit() as batch:
        state.upsert(spark.range(4000), batch)
    matched_df = filter_by_key_ranges(
        state.versions(), spark.range(3, 4000, 3990), "id"
    )
    assert sorted(matched_df.collect()) == [(3,), (3993,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2400


def test_knn_refit_with_late_labels_is_idempotent(spark, awkward_dir, output):
    first_rows = collect_rows(
        scoring.knn_refit_with_late_labels(spark, awkward_dir, output)
    )
    assert_same_rows(
        scoring.knn_refit_with_late_labels(spark, awkward_dir, output), first_rows
    )

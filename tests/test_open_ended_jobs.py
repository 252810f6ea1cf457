"""Tests for the error bounds of approximate jobs and the held-out accuracy of models."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from formlearn.form import CLASSES
from formlearn.plans import baseline, dense, preparation
from formlearn.plans.inputs_sql import WITH_BASELINE_SPLIT
from tests import brute_force as plain
from tests.helpers import collect_rows


def test_approximate_neighbours_meet_recall_threshold(spark, data_dir):
    train, test = (
        plain.vectors(data_dir, name, labelled=False) for name in ("train", "test")
    )
    features_by_id = {row["row_id"]: np.array(row["features"]) for row in train}
    vectors = np.array(list(features_by_id.values()))
    neighbours_by_id = defaultdict(list)
    n_recalled = 0
    for row in collect_rows(
        dense.approx_dense_neighbours(spark, data_dir).orderBy("rank")
    ):
        neighbours_by_id[row["row_id"]].append((row["dist2"], row["neighbour_id"]))
    assert set(neighbours_by_id) == {row["row_id"] for row in test}
    for row in test:
        neighbours = neighbours_by_id[row["row_id"]]
        assert len(neighbours) == 3 and neighbours == sorted(set(neighbours))
        for dist2, neighbour_id in neighbours:
            assert dist2 == pytest.approx(
                np.square(features_by_id[neighbour_id] - row["features"]).sum()
            )
        kth_distance = plain.nearest(vectors, row["features"])[1][-1]
        n_recalled += sum(dist2 <= kth_distance for dist2, _ in neighbours)
    assert n_recalled >= 0.9 * 3 * len(test)


def test_approximate_knn_predictions_match_exact_within_tolerance(spark, data_dir):
    train = plain.vectors(data_dir, "train")
    held_out = plain.vectors(data_dir, "validation", "test")
    exact_labels = plain.knn_predict(train, [row["features"] for row in held_out])
    predictions = sorted(
        collect_rows(dense.approx_knn_predictions(spark, data_dir)),
        key=lambda row: row["row_id"],
    )
    columns = ("row_id", "set_name", "label")
    assert [[row[c] for c in columns] for row in predictions] == [
        [row[c] for c in columns] for row in held_out
    ]
    n_mismatches = sum(
        row["prediction"] != label for row, label in zip(predictions, exact_labels)
    )
    assert n_mismatches <= max(2, 0.05 * len(exact_labels))


def test_approximate_split_is_within_tolerance(spark, data_dir, duck, output):
    rows = sorted(
        preparation.split_responses_roughly(spark, data_dir, output).collect()
    )
    valid_ids = duck.sql(
        f"{WITH_BASELINE_SPLIT} SELECT row_id FROM examples ORDER BY 1"
    ).fetchall()
    assert [(row.row_id,) for row in rows] == valid_ids
    n_train = len(collect_rows(f"{output}/train"))
    assert abs(n_train - 0.7 * len(rows)) <= 0.001 * len(rows) + 1
    assert [row.split for row in rows] == ["train"] * n_train + ["test"] * (
        len(rows) - n_train
    )


def test_random_baseline_has_chance_level_accuracy(spark, data_dir, duck):
    counts_sql = (
        f"SELECT split, count(*), count(*) FILTER (label IN {CLASSES}) FROM examples"
    )
    expected = duck.sql(
        f"{WITH_BASELINE_SPLIT} {counts_sql} GROUP BY 1 ORDER BY 1"
    ).fetchall()
    scores = sorted(baseline.random_baseline_accuracy(spark, data_dir).collect())
    for row, (split, n, n_known_labels) in zip(scores, expected, strict=True):
        assert (row.split, row.n, row.accuracy) == (split, n, row.n_correct / n)
        assert abs(row.n_correct - n_known_labels / 3) <= 5 * math.sqrt(
            2 * n_known_labels / 9
        )

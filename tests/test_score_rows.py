"""Tests for saved models' class scores, word weights and leakage of held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from formlearn.models.word_softmax import WordSoftmax
from formlearn.plans import baseline_sql, blending, files, tuning
from formlearn.plans.inputs_sql import WITH_BASELINE_SPLIT
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    duck_tables,
    recorded_plans,
    collect_rows,
    compute_accuracy,
)
from tests.test_csv_files import to_csv


def load_train_rows(data_dir):
    id_rows = (
        duck_tables(data_dir)
        .sql(f"{WITH_BASELINE_SPLIT} SELECT row_id FROM train")
        .fetchall()
    )
    train_ids = {row_id for (row_id,) in id_rows}
    return [
        row for row in plain.table(data_dir, "responses") if row["row_id"] in train_ids
    ]


def test_blended_scores_are_complete_and_share_class_order(spark, learning_dir, output):
    blended_df = blending.blend_class_scores(spark, learning_dir, output)
    expected_knn_scores = duck_tables(learning_dir).sql(baseline_sql.CLASS_SCORES)
    assert_same_rows(
        blended_df.selectExpr("row_id", "label", "knn_scores AS scores"),
        expected_knn_scores,
    )

    rows = collect_rows(blended_df)
    classes = sorted({row["label"] for row in load_train_rows(learning_dir)})
    assert len(classes) > 3
    scores = np.array(
        [[row[f"{name}_scores"] for row in rows] for name in blending.MODELS]
    )
    np.testing.assert_allclose(scores.sum(axis=2), 1)
    np.testing.assert_allclose(
        [row["probability"] for row in rows], scores.mean(axis=0)
    )
    targets = np.equal.outer([row["label"] for row in rows], classes)
    assert np.square(scores[2] - targets).sum(axis=1).mean() <= 0.5
    accuracies = {
        row["model"]: row["accuracy"] for row in collect_rows(f"{output}/accuracy")
    }
    assert (
        len(accuracies) == 4 and accuracies["blend"] == compute_accuracy(rows) >= 0.72
    )


def test_held_out_targets_do_not_affect_probabilities(spark, awkward_dir, tmp_path):
    vectors_df = spark.read.parquet(f"{awkward_dir}/feature_vectors.parquet")
    flipped_df = vectors_df.withColumn(
        "target", expr("if(set_name = 'test', reverse(target), target)")
    )
    flipped_df.write.parquet(f"{tmp_path}/feature_vectors.parquet")
    assert_same_rows(
        *(tuning.network_lifecycle(spark, str(d)) for d in (awkward_dir, tmp_path))
    )


def test_held_out_csv_labels_do_not_affect_predictions(spark, tmp_path):
    headers = [*plain.QUESTION_HEADERS.values(), "label"]
    for name, held_out_labels in [("true", "ab"), ("flipped", "ca")]:
        labels = ["ab" if n < 70 else held_out_labels for n in range(100)]
        records = [[n % 2 * 4, "x", n % 5, "x", labels[n][n % 2]] for n in range(100)]
        (tmp_path / "one.csv").write_text(to_csv(headers, records, "\n"))
        files.fit_network(spark, f"{tmp_path}/one.csv", f"{tmp_path}/{name}")
    prediction_dfs = (
        spark.read.parquet(f"{tmp_path}/{n}/test_predictions")
        for n in ("true", "flipped")
    )
    assert_same_rows(*(df.drop("label") for df in prediction_dfs))


def test_word_softmax_fits_one_row_per_word_without_joins(spark):
    rows = [
        (1, ["red", ""], "a"),
        (2, ["blue", None], "b"),
        (3, None, "a"),
        (4, ["odd"], None),
    ]
    train_df = spark.createDataFrame(
        rows, "row_id int, words array<string>, label string"
    )
    with recorded_plans() as plans:
        model = WordSoftmax(n_epochs=3).fit(train_df)
    assert "Join" not in "".join(plans)
    assert sorted(row.word for row in model.weights.collect()) == ["", "blue", "red"]

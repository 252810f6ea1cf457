"""Test jobs that read CSV files against a reference built on Python's csv module."""

import math
from collections import Counter
from pathlib import Path

import pytest

from formlearn.form import CLASSES, QUESTION_HEADERS, SCORING_COLUMNS, TRAINING_COLUMNS
from formlearn.models.encoders import QuestionEncoder
from formlearn.plans import deliveries, files
from formlearn.plans.inputs import read_packed_files
from formlearn.sources import batches
from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_rows, compute_accuracy


@pytest.fixture
def folders(data_dir, tmp_path):
    """Write the packed files to training and scoring folders and return the paths by kind."""
    for file in plain.table(data_dir, "response_files"):
        (tmp_path / file["kind"]).mkdir(exist_ok=True)
        (tmp_path / file["kind"] / file["file_name"]).write_bytes(
            (file["content"] or "").encode()
        )
    return {kind: str(tmp_path / kind) for kind in ("training", "scoring")}


def position(row):
    return row["file_name"], row["record_no"]


def overlong_positions(data_dir, *kinds):
    records = (
        record for kind in kinds for record in plain.read_file_records(data_dir, kind)
    )
    return sorted(position(record) for record in records if record["overlong"])


def test_load_files_recovers_from_crash_and_is_idempotent(
    spark, data_dir, folders, output, monkeypatch
):
    def crash(*_):
        raise OSError("stopped")

    deliveries.load_files(spark, scoring=folders["scoring"], output=output)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(batches, "rename", crash)
        deliveries.load_files(spark, **folders, output=output)
    deliveries.load_files(spark, **folders, output=output)
    loaded_df = deliveries.load_files(spark, **folders, output=output)

    expected = [
        {name: record.get(name) for name in loaded_df.columns}
        | {
            "kind": kind,
            "respondent_id": plain.parse_integer(record.get("respondent_id")),
        }
        | {"submitted_at": plain.parse_timestamp(record.get("submitted_at"))}
        for kind in folders
        for record in plain.read_valid_records(data_dir, kind)
    ]
    assert_same_rows(loaded_df, expected)
    quarantine = collect_rows(spark.read.parquet(f"{output}/batch-*/quarantine"))
    assert sorted(map(position, quarantine)) == overlong_positions(data_dir, *folders)


def test_training_and_scoring_files_may_share_a_name(spark, any_strategy, tmp_path):
    for kind, content in [("training", "label\na\nb"), ("scoring", "cohort\nc")]:
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "export.csv").write_text(content)
    loaded_df = deliveries.load_files(
        spark, str(tmp_path / "training"), str(tmp_path / "scoring")
    )
    assert sorted(
        loaded_df.select("kind", "record_no", "cohort", "label").collect()
    ) == [
        ("scoring", 1, "c", None),
        ("training", 1, None, "a"),
        ("training", 2, None, "b"),
    ]


def test_check_files_reports_status_and_record_counts(spark, data_dir, folders):
    expected = []
    for file in plain.table(data_dir, "response_files"):
        columns, records = plain.split_csv(file["content"])
        required_cols = (
            TRAINING_COLUMNS if file["kind"] == "training" else SCORING_COLUMNS
        )
        missing_cols = sorted(set(required_cols) - set(columns))
        well_formed = [fields for fields in records if len(fields) == len(columns)]
        expected.append(
            {
                "file_name": file["file_name"],
                "status": (
                    "empty"
                    if not records
                    else "missing_columns" if missing_cols else "ok"
                ),
                "absent_columns": missing_cols,
                "n_records": len(records),
                "n_short": sum(len(fields) < len(columns) for fields in records),
                "n_overlong": sum(len(fields) > len(columns) for fields in records),
                "n_complete": sum(
                    None not in map(plain.value_of, fields) for fields in well_formed
                ),
            }
        )
    assert_same_rows(deliveries.check_files(spark, **folders), expected)


def test_baseline_matches_reference_for_folder_and_packed_files(
    spark, data_dir, folders, output
):
    examples = plain.read_file_examples(data_dir)
    n_train = int(0.7 * len(examples))
    predictions = plain.knn_predict(
        examples[:n_train], [row["features"] for row in examples]
    )
    is_correct = [
        row["label"] == prediction for row, prediction in zip(examples, predictions)
    ]
    expected = [
        {
            "split": split,
            "n": len(flags),
            "n_correct": sum(flags),
            "accuracy": sum(flags) / len(flags),
        }
        for split, flags in [
            ("train", is_correct[:n_train]),
            ("test", is_correct[n_train:]),
        ]
    ]
    assert_same_rows(files.baseline_from_files(spark, data_dir), expected)
    assert_same_rows(files.evaluate_files(spark, folders["training"], output), expected)

    report = [f"{row['split']} accuracy: {row['accuracy']:.3f}" for row in expected]
    assert Path(output, "report.txt").read_text().splitlines() == report
    overlong = [
        position(row)
        for row in collect_rows(f"{output}/quarantine")
        if row["reason"] == "overlong"
    ]
    assert sorted(overlong) == overlong_positions(data_dir, "training")


def test_knn_predictions_match_reference(spark, data_dir):
    examples = plain.read_file_examples(data_dir)
    records = plain.read_valid_records(data_dir, "scoring")
    predictions = iter(
        plain.knn_predict(
            examples, [row["features"] for row in records if row["features"]]
        )
    )
    fallback = plain.most_common_label(row["label"] for row in examples)
    expected = [
        {"file_name": row["file_name"], "record_no": row["record_no"]}
        | {
            "prediction": next(predictions) if row["features"] else fallback,
            "fallback": not row["features"],
        }
        for row in records
    ]
    assert_same_rows(files.knn_predictions_from_files(spark, data_dir), expected)


def test_random_predictions_are_uniform_and_reproducible(
    spark, data_dir, folders, output
):
    predictions = collect_rows(files.random_predictions_from_files(spark, data_dir))
    assert sorted(map(position, predictions)) == list(
        map(position, plain.read_valid_records(data_dir, "scoring"))
    )
    counts = Counter(row["prediction"] for row in predictions)
    n = len(predictions)
    assert all(
        abs(counts[name] - n / 3) <= 5 * math.sqrt(2 * n / 9) for name in CLASSES
    )
    assert_same_rows(
        files.guess_files(spark, folders["scoring"], 42, output), predictions
    )
    quarantine = collect_rows(f"{output}/quarantine")
    assert sorted(map(position, quarantine)) == overlong_positions(data_dir, "scoring")


def test_custom_predictor_receives_each_record(spark, data_dir, folders):
    records = plain.read_valid_records(data_dir, "scoring")
    scored_df = files.score_files_with(
        spark, folders["scoring"], lambda batch: batch["cohort"].fillna("?")
    )
    expected = [
        {
            "file_name": row["file_name"],
            "record_no": row["record_no"],
            "prediction": row.get("cohort") or "?",
        }
        for row in records
    ]
    assert_same_rows(scored_df, expected)

    rule_predictions = collect_rows(
        files.custom_predictions_from_files(spark, data_dir)
    )
    assert sorted(map(position, rule_predictions)) == list(map(position, records))
    assert {row["prediction"] for row in rule_predictions} == set(CLASSES)


def test_vocabulary_indexes_training_words_in_sorted_order(spark, data_dir):
    vocabulary = {
        word
        for row in plain.read_valid_records(data_dir, "training")
        for word in plain.tokenize_answers(row)
    }
    expected = [
        {"word": word, "word_id": index}
        for index, word in enumerate(sorted(vocabulary))
    ]
    assert_same_rows(files.vocabulary_from_files(spark, data_dir), expected)


def test_network_predicts_every_held_out_and_scoring_record(spark, data_dir):
    examples = plain.read_file_examples(data_dir)
    n_train = int(0.7 * len(examples))
    rows_by_role = {
        "test": examples[n_train:],
        "scoring": plain.read_valid_records(data_dir, "scoring"),
    }
    predictions = collect_rows(files.network_predictions_from_files(spark, data_dir))
    expected = sorted(
        (role, position(row)) for role, rows in rows_by_role.items() for row in rows
    )
    assert sorted((row["role"], position(row)) for row in predictions) == expected
    assert {row["prediction"] for row in predictions} <= {
        row["label"] for row in examples[:n_train]
    }


def test_network_learns_from_files(spark, learning_dir, output):
    files.fit_network(spark, read_packed_files(spark, learning_dir, "training"), output)
    assert compute_accuracy(f"{output}/test_predictions") >= 0.55
    first, *_, last = collect_rows(f"{output}/history")
    assert last["loss"] < first["loss"]


def test_training_quarantine_reports_rejection_reasons(spark, awkward_dir):
    packed_df = read_packed_files(spark, awkward_dir, "training")
    quarantine = collect_rows(
        deliveries.read_training_examples(spark, packed_df).quarantine
    )
    skipped_files = {
        row["file_name"]: row["reason"] for row in quarantine if row["record_no"] == 0
    }
    assert skipped_files == {
        "Z_4.csv": "missing_columns: academic_use",
        "a_15.csv": f"missing_columns: {', '.join(TRAINING_COLUMNS)}",
    }
    unparseable = [
        position(row)
        for row in plain.read_file_records(awkward_dir, "training")
        if row["complete"]
        and not row["features"]
        and row["file_name"] not in skipped_files
    ]
    rejected = [
        position(row) for row in quarantine if row["reason"] == "unreadable_rating"
    ]
    assert sorted(rejected) == unparseable


def test_predictor_receives_all_record_fields(spark, data_dir, output):
    expected = []
    for file in plain.table(data_dir, "response_files"):
        columns, records = plain.split_csv(file["content"])
        headers = [QUESTION_HEADERS.get(name, name) for name in columns]
        for record_no, fields in enumerate(
            records if file["kind"] == "scoring" else [], start=1
        ):
            cells = [
                *map(plain.value_of, fields),
                *[None] * (len(headers) - len(fields)),
            ]
            row = {
                "file_name": file["file_name"],
                "record_no": record_no,
                "headers": headers,
            }
            row |= {"cells": cells, "prediction": repr(dict(zip(headers, cells)))}
            expected += [row] if len(cells) == len(headers) else []
    assert_same_rows(
        files.whole_records_from_files(spark, data_dir, output, repr), expected
    )
    quarantine = collect_rows(f"{output}/quarantine")
    assert sorted(map(position, quarantine)) == overlong_positions(data_dir, "scoring")


@pytest.mark.parametrize("fit", [files.fit_knn, files.fit_network])
def test_models_train_on_custom_question_columns(spark, tmp_path, output, fit):
    lines = (f"{n % 5},the {['red,a', 'blue,b'][n % 2]}\n" for n in range(400))
    (tmp_path / "train.csv").write_text("mood,colour,label\n" + "".join(lines))
    (tmp_path / "new.csv").write_text("colour\nBlue!\nred or new")
    encoder = QuestionEncoder(rating_cols=["mood"], text_cols=["colour"])
    model = fit(spark, f"{tmp_path}/train.csv", output, encoder=encoder)
    scored = sorted(files.score_files(spark, f"{tmp_path}/new.csv", model).collect())
    assert [row.prediction for row in scored] == ["b", "a"]


def test_model_using_all_questions_meets_accuracy_threshold(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    rows = sorted(
        collect_rows(files.chosen_features_from_files(spark, data_dir)), key=position
    )
    held_out, scored = (
        [r for r in rows if r["role"] == role] for role in ("test", "scoring")
    )
    examples = plain.read_file_examples(data_dir)
    expected = examples[int(0.7 * len(examples)) :]
    assert [(*position(r), r["label"]) for r in held_out] == [
        (*position(r), r["label"]) for r in expected
    ]
    assert len(scored) == len(plain.read_valid_records(data_dir, "scoring"))
    assert compute_accuracy(held_out) >= 0.78

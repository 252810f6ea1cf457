"""Test cleaning and encoding of individual answers on synthetic rows."""

import math

import pytest
from pyspark.sql.functions import expr

from formlearn.form import TARGET_OPTIONS
from formlearn.functions.answers import MISSING_MARKERS
from formlearn.functions.text import concat_text_answers, words
from formlearn.functions.vectors import is_finite_vector
from formlearn.models.encoders import (
    AnswerEncoder,
    MultiHotEncoder,
    MultiHotModel,
    TargetLabelEncoder,
)
from formlearn.operators.cleaning import drop_incomplete_rows, missing_value_report
from formlearn.operators.encoding import with_ratings, with_selections
from formlearn.plans.baseline import evaluate_responses
from formlearn.session import MODEL_ROWS, temporary_settings
from tests.helpers import collect_rows

MATH, CODE = TARGET_OPTIONS[:2]
QUESTION = "Which tasks? (Select `all` that apply.)"


def make_answers_df(spark, answers):
    return spark.createDataFrame(
        [(answer,) for answer in answers], "answer string"
    ).toDF(QUESTION)


def test_ratings_parse_leading_digits(spark):
    unparseable = [
        " 3",
        "-2",
        "+4",
        "Often",
        "",
        None,
        "٣ x",
        "9" * 20,
        "1.#IND",
        "unsure\n2",
        ":3",
    ]
    expected = dict.fromkeys(unparseable) | {
        "3 - Sometimes": 3,
        "3.7": 3,
        "007": 7,
        "0": 0,
        "1e3": 1,
    }
    expected |= {
        "100%": 100,
        "4é": 4,
        "1.#INDX": 1,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    assert (
        dict(
            with_ratings(
                make_answers_df(spark, expected), {QUESTION: "rating"}
            ).collect()
        )
        == expected
    )


def test_ratings_accept_numeric_columns(spark):
    ratings_df = with_ratings(
        spark.createDataFrame([(4, 2.5)], "a int, b double"), {"a": "a", "b": "b"}
    )
    assert ratings_df.first() == (4, 2)


def test_selections_match_case_sensitive_substrings(spark):
    expected = {
        f"{CODE},{MATH}": [MATH, CODE],
        f"{MATH};{MATH}": [MATH],
        f"No {MATH} here": [MATH],
        MATH.lower(): [],
        "": [],
        None: [],
    }
    selections_df = with_selections(
        make_answers_df(spark, expected), {QUESTION: "options"}, TARGET_OPTIONS
    )
    assert dict(selections_df.collect()) == expected


def test_selections_match_special_characters_literally(spark):
    options = ["Don't know", "C:\\temp\\", '5" by 7"', "100%"]
    df = make_answers_df(spark, [", ".join(options), "100 or so"])
    selections_df = with_selections(df, {QUESTION: "options"}, options)
    assert [row.options for row in selections_df.collect()] == [options, []]


def test_missing_marker_matches_no_options(spark):
    selections_df = with_selections(
        make_answers_df(spark, ["None", "No"]), {QUESTION: "options"}, ["No"]
    )
    assert dict(selections_df.collect()) == {"None": [], "No": ["No"]}


def test_drops_rows_with_null_nan_or_missing_markers(spark):
    complete = [(" ", 1.0), ("none", math.inf), ("N/A ", 0.0)]
    incomplete = [(marker, 1.0) for marker in (*MISSING_MARKERS, None)] + [
        ("x", None),
        ("x", math.nan),
    ]
    df = spark.createDataFrame(complete + incomplete, [QUESTION, "score"])
    assert drop_incomplete_rows(df).collect() == complete


def test_missing_value_report_handles_empty_dataframe(spark):
    report_df = missing_value_report(
        spark.createDataFrame([], "a string, b int"), ["a", "b"]
    )
    assert report_df.collect() == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_tokenizes_concatenated_answers(spark):
    df = spark.createDataFrame(
        [("It's ÉTÉ_2, cafés ½", "None", "x")], "a string, b string, c string"
    )
    [tokens] = df.select(words(concat_text_answers("a", "b", "c"))).first()
    assert tokens == "it s été 2 cafe s ½ x".split()


def test_is_finite_vector_checks_length_and_values(spark):
    vectors = [
        [1.0, -0.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<double>")
    assert df.select(is_finite_vector("v", 2)).collect() == [(True,)] + [(False,)] * 7


def test_multi_hot_encodes_observed_options_in_alphabetical_order(spark, output):
    train_df = spark.createDataFrame([("pear,fig", "other")], "a string, b string")
    encoder = MultiHotEncoder(
        columns={"a": "x", "b": "y"}, candidates=["pear", "lime", "fig"]
    )
    encoder.fit(train_df).save(output)
    test_df = spark.createDataFrame(
        [("lime,pear", "fig"), (None, None)], train_df.schema
    )
    encoded_df = MultiHotModel.load(output).transform(test_df)
    assert encoded_df.select("x", "y").collect() == [([0, 1], []), ([0, 0], [])]


@pytest.mark.parametrize(("fill", "unrated"), [(None, None), (2.5, [2.5, 0.0, 0.0])])
def test_answer_encoder_builds_feature_vectors(spark, fill, unrated):
    encoder = AnswerEncoder(
        rating_cols=["r"], options={"s": ["b", "a"]}, fill_rating=fill
    )
    encoded_df = encoder.transform(
        spark.createDataFrame([("10 - x", "a"), ("x", None)], "r string, s string")
    )
    assert [row.features for row in encoded_df.collect()] == [[10.0, 0.0, 1.0], unrated]
    assert encoder.feature_names() == ["r", "s:b", "s:a"]


@pytest.mark.parametrize("labels", [["b", "B", "a", "b"], [10, 2, -1]])
def test_targets_decode_to_original_labels(spark, labels):
    df = spark.createDataFrame([(label,) for label in labels], ["label"])
    encoder = TargetLabelEncoder().fit(df)
    assert encoder.settings.classes == sorted(set(labels))
    decoded_df = encoder.decode(encoder.transform(df).select("target"))
    assert [(row.label, row.tied) for row in decoded_df.collect()] == [
        (label, False) for label in labels
    ]


def test_label_encoder_raises_when_classes_exceed_limit(spark):
    lowered_limit = temporary_settings(spark, {MODEL_ROWS.key: 10_000})
    with lowered_limit, pytest.raises(ValueError, match="over 10000 classes"):
        TargetLabelEncoder(label_col="id").fit(spark.range(10_001))


def test_evaluates_other_questionnaire_with_custom_encoder(spark, output):
    df = spark.range(11).selectExpr("id AS row_id", "id % 2 AS label")
    df = df.withColumn(
        QUESTION, expr("if(row_id = 4, 'unsure', label * 4 || ' stars')")
    )
    metrics_df = evaluate_responses(df, output, AnswerEncoder(rating_cols=[QUESTION]))
    assert sorted(metrics_df.collect()) == [("test", 3, 3, 1.0), ("train", 7, 7, 1.0)]
    assert collect_rows(f"{output}/quarantine") == [
        {"row_id": 4, "reason": "unreadable_rating", "ratings": "unsure"}
    ]


def test_error_lists_all_missing_columns(spark):
    df = spark.createDataFrame(
        [], "row_id long, academic_use string, best_tasks string, subopt_tasks string"
    )
    with pytest.raises(ValueError, match="lacks the columns label, subopt_freq"):
        evaluate_responses(df)

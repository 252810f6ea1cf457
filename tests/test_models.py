"""Tests for model persistence, hyperparameter tuning and baseline predictors."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from formlearn.form import CLASSES
from formlearn.functions.text import words
from formlearn.models.baselines import (
    FunctionPredictor,
    MajorityClassifier,
    RandomClassifier,
)
from formlearn.models.bayes import NaiveBayesClassifier
from formlearn.models.catalog import load_networks, load_checkpoint
from formlearn.models.encoders import TargetLabelEncoder, TermEncoder
from formlearn.models.knn import KnnClassifier, KnnModel
from formlearn.models.network import NetworkModel
from formlearn.models.trainers import NetworkClassifier
from formlearn.models.tuning import grid_search, search_k
from formlearn.sources.tables import read_table
from formlearn.training.network import initialize_weights


@pytest.fixture
def network():
    weights = initialize_weights((5, 7, 3), seed=1) / 3
    return NetworkModel(
        weights, n_features=5, num_hidden_layers=1, hidden_size=7, classes=CLASSES
    )


def test_save_preserves_precision_and_rejects_overwrite(spark, network, output):
    network.save(output)
    with pytest.raises(Exception, match="already exists"):
        network.save(output)
    np.testing.assert_array_equal(NetworkModel.load(output).weights, network.weights)
    with pytest.raises(TypeError, match="not a KnnModel"):
        KnnModel.load(output)


def test_load_rejects_mismatched_weights_and_metadata(spark, network, output):
    network.save(output)
    metadata = Path(output, "metadata/part-00000")
    metadata.write_text(
        metadata.read_text().replace('"hidden_size": 7', '"hidden_size": 8')
    )
    metadata.with_name(".part-00000.crc").unlink()
    with pytest.raises(ValueError, match="don't match"):
        NetworkModel.load(output)


def test_catalog_rejects_non_finite_weights_and_mismatched_moments(spark, learning_dir):
    networks_df, weights_df, moments_df = (
        read_table(spark, learning_dir, name).filter("model_name = 'tanh_small'")
        for name in ("networks", "network_weights", "adam_moments")
    )
    with pytest.raises(ValueError, match="not all finite"):
        load_networks(
            networks_df, weights_df.withColumn("weight", lit(np.nan)), 16, CLASSES
        )
    with pytest.raises(ValueError, match="don't match"):
        load_checkpoint(
            networks_df, weights_df, moments_df.filter("j > 1"), 16, CLASSES
        )


def test_identical_rows_get_identical_scores_across_partitions(spark, network):
    df = (
        spark.range(2001, numPartitions=3)
        .union(spark.range(1))
        .select(lit([0.1, -7.3, 1e3, 0.7, 2.0]).alias("features"))
    )
    assert network.transform(df).distinct().count() == 1


def test_estimator_with_named_schedule_round_trips(spark, output):
    classifier = NetworkClassifier(
        learning_rate={"name": "step", "initial": 0.1}, batch_size=32
    )
    classifier.save(output)
    assert NetworkClassifier.load(output).settings == classifier.settings


def test_grid_search_matches_search_k(spark):
    df = spark.range(90).selectExpr(
        "id AS row_id",
        "array(sin(id), cos(3 * id)) AS features",
        "int(sin(id) > 0 OR id % 7 = 0) AS label",
    )
    train_df = df.filter("row_id < 60")
    val_df = df.filter("row_id >= 60")
    result = grid_search(
        KnnClassifier(prediction_col="vote"), {"k": [1, 5]}, train_df, val_df
    )
    assert result.scores() == search_k([5, 1], train_df, val_df).scores()
    with pytest.raises(ValueError, match="no validation rows"):
        grid_search(MajorityClassifier(), {}, train_df, val_df.limit(0))


def test_random_predictions_depend_only_on_seed_and_key(spark):
    df = spark.range(300).toDF("row_id")
    unseeded = RandomClassifier(classes=CLASSES)
    same_seed_model, other_seed_model = (
        RandomClassifier(classes=CLASSES, seed=seed)
        for seed in (unseeded.settings.seed, -1)
    )
    predictions = sorted(unseeded.transform(df).collect())
    assert predictions == sorted(same_seed_model.transform(df.repartition(7)).collect())
    assert predictions != sorted(other_seed_model.transform(df).collect())


def test_per_row_predictor_preserves_large_integers_and_nulls(spark):
    df = spark.createDataFrame([(2**62 + 1,), (None,)], "id long").coalesce(1)
    predictions_df = FunctionPredictor.per_row(lambda row: str(row["id"])).transform(df)
    assert [row.prediction for row in predictions_df.collect()] == [
        str(2**62 + 1),
        "None",
    ]


@pytest.mark.parametrize(
    "predict", [lambda rows: ["a"], lambda rows: [None] * len(rows)]
)
def test_function_predictor_requires_label_for_every_row(spark, predict):
    with pytest.raises(Exception, match="labels for 5 rows"):
        FunctionPredictor(predict).transform(spark.range(5, numPartitions=1)).collect()


def test_naive_bayes_handles_class_imbalance(spark, any_strategy, output):
    texts = [("the red", "a")] * 30 + [("the blue", "b")] * 40 + [("the odd", "typo")]
    train_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(texts)], ["row_id", "text", "label"]
    )
    classifier = NaiveBayesClassifier(probability_col="scores")
    pipeline = Pipeline(stages=[TermEncoder(text_cols=["text"]), classifier])
    pipeline.fit(train_df).save(output)
    test_rows = [
        (1, "RED red"),
        (1, "RED red"),
        (2, "blue odd"),
        (3, "unheard of"),
        (4, None),
    ]
    scored_df = PipelineModel.load(output).transform(
        spark.createDataFrame(test_rows, ["row_id", "text"])
    )
    assert [row.prediction for row in scored_df.orderBy("row_id").collect()] == list(
        "aabbb"
    )
    assert scored_df.filter("row_id = 4").first().scores == pytest.approx(
        [30 / 71, 40 / 71, 1 / 71]
    )


def test_probabilities_stay_finite_for_extreme_feature_values(spark, network):
    df = spark.range(1).select(
        lit([1.7e308, -1.7e308] * 2 + [1.7e308]).alias("features")
    )
    network.weights *= 100
    assert sum(network.transform(df).first().probability) == pytest.approx(1)


def test_label_encoder_supports_high_cardinality(spark):
    df = spark.range(10_001).selectExpr("format_string('%05d', id) AS label")
    last_row = (
        TargetLabelEncoder().fit(df).transform(df).filter("label = '10000'").first()
    )
    assert (last_row.class_index, len(last_row.target), last_row.target[-1]) == (
        10_000,
        10_001,
        1,
    )


def test_tokenization_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        tokens = spark.range(1).select(words(lit("TITLE I café"))).first()[0]
    finally:
        locale_class.setDefault(original_locale)
    assert tokens == ["title", "i", "café"]

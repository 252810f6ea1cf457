"""Exact and approximate nearest-neighbour search over dense vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formlearn.functions.vectors import is_finite_vector
from formlearn.models.knn import KnnClassifier
from formlearn.operators.neighbours.recall import recall_by_effort
from formlearn.operators.neighbours.search import knn_join
from formlearn.operators.splitting import ordered_split_wide_rows
from formlearn.plans.inputs import select_scorable_rows, select_labelled_rows
from formlearn.sources.storage import create_small_table
from formlearn.sources.tables import EMBEDDING_SIZE, read_table


def knn_dense_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact three nearest training vectors of every test vector."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    return knn_join(
        select_scorable_rows(vectors, "test"), select_scorable_rows(vectors, "train")
    )


def approx_dense_neighbours(
    spark: SparkSession, data_dir: str, effort: float = 2.0
) -> DataFrame:
    """Find the approximate three nearest training vectors of every test vector, at high recall."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    return knn_join(
        select_scorable_rows(vectors, "test"),
        select_scorable_rows(vectors, "train"),
        effort=effort,
    )


def approx_knn_predictions(
    spark: SparkSession, data_dir: str, effort: float = 2.0
) -> DataFrame:
    """Classify validation and test vectors with approximate KNN, closely matching exact KNN."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    model = KnnClassifier(effort=effort).fit(select_labelled_rows(vectors, "train"))
    held_out = select_labelled_rows(vectors, "validation", "test")
    return model.transform(held_out).select("row_id", "set_name", "label", "prediction")


def tune_search_effort(
    spark: SparkSession,
    data_dir: str,
    efforts: Sequence[float] = (0.5, 1.0, 2.0, 4.0),
    min_recall: float = 0.95,
) -> DataFrame:
    """Tune the approximate search effort by measuring recall on all validation vectors.

    The lowest effort that reaches `min_recall`, if any, is marked as `chosen`.
    """
    vectors = read_table(spark, data_dir, "feature_vectors")
    search_inputs = select_scorable_rows(vectors, "validation"), select_labelled_rows(
        vectors, "train"
    )
    report = recall_by_effort(*search_inputs, sorted(set(efforts)))
    rows = [row.asDict() for row in report.collect()]
    chosen_effort = min(
        (r["effort"] for r in rows if (r["recall"] or 0) >= min_recall), default=None
    )
    flagged_rows = [row | {"chosen": row["effort"] == chosen_effort} for row in rows]
    return create_small_table(
        spark, flagged_rows, f"{report.schema.toNullable().toDDL()}, chosen boolean"
    )


def knn_embedding_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ordered split and KNN on high-dimensional embeddings with integer labels."""
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_embeddings = embeddings.filter(is_finite_vector("embedding", EMBEDDING_SIZE))
    labelled_embeddings = valid_embeddings.filter("label IS NOT NULL")
    split = ordered_split_wide_rows(labelled_embeddings, "vec_id")
    model = KnnClassifier(features_col="embedding", tie_break=["vec_id"]).fit(
        split.train
    )
    return model.transform(split.rows).select("vec_id", "split", "label", "prediction")

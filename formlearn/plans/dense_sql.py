"""DuckDB reference queries for the expected results of the exact-search jobs in `dense`."""

from formlearn.plans.inputs_sql import (
    is_finite_vector,
    neighbours,
    majority_vote,
    with_split,
)

DENSE_NEIGHBOURS = f"""
    WITH vectors AS (
        SELECT row_id, set_name, features, '' AS label FROM feature_vectors
        WHERE {is_finite_vector("features", 16)}),
    test AS (FROM vectors WHERE set_name = 'test'),
    train AS (FROM vectors WHERE set_name = 'train')
    SELECT q.row_id, rank::INT AS rank, neighbour_id, dist2 FROM {neighbours("test", "train")}"""

EMBEDDING_PREDICTIONS = f"""
    WITH vectors AS (
        SELECT vec_id AS row_id, embedding::DOUBLE[] AS features, label FROM embeddings
        WHERE label IS NOT NULL AND {is_finite_vector("embedding", 64)}),
    examples AS {with_split("vectors")},
    train AS (FROM examples WHERE split = 'train')
    SELECT row_id AS vec_id, split, label, prediction
    FROM {majority_vote(neighbours("examples", "train"))}"""

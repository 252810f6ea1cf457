"""DuckDB reference query for the expected result of the k-NN search in `tuning`."""

from formlearn.form import CLASSES
from formlearn.plans.inputs_sql import (
    accuracy,
    is_finite_vector,
    neighbours,
    majority_vote,
)

DENSE_ACCURACY_BY_K = f"""
    WITH examples AS (
        SELECT *, {list(CLASSES)}[list_position(target, list_max(target))] AS label
        FROM feature_vectors WHERE {is_finite_vector("features", 16)} AND {is_finite_vector("target", 3)}),
    asked AS (SELECT *, unnest([1, 3, 7, 15]) AS k FROM examples WHERE set_name = 'validation'),
    known AS (FROM examples WHERE set_name = 'train')
    SELECT *, row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS is_best
    FROM ({accuracy(majority_vote(neighbours("asked", "known", k=15), "q.k"), "k")})"""

"""The expected results of the jobs in `scoring`, as DuckDB SQL."""

from formlearn.plans.inputs_sql import (
    CURRENT_LABELS,
    WITH_BASELINE_SPLIT,
    accuracy,
    features,
    is_finite_vector,
    neighbours,
    usable_rows,
    majority_vote,
)

COMPACT_MODEL = f"""
    SELECT row_id, features, label, count(*) OVER (PARTITION BY features) AS n_alike
    FROM {usable_rows()} QUALIFY row_number() OVER (PARTITION BY features ORDER BY row_id) <= 3"""

NEW_RESPONSE_PREDICTIONS = f"""
    WITH train AS {usable_rows()},
    checked AS (SELECT *, {is_finite_vector(features(), 10)} AS is_readable FROM new_responses),
    readable AS (SELECT row_id, {features()} AS features FROM checked WHERE is_readable)
    SELECT row_id, prediction, false AS fallback FROM {majority_vote(neighbours("readable", "train"))}
    UNION ALL
    SELECT row_id, (SELECT label FROM train GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), true
    FROM checked WHERE NOT is_readable"""

PREDICTION_GRADES = f"""
    WITH graded AS (
        SELECT prediction, label AS truth
        FROM (SELECT DISTINCT * FROM ({NEW_RESPONSE_PREDICTIONS}))
        JOIN {CURRENT_LABELS} USING (row_id)),
    labels AS (SELECT truth AS label FROM graded UNION SELECT prediction FROM graded)
    SELECT label, count(*) FILTER (truth = label) AS n_true,
        count(*) FILTER (prediction = label) AS n_predicted,
        count(*) FILTER (truth = label AND prediction = label) AS n_correct,
        n_correct / nullif(n_predicted, 0) AS label_precision,
        n_correct / nullif(n_true, 0) AS label_recall
    FROM labels JOIN graded ON label IN (truth, prediction) GROUP BY label"""

REFIT_ACCURACY = f"""{WITH_BASELINE_SPLIT},
    added AS (
        SELECT DISTINCT row_id, features, label
        FROM {usable_rows("new_responses")} JOIN {CURRENT_LABELS} USING (row_id)),
    known AS (
        SELECT unnest(['before', 'after']) AS model, [1, row_id] AS row_id, features, label
        FROM train
        UNION ALL SELECT 'after', [0, row_id], features, label FROM added),
    asked AS (FROM test, (SELECT model, count(*) AS n_examples FROM known GROUP BY model)),
    predicted AS {majority_vote(neighbours("asked", "known", eligible="q.model = e.model"))}
    {accuracy("predicted", "model, n_examples")}"""

"""DuckDB reference queries for the expected results of the jobs in `baseline`."""

from formlearn.form import ALL_OPTIONS, ALL_RATINGS
from formlearn.plans.inputs_sql import (
    WITH_BASELINE_SPLIT,
    accuracy,
    neighbours,
    usable_rows,
    majority_vote,
    with_split,
)

BASELINE_ACCURACY = f"""{WITH_BASELINE_SPLIT}
    {accuracy(majority_vote(neighbours("examples", "train")), "split")}"""

ALL_CHOICES_ACCURACY = f"""
    WITH examples AS (
        SELECT row_id, features, label, split
        FROM {with_split(usable_rows("responses", ALL_RATINGS, ALL_OPTIONS))}),
    train AS (FROM examples WHERE split = 'train')
    {accuracy(majority_vote(neighbours("examples", "train")), "split")}"""

ACCURACY_PER_COHORT = f"""
    WITH examples AS (
        SELECT row_id, cohort, features, label, split FROM {with_split(usable_rows(), group="cohort")}),
    train AS (FROM examples WHERE split = 'train'),
    predicted AS {majority_vote(neighbours("examples", "train", eligible="q.cohort = e.cohort"))}
    {accuracy("predicted", "cohort, split")}"""

PREDICTIONS = f"""{WITH_BASELINE_SPLIT}
    SELECT row_id, split, label, prediction, votes FROM {majority_vote(neighbours("examples", "train"))}"""

NEIGHBOURS = f"""{WITH_BASELINE_SPLIT}
    SELECT q.row_id, rank::INT AS rank, neighbour_id, neighbour_label, dist2
    FROM {neighbours("test", "train")}"""

CLASS_SCORES = f"""{WITH_BASELINE_SPLIT}
    SELECT row_id, label, list(share ORDER BY class) AS scores
    FROM (
        SELECT row_id, label, class, avg((vote = class)::INT) AS share
        FROM (SELECT q.row_id, q.label, neighbour_label AS vote FROM {neighbours("test", "train")}),
            (SELECT DISTINCT label AS class FROM train)
        GROUP BY ALL)
    GROUP BY ALL"""

CONFUSION_MATRIX = f"""{WITH_BASELINE_SPLIT}
    SELECT label, prediction, count(*) AS n,
        n / sum(n) OVER (PARTITION BY label) AS share_of_label,
        n / sum(n) OVER (PARTITION BY prediction) AS share_of_prediction
    FROM {majority_vote(neighbours("test", "train"))} GROUP BY label, prediction"""

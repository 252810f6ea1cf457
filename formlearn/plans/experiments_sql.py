"""The expected results of the jobs in `experiments`, as DuckDB SQL."""

from formlearn.plans.inputs_sql import (
    WITH_BASELINE_SPLIT,
    accuracy,
    neighbours,
    usable_rows,
    majority_vote,
    with_split,
)

CROSS_VALIDATION = f"""
    WITH examples AS (
        SELECT row_id, features, label, ((respondent_id % 5 + 5) % 5)::INT AS fold FROM {usable_rows()}),
    predicted AS {majority_vote(neighbours("examples", "examples", eligible="q.fold != e.fold"))}
    SELECT fold, (SELECT count(*) FROM examples) - n AS n_train, n, n_correct, accuracy
    FROM ({accuracy("predicted", "fold")})"""

_DIFFERENT_RESPONDENT = "q.respondent_id != e.respondent_id"

LEAVE_RESPONDENT_OUT = f"""
    WITH examples AS (SELECT row_id, features, label, respondent_id FROM {usable_rows()})
    {accuracy(majority_vote(neighbours("examples", "examples", eligible=_DIFFERENT_RESPONDENT)), "respondent_id")}"""

LEARNING_CURVE = f"""{WITH_BASELINE_SPLIT},
    steps AS (
        SELECT unnest([1, 5, 25, 50, 100]) AS train_percent, count(*) AS total FROM train),
    asked AS (SELECT *, greatest(3, total * train_percent // 100) AS n_train FROM test, steps),
    predicted AS {majority_vote(neighbours("asked", "train", eligible="e.place <= q.n_train"))}
    {accuracy("predicted", "train_percent, n_train")}"""

QUESTION_ABLATION = f"""{WITH_BASELINE_SPLIT},
    variants AS (
        SELECT row_id, label, split,
            unnest(['none', 'academic_use', 'subopt_freq', 'best_tasks', 'subopt_tasks'])
                AS dropped,
            unnest([f, f[2:], f[:1] || f[3:], f[:2] || f[7:], f[:6]]) AS features
        FROM (SELECT * RENAME (features AS f) FROM examples)),
    asked AS (FROM variants WHERE split = 'test'),
    known AS (FROM variants WHERE split = 'train')
    {accuracy(majority_vote(neighbours("asked", "known", eligible="q.dropped = e.dropped")), "dropped")}"""

ACCURACY_BY_K = f"""{WITH_BASELINE_SPLIT},
    inner_split AS {with_split("(SELECT row_id, features, label FROM train)")},
    asked AS (SELECT *, unnest([1, 3, 5, 7]) AS k FROM inner_split WHERE split = 'test'),
    known AS (FROM inner_split WHERE split = 'train')
    SELECT *, row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS is_best
    FROM ({accuracy(majority_vote(neighbours("asked", "known", k=7), "q.k"), "k")})"""

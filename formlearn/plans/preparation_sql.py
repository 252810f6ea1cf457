"""The expected results of the jobs in `preparation`, as DuckDB SQL."""

from formlearn.form import BASELINE_RATINGS, CLASSES, SELECTIONS, TARGET_OPTIONS
from formlearn.plans.inputs_sql import (
    WITH_BASELINE_SPLIT,
    is_finite_vector,
    is_present,
    rating,
    usable_rows,
)

COMPLETE_RESPONSES = f"FROM responses WHERE {is_present('COLUMNS(*)')}"

MISSING_ANSWER_REPORT = f"""
    WITH gaps AS (SELECT row_id, NOT {is_present("COLUMNS(* EXCLUDE row_id)")} FROM responses),
    cells AS (UNPIVOT gaps ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE missing)
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
        count(*) FILTER (missing AND n_gaps = 1) AS n_sole
    FROM (SELECT *, sum(missing::INT) OVER (PARTITION BY row_id) AS n_gaps FROM cells)
    GROUP BY column_name"""

RATING_VALUES = f"""
    SELECT row_id, {rating("academic_use")} AS academic_rating,
        {rating("subopt_freq")} AS subopt_rating, {rating("check_freq")} AS check_rating
    FROM responses"""

SELECTED_OPTIONS = f"""
    SELECT row_id,
        [o FOR o IN {list(TARGET_OPTIONS)} IF contains(best_tasks, o)] AS best_options,
        [o FOR o IN {list(TARGET_OPTIONS)} IF contains(subopt_tasks, o)] AS subopt_options
    FROM responses"""

_WITH_LEARNED_OPTIONS = f"""
    WITH learned AS (
        SELECT coalesce(list(DISTINCT o ORDER BY o) FILTER (contains(best_tasks, o)), []) AS best,
            coalesce(list(DISTINCT o ORDER BY o) FILTER (contains(subopt_tasks, o)), []) AS subopt
        FROM ({COMPLETE_RESPONSES}), unnest({list(TARGET_OPTIONS)}) options(o))"""
_BEST_FLAGS = "[coalesce(contains(best_tasks, o), false)::INT FOR o IN best]"
_SUBOPT_FLAGS = "[coalesce(contains(subopt_tasks, o), false)::INT FOR o IN subopt]"

MULTI_HOT_NEW_RESPONSES = f"""{_WITH_LEARNED_OPTIONS}
    SELECT row_id, {_BEST_FLAGS} AS best_flags, {_SUBOPT_FLAGS} AS subopt_flags
    FROM new_responses, learned"""

FEATURE_TABLE = f"""{_WITH_LEARNED_OPTIONS}
    SELECT row_id, features[:2] || {_BEST_FLAGS} || {_SUBOPT_FLAGS} AS features, label
    FROM {usable_rows()}, learned"""

LABEL_TARGETS = f"""
    WITH labelled AS (FROM responses WHERE {is_present("label")}),
    coder AS (SELECT list(DISTINCT label ORDER BY label) AS classes FROM labelled)
    SELECT row_id, label, (list_position(classes, label) - 1)::INT AS class_index,
        [(c = label)::DOUBLE FOR c IN classes] AS target
    FROM labelled, coder"""

DECODED_CLASS_ROWS = f"""
    SELECT row_id, {list(CLASSES)}[list_position(scores, list_max(scores))] AS label,
        list_max(scores) AS top_value, len([s FOR s IN scores IF s = list_max(scores)]) > 1 AS tied
    FROM (SELECT row_id, if({is_finite_vector("target", 3)}, target, NULL) AS scores FROM feature_vectors)"""

SPLIT_RESPONSES = f"{WITH_BASELINE_SPLIT} SELECT row_id, split FROM examples"

_FEATURE_NAMES = [
    *BASELINE_RATINGS,
    *(
        f"{column}:{option}"
        for column in SELECTIONS
        for option in sorted(TARGET_OPTIONS)
    ),
]

SPLIT_FEATURE_PROFILE = f"""{WITH_BASELINE_SPLIT}
    SELECT split, label, feature, count(*) AS n, avg(value) AS mean
    FROM (SELECT *, unnest({_FEATURE_NAMES}) AS feature, unnest(features) AS value FROM examples)
    GROUP BY ALL"""

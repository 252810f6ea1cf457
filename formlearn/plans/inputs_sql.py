"""DuckDB SQL fragments shared by the expected-result queries.

They are deliberately naive, using global windows and brute-force distance computation, and are
only meant to verify the Spark jobs on small tables.
"""

from collections.abc import Sequence

from formlearn.form import BASELINE_RATINGS, FREE_TEXTS, SELECTIONS, TARGET_OPTIONS
from formlearn.functions.answers import MISSING_MARKERS


def is_present(expr: str) -> str:
    """Build a predicate that checks that a value is neither null nor a missing-value marker."""
    return f"coalesce({expr}::VARCHAR NOT IN {MISSING_MARKERS}, false)"


def rating(answer: str) -> str:
    """Build an expression that parses the numeric rating from an answer."""
    return f"if({is_present(answer)}, try_cast(regexp_extract({answer}, '^[0-9]+') AS BIGINT), NULL)"


def features(
    rating_cols: Sequence[str] = BASELINE_RATINGS,
    options: Sequence[str] = TARGET_OPTIONS,
) -> str:
    """Build an expression for the feature vector of a response."""
    flags = (
        f"coalesce(contains({column}, '{option}'), false)::INT"
        for column in SELECTIONS
        for option in sorted(options)
    )
    return f"[{', '.join([*map(rating, rating_cols), *flags])}]::DOUBLE[]"


def is_finite_vector(vector: str, size: int) -> str:
    """Build a predicate that checks that a list has exactly `size` values, all finite."""
    return f"(len({vector}) = {size} AND len([x FOR x IN {vector} IF isfinite(x)]) = {size})"


def words(text: str) -> str:
    """Build an expression that tokenizes text into lowercase words."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def answer_words(text_cols: Sequence[str] = FREE_TEXTS) -> str:
    """Build an expression that tokenizes free-text answers into a single list."""
    return " || ".join(
        words(f"if({is_present(answer)}, {answer}, '')") for answer in text_cols
    )


def usable_rows(
    table: str = "responses",
    rating_cols: Sequence[str] = BASELINE_RATINGS,
    options: Sequence[str] = TARGET_OPTIONS,
) -> str:
    """Build a subquery that selects complete rows with valid ratings and adds `features`."""
    has_valid_ratings = " AND ".join(
        f"{rating(answer)} IS NOT NULL" for answer in rating_cols
    )
    return f"""(SELECT *, {features(rating_cols, options)} AS features FROM {table}
                WHERE {is_present("COLUMNS(*)")} AND {has_valid_ratings})"""


def with_split(relation: str, sort_key: str = "row_id", group: str = "true") -> str:
    """Build a subquery that adds a 1-based row number, `place`, and the train/test `split`."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY {sort_key}) AS place,
                    if(place <= floor(0.7::DOUBLE * count(*) OVER (PARTITION BY {group})),
                       'train', 'test') AS split
                FROM {relation})"""


def neighbours(queries: str, examples: str, k: int = 3, eligible: str = "true") -> str:
    """Build a k-NN subquery: the query struct `q` and each neighbour's `rank`, ID, label and `dist2`."""
    return f"""(
        SELECT q, rank, nearest[rank].row_id AS neighbour_id,
            nearest[rank].label AS neighbour_label,
            list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(q.features, nearest[rank].features)])
                AS dist2
        FROM (
            SELECT any_value(q) AS q,
                min_by(struct_pack(e.row_id, e.label, e.features),
                       (list_distance(q.features, e.features), e.row_id), {k}) AS nearest
            FROM (SELECT *, row_number() OVER () AS serial FROM {queries}) q
            JOIN {examples} e ON {eligible} GROUP BY q.serial
        ), generate_series(1, len(nearest)) ranks(rank))"""


def majority_vote(neighbour_rows: str, k: str = "3") -> str:
    """Build a subquery of the query rows that have `k` neighbours, with `prediction` and `votes`."""
    return f"""(
        SELECT unnest(q), prediction, votes FROM (
            SELECT any_value(q) AS q, q.serial AS serial, neighbour_label AS prediction,
                count(*)::INT AS votes, any_value({k}) AS quorum
            FROM {neighbour_rows} WHERE rank <= {k} GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY serial ORDER BY votes DESC, prediction) = 1
            AND sum(votes) OVER (PARTITION BY serial) = quorum)"""


def accuracy(predictions: str, group_by: str) -> str:
    """Build a query that computes prediction accuracy per group."""
    return f"""SELECT {group_by}, count(*) AS n, count(*) FILTER (prediction = label) AS n_correct,
                   n_correct / n AS accuracy FROM {predictions} GROUP BY {group_by}"""


WITH_BASELINE_SPLIT = f"""
    WITH examples AS (SELECT row_id, features, label, place, split FROM {with_split(usable_rows())}),
    train AS (FROM examples WHERE split = 'train'),
    test AS (FROM examples WHERE split = 'test')"""

CURRENT_LABELS = f"""(
    FROM late_labels WHERE {is_present("label")}
    QUALIFY row_number()
        OVER (PARTITION BY row_id ORDER BY labelled_at DESC NULLS LAST, label) = 1)"""

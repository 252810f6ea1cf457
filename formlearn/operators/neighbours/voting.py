"""Predictions by majority vote among nearest neighbours."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    named_struct,
    size,
    struct,
    transform,
    when,
)

from formlearn.functions.vectors import constant_array
from formlearn.operators.joins import lookup_join
from formlearn.operators.neighbours.search import NeighbourSearch, SearchSpec


def majority_label(labels: Column | str = "neighbours.label") -> Column:
    """Return the most frequent label in an array, breaking ties by the smallest label."""

    def sort_key(label: Column) -> Column:
        n_other_votes = size(array_remove(labels, label))
        return named_struct(lit("dissent"), n_other_votes, lit("label"), label)

    return array_min(transform(labels, sort_key))["label"]


def vote_shares(classes: Sequence, labels: Column | str = "neighbours.label") -> Column:
    """Return the fraction of labels belonging to each class, in the order of `classes`."""
    n = size(labels)
    return transform(
        constant_array(classes),
        lambda label: (n - size(array_remove(labels, label))) / n,
    )


def require_k_examples(search: NeighbourSearch) -> NeighbourSearch:
    """Return `search`, or raise ValueError if it has fewer than k examples."""
    if search.examples.n_rows < search.spec.k:
        raise ValueError(
            f"A vote among {search.spec.k} neighbours needs as many training rows, "
            f"but there are {search.examples.n_rows}"
        )
    return search


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Group by `columns` and return each group's row count as `n`."""
    return df.groupBy(*dict.fromkeys(columns)).agg(count("*").alias("n"))


def predict_on_counts(counts: DataFrame, search: NeighbourSearch) -> DataFrame:
    """Add `prediction` to pre-aggregated rows, dropping groups with fewer than k examples.

    Evaluation only needs counts, so predictions are not joined back to individual input rows.
    """
    with_neighbours = search.attach(counts).filter(size("neighbours") == search.spec.k)
    return with_neighbours.withColumn("prediction", majority_label())


def knn_outcomes(
    df: DataFrame,
    examples: DataFrame,
    spec: SearchSpec = SearchSpec(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return k-NN predictions and row counts, grouped by vector, `label` and the `keep` columns."""
    search = require_k_examples(NeighbourSearch.over(examples, spec))
    return predict_on_counts(count_by(df, *spec.point, "label", *keep), search)


def predict_leave_owner_out(
    df: DataFrame, owner: str, spec: SearchSpec = SearchSpec()
) -> DataFrame:
    """Add a `prediction` to each row, using only neighbours with a different owner.

    The prediction is null if other owners have fewer than k rows. Excluding an owner only matters
    if it appears among a vector's unfiltered neighbours, so each distinct vector is searched at
    most k + 1 times, regardless of how many owners share it.
    """
    search = NeighbourSearch.over(df, replace(spec, owner=owner))
    join_keys = [*spec.by, spec.features]
    vote = when(size("neighbours") == spec.k, majority_label())
    null_owner = lit(None).cast(df.schema[owner].dataType)

    baseline = search.attach(
        df.select(*join_keys).distinct().withColumn(owner, null_owner)
    )
    owner_queries = baseline.select(
        *join_keys,
        vote.alias("_usual"),
        explode(array_distinct(col("neighbours")[owner])).alias(owner),
    )
    overrides = collect_list(when(isnotnull(owner), struct(owner, vote)))
    vote_lookup = search.attach(owner_queries).groupBy(*join_keys, "_usual")
    vote_lookup = vote_lookup.agg(map_from_entries(overrides).alias("_without"))

    has_override = array_contains(map_keys("_without"), col(owner))
    prediction = when(has_override, col("_without")[col(owner)]).otherwise(
        col("_usual")
    )
    return lookup_join(df, vote_lookup, join_keys).select(
        *df.columns, prediction.alias("prediction")
    )

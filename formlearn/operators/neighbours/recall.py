"""Recall of the approximate search, measured against the exact search."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, size, try_divide

from formlearn.operators.neighbours.search import NeighbourSearch, SearchSpec
from formlearn.operators.neighbours.voting import majority_label, count_by
from formlearn.session import run_concurrently
from formlearn.sources.storage import materialize

# The exact and approximate searches sum distance terms in different orders, so rounding can differ.
_ROUNDING_TOLERANCE = 1e-12


def recall_by_effort(
    queries: DataFrame,
    examples: DataFrame,
    efforts: Sequence[float],
    spec: SearchSpec = SearchSpec(),
) -> DataFrame:
    """Compare approximate and exact results at each `effort`, reusing one index of all examples.

    `recall` is the fraction of returned neighbours within the query's exact k-th distance, so ties
    count as hits. `vote_agreement` is the fraction of the `n_queries` whose majority label matches
    the exact search. Both are null if there are no queries or no examples.
    """
    if not efforts:
        raise ValueError("There is no effort to try")
    search = NeighbourSearch.over(examples, replace(spec, effort=efforts[0]))
    exact = search.with_effort(None).attach(count_by(queries, spec.features))
    limit = (array_max("neighbours.dist2") * (1 + _ROUNDING_TOLERANCE)).alias("limit")
    ground_truth = materialize(
        exact.select(spec.features, "n", limit, majority_label().alias("vote"))
    )

    def evaluate_effort(effort: float) -> DataFrame:
        n_hits = size(
            F.filter("neighbours", lambda neighbour: neighbour.dist2 <= col("limit"))
        )
        vote_matches = (majority_label() == col("vote")).cast("int")
        n = col("n")
        approximate = search.with_effort(effort).attach(ground_truth)
        return approximate.select(
            lit(float(effort)).alias("effort"),
            coalesce(F.sum(n), lit(0)).alias("n_queries"),
            try_divide(F.sum(n * n_hits), F.sum(n * size("neighbours"))).alias(
                "recall"
            ),
            try_divide(F.sum(n * vote_matches), F.sum(n)).alias("vote_agreement"),
        )

    reports = run_concurrently(
        queries.sparkSession, [partial(evaluate_effort, effort) for effort in efforts]
    )
    return reduce(DataFrame.union, reports)

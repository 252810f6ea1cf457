"""Distributed union-find over an edge table, implemented with joins and aggregations.

Each iteration attaches every root to its smallest adjacent root, compresses paths by pointer
jumping, and drops edges within a component. The number of iterations is logarithmic in the size of
the largest component. No component is ever collected in one place, and every step is materialised,
so losing an executor only requires recomputing part of that step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from formlearn.operators.joins import SizedTable, lookup_join


def connected_components(
    edges: DataFrame, forest: SizedTable | None = None
) -> SizedTable:
    """Map each node in `edges` (`a`, `b`) to its `root`, the smallest node in its component.

    Returns `node` and `root` columns, with no rows for the roots themselves. Pass a previous result
    as `forest` to add edges incrementally.
    """
    remaining_edges = _cross_component_edges(edges, forest)
    while remaining_edges.n_rows:
        parents = remaining_edges.rows.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        new_roots = _compress_paths(SizedTable.store(parents))
        if forest is None:
            forest = new_roots
        else:
            forest = SizedTable.store(
                replace_with_roots(forest.rows, "root", new_roots).union(new_roots.rows)
            )
        remaining_edges = _cross_component_edges(remaining_edges.rows, new_roots)
    return forest or remaining_edges.named("node", "root")


def replace_with_roots(df: DataFrame, column: str, forest: SizedTable) -> DataFrame:
    """Replace each node in `column` with its root."""
    joined = lookup_join(df, forest.named(column, "_root"), [column])
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _cross_component_edges(edges: DataFrame, forest: SizedTable | None) -> SizedTable:
    """Return the distinct edges between components, as pairs of roots with `a` < `b`."""
    if forest is not None:
        edges = replace_with_roots(replace_with_roots(edges, "a", forest), "b", forest)
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return SizedTable.store(canonical_edges.distinct())


def _compress_paths(parents: SizedTable) -> SizedTable:
    """Replace each node's parent with its grandparent until every node points to a root."""
    while not lookup_join(
        parents.rows, parents.named("root", "up"), ["root"], "inner"
    ).isEmpty():
        parents = SizedTable.store(replace_with_roots(parents.rows, "root", parents))
    return parents

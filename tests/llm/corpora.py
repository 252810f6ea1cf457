"""Helpers for building small test corpora."""

import random

import pyarrow as pa

from tests.helpers import collect_rows

SCHEMA = "doc_id bigint, text string"


def make_df(spark, rows, schema=SCHEMA):
    """Create a DataFrame with two partitions from tuples."""
    empty_df = spark.createDataFrame([], schema)
    records = [dict(zip(empty_df.columns, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, empty_df.limit(0).toArrow().schema)
    return spark.createDataFrame(arrow_table).repartition(2)


def make_docs_df(spark, texts):
    return make_df(spark, enumerate(texts))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_rows(df)}


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}

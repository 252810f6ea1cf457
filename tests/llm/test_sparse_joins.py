"""Test Bloom-filtered joins against standard Spark joins."""

import pytest

from formlearn.llm import sparse_joins
from formlearn.llm.sparse_joins import FILTER_BYTES, sparse_join
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import BROADCAST_BYTES, temporary_settings
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "how, filter_bytes, most_shuffled", [("left", 2**20, 10_200), ("inner", 0, 17_000)]
)
def test_shuffles_only_rows_passing_bloom_filter(
    spark, monkeypatch, how, filter_bytes, most_shuffled
):
    df = spark.range(40_000).selectExpr(
        "id", "struct(nullif(id, 0) AS a, 'x' AS b) AS key"
    )
    lookup_table = SizedTable.store(
        df.filter("id % 4 = 0").selectExpr("key", "-id AS found")
    )
    shuffled_counts = []

    def lookup_join_spy(candidates_df, *args):
        shuffled_counts.append(candidates_df.count())
        return lookup_join(candidates_df, *args)

    monkeypatch.setattr(sparse_joins, "lookup_join", lookup_join_spy)
    with temporary_settings(
        spark, {BROADCAST_BYTES.key: 0, FILTER_BYTES.key: filter_bytes}
    ):
        joined_df = sparse_join(df, lookup_table, ["key"], how)
    assert_same_rows(
        joined_df, df.join(lookup_table.rows, "key", how).select("id", "key", "found")
    )
    assert 10_000 <= shuffled_counts[0] <= most_shuffled

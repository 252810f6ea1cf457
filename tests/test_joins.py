"""Tests for size-aware lookup joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import temporary_settings
from tests.helpers import assert_same_rows, force_large_scale_strategies, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(3000, numPartitions=24).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_builtin_join(spark, any_strategy, skewed, how):
    lookup_df = spark.range(0, 2000, 2).selectExpr(
        "int(id) AS key", "string(id) AS name"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select("id", "key", "name")
    )
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == (any_strategy == "large")


@pytest.mark.parametrize("n_partitions", [24, 1])
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, n_partitions):
    skewed = skewed.coalesce(n_partitions)
    shuffle_conf = {"spark.sql.shuffle.partitions": 16}
    with force_large_scale_strategies(spark), temporary_settings(spark, shuffle_conf):
        joined_df = lookup_join(skewed, spark.range(3000).toDF("key"), ["key"])
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(n_rows for _, n_rows in partition_counts) < 500


def test_size_estimate_includes_nested_values(spark):
    df = spark.range(10).selectExpr(
        "array(struct(repeat('x', 1000))) AS a", "map(1, array_repeat(1d, 500)) AS m"
    )
    sized_table = SizedTable.compute(df)
    assert sized_table.n_rows == 10
    assert 50_000 <= sized_table.n_bytes <= 51_000


def test_size_estimate_is_zero_for_empty_result(spark):
    sized_table = SizedTable.compute(
        spark.range(10).groupBy("id").count().filter("count > 1")
    )
    assert (sized_table.n_rows, sized_table.n_bytes) == (0, 0)


def test_lookup_join_supports_struct_key_with_one_side_materialized(
    spark, any_strategy
):
    df = spark.range(4).selectExpr("struct(id % 2 AS a, nullif(id % 2, 1) AS b) AS key")
    key_counts = SizedTable.store(df.groupBy("key").count())
    assert [row["count"] for row in lookup_join(df, key_counts, ["key"]).collect()] == [
        2
    ] * 4

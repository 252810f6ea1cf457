"""Tests for key ranks, row positions and ordered train/test splits."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import count, row_number

from formlearn.operators.ordering import KeyRanks, with_position
from formlearn.operators.splitting import file_order_split, ordered_split, ranked_split
from formlearn.session import temporary_settings
from formlearn.sources.storage import create_small_table
from tests.helpers import assert_same_rows

KEYS = st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(-200, 200), min_size=1)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(keys=KEYS)
def test_rank_lookup_returns_keys_in_sorted_order(spark, keys):
    ranks = KeyRanks(create_small_table(spark, {"id": list(keys)}, "id bigint"), "id")
    assert ranks.keys_at(range(1, len(keys) + 1)) == sorted(keys)


def test_split_error_is_within_tolerance_for_skewed_keys(spark):
    keys_df = spark.range(50_000).selectExpr(
        "if(id < 49000, id * 7, id * id * id) AS row_id"
    )
    assert 35_000 <= ordered_split(keys_df, error=0.001).train.count() <= 35_050


@pytest.mark.parametrize(
    ("n", "n_train"), [(0, 0), (1, 0), (10, 7), (90, 62), (500, 350)]
)
def test_train_size_truncates_floating_point_product(spark, n, n_train):
    df = spark.range(n).selectExpr("id * 3 - 40 AS row_id").repartition(3)
    for split in (ordered_split(df), ranked_split(df, ["row_id"])):
        assignments = [row.split for row in sorted(split.rows.collect())]
        assert assignments == ["train"] * n_train + ["test"] * (n - n_train)


def test_ordered_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        ordered_split(spark.range(3), "id", fraction=70)


def test_with_position_handles_skewed_and_null_group_keys(spark, any_strategy):
    df = spark.range(600).selectExpr(
        "string(id * 37 % 601) AS name", "nullif(greatest(id % 9, 5), 8) AS team"
    )
    team_window = Window.partitionBy("team")
    expected_df = df.withColumns(
        {
            "position": row_number().over(team_window.orderBy("name")) - 1,
            "group_size": count("*").over(team_window),
        }
    )
    assert_same_rows(with_position(df, ["name"], by=["team"]), expected_df)


@pytest.mark.parametrize("fraction", [0, 0.01, 0.3, 0.7, 1])
def test_file_order_split_allows_mid_file_boundary_without_shuffle(spark, fraction):
    counts = {None: 5, "B.csv": 1, "a.csv": 120, "é.csv": 2} | {
        f"f{n}.csv": n for n in range(20)
    }
    rows = [
        (name, 3 * n + 1)
        for name, n_records in counts.items()
        for n in range(n_records)
    ]
    records_df = spark.createDataFrame(rows[::-1], "file_name string, record_no bigint")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        split = file_order_split(records_df, fraction=fraction)
    rows.sort(key=lambda row: (row[0] or "", row[1]))
    n_train = int(fraction * len(rows))
    assert set(split.train.collect()) == set(rows[:n_train])
    assert set(split.test.collect()) == set(rows[n_train:])
    assert split.source is records_df

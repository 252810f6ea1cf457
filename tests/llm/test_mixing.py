"""Test source mixing against a slot-by-slot earliest-deadline-first (EDF) reference schedule."""

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest

from formlearn.llm import deadlines, jobs
from formlearn.llm.mixing import mix_sources, temperature_weights
from formlearn.session import temporary_settings
from formlearn.sources.storage import materialize
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import make_df


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(spark, enumerate(sources), "doc_id bigint, source string")


def collect_mixed_rows(mixed_df):
    rows = collect_rows(mixed_df)
    assert [row["position"] for row in rows] == list(range(len(rows)))
    return rows


def reference_schedule(shares, n_blocks, n_slots):
    n_scheduled, slots = Counter(), {}
    for slot in range(n_slots):
        pending = sorted(name for name in shares if n_scheduled[name] < n_blocks[name])
        if ready := [
            name
            for name in pending
            if math.floor(n_scheduled[name] / shares[name]) <= slot
        ]:
            name = min(
                ready,
                key=lambda name: math.ceil((n_scheduled[name] + 1) / shares[name]),
            )
            slots[name, n_scheduled[name]] = slot
            n_scheduled[name] += 1
    return slots


# In the second case, sorting by deadline alone would schedule the high-weight source too early.
@pytest.mark.parametrize(
    "weights",
    [{"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 47} | dict.fromkeys("bcdefghij", 6)],
)
def test_mixture_follows_edf_schedule_within_one_block_of_target_share(spark, weights):
    total_weight = sum(Fraction(str(weight)) for weight in weights.values())
    shares = {
        name: Fraction(str(weight)) / total_weight for name, weight in weights.items()
    }
    sizes = {
        name: int(900 * share) + 7 * n for n, (name, share) in enumerate(shares.items())
    }
    rows = collect_mixed_rows(
        mix_sources(make_corpus(spark, sizes), weights, block_rows=3)
    )

    assert [row["position"] for row in rows] == sorted(row["doc_id"] for row in rows)
    assert len(rows) == sum(sizes.values())
    assert [row["slot"] for row in rows] == sorted(row["slot"] for row in rows)
    n_blocks = {name: size // 3 + 1 for name, size in sizes.items()}
    slots = reference_schedule(shares, n_blocks, rows[-1]["slot"] + 1)
    for row in rows:
        assert (
            row["release"]
            <= row["slot"]
            == slots[row["source"], row["block"]]
            < row["deadline"]
        )

    on_target_rows = [row for row in rows if row["on_target"]]
    source_counts = Counter()
    assert len(on_target_rows) > 850 and on_target_rows == rows[: len(on_target_rows)]
    for n, row in enumerate(on_target_rows, start=1):
        source_counts[row["source"]] += 1
        assert all(
            abs(source_counts[name] - n * share) < 3 for name, share in shares.items()
        )


def test_order_is_independent_of_partitioning(spark, any_strategy):
    docs = make_corpus(spark, {"a": 90, "b": 30})
    expected = collect_mixed_rows(mix_sources(docs, {"a": 1, "b": 1}))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 9}):
        assert (
            collect_mixed_rows(mix_sources(docs.coalesce(1), {"a": 1, "b": 1}))
            == expected
        )


def test_unlisted_sources_share_default_weight_and_zero_weight_sources_are_excluded(
    spark,
):
    docs = make_corpus(spark, {"a": 10, "b": 4, None: 6, "off": 5})
    rows = collect_mixed_rows(
        mix_sources(docs, {"a": 1, None: 1, "off": 0, "absent": 9}, block_rows=1)
    )
    assert [row["source"] == "a" for row in rows] == [False, True] * 10
    assert {row["target_weight"] for row in rows} == {0.5}


def assert_scheduled_by_deadline(rows, sizes, weights, block_rows):
    total_weight = sum(map(Fraction, weights.values()))
    shares = {name: Fraction(weight) / total_weight for name, weight in weights.items()}
    blocks = [
        (math.floor(block / share), math.ceil((block + 1) / share), name or "", block)
        for name, share in shares.items()
        for block in range(sizes[name] // block_rows + 1)
    ]
    pending = sorted(blocks, reverse=True)
    ready_queue = []
    slot = 0
    expected = {}
    while pending or ready_queue:
        while pending and pending[-1][0] <= slot:
            release, *priority = pending.pop()
            heapq.heappush(ready_queue, (*priority, release))
        if ready_queue:
            deadline, name, block, release = heapq.heappop(ready_queue)
            expected[name or None, block] = (release, slot, deadline)
        slot += 1

    assert [row["position"] for row in rows] == list(range(sum(map(sizes.get, shares))))
    assert [row["slot"] for row in rows] == sorted(row["slot"] for row in rows)
    first_partial_slot = min(
        expected[name, sizes[name] // block_rows][1] for name in shares
    )
    source_counts = Counter()
    for n, row in enumerate(rows):
        name, share = row["source"], shares[row["source"]]
        assert math.isclose(row["target_weight"], share)
        assert (row["release"], row["slot"], row["deadline"]) == expected[
            name, row["block"]
        ]
        assert row["release"] <= row["slot"] < row["deadline"]
        assert row["on_target"] == (row["slot"] < first_partial_slot)
        deficit = n * share - source_counts[name]
        surplus = source_counts[name] + 1 - (n + 1) * share
        assert max(deficit, surplus) < block_rows or not row["on_target"]
        source_counts[name] += 1


@pytest.mark.parametrize(
    "sizes",
    [
        {"hot": 20_000, None: 1_500}
        | {f"s{n}": 6 + 900 // (n + 1) + n % 7 for n in range(1_200)},
        {f"s{n}": 5 for n in range(1_100)},
    ],
    ids=["skewed", "equal"],
)
def test_respects_per_source_weights_at_high_cardinality(spark, sizes):
    docs = make_corpus(spark, sizes)
    rows = collect_mixed_rows(
        mix_sources(docs, temperature_weights(docs), block_rows=2)
    )
    assert_scheduled_by_deadline(
        rows, sizes, {name: n**0.5 for name, n in sizes.items()}, 2
    )


def test_weights_dataframe_applies_until_all_sources_are_exhausted(spark, any_strategy):
    weights = {"a": 47, None: 11} | dict.fromkeys("bcdefghij", 6)
    sizes = {
        name: 9 * weight + 20 * n for n, (name, weight) in enumerate(weights.items())
    }
    weights_df = make_df(
        spark, (weights | {"off": 0, "absent": 9}).items(), "source string, weight int"
    )
    rows = collect_mixed_rows(
        mix_sources(make_corpus(spark, sizes | {"off": 5}), weights_df, block_rows=3)
    )
    assert_scheduled_by_deadline(rows, sizes, weights, 3)


def test_tiny_weights_are_preserved_and_scheduling_intervals_stay_bounded(
    spark, monkeypatch
):
    weights = {
        "a": 61 * 10**4,
        "b": 38 * 10**4,
        "c": 4100,
        "d": 3300,
        "e": 2300,
        "f": 299,
        "g": 1,
    }
    sizes = {"a": 3000, "b": 2500, "c": 400, "d": 25, "e": 300, "f": 7, "g": 3}
    original_winners = deadlines._winners
    interval_sizes = []

    def winners_spy(candidates, n_bits):
        interval_sizes.append(2**n_bits)
        return original_winners(candidates, n_bits)

    monkeypatch.setattr(deadlines, "_winners", winners_spy)
    rows = collect_mixed_rows(
        mix_sources(make_corpus(spark, sizes), weights, block_rows=1, stretch_blocks=1)
    )
    assert_scheduled_by_deadline(rows, sizes, weights, 1)
    assert {row["target_weight"] for row in rows if row["source"] == "g"} == {1e-6}
    assert len(interval_sizes) == 3 and max(interval_sizes) <= 256


def test_shuffles_text_once_and_preserves_rows_with_null_ids(spark):
    rows = [(None if n % 3 else n, f"text {n}", "ab"[n % 2]) for n in range(300)]
    docs = materialize(
        make_df(spark, rows, "doc_id bigint, text string, source string")
    )
    mixed_df = mix_sources(docs, {"a": 2, "b": 1})
    assert sorted(row["text"] for row in collect_mixed_rows(mixed_df)) == sorted(
        text for _, text, _ in rows
    )
    plan = get_query_plan(mixed_df.select("*"))
    # Expect one shuffle for the rows and one for the blocks they are joined with.
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 2


def test_source_mixture_job_matches_reference(spark, learning_dir):
    sizes = Counter(
        doc["source"] for doc in collect_rows(f"{learning_dir}/documents.parquet")
    )
    rows = collect_mixed_rows(jobs.source_mixture(spark, learning_dir))
    assert_scheduled_by_deadline(
        rows, sizes, {name: n**0.5 for name, n in sizes.items()}, 8
    )

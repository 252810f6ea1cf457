"""Test multi-pattern search and the contamination report against brute-force n-gram matching."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formlearn.llm import wu_manber
from formlearn.llm.decontamination import (
    SHARD_BYTES,
    _WindowPatterns,
    find_contamination,
)
from formlearn.llm.wu_manber import WuManber
from tests.helpers import get_query_plan
from tests.llm.corpora import collect_by_id, make_df, make_docs_df, random_text


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_report(text, items):
    tokens = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(10, len(words(item)))
        ngrams = {
            tuple(words(item)[i : i + size]) for i in range(len(words(item)) - size + 1)
        }
        for start in range(len(tokens) if size else 0):
            if tuple(tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(tokens), sorted(hit_positions), sorted(item_ids)


def find_occurrences(patterns, text):
    lengths = np.array(list(map(len, patterns)), int)
    matcher = WuManber(b"".join(patterns), lengths.cumsum() - lengths, lengths)
    matches = [pair for batch in matcher.find(text) for pair in zip(*batch)]
    representatives = list(enumerate(matcher.representatives))
    return sorted(
        (offset, n)
        for offset, pattern in matches
        for n, rep in representatives
        if rep == pattern
    )


@given(st.lists(st.text("ab", min_size=1, max_size=40), max_size=8), st.randoms())
def test_finds_all_occurrences(patterns, rng):
    patterns = [pattern.encode() for pattern in patterns]
    text = b"".join(rng.choices([*patterns, b"c" * 97, b"a"], k=rng.randint(0, 30)))
    expected = [
        (offset, index)
        for offset in range(len(text))
        for index, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]
    assert find_occurrences(patterns, text) == expected


def test_hash_collisions_and_small_batches_do_not_affect_matches(monkeypatch):
    patterns = [b"abab", b"abba", b"abab", b"ab", b"abba" * 9, b"abba" * 8 + b"abab"]
    text = b"abba" * 12 + b"abab"
    expected = find_occurrences(patterns, text)
    monkeypatch.setattr(
        wu_manber, "_hashes", lambda _, starts, __: np.zeros(len(starts), "u8")
    )
    monkeypatch.setattr(wu_manber, "_ITEMS_AT_ONCE", 5)
    assert find_occurrences(patterns, text) == expected and {
        n for _, n in expected
    } == set(range(6))


def test_templated_benchmark_has_low_peak_memory():
    prefix = "which of the following statements about"
    items = [f"{prefix} {random_text(n, 12)}" for n in range(8000)] + [
        "what is the capital of peru"
    ]
    text = (
        " ".join(f"{prefix} {random_text(n + 10**6, 25)}" for n in range(2000))
        + " "
        + items[7]
    )
    tracemalloc.start()
    matcher = _WindowPatterns(
        list(map(str, range(8001))), [item.encode() for item in items], 10
    )
    matches = matcher([text.encode()])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [(62_018, ["7"], [(62_000, 62_018)])] and peak_bytes < 100 * 2**20


def test_large_benchmark_uses_single_scan(spark):
    words_expr = "transform(sequence(1, 40), n -> sha2(concat(id, ' ', n), 256))"
    benchmark_df = spark.range(8000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    leaked_text = benchmark_df.filter("item_id = 4321").first().text[65 * 3 : 65 * 14]
    report_df = find_contamination(
        make_docs_df(spark, [f"a b {leaked_text} c", "a b c"]), benchmark_df
    )
    assert get_query_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_query_plan(report_df)
    rows = collect_by_id(report_df)
    assert [(rows[n]["n_hit"], rows[n]["item_ids"]) for n in (0, 1)] == [
        (11, ["4321"]),
        (0, []),
    ]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 600])
def test_contamination_report_matches_reference(spark, shard_bytes):
    source_words = random_text(0, 120).split()
    items = [(n, " ".join(source_words[9 * n : 9 * n + 20])) for n in range(11)]
    items += [
        (20, "Hi"),
        (20, "x Y"),
        (None, "È è"),
        (21, None),
        (22, "?!"),
        (23, "a " * 12),
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "high hi,HI",
        "x",
        "y",
        "x_y È\nè è è",
        "a " * 3000,
        " ".join(source_words).upper(),
    ]
    for start in range(0, 120, 5):
        passage = ", ".join(source_words[start : start + rng.randint(8, 25)])
        texts.append(
            f"{random_text(start, 30)} {passage} {random_text(-start, 3)} hi {passage}"
        )

    benchmark_df = make_df(spark, items + items[:2], "item_id bigint, text string")
    rows = collect_by_id(
        find_contamination(
            make_docs_df(spark, texts), benchmark_df, shard_bytes=shard_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        hit_positions = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == reference_report(
            text, items
        )
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )

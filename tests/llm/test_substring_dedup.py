"""Test substring deduplication against sliding-window counts, and suffix arrays against sorting."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlearn.llm import anchored_pieces, columnwise_bwt, substring_dedup
from formlearn.llm.columnwise_bwt import RoundFiles, suffix_array
from formlearn.llm.jobs import repeated_strings
from formlearn.llm.substring_dedup import remove_repeated_strings
from tests.helpers import assert_same_rows, force_large_scale_strategies, collect_rows
from tests.llm.corpora import collect_by_id, make_df, make_docs_df, random_text
from tests.test_failures import flaky


def reference_dedup(texts, min_bytes):
    """Yield the removed byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield [{"start": span[0], "end": span[-1] + 1} for span in spans], kept_bytes


def assert_matches_reference(docs, texts, min_bytes, **kwargs):
    rows = collect_by_id(remove_repeated_strings(docs, min_bytes, **kwargs))
    actual = [(rows[n]["removed"], rows[n]["kept_bytes"]) for n in range(len(texts))]
    assert actual == list(reference_dedup(texts, min_bytes))
    assert all(
        r["n_bytes"] - r["n_removed"] == len(r["kept_bytes"]) for r in rows.values()
    )


@settings(max_examples=150, deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=9).map(bytes)
    ).filter(any),
    depth=st.sampled_from([1, 3, 255, 300]),
    block_rows=st.sampled_from([1, 5, 1000]),
    buffer_bytes=st.sampled_from([0, 40, 10**6]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, strings, depth, block_rows, buffer_bytes
):
    spill_dir = tmp_path_factory.mktemp("rounds")
    with pytest.MonkeyPatch.context() as patch, RoundFiles(
        f"file:{spill_dir}", buffer_bytes
    ) as files:
        patch.setattr(columnwise_bwt, "_BLOCK_ROWS", block_rows)
        index = suffix_array(
            b"".join(strings), np.array(list(map(len, strings))), depth, files
        )
        assert buffer_bytes or len(list(spill_dir.glob("*/*"))) == 1
    assert not list(spill_dir.iterdir())

    suffixes = [string[i:] for string in strings for i in range(len(string))]
    sorted_suffixes = sorted(suffixes)
    assert sorted(index.starts) == list(range(len(suffixes)))
    assert [suffixes[start] for start in index.starts] == sorted_suffixes
    lcp_lengths = (
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    )
    assert index.common_prefixes.tolist() == [min(n, depth) for n in lcp_lengths]


def test_removes_only_duplicates_meeting_minimum_length(spark):
    at_threshold = random_text(1, 60, "abc")[:200]
    below_threshold = random_text(2, 60, "abc")[:199]
    long_text = random_text(3, 30_000)
    texts = [
        None,
        "",
        "x",
        "x",
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
    ]
    texts += ["a" * 200, "b" * 201, "ha" * 5000, "😀" * 49 + "é" * 150 + "è"]
    texts += [
        long_text + long_text[500:900],
        long_text[60_000:70_000],
        at_threshold[:100],
        at_threshold[100:],
        f"{at_threshold}{at_threshold}!",
    ]
    assert_matches_reference(make_docs_df(spark, texts), texts, 200, buffer_bytes=0)


def test_splits_skewed_anchors_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(0)
    shared_text = random_text(4, 20)
    texts = [
        random_text(n, 6, "ab") + shared_text[rng.randrange(9) :] + random_text(-n, 9)
        for n in range(150)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    ngram_sizes = []
    original_cut_pieces = anchored_pieces.cut_pieces
    monkeypatch.setattr(
        substring_dedup,
        "cut_pieces",
        lambda *args: ngram_sizes.append(args[2]) or original_cut_pieces(*args),
    )
    monkeypatch.setattr(substring_dedup, "_COLLECTION_BYTES", 1)
    with force_large_scale_strategies(spark):
        assert_matches_reference(
            flaky(make_docs_df(spark, texts)), texts, 30, anchor_bytes=100
        )
    assert ngram_sizes == [10, 25, 30]


def test_handles_duplicate_rows_and_null_ids(spark):
    duplicate_text = random_text(5, 50)
    unique_text = random_text(6, 50)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, "é" + duplicate_text),
        (None, "ĩ" + duplicate_text),
    ]
    kept_texts = [
        row["kept_text"]
        for row in collect_rows(remove_repeated_strings(make_df(spark, rows)))
    ]
    # The accented letters share their second UTF-8 byte, so it is removed with the duplicate span.
    assert Counter(kept_texts) == {"": 2, unique_text: 1, "�": 2}


def test_repeated_strings_job_matches_reference(spark, tables_root):
    docs = collect_rows(tables_root / "sf0.001" / "documents.parquet")
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_removed": sum(span["end"] - span["start"] for span in spans),
            "n_spans": len(spans),
            "kept_sha256": sha256(kept_bytes).hexdigest(),
        }
        for doc, (spans, kept_bytes) in zip(
            docs, reference_dedup([doc["text"] for doc in docs], 200)
        )
    ]
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(repeated_strings(spark, str(tables_root / "sf0.001")), expected)

"""Test term counts and the source divergence audit against pure-Python references."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from formlearn.llm import source_divergence, term_counts
from formlearn.llm.source_divergence import audit_sources
from formlearn.llm.term_counts import count_terms, radix_argsort
from tests.helpers import force_large_scale_strategies, collect_rows
from tests.llm.corpora import make_df, random_text
from tests.test_failures import flaky

SCHEMA = "lang string, source string, text string"


def terms(text):
    matches = re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [term.decode() for term in matches]


def reference_audit(rows, top_terms):
    rows = [(lang or "", source or "", terms(text)) for lang, source, text in rows]
    for lang in {row[0] for row in rows}:
        lang_docs = [
            (source, tokens) for row_lang, source, tokens in rows if row_lang == lang
        ]
        doc_freqs = Counter(term for _, tokens in lang_docs for term in set(tokens))
        vocabulary = [term for term, n in doc_freqs.items() if n >= 3]
        counts = {source: Counter() for source, _ in lang_docs}
        for source, tokens in lang_docs:
            counts[source].update(tokens)
        p = {
            source: smoothed_frequencies(source_counts, vocabulary)
            for source, source_counts in counts.items()
        }
        q = smoothed_frequencies(sum(counts.values(), Counter()), vocabulary)
        for source, source_freqs in p.items():
            other_sources = {name: freqs for name, freqs in p.items() if name != source}
            overrepresented = (
                t for t in vocabulary if counts[source][t] and source_freqs[t] > q[t]
            )
            scores_by_part = {
                "pair": {
                    o: sum(
                        chi_square_term(source_freqs[t], p[o][t]) for t in vocabulary
                    )
                    for o in other_sources
                },
                "term": {
                    t: chi_square_term(source_freqs[t], q[t]) for t in overrepresented
                },
            }
            for part, scores in scores_by_part.items():
                ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
                for rank, item in enumerate(
                    ranked[: top_terms if part == "term" else None], 1
                ):
                    yield lang, source, part, item, scores[item], rank


def smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def chi_square_term(p, q):
    return (p - q) ** 2 // q


def make_corpus():
    rng = random.Random(0)
    term_lengths = [7, 8, 9, 15, 16, 17, 32, 33, 5000]
    edge_case_text = (
        " ".join(f"{'a' * n} {'A' * (n - 1)}b" for n in term_lengths)
        + " É é 😀 ￿ x1y_z\0w`@[{"
    )
    rows = [
        (
            rng.choice(["en", "de"]),
            f"s{rng.randrange(7)}",
            random_text(n, 40, "abÉ"[: n % 2 + 2]),
        )
        for n in range(80)
    ]
    rows += [("en", "edges", edge_case_text)] * 3 + [
        ("en", "long", random_text(1, 30_000, "abc"))
    ]
    rows += [
        ("en", "none", None),
        ("en", "digits", "1 2"),
        ("en", None, "ab"),
        ("en", "", "ba"),
    ]
    return rows + [
        (None, "a", "rare"),
        ("", "b", "rare"),
        ("alone", "a", "x"),
        (None, None, ""),
    ]


def test_radix_argsort_matches_stable_bytewise_sort():
    keys = np.random.default_rng(0).choice(np.uint8([0, 1, 255]), (3000, 16))
    keys[::2, :12] = 0
    order = radix_argsort(keys.view("<u8"), np.arange(len(keys)))
    assert order.tolist() == sorted(
        range(len(keys)), key=lambda row: keys[row].tobytes()
    )


@pytest.mark.parametrize("tally_bytes", [1, 2**30])
def test_counts_terms_of_any_length(spark, monkeypatch, tally_bytes):
    monkeypatch.setattr(term_counts, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(term_counts, "_TALLY_BYTES", tally_bytes)
    keys_per_doc = [
        [(source or "", term) for term in terms(text)]
        for _, source, text in make_corpus()
    ]
    counts = Counter(key for keys in keys_per_doc for key in keys)
    doc_freqs = Counter(key for keys in keys_per_doc for key in set(keys))
    rows = count_terms(make_df(spark, make_corpus(), SCHEMA), ["source"]).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (*key, counts[key], doc_freqs[key]) for key in counts
    )


def test_audit_matches_reference(spark):
    result = audit_sources(make_df(spark, make_corpus(), SCHEMA))
    assert sorted(map(tuple, result.collect())) == sorted(
        reference_audit(make_corpus(), 200)
    )


def test_audit_is_unaffected_by_tiling_shuffle_joins_and_task_retries(spark):
    docs = make_df(spark, make_corpus(), SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS count", "3 AS rank"
    )
    with force_large_scale_strategies(spark):
        result = audit_sources(
            flaky(docs), top_terms=5, tile_terms=300, tile_sources=3
        ).collect()
    assert sorted(map(tuple, result)) == sorted(reference_audit(make_corpus(), 5))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(audit_sources(make_df(spark, [], SCHEMA))) == []


def test_scaled_frequency_is_exact_for_trillions_of_terms(spark):
    counts_df = make_df(
        spark, [(10**12 + 7, 3 * 10**13, 10**9)], "c bigint, n bigint, n_terms bigint"
    )
    frequency = counts_df.select(source_divergence._scaled_frequency("c", "n")).first()[
        0
    ]
    assert frequency == 1 + 10**9 * (10**12 + 8) // (3 * 10**13 + 10**9)

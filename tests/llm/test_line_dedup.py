"""Test fuzzy line deduplication against a brute-force all-pairs reference."""

import random
import re
import struct
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from formlearn.llm import jobs
from formlearn.llm.line_dedup import dedup_lines
from formlearn.llm.line_similarity import LineSimilarity
from formlearn.session import temporary_settings
from tests.helpers import force_large_scale_strategies, recorded_plans, collect_rows
from tests.llm.corpora import (
    collect_by_id,
    components,
    make_df,
    make_docs_df,
    random_text,
)


def shingles(line):
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def reference_dedup(texts):
    lines = [(text or "").split("\n") for text in texts]
    shingle_sets = {
        (doc_id, line_no): shingles(line.strip(" \t\r"))
        for doc_id in range(len(texts))
        for line_no, line in enumerate(lines[doc_id])
        if line.strip(" \t\r")
    }
    pairs = combinations(shingle_sets, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    )
    duplicates = {
        node for node, root in components(shingle_sets, edges).items() if node != root
    }
    return [
        text
        and "\n".join(
            line
            for line_no, line in enumerate(lines[doc_id])
            if (doc_id, line_no) not in duplicates
        )
        for doc_id, text in enumerate(texts)
    ]


def near_duplicate_lines():
    """Generate texts of cumulatively edited lines, so LSH buckets contain multiple components."""
    rng, lines = random.Random(0), []
    for seed, n_words in enumerate([15, 25, 40, 60]):
        variants = [random_text(seed, n_words)]
        for _ in range(45):
            parent = rng.choice(variants)
            offset = rng.randrange(len(parent))
            variants.append(
                parent[:offset] + rng.choice(["", "😀", "xyzzy"]) + parent[offset + 3 :]
            )
        lines += variants
    rng.shuffle(lines)
    return [
        "\n".join([*lines[n : n + 3], "the same footer"])
        for n in range(0, len(lines), 3)
    ]


def assert_matches_reference(spark, texts, **kwargs):
    rows = collect_by_id(dedup_lines(make_docs_df(spark, texts), **kwargs))
    assert [rows[n]["text"] for n in range(len(texts))] == reference_dedup(texts)


def edge_case_texts():
    long_text = random_text(9, 20_000)
    return [
        None,
        "",
        "\n \n",
        "a\na\r\n\n a",
        "short\nshorts",
        long_text,
        f"{long_text} more",
    ]


@pytest.mark.parametrize("few_strays", [0, 1000])
def test_dedup_matches_all_pairs_reference(spark, few_strays):
    assert_matches_reference(
        spark, edge_case_texts() + near_duplicate_lines(), few_strays=few_strays
    )


def test_job_matches_reference_without_python_udfs(spark, tmp_path):
    texts = edge_case_texts() + near_duplicate_lines()
    make_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with recorded_plans() as plans:
        rows = collect_by_id(
            jobs.documents_without_repeated_lines(spark, str(tmp_path))
        )
    assert [rows[n]["text"] for n in range(len(texts))] == reference_dedup(texts)
    assert (rows[3]["n_lines"], rows[3]["n_removed"], rows[3]["kept_lines"]) == (
        4,
        2,
        [0, 2],
    )
    assert plans and not [plan for plan in plans if "Python" in plan or "Arrow" in plan]


def test_dedup_matches_reference_without_broadcast_joins(spark):
    with force_large_scale_strategies(spark):
        assert_matches_reference(spark, near_duplicate_lines()[:25], few_strays=1)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_supported(spark):
    line = "".join(map(chr, range(0x400, 0x400 + 107)))
    rows = [(None, line[:87]), (5, line), (5, line), (6, line[21:]), (None, "alone")]
    result = collect_rows(dedup_lines(make_df(spark, rows)))
    assert sorted((row["text"], row["n_removed"]) for row in result) == sorted(
        [("", 1), (line, 0), (line, 0), (line[21:], 0), ("alone", 0)]
    )


def test_repeated_shingles_count_once_in_verification(spark):
    lines = [
        "abc" * 4,
        "abc" * 90,
        "abc" * 90 + "defgh",
        random_text(0, 30),
        random_text(0, 30) * 3,
        "a",
    ]
    pairs = [(a, b, lines[a], lines[b]) for a, b in combinations(range(len(lines)), 2)]
    shingle_sets = list(map(shingles, lines))
    expected = {
        (a, b)
        for a, b, *_ in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= 0.8 * len(shingle_sets[a] | shingle_sets[b])
    }
    pairs_df = make_df(spark, pairs, "a int, b int, line_a string, line_b string")
    assert (
        set(map(tuple, LineSimilarity().verified(pairs_df).collect()))
        == expected
        == {(0, 1), (3, 4)}
    )


def test_lsh_has_high_recall_at_similarity_threshold(spark):
    lines = [random_text(seed, 40)[:107] for seed in range(1000)]
    rows = [
        (n, length, line[:length])
        for n, line in enumerate(lines)
        for length in (87, 107)
    ]
    bands_df = LineSimilarity().with_bands(
        make_df(spark, rows, "pair int, cut int, line string")
    )
    bands = {
        (row["pair"], row["cut"]): set(row["bands"]) for row in collect_rows(bands_df)
    }
    assert sum(bool(bands[n, 87] & bands[n, 107]) for n in range(1000)) >= 990
    assert not any(bands[n, 107] & bands[n + 1, 107] for n in range(999))


def reference_bands(line, similarity):
    hashes = [
        xxh64_intdigest(shingle.encode("utf-32-be"), 42) for shingle in shingles(line)
    ]
    rng, bands = random.Random(similarity.seed), []
    for band in range(similarity.n_bands):
        digest = xxh64_intdigest(struct.pack("<i", band), 42)
        for _ in range(similarity.band_rows):
            multiplier = rng.getrandbits(63) | 1
            min_hash = min((h * multiplier + 2**63) % 2**64 for h in hashes) - 2**63
            digest = xxh64_intdigest(struct.pack("<q", min_hash), digest)
        bands.append(digest)
    return bands


@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(n_bands=2, band_rows=9)]
)
def test_bands_match_reference_minhash(spark, similarity):
    lines = [
        ("é😀" + random_text(length, 200))[:length]
        for length in (1, 8, 9, 46, 47, 48, 87, 88, 500)
    ]
    bands_df = similarity.with_bands(
        make_df(spark, list(enumerate(lines)), "n int, line string")
    )
    actual = {n: [band % 2**64 for band in bands] for n, bands in bands_df.collect()}
    assert actual == {
        n: reference_bands(line, similarity) for n, line in enumerate(lines)
    }


def test_bands_codegen_uses_single_loop_within_jit_size_limit(spark):
    lines_df = spark.range(1).selectExpr(
        "id AS high", "-id AS low", "id > 0 AS on", "hex(id) AS line"
    )

    def count_multiplications(similarity):
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
            codegen = (
                similarity.with_bands(lines_df)
                ._jdf.queryExecution()
                .debug()
                .codegenToSeq()
            )
        stages = [codegen.apply(n) for n in range(codegen.size())]
        assert max(stage._3().maxMethodCodeSize() for stage in stages) < 8000
        return sum(len(re.findall(r"= \w+ \* \w+;", stage._2())) for stage in stages)

    assert (
        count_multiplications(LineSimilarity())
        == count_multiplications(LineSimilarity(n_bands=2))
        > 0
    )
    assert count_multiplications(LineSimilarity(band_rows=8)) > 0


def test_ignores_leading_and_trailing_whitespace(spark):
    paddings = ["", " ", "\t", "\r", " \t\r "]
    padded_lines = [
        f"{prefix}é b{suffix}" for prefix in paddings for suffix in paddings
    ]
    assert_matches_reference(
        spark, [*padded_lines, "\n".join(paddings), "é b\f", "é  b"]
    )


def test_quick_bands_match_reference_or_are_null(spark):
    lines = [random_text(seed, 80)[: 1 + seed * 2] for seed in range(150)] + [
        "abc" * 300
    ]
    lines_df = make_df(spark, list(enumerate(lines)), "n int, line string")
    actual = dict(LineSimilarity().with_quick_bands(lines_df).collect())
    non_null_bands = {
        n: [band % 2**64 for band in bands] for n, bands in actual.items() if bands
    }
    assert non_null_bands == {
        n: reference_bands(lines[n], LineSimilarity()) for n in non_null_bands
    }
    assert len(actual) == 151 and len(non_null_bands) >= 145 and actual[150] is None


def test_quick_bands_codegen_is_within_jit_size_limit(spark):
    key_exprs = "id AS high", "-id AS low", "id > 0 AS on", "id + 1 AS home"
    lines_df = spark.range(1).selectExpr(*key_exprs, "hex(id) AS line")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        codegen = (
            LineSimilarity()
            .with_quick_bands(lines_df)
            ._jdf.queryExecution()
            .debug()
            .codegenToSeq()
        )
    assert (
        0
        < max(codegen.apply(n)._3().maxMethodCodeSize() for n in range(codegen.size()))
        < 8000
    )


def test_deduplicates_highly_repetitive_lines(spark, any_strategy):
    phrase = random_text(0, 30)
    texts = [
        "abc" * 4,
        f"own\n{'abc' * 300}",
        None,
        f"{phrase * 40}\n{phrase}",
        "-" * 500,
        "-" * 500,
    ]
    assert_matches_reference(spark, texts)


def plain_bitmap(line):
    last_offset = max(len(line) - 8, 0)
    words = [0] * 2 ** (last_offset // 12 + 1).bit_length()
    for shingle in shingles(line):
        digest = xxh64_intdigest(shingle.encode("utf-32-be"), 42)
        words[digest % len(words)] |= 1 << (digest >> 58)
    return last_offset + 1, words


def test_shingle_bitmaps_match_reference(spark):
    lines = [
        random_text(length, 600)[:length] for length in (1, 19, 20, 44, 92, 1500)
    ] + ["a" * 900]
    lines_df = make_df(spark, list(enumerate(lines)), "node int, line string")
    bitmaps = LineSimilarity().bitmaps(lines_df).collect()
    actual = {
        node: (n, [word % 2**64 for word in words]) for node, (n, words) in bitmaps
    }
    assert actual == dict(enumerate(map(plain_bitmap, lines)))

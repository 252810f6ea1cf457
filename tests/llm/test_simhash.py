"""Test SimHash fingerprints, ball hashing and union-find against reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from formlearn.llm import jobs
from formlearn.llm.components import connected_components
from formlearn.llm.simhash import hamming_edges, near_duplicates
from tests.helpers import collect_rows
from tests.llm.corpora import (
    collect_by_id,
    components,
    make_df,
    make_docs_df,
    random_text,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=3):
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ),
    )


def test_edge_case_texts_match_reference(spark):
    long_text = random_text(0, 70_000)
    texts = [None, "", " \n", "One", "one\ttwo", "ÉA é\xa0b c\x1cd", "a b c " * 9]
    texts += [long_text, long_text + " x"]
    rows = collect_by_id(near_duplicates(make_docs_df(spark, texts)))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {n: row["fingerprint"] % 2**64 for n, row in rows.items()} == fingerprints
    assert {n: row["component_id"] for n, row in rows.items()} == reference_groups(
        fingerprints
    )
    assert rows[8]["component_id"] == 7


def test_simhash_groups_job_matches_reference(spark, tables_root):
    docs = collect_by_id(tables_root / "sf0.001" / "documents.parquet")
    fingerprints = {
        doc_id: plain_fingerprint(doc["text"]) for doc_id, doc in docs.items()
    }
    assert collect_by_id(jobs.simhash_groups(spark, str(tables_root / "sf0.001"))) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in reference_groups(fingerprints).items()
    }


@pytest.mark.parametrize(
    "radius, bucket_variants", [(1, 999), (2, 999), (3, 9_999), (4, 2**22)]
)
def test_hamming_edges_yield_same_components_as_all_pairs(
    spark, radius, bucket_variants
):
    rng, values = random.Random(radius), {0, 2**63, 2**64 - 1, *range(64)}
    for centre in (rng.getrandbits(64) for _ in range(150)):
        bit_flips = (
            rng.sample(range(64), rng.randint(0, radius + 1)) for _ in range(3)
        )
        values |= {
            centre ^ sum(1 << bit for bit in positions) for positions in bit_flips
        }
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = make_df(spark, zip(fingerprints), "bits bigint")
    edges = [
        (row["a"], row["b"])
        for row in collect_rows(hamming_edges(fingerprints_df, radius, bucket_variants))
    ]
    assert components(fingerprints, edges) == reference_groups(fingerprints, radius)


def test_union_find_handles_long_paths_and_large_star_graphs(spark, any_strategy):
    path = [*range(100, 112), 50, 140, 51]
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(40)),
        (200, 200),
        (-1, 300),
    ]
    forest = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    expected = components({node for edge in edges for node in edge}, edges)
    assert {row["node"]: row["root"] for row in collect_rows(forest.rows)} == {
        node: root for node, root in expected.items() if node != root
    }

"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within floor(r / 2)
bit flips of one and ceil(r / 2) of the other. Each distinct fingerprint therefore emits all
variants within half the radius, and pairs with matching variants are deduplicated and verified.

Variants are partitioned by an XOR-folding hash. That hash is linear, so the 2,081 variants of a
fingerprint at radius 3 fall into a few dozen to a few hundred buckets. Only one row per fingerprint
and bucket is shuffled, and the variants are expanded after the shuffle.
"""

import math
import operator
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
)

from formlearn.arrays import group_indices_by_value
from formlearn.llm.columns import document_key
from formlearn.llm.components import connected_components, replace_with_roots
from formlearn.llm.selection import select_kept_documents
from formlearn.llm.tasks import map_bytes, expand_ranges
from formlearn.operators.joins import SizedTable, lookup_join

BUCKET_VARIANTS = 2**22

_HASH_SEED = 42
_ITEMS_AT_ONCE = 2**16
_FILTER_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` is one shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [_fingerprint(text.lower().split(), shingle_words) for text in texts]

    return map_bytes(text, lambda: compute_fingerprints, "bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within `radius` bits.

    Returns `doc_id`, `fingerprint`, `component_id` (the component's smallest id) and `kept`, which
    is true only for that document. Null texts and texts without words are clustered like any other,
    and null ids sort last. Rows with the same id and text are one document, reported once with
    their count `n_rows` and key `doc`. Other columns are ignored regardless of name, and empty
    input returns no rows.
    """
    fingerprints = docs.select(
        document_key().alias("doc"), simhash("text", shingle_words).alias("bits")
    )
    fingerprints = SizedTable.store(
        fingerprints.groupBy("doc", "bits").agg(count("*").alias("n_rows"))
    ).rows
    forest = connected_components(hamming_edges(fingerprints.select("bits"), radius))
    clustered = replace_with_roots(
        fingerprints.withColumn("root", col("bits")), "root", forest
    )
    canonical_doc = min_by("doc", struct(isnull("doc.doc_id"), "doc")).alias("first")
    canonical_docs = SizedTable.store(clustered.groupBy("root").agg(canonical_doc))
    return lookup_join(clustered, canonical_docs, ["root"]).selectExpr(
        "doc.doc_id",
        "bits AS fingerprint",
        "first.doc_id AS component_id",
        "doc = first AS kept",
        "n_rows",
        "doc",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per `near_duplicates` component, preserving all columns."""
    return select_kept_documents(docs, near_duplicates(docs, shingle_words, radius))


def hamming_edges(
    fingerprints: DataFrame, radius: int = 3, bucket_variants: int = BUCKET_VARIANTS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all fingerprint pairs within `radius`.

    Each bucket emits a spanning forest of its pairs, so a dense cluster produces few edges.
    `bucket_variants` controls the bucket size and does not affect connectivity.
    """
    distinct = SizedTable.store(fingerprints.toDF("bits").dropna().distinct())
    inner_flips = _flip_masks(radius // 2)
    outer_flips = _flip_masks(math.ceil(radius / 2))
    n_bits = max(
        1, (distinct.n_rows * len(outer_flips) // bucket_variants).bit_length()
    )
    inner = _HammingBall(inner_flips, n_bits)
    outer = _HammingBall(outer_flips, n_bits)

    def find_bucket_edges(bucket_rows: pa.Table) -> pa.Table:
        values = bucket_rows["bits"].to_numpy()
        roots = _roots_in_bucket(
            values, bucket_rows["bucket"][0].as_py(), inner, outer, radius
        )
        has_parent = roots != np.arange(len(values))
        return pa.table({"a": values[roots[has_parent]], "b": values[has_parent]})

    shifted_bits = (shiftrightunsigned("bits", shift) for shift in range(0, 64, n_bits))
    base_bucket = reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_bits).bitwiseAND(
        2**n_bits - 1
    )
    assignments = distinct.rows.select("bits", base_bucket.alias("home"))
    assignments = assignments.withColumn("offset", explode(lit(list(outer.flips))))
    buckets = assignments.selectExpr("bits", "home ^ offset AS bucket").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(find_bucket_edges, "a bigint, b bigint")


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _ITEMS_AT_ONCE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def _flip_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most `radius` bits set."""
    bit_positions = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    return reduce(operator.xor, (values >> s for s in range(0, 64, n_bits))) & (
        2**n_bits - 1
    )


class _HammingBall:
    """The bit-flip masks of a Hamming ball, grouped by the XOR offset they apply to a bucket id."""

    def __init__(self, flips: np.ndarray, n_bits: int):
        self.n_bits = n_bits
        self.flips = {
            offset: flips[idx]
            for offset, idx in group_indices_by_value(_xor_fold(flips, n_bits)).items()
        }

    def variants(
        self, values: np.ndarray, bucket: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the variants in `bucket`, with the indices of their source values."""
        for offset, rows in group_indices_by_value(
            _xor_fold(values, self.n_bits) ^ bucket
        ).items():
            flips = self.flips.get(offset, np.empty(0, np.uint64))
            for batch in np.array_split(
                rows, len(rows) * len(flips) // _ITEMS_AT_ONCE + 1
            ):
                yield (values[batch, None] ^ flips).ravel(), np.repeat(
                    batch, len(flips)
                )


def _roots_in_bucket(
    values: np.ndarray,
    bucket: int,
    inner: _HammingBall,
    outer: _HammingBall,
    radius: int,
) -> np.ndarray:
    """For each value, return the smallest index connected to it by collisions in this bucket."""
    values, roots = values.view(np.uint64), np.arange(len(values))
    build_keys, build_rows = map(np.concatenate, zip(*inner.variants(values, bucket)))
    order = np.argsort(build_keys)
    build_keys, build_rows = build_keys[order], build_rows[order]
    bloom_filter = np.zeros(2**_FILTER_BITS, bool)
    bloom_filter[_filter_slots(build_keys)] = True
    for probe_keys, probe_rows in outer.variants(values, bucket):
        may_match = bloom_filter[_filter_slots(probe_keys)]
        probe_keys, probe_rows = probe_keys[may_match], probe_rows[may_match]
        probe_idx, build_idx = expand_ranges(
            *(build_keys.searchsorted(probe_keys, s) for s in ("left", "right"))
        )
        a = probe_rows[probe_idx]
        b = build_rows[build_idx]
        a, b = np.divmod(
            np.unique((a * len(values) + b)[roots[a] != roots[b]]), len(values)
        )
        within_radius = np.bitwise_count(values[a] ^ values[b]) <= radius
        roots = _union_roots(roots, a[within_radius], b[within_radius])
    return roots


def _filter_slots(variants: np.ndarray) -> np.ndarray:
    return (variants * _HASH_MULTIPLIER >> 64 - _FILTER_BITS).view(np.int64)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

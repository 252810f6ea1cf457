"""Exact deduplication against an index of previously seen texts.

The distinct SHA-256 digests of historical documents are partitioned into shards, each with a
minimal perfect hash. A slot stores the full digest and the key of the canonical document. A lookup
compares the digest with the one in its slot, then the text with the canonical document's, byte for
byte, so a hash collision can never drop a text. Unindexed texts are deduplicated among themselves.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from formlearn.arrays import to_list_array
from formlearn.llm.columns import document_key, text_or_empty
from formlearn.llm.perfect_hash import NO_SLOT, PerfectHash
from formlearn.llm.selection import select_kept_documents
from formlearn.llm.sparse_joins import sparse_join
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.sources.storage import read_json, write_json, write_table

SHARD_DIGESTS = 16_384

_LOOKUPS_PER_GROUP = 250_000


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index mapping text digests to the keys of canonical documents in `history`."""

    shards: DataFrame
    n_shards: int
    history: DataFrame

    @classmethod
    def build(
        cls, history: DataFrame, shard_digests: int = SHARD_DIGESTS
    ) -> "DigestIndex":
        """Build an index mapping each distinct text in `history` to its largest `doc_id`."""
        digests = _count_by_digest(history)
        n_shards = digests.n_rows // shard_digests + 1
        return cls(_build_shards(digests.rows, n_shards), n_shards, history)

    @classmethod
    def load(cls, path: str, history: DataFrame) -> "DigestIndex":
        """Load a saved index that was built from `history`."""
        spark = history.sparkSession
        n_shards = read_json(spark, f"{path}/index.json")["n_shards"]
        return cls(spark.read.parquet(f"{path}/shards"), n_shards, history)

    def save(self, path: str) -> None:
        """Write the index to a new directory. The texts are not included."""
        write_table(self.shards, f"{path}/shards")
        write_json(
            self.shards.sparkSession, f"{path}/index.json", {"n_shards": self.n_shards}
        )

    def resolve(self, claims: DataFrame, n_claims: int) -> DataFrame:
        """Set `winner` to the historical document key of each indexed `digest`; add `in_history`.

        `n_claims` is an upper bound on the row count of `claims`. When there are many lookups per
        shard, the shards are replicated across tasks and the lookups are salted.
        """
        n_replicas = n_claims // (self.n_shards * _LOOKUPS_PER_GROUP) + 1
        lookups = claims.withColumns(
            {
                "shard": _shard_id(self.n_shards),
                "copy": pmod(F.hash("digest"), lit(n_replicas)),
            }
        )
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
        shards = self.shards.withColumn("copy", replica_id)
        cogrouped = lookups.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        schema = claims.withColumn("in_history", lit(False)).schema.toNullable()
        return cogrouped.applyInArrow(_look_up, schema)


def exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    shard_digests: int = SHARD_DIGESTS,
) -> DataFrame:
    """Map each document to the canonical document with identical text.

    Returns `doc_id`, `keep_id`, `group_size` (the number of rows in `docs` with that text), `kept`,
    `digest` and `in_history`. The canonical document is the historical one for indexed texts, and
    otherwise the one with the largest id. If no index is given, one is built from the newer half of
    `docs` by id, so the largest id is always kept.

    Null and empty texts are treated as equal, and null ids rank lowest. Rows with the same id and
    text are reported as one document, with their count `n_rows` and key `doc`. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    digests = _count_by_digest(docs)
    texts = _keyed_texts(docs)
    if index is None:
        median_id = digests.rows.agg(percentile_approx("doc.doc_id", 0.5)).first()[0]
        newer_digests = digests.rows.filter(col("doc.doc_id") >= lit(median_id))
        n_shards = digests.n_rows // (2 * shard_digests) + 1
        index = DigestIndex(_build_shards(newer_digests, n_shards), n_shards, docs)
    else:
        texts = texts.union(_keyed_texts(index.history))

    canonical_docs = SizedTable.store(
        index.resolve(_winners(digests.rows), digests.n_rows)
    )
    matches = _resolve_hash_collisions(
        SizedTable.store(lookup_join(digests.rows, canonical_docs, ["digest"])).rows,
        texts,
    )
    group_sizes = SizedTable.store(
        matches.groupBy("winner").agg(F.sum("n_rows").alias("group_size"))
    )
    return lookup_join(matches, group_sizes, ["winner"]).selectExpr(
        "doc.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "doc = winner AS kept",
        "digest",
        "in_history",
        "n_rows",
        "doc",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return one row per document that `exact_duplicates` marks as `kept`, with all its columns."""
    return select_kept_documents(docs, exact_duplicates(docs, index))


def text_digest() -> Column:
    """Return the SHA-256 digest of a row's UTF-8 encoded text."""
    return unhex(sha2(text_or_empty(), 256))


def _count_by_digest(docs: DataFrame) -> SizedTable:
    keyed = docs.select(document_key().alias("doc"), text_digest().alias("digest"))
    return SizedTable.store(
        keyed.groupBy("doc", "digest").agg(count("*").alias("n_rows"))
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )


def _winners(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc").alias("winner"))


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_shards))


def _build_shards(digests: DataFrame, n_shards: int) -> DataFrame:
    entries = _winners(digests)
    schema = f"shard bigint, levels array<binary>, slots array<{entries.schema.simpleString()}>"
    shards = entries.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
    return SizedTable.store(shards.applyInArrow(_fill_slots, schema)).rows


def _fill_slots(entries: pa.Table) -> pa.Table:
    keys = _digests_to_uint64(entries["digest"])
    perfect_hash = PerfectHash.build(keys)
    slots = entries.select(["digest", "winner"]).take(
        np.argsort(perfect_hash.slots(keys))
    )
    slots = to_list_array(slots.to_struct_array().combine_chunks(), [len(slots)])
    return pa.table(
        {"shard": entries["shard"][:1], "levels": [perfect_hash.levels], "slots": slots}
    )


def _look_up(claims: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_docs = claims["winner"]
    is_member = np.zeros(len(claims), bool)
    if len(claims) and len(shard):
        keys = _digests_to_uint64(claims["digest"])
        slots = shard["slots"][0].values
        slot_indices = PerfectHash(shard["levels"][0].as_py()).slots(keys)
        entries = slots.take(np.where(slot_indices == NO_SLOT, 0, slot_indices))
        is_member = (_digests_to_uint64(entries.field("digest")) == keys).all(axis=1)
        canonical_docs = pc.if_else(
            is_member, entries.field("winner"), canonical_docs.combine_chunks()
        )
    return pa.table(
        {"digest": claims["digest"], "winner": canonical_docs, "in_history": is_member}
    )


def _digests_to_uint64(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(len(digests), -1)


def _resolve_hash_collisions(claims: DataFrame, texts: DataFrame) -> DataFrame:
    """Verify duplicates byte for byte, and assign each mismatched text its own canonical document.

    Grouping by text does the comparison, and map-side aggregation merges copies before the shuffle.
    """
    duplicates = claims.filter("doc <> winner")
    docs_to_verify = duplicates.selectExpr(
        "explode(array(doc, winner)) AS doc", "winner"
    ).distinct()
    texts = sparse_join(texts, SizedTable.store(docs_to_verify), ["doc"], "inner")
    variants = texts.groupBy("winner", "text").agg(
        F.max("doc").alias("own"), expr("bool_or(doc = winner) AS is_the_winners")
    )
    collisions = SizedTable.store(
        variants.filter("NOT is_the_winners").select("text", "own")
    )
    if not collisions.n_rows:
        return claims
    reassigned = (
        lookup_join(texts, collisions, ["text"], "inner")
        .select("doc", "own")
        .distinct()
    )
    return lookup_join(claims, SizedTable.store(reassigned), ["doc"]).withColumns(
        {
            "winner": coalesce("own", "winner"),
            "in_history": expr("in_history AND own IS NULL"),
        }
    )

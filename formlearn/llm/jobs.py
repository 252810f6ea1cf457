"""Jobs that run each corpus operator with default parameters on a directory of Parquet tables."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    length,
    lower,
    sha2,
    size,
    transform,
)

from formlearn.llm.clustering import cluster_vectors
from formlearn.llm.columns import is_held_out
from formlearn.llm.decontamination import find_contamination
from formlearn.llm.exact_dedup import exact_duplicates
from formlearn.llm.html_examples import labelled_pages
from formlearn.llm.html_extraction import TextExtractor
from formlearn.llm.identifiers import IDENTIFIERS
from formlearn.llm.language_id import LanguageModel
from formlearn.llm.line_dedup import dedup_lines
from formlearn.llm.mixing import mix_sources, temperature_weights
from formlearn.llm.sanitisation import sanitise
from formlearn.llm.simhash import near_duplicates
from formlearn.llm.source_divergence import audit_sources
from formlearn.llm.substring_dedup import remove_repeated_strings
from formlearn.llm.toxicity import ToxicityModel
from formlearn.llm.warc_derivatives import derive_records
from formlearn.llm.warc_records import read_warc
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import ensure_parallelism
from formlearn.sources.storage import create_small_table
from formlearn.sources.tables import EMBEDDING_SIZE, table_path

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet.

    `documents`, `labels` and `pages` use fixed schemas; `benchmark` and `embeddings` use the
    schema stored in their files.
    """
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, temperature_weights(docs))


def archive_derivatives(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Derive metadata and plain-text records for each response in a directory of WARC files."""
    return derive_records(read_warc(spark, warc_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item IDs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the built-in examples."""
    extractor = TextExtractor.fit(labelled_pages(spark))
    return extractor.extract(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out())
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(ensure_parallelism(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, PII spans and sanitised text."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(span_strings, ",")

    return sanitise(read_corpus_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            count_spans(identifier.kind).alias(f"n_{identifier.kind}")
            for identifier in IDENTIFIERS
        ),
        sha2(format_spans(F.filter("spans", lambda s: s.kind != "term")), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        size("spans").cast("long").alias("n_spans"),
        count_spans("term").alias("n_term"),
        "sanitised",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = SizedTable.store(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    model = ToxicityModel.fit(lookup_join(docs, labels, ["doc_id"], "inner"))
    prediction = (col("score") >= threshold).cast("int").alias("predicted")
    scored_docs = model.score(ensure_parallelism(docs))
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", prediction
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster assignment, with the inertia and centroid digest.

    Inertia values that overflow a bigint are null.
    """
    result = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), EMBEDDING_SIZE
    )
    bigint_limit = 2**63
    inertia = expr(f"sum(coalesce(cast(distance AS decimal(28)), {bigint_limit}))")
    inertias = {
        k: int(v)
        for k, v in result.assignments.groupBy("cluster").agg(inertia).collect()
    }
    total_inertia = sum(inertias.values())
    cluster_stats = [
        {
            "cluster": cluster,
            "cluster_inertia": (
                inertias[cluster] if inertias[cluster] < bigint_limit else None
            ),
            "inertia": total_inertia if total_inertia < bigint_limit else None,
            "centroid_sha256": sha256(
                ",".join(map(str, centroid)).encode()
            ).hexdigest(),
        }
        for cluster, centroid in enumerate(result.centroids)
        if cluster in inertias
    ]
    schema = (
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return lookup_join(
        result.assignments,
        create_small_table(spark, cluster_stats, schema),
        ["cluster"],
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report divergences between same-language sources and each source's most distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics for the deduplication of 200-byte substrings."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir)["doc_id", "text"]
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )

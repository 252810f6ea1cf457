"""Five-stage pipeline that turns raw documents into an ordered training dataset.

Each stage takes the session, the previous stage's output and the input table directory. Every stage
returns an empty DataFrame for empty input, and all but the last preserve the input columns exactly,
regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from formlearn.llm.columns import is_held_out
from formlearn.llm.decontamination import drop_contaminated
from formlearn.llm.exact_dedup import drop_exact_duplicates
from formlearn.llm.jobs import read_corpus_table
from formlearn.llm.language_id import LanguageModel
from formlearn.llm.mixing import mix_sources, temperature_weights
from formlearn.llm.simhash import drop_near_duplicates
from formlearn.sources.storage import resolve_output_folder, scratch_scope, write_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    If there are no labels to train on, every document that contains a letter is kept.
    """
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\pL"))
    return model.keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates.

    Texts that are null or have no words all get fingerprint zero, so only one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all rows, weighting each source by the square root of its size.

    Null texts and duplicate rows get no special handling, and a null source forms its own group.
    Schedule columns, such as `position`, overwrite input columns of the same name.
    """
    return mix_sources(docs, temperature_weights(docs))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, writing each result as a table under `output`."""
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

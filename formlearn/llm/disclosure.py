"""Estimate from corpus statistics how much a term discloses about a protected entity.

An entity that occurs in n of N rows has information content log(N / n). A term's pointwise mutual
information (PMI) with the entity measures how much of that it discloses (Sánchez and Batet,
"C-sanitized", 2016). PMI requires P(entity | term), estimated as the fraction of the term's rows in
which the two co-occur within a context window.

Rare words co-occur with entities by chance, so for ordinary words this fraction is discounted until
the pair has been seen in several distinct contexts. Duplicate texts do not add contexts. Names and
numbers are exempt, and are identified by capitalisation in the corpus and by digits, respectively.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    inline_outer,
    lit,
    log,
    regexp_extract_all,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from formlearn.functions.text import lower_case
from formlearn.operators.joins import SizedTable, lookup_join

TERM = r"[\pL\pN]++"
NAME = "[NAME]"
NUMBER = "[NUMBER]"
WORD = "[WORD]"
REMOVED = "[REMOVED]"

# A term is classified as a name if at least this fraction of its rows never have it in lowercase.
_NAME_SHARE = 0.8


@dataclass(frozen=True)
class DisclosurePolicy:
    """Controls which terms are redacted and what replaces them.

    Attributes:
        threshold: Redact terms that disclose at least this fraction of an entity's information.
        window_words: Context window size, in words on each side of an identifier.
        doubt: Smoothing constant. An ordinary word that co-occurs with an entity in c distinct
            contexts is weighted by c / (c + doubt).
        generalise: Maps a lowercase term to a broader one, such as a town to its country. If it is
            unset or returns null, the term's class is used instead: `NAME`, `NUMBER` or `WORD`.
    """

    threshold: float = 0.9
    window_words: int = 10
    doubt: float = 3.0
    generalise: Callable[[Column], Column] | None = None

    def revealing_terms(self, texts: DataFrame, entity_texts: DataFrame) -> SizedTable:
        """Return each `term` that discloses an entity, with its `replacement`.

        `entity_texts` has one row per distinct text in `texts` that contains identifiers, with its
        count `n_rows`, its ordered `entities`, and the `gaps` before, between and after them.
        """
        n_texts = texts.count()
        terms = SizedTable.store(self._terms(texts, entity_texts))
        pairs = lookup_join(self._meetings(entity_texts), terms, ["term"], "inner")
        n_contexts = col("n_contexts")
        weight = when(
            col("class") == WORD, n_contexts / (n_contexts + self.doubt)
        ).otherwise(1)
        pairs = SizedTable.store(
            pairs.withColumn("n_both", col("n_both") * weight)
        ).rows

        information = log(n_texts / col("n_entity"))
        mutual_information = information + log(expr("n_both / n_term"))
        is_revealing = try_divide(mutual_information, information) >= self.threshold

        # A generalised term occurs wherever any term it covers does, so sum their counts.
        broader_counts = SizedTable.store(
            terms.rows.groupBy("broader").agg(expr("sum(n_term) n_term"))
        )
        broader_pairs = pairs.groupBy("entity", "n_entity", "broader").agg(
            expr("sum(n_both) n_both")
        )
        too_specific = lookup_join(broader_pairs, broader_counts, ["broader"]).filter(
            is_revealing
        )
        too_specific = too_specific.select(
            "broader", lit(REMOVED).alias("instead")
        ).distinct()
        revealing = pairs.filter(is_revealing).select("term", "broader").distinct()
        revealing = lookup_join(revealing, SizedTable.store(too_specific), ["broader"])
        return SizedTable.store(
            revealing.selectExpr("term", "nvl(instead, broader) replacement")
        )

    def _terms(self, texts: DataFrame, entity_texts: DataFrame) -> DataFrame:
        """Return each non-identifier `term` with its row count `n_term`, `class` and `broader`.

        Texts containing identifiers are subtracted from the counts, then added back without them.
        """
        weighted_texts = texts.selectExpr("text", "1L AS n_rows").union(
            entity_texts.selectExpr(
                "stack(2, text, -n_rows, array_join(gaps, ' '), n_rows)"
            )
        )
        occurrences = (
            weighted_texts.select(
                "n_rows", _distinct_raw_terms(col("text")).alias("spellings")
            )
            .withColumn("terms", _lowercase_terms(col("spellings")))
            .selectExpr(
                "n_rows",
                "size(terms) n",
                "terms || array_except(terms, spellings) listed",
            )
            .selectExpr("n_rows", "n", "posexplode_outer(listed) AS (place, term)")
        )
        counts = occurrences.groupBy("term").agg(
            expr("sum(if(place < n, n_rows, 0)) AS n_term"),
            expr("sum(if(place < n, 0, n_rows)) AS n_capitalised"),
        )
        term = col("term")
        term_class = (
            when(term.rlike(r"\pN"), NUMBER)
            .when(col("n_capitalised") >= _NAME_SHARE * col("n_term"), NAME)
            .otherwise(WORD)
        )
        broader = (
            coalesce(self.generalise(term), term_class)
            if self.generalise
            else term_class
        )
        classified = counts.select(
            "term", "n_term", term_class.alias("class"), broader.alias("broader")
        )
        return classified.filter("n_term > 0 AND term <> ''")

    def _meetings(self, entity_texts: DataFrame) -> DataFrame:
        """Return `n_both`, `n_contexts` and `n_entity` per co-occurring `entity` and `term`."""
        window = self.window_words
        left_context = f"slice(words[place], greatest(size(words[place]) - {window}, 0) + 1, {window})"
        context = f"{left_context} || slice(words[place + 1], 1, {window}) AS near"
        words = transform("gaps", lambda gap: regexp_extract_all(gap, lit(TERM), 0))
        mentions = entity_texts.select(
            xxhash64("text").alias("holder"), "n_rows", "entities", words.alias("words")
        ).selectExpr(
            "holder",
            "n_rows",
            f"transform(entities, (entity, place) -> (entity, {context})) AS found",
        )
        cooccurrences = mentions.select(
            "holder", "n_rows", inline_outer("found")
        ).select(
            "holder",
            "n_rows",
            "entity",
            xxhash64("near").alias("context"),
            explode(_lowercase_terms(col("near"))).alias("term"),
        )
        # Deduplicate pairs within a text, so each text counts once and contributes one context.
        cooccurrences = cooccurrences.groupBy("entity", "term", "holder", "n_rows").agg(
            expr("min(context) context")
        )
        pairs = cooccurrences.groupBy("entity", "term").agg(
            F.sum("n_rows").alias("n_both"),
            count_distinct("context").alias("n_contexts"),
        )
        entities = entity_texts.selectExpr(
            "n_rows", "explode(array_distinct(entities)) AS entity"
        )
        entity_counts = SizedTable.store(
            entities.groupBy("entity").agg(F.sum("n_rows").alias("n_entity"))
        )
        return lookup_join(pairs, entity_counts, ["entity"])


def distinct_terms(text: Column) -> Column:
    """Return a text's distinct lowercase terms, or a single empty string if it has none."""
    return _lowercase_terms(_distinct_raw_terms(text))


def _distinct_raw_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(TERM), 0))


def _lowercase_terms(raw_terms: Column) -> Column:
    """Lowercase and deduplicate terms. Lowercasing one joined string is much faster than a loop."""
    return array_distinct(split(lower_case(array_join(raw_terms, " ")), " "))

"""Learn a lexicon of toxic words and stems from document frequencies in labelled data."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from formlearn.llm.lexicon_trie import STEM_WILDCARD, LexiconTrie
from formlearn.llm.tasks import map_texts, broadcast_model
from formlearn.operators.joins import SizedTable, lookup_join
from formlearn.session import fetch

# Symbols inside a word are part of the token because they are often substituted for letters.
WORD = re.compile(r"\w++(?:[@$!*]\w++)*+")

# Matches an opening straight, curly, low or angle quote, or an email-style quote prefix.
_OPENING_QUOTE = re.compile(
    r""" " | “ | „ | « | ‘ | '(?<!\w') | >(?<![^\n]>) """, re.VERBOSE
)
# Matches the quote body after each opening mark, within one line. Group 1 is None if unclosed.
_QUOTE_BODY_PATTERNS = {
    '"': re.compile(r'[^"\n]*+(")?'),
    **dict.fromkeys("“„", re.compile(r"[^“”\n]*+([“”])?")),
    "«": re.compile(r"[^»\n]*+(»)?"),
    "‘": re.compile(r"[^’\n]*+(’)?"),
    "'": re.compile(r"[^'\n]*+('(?!\w))?"),
    ">": re.compile(r"(.*)"),
}

# Maps leetspeak digits and symbols to the letters they replace.
_LOOKALIKES = bytes.maketrans(b"013457@$!", b"oieastasi")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_STEM_LENGTHS = (4, 5, 6, 7)
# A stem must occur in this many distinct words in toxic documents, and rarely in clean ones.
_STEM_WORDS, _STEM_SEVERITY = 3, 0.7
_WORD_SEVERITY = 0.1
# Prior log odds against a word being toxic.
_SMOOTHING_COUNT = 5.0
_MIN_CREDIT = 0.03


def find_quoted_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each single-line quotation of any length, in linear time."""
    # After an unclosed quote, skip identical opening marks in the range already scanned.
    pos, scanned_until = 0, {}
    while opening := _OPENING_QUOTE.search(text, pos):
        quote_char, pos = opening[0], opening.end()
        if pos > scanned_until.get(quote_char, 0):
            body_match = _QUOTE_BODY_PATTERNS[quote_char].match(text, pos)
            scanned_until[quote_char] = body_match.end()
            if body_match[1] is not None:
                pos = body_match.end()
                yield opening.start(), pos


def deobfuscate(words: list[str]) -> list[str]:
    """Translate leetspeak to letters and collapse runs of three or more identical characters."""
    translated = "\n".join(words).encode().translate(_LOOKALIKES).decode()
    return _REPEATED_CHARS.sub(r"\1", translated).split("\n") if words else []


def learn_lexicon(examples: DataFrame) -> tuple[dict[str, float], frozenset[str]]:
    """Return all qualifying terms with their severities, and an allowlist of similar clean words.

    A word is counted once per row of the deduplicated `examples`, ignoring quoted text.
    """
    words = explode(map_texts("text", lambda: _unquoted_words, "array<string>")).alias(
        "word"
    )
    word_counts = SizedTable.store(
        examples.select("toxic", words)
        .groupBy("word")
        .agg(count_if("toxic").alias("n_toxic"), count("*").alias("n"))
    ).rows
    base_rate = word_counts.agg(try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}, frozenset()

    word_terms = word_counts.withColumn("term", explode(_word_and_stems(col("word"))))
    candidate_terms = SizedTable.store(_score_candidates(word_terms, base_rate))
    candidate_words = word_terms.filter("n_toxic > 0").select("word", "term")
    candidate_words = SizedTable.store(
        lookup_join(candidate_words, candidate_terms, ["term"], "inner")
    ).rows
    occurrences = examples.filter("toxic").select(
        xxhash64("text").alias("example"), words
    )
    selected = lookup_join(
        candidate_words,
        _filter_by_credit(candidate_words, occurrences),
        ["word"],
        "inner",
    ).drop("word")
    terms = fetch(
        selected.select("term", "severity").distinct(), "toxic terms"
    ).sort_by("term")
    lexicon = dict(zip(terms["term"].to_pylist(), terms["severity"].to_pylist()))
    return lexicon, _harmless(word_counts, lexicon)


def _strip_quotations(text: str) -> str:
    boundaries = [
        0,
        *(offset for span in find_quoted_spans(text) for offset in span),
        len(text),
    ]
    return " ".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _unquoted_words(texts: list[str]) -> list[list[str]]:
    word_sets = [set(WORD.findall(_strip_quotations(text.lower()))) for text in texts]
    vocabulary = list(set().union(*word_sets))
    normalized = dict(zip(vocabulary, deobfuscate(vocabulary)))
    return [list(set(map(normalized.get, words))) for words in word_sets]


def _word_and_stems(word: Column) -> Column:
    stems = (
        when(
            F.length(word) >= length, concat(word.substr(1, length), lit(STEM_WILDCARD))
        )
        for length in _STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _score_candidates(word_terms: DataFrame, base_rate: float) -> DataFrame:
    """Score and filter terms by severity: the confidence-weighted toxic rate above `base_rate`."""
    totals = word_terms.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"),
        F.sum("n").alias("n"),
        count_if(col("n_toxic") > 0).alias("n_words"),
    )
    n, n_toxic = col("n"), col("n_toxic")
    rate = n_toxic / n
    clean_log_ratio = coalesce(
        (n - n_toxic) * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    log_odds = (
        n_toxic * log(rate / base_rate)
        + clean_log_ratio
        - log(n + 1)
        - _SMOOTHING_COUNT
    )
    severity = (rate - base_rate) / (1 - base_rate) / (1 + exp(-log_odds))
    meets_threshold = when(
        col("term").endswith(STEM_WILDCARD),
        (severity >= _STEM_SEVERITY) & (col("n_words") >= _STEM_WORDS),
    ).otherwise(severity >= _WORD_SEVERITY)
    selected = totals.filter((n_toxic > 1) & meets_threshold)
    return selected.select("term", "n_toxic", F.round(severity, 6).alias("severity"))


def _filter_by_credit(candidate_words: DataFrame, occurrences: DataFrame) -> SizedTable:
    """Keep candidate words whose mean credit per toxic document is at least `_MIN_CREDIT`.

    Every rare word in a frequently copied toxic text looks toxic. Splitting each document's credit
    among its candidates in proportion to their strength gives these false positives almost none.
    """
    strengths = candidate_words.groupBy("word").agg(
        expr("max(n_toxic * severity) AS strength")
    )
    occurrences = lookup_join(
        occurrences, SizedTable.store(strengths), ["word"], "inner"
    )
    share = col("strength") / F.sum("strength").over(Window.partitionBy("example"))
    credit = (
        occurrences.withColumn("share", share)
        .groupBy("word")
        .agg(avg("share").alias("credit"))
    )
    return SizedTable.store(credit.filter(col("credit") >= _MIN_CREDIT).select("word"))


def _harmless(word_counts: DataFrame, lexicon: dict[str, float]) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur in multiple, mostly clean, documents."""
    trie = LexiconTrie(lexicon)

    def flag_fuzzy_matches(words: list[str]) -> list[bool]:
        matched = {idx for idx, _, _ in trie.matches(words)}
        return [
            idx in matched and word not in lexicon for idx, word in enumerate(words)
        ]

    clean_words = word_counts.filter("n - n_toxic >= greatest(2, 2 * n_toxic)")
    fuzzy_matches = clean_words.filter(
        map_texts(
            "word",
            broadcast_model(word_counts.sparkSession, flag_fuzzy_matches),
            "boolean",
        )
    )
    return frozenset(
        fetch(fuzzy_matches.select("word"), "harmless words")["word"].to_pylist()
    )

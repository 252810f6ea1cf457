"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

The lexicon holds words and stems associated with toxicity in labelled documents, matched using
Levenshtein automata. A context window around each match determines whether it targets someone or
is only quoted or reported. A small logistic regression maps the summed severities to a probability.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formlearn.llm.columns import text_or_empty, deterministic_uniform, with_fields
from formlearn.llm.lexicon_trie import LexiconTrie
from formlearn.llm.tasks import map_texts, broadcast_model
from formlearn.llm.toxic_context import ContextWindow
from formlearn.llm.toxic_lexicon import WORD, learn_lexicon, deobfuscate
from formlearn.operators.joins import SizedTable

_EDIT_DISCOUNT = 0.8
# Prior means of the regression weights, in feature order: intercept, abuse, misspelled abuse,
# quoted terms, direct address and text length.
_PRIOR_WEIGHTS = (-3.0, 6.0, 0.0, 0.0, 4.0, 0.0)
_PRIOR_PRECISIONS = (0.5, 0.5, 4.0, 0.5, 0.5, 4.0)
_NEWTON_STEPS = 50
_WORD_CACHE_SIZE = 400_000

_RESULT_SCHEMA = (
    "struct<score double, abuse double, quotation double, terms array<string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over lexicon matches. Uses default weights when constructed directly.

    Attributes:
        lexicon: Maps lowercase terms to a severity from 0 to 1. `stem*` matches all words with
            that prefix.
        harmless: Allowlist of words never treated as a misspelling or inflection of a term.
        context: Context window that distinguishes abusive use of a term from a mention of it.
    """

    lexicon: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    context: ContextWindow = ContextWindow()
    weights: Sequence[float] = _PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        context: ContextWindow = ContextWindow(),
        max_examples: int = 50_000,
    ) -> "ToxicityModel":
        """Fit on `text` and `toxic` (0 or 1), after dropping null labels and duplicates.

        Word counts use all rows, and every qualifying word is kept. Raises `ValueError` if the
        lexicon or allowlist exceeds `spark.formlearn.modelRows`. The regression is fitted on a
        sample of up to roughly `max_examples` texts. Unless both classes are present, the lexicon
        is empty and all texts get similar scores.
        """
        train_df = labelled_df.select(
            text_or_empty().alias("text"), col("toxic").cast("boolean")
        )
        examples = SizedTable.store(train_df.dropna().distinct())
        model = cls(*learn_lexicon(examples.rows), context)
        sample_df = examples.rows.filter(
            deterministic_uniform("text") * examples.n_rows < max_examples
        )
        featurizer = broadcast_model(
            labelled_df.sparkSession, _Scanner(**vars(model)).features
        )
        features = map_texts("text", featurizer, "array<double>")
        table = sample_df.select(features.alias("features"), "toxic").toArrow()
        features = np.reshape(table["features"].to_pylist(), (-1, len(_PRIOR_WEIGHTS)))
        return replace(model, weights=_fit_weights(features, table["toxic"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the toxicity probability, computed independently from each row's full text.

        Also adds the matched `terms` and their summed severities as `abuse` and `quotation`.
        Existing columns with these names are overwritten. Null or empty text gets the low score of
        a text with no matches. Duplicate rows get equal scores, and empty input gives empty output.
        """
        scorer = broadcast_model(docs.sparkSession, _Scanner(**vars(self)).results)
        return with_fields(docs, map_texts("text", scorer, _RESULT_SCHEMA))


@dataclass
class _Evidence:
    """Severities of a text's lexicon matches, summed by category."""

    n_words: int
    terms: set[str]
    abuse: float = 0.0
    misspelled: float = 0.0
    quotation: float = 0.0
    addressed: float = 0.0

    def features(self) -> list[float]:
        """Return the feature vector, in the same order as the regression weights."""
        log_abuse = math.log1p(self.abuse)
        return [
            1.0,
            log_abuse,
            log_abuse - math.log1p(self.abuse - self.misspelled),
            math.log1p(self.abuse + self.quotation) - log_abuse,
            math.log1p(self.abuse + self.addressed) - log_abuse,
            math.log1p(self.n_words / 1000),
        ]


class _Scanner:
    """Applies a model within a Spark task and caches word lookups."""

    def __init__(
        self,
        lexicon: Mapping,
        harmless: frozenset,
        context: ContextWindow,
        weights: Sequence,
    ):
        self._lexicon = lexicon
        self._trie = LexiconTrie(lexicon)
        self._harmless = harmless
        self._context, self._weights = context, weights
        self._seen, self._hits = set(), {}

    def features(self, texts: list[str]) -> list[list[float]]:
        """Return the feature vector for each text."""
        return [evidence.features() for evidence in self._evidence(texts)]

    def results(self, texts: list[str]) -> list[tuple]:
        """Return (score, abuse, quotation, terms) for each text."""
        evidence = self._evidence(texts)
        scores = _sigmoid(
            np.array([e.features() for e in evidence]) @ self._weights
        ).round(6)
        return [
            (s, e.abuse, e.quotation, sorted(e.terms))
            for s, e in zip(scores.tolist(), evidence)
        ]

    def _evidence(self, texts: list[str]) -> list[_Evidence]:
        texts = [text.lower() for text in texts]
        words = [WORD.findall(text) for text in texts]
        self._look_up(set().union(*words))
        return [self._weigh(*pair) for pair in zip(texts, words)]

    def _look_up(self, words: set[str]) -> None:
        """Cache the severity, term and edit distance of each uncached word's best match."""
        if len(self._seen) > _WORD_CACHE_SIZE:
            self._seen, self._hits = set(), {}
        uncached = list(words - self._seen)
        self._seen.update(uncached)
        normalized = deobfuscate(uncached)
        for idx, term, edit_distance in self._trie.matches(normalized):
            if normalized[idx] not in self._harmless:
                match = (
                    self._lexicon[term] * _EDIT_DISCOUNT**edit_distance,
                    term,
                    edit_distance,
                )
                self._hits[uncached[idx]] = max(
                    match, self._hits.get(uncached[idx], match)
                )

    def _weigh(self, text: str, words: list[str]) -> _Evidence:
        evidence = _Evidence(len(words), set())
        if self._hits.keys().isdisjoint(words):
            return evidence
        match_indices = [idx for idx, word in enumerate(words) if word in self._hits]
        for idx, usage in zip(match_indices, self._context.usages(text, match_indices)):
            severity, term, edit_distance = self._hits[words[idx]]
            abuse = severity * usage.abuse
            evidence.terms.add(term)
            evidence.abuse += abuse
            evidence.quotation += severity - abuse
            evidence.misspelled += abuse if edit_distance else 0.0
            evidence.addressed += abuse * usage.address
        return evidence


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit maximum a posteriori logistic regression weights using clipped Newton steps."""
    weights = np.array(_PRIOR_WEIGHTS)
    precisions = np.diag(_PRIOR_PRECISIONS)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + precisions @ (
            weights - _PRIOR_WEIGHTS
        )
        hessian = features.T * (scores * (1 - scores)) @ features + precisions
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, 2 * np.abs(step).max())
    return tuple(weights.round(9).tolist())

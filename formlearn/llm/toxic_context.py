"""Score whether an offensive word is used or merely mentioned, based on its context window.

Quotation marks and reporting words indicate a mention, unless the speaker is quoting themselves.
Second-person address indicates abuse and outweighs both. Cue weights decay with distance.
"""

import re
from bisect import bisect_right
from dataclasses import dataclass
from typing import NamedTuple

from formlearn.llm.toxic_lexicon import WORD, find_quoted_spans

# Words in English, German, French and Spanish that report speech or refer to a word.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted quotes quote reported word words term slur insult "
    "sagte schrieb nannte zitierte wort begriff beleidigung "
    "dit écrit traité cité mot terme insulte "
    "dijo escribió llamó citó palabra término insulto".split()
)
# Second-person and first-person words of the same languages.
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself bist dich dein deine euch tu toi vous tú eres usted".split()
)
_FIRST_PERSON_WORDS = frozenset("i we my ich wir mein je j nous mon yo mi".split())
_SENTENCE_END = re.compile(r"[.?!]\s|\n")
# Number of words before a reporting word to search for its subject.
_SUBJECT_WORDS = 2


class Usage(NamedTuple):
    """A hit's abuse weight and the confidence that it targets someone, both from 0 to 1."""

    abuse: float
    address: float


@dataclass(frozen=True)
class ContextWindow:
    """Cue words and weights for scoring a lexicon hit in context.

    Attributes:
        n_words: Number of context words on each side of a hit, limited to its sentence.
        fading: Decay factor applied to a cue for each word between it and the hit.
        if_mentioned: Abuse weight of a hit with a full-strength mention cue.
    """

    n_words: int = 5
    fading: float = 0.9
    if_mentioned: float = 0.2
    reporting: frozenset[str] = _REPORTING_WORDS
    addressing: frozenset[str] = _SECOND_PERSON_WORDS
    speaker: frozenset[str] = _FIRST_PERSON_WORDS

    def usages(self, text: str, hits: list[int]) -> list[Usage]:
        """Score the words at the indices in `hits`. The text must already be lowercase."""
        words, starts = zip(
            *((match[0], match.start()) for match in WORD.finditer(text))
        )
        quote_boundaries = [
            boundary for span in find_quoted_spans(text) for boundary in span
        ]
        sentence_ends = [match.start() for match in _SENTENCE_END.finditer(text)]

        def is_quoted(idx: int) -> bool:
            return bisect_right(quote_boundaries, starts[idx]) % 2 == 1

        def score_hit(hit: int) -> Usage:
            sentence_idx = bisect_right(sentence_ends, starts[hit])
            report_score = self_report_score = address_score = 0.0
            for idx in range(
                max(0, hit - self.n_words), min(len(words), hit + self.n_words + 1)
            ):
                if (
                    idx == hit
                    or bisect_right(sentence_ends, starts[idx]) != sentence_idx
                ):
                    continue
                weight = self.fading ** (abs(idx - hit) - 1)
                if words[idx] in self.addressing and not is_quoted(idx):
                    address_score = max(address_score, weight)
                elif words[idx] in self.reporting:
                    subjects = words[max(0, idx - _SUBJECT_WORDS) : idx]
                    if is_quoted(idx) or self.speaker.isdisjoint(subjects):
                        report_score = max(report_score, weight)
                    else:
                        self_report_score = max(self_report_score, weight)
            quote_score = is_quoted(hit) * (1 - self_report_score)
            return Usage(
                self._left(quote_score, address_score)
                * self._left(report_score, address_score),
                address_score,
            )

        return list(map(score_hit, hits))

    def _left(self, mention_score: float, address_score: float) -> float:
        discount = mention_score * (1 - address_score)
        return 1 - discount + discount * self.if_mentioned

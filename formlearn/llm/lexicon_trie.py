"""Fuzzy matching of words against lexicon terms within a bounded edit distance.

Each word is a Levenshtein automaton, stored as one state bit vector per edit count. The automata
for a batch of words traverse the trie together, and each is pruned from a branch once it has no
active states. An edit is an insertion, deletion, substitution or transposition.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

# A term ending in this wildcard matches every word that starts with its stem.
STEM_WILDCARD = "*"

_MAX_EDITS = 2
# Automaton states must fit in 64 bits, so longer terms are matched exactly.
_MAX_FUZZY_TERM_LENGTH = 56


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term: 1 from five characters, 2 from nine.

    Shorter terms allow no edits, since a single edit tends to produce another word. Stems match
    many more words, so their length thresholds are one character higher.
    """
    stem = term.removesuffix(STEM_WILDCARD)
    length = len(stem) - (stem != term)
    return (length >= 5) + (length >= 9) if len(stem) <= _MAX_FUZZY_TERM_LENGTH else 0


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    longer_terms: list[str] = field(default_factory=list)
    most_edits: int = 0


class LexiconTrie:
    """A prefix trie of terms and stems of any length."""

    def __init__(self, terms: Iterable[str]):
        self._root, self._width = _Node(), 1
        for term in terms:
            if not (stem := term.removesuffix(STEM_WILDCARD)):
                raise ValueError("A term must have at least one character")
            path = stem[:_MAX_FUZZY_TERM_LENGTH]
            node = self._root
            self._width = max(self._width, len(path) + _MAX_EDITS + 1)
            for character in path:
                node = node.children.setdefault(character, _Node())
                node.most_edits = max(node.most_edits, allowed_edits(term))
            (node.terms if path == stem else node.longer_terms).append(term)

    def matches(self, words: Sequence[str]) -> Iterator[tuple[int, str, int]]:
        """Yield (word index, term, edit distance) for each match within the term's edit limit."""
        # Truncation is safe: a word that fills the width is already too long for every term.
        padded = np.array(words, f"<U{self._width}")
        code_points = padded.view(np.uint32).reshape(len(words), self._width).T.copy()
        final_states = 1 << np.strings.str_len(padded).astype(np.int64)

        @lru_cache(64)
        def get_match_mask(character: str) -> np.ndarray:
            mask = np.zeros(len(words), np.int64)
            for position, is_match in enumerate(code_points == ord(character)):
                mask[is_match] |= 2 << position
            return mask

        start = (2 << np.arange(_MAX_EDITS + 1))[:, None] - 1 & 2 * final_states - 1
        stack = [(self._root, np.arange(len(words)), start, np.zeros_like(start))]
        while stack:
            node, active, states, transpositions = stack.pop()
            for term in node.terms:
                final = final_states[active]
                accepting = 2 * final - 1 if term.endswith(STEM_WILDCARD) else final
                accepted = states[: allowed_edits(term) + 1] & accepting != 0
                for i in np.flatnonzero(accepted.any(axis=0)):
                    yield int(active[i]), term, int(accepted[:, i].argmax())
            for term in node.longer_terms:
                yield from (
                    (i, term, 0)
                    for i in active.tolist()
                    if _matches_without_edits(words[i], term)
                )
            for character, child in node.children.items():
                match_mask = get_match_mask(character)[active]
                rows = slice(child.most_edits + 1)
                next_states = _advance_states(
                    states[rows], transpositions[rows], match_mask
                )
                if len(
                    viable := np.flatnonzero(
                        next_states[-1] & 2 * final_states[active] - 1
                    )
                ):
                    next_transpositions = states[rows, viable] << 2 & match_mask[viable]
                    stack.append(
                        (
                            child,
                            active[viable],
                            next_states[:, viable],
                            next_transpositions,
                        )
                    )


def _matches_without_edits(word: str, term: str) -> bool:
    return word.startswith(term[:-1]) if term.endswith(STEM_WILDCARD) else word == term


def _advance_states(
    states: np.ndarray, transpositions: np.ndarray, match_mask: np.ndarray
) -> np.ndarray:
    """Consume one term character. Bit i of row e means i word characters consumed with e edits."""
    next_states = states << 1 & match_mask
    for edits in range(1, len(states)):
        prev_row = states[edits - 1]
        next_states[edits] |= (
            prev_row
            | (prev_row | next_states[edits - 1]) << 1
            | transpositions[edits - 1] & match_mask << 1
        )
    return next_states

"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
shared by two texts, normalised by the geometric mean of their n-gram counts. The Nyström method
represents each text by its kernel values against a small set of landmark texts, and a one-vs-rest
ridge regression is fitted per language (Ionescu et al., 2014; Williams and Seeger, 2001).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, make_valid_utf8, row_number, when, xxhash64

from formlearn.llm.columns import (
    pack_row,
    deterministic_uniform,
    unpack_row,
    with_fields,
)
from formlearn.llm.tasks import map_texts, broadcast_model
from formlearn.operators.joins import SizedTable, lookup_join

UNDETERMINED = "und"

_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**20
_TILE_TEXTS, _TILE_GRAMS = 128, 2**14
_EXAMPLES_PER_TASK = 1000
_MIN_LANDMARKS = 4
# Fixed output of an implicit "unknown" class, which keeps out-of-distribution scores low.
_UNKNOWN_OUTPUT = 0.02
_PREDICTION_SCHEMA = "struct<lang_pred string, score double>"


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted hash slots of the landmarks' n-grams, the only ones that add to a kernel value."""

    slots: np.ndarray
    longest_gram: int

    @cached_property
    def _places(self) -> np.ndarray:
        slot_to_index = np.full(2**_SLOT_BITS, -1, np.int32)
        slot_to_index[self.slots] = np.arange(len(self.slots))
        return slot_to_index

    def product(
        self, texts: Sequence[str], get_tile: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with one row per slot."""
        offsets = range(0, len(texts), _TILE_TEXTS)
        return np.vstack(
            [self._tile_product(texts[i : i + _TILE_TEXTS], get_tile) for i in offsets]
        )

    def _tile_product(self, texts: Sequence[str], get_tile: Callable) -> np.ndarray:
        spectra = [ngram_spectrum(text, self.longest_gram) for text in texts]
        vocab_indices = [
            indices[indices >= 0] for indices in map(self._places.take, spectra)
        ]
        total = 0.0
        for start in range(0, len(self.slots), _TILE_GRAMS):
            tile = get_tile(slice(start, start + _TILE_GRAMS))
            presence = np.zeros((len(texts), len(tile)), tile.dtype)
            for row, indices in zip(presence, vocab_indices):
                low, high = indices.searchsorted([start, start + len(tile)])
                row[indices[low:high] - start] = 1
            total = total + presence @ tile
        return total / np.sqrt([[len(ngrams) or 1] for ngrams in spectra])


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with landmark coefficients collapsed into per-language n-gram weights."""

    languages: Sequence[str]
    vocabulary: _Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_ngram_length: int = 4,
        n_landmarks: int = 256,
        max_examples: int = 20_000,
        reg_param: float = 0.1,
    ) -> "LanguageModel":
        """Train on `text` and `lang`, ignoring rows with a null language or no letters.

        The regression is fitted on a stratified sample of up to roughly `max_examples` distinct
        texts, with an equal quota per language. Landmarks are selected from that sample, with
        `n_landmarks` split evenly across languages and a minimum quota of four each. Empty input
        produces a model with no languages.
        """
        examples, n_languages = _sample_examples(labelled, max_examples)
        if not examples.n_rows:
            return cls(
                [],
                _Vocabulary(np.empty(0, np.int32), max_ngram_length),
                np.empty((0, 0)),
            )

        n_per_language = max(_MIN_LANDMARKS, n_landmarks // n_languages)
        languages, spectra = _select_landmarks(
            examples.rows, n_per_language, max_ngram_length
        )
        vocabulary = _Vocabulary(np.unique(np.hstack(spectra)), max_ngram_length)
        n_selected = len(spectra)
        bitmap = np.zeros((len(vocabulary.slots), n_selected // 8 + 1), np.uint8)
        for landmark, ngrams in enumerate(spectra):
            bitmap[vocabulary.slots.searchsorted(ngrams), landmark // 8] |= (
                128 >> landmark % 8
            )

        def unpack_tile(ngram_slice: slice) -> np.ndarray:
            return np.unpackbits(bitmap[ngram_slice], axis=1, count=n_selected).astype(
                np.float32
            )

        norms = np.sqrt([len(ngrams) for ngrams in spectra])
        tiles = [
            slice(start, start + _TILE_GRAMS)
            for start in range(0, len(bitmap), _TILE_GRAMS)
        ]
        gram_matrix = sum(tile.T @ tile for tile in map(unpack_tile, tiles)) / np.outer(
            norms, norms
        )
        moments = _normal_equations(
            examples, languages, lambda t: vocabulary.product(t, unpack_tile) / norms
        )
        covariance, correlation = np.hsplit(
            moments.reshape(n_selected, -1), [n_selected]
        )
        coefficients = np.linalg.lstsq(
            covariance + reg_param * gram_matrix, correlation
        )[0]
        weights = [
            unpack_tile(tile) @ (coefficients / norms[:, None]) for tile in tiles
        ]
        return cls(languages, vocabulary, np.vstack(weights))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and a `score` in [0, 1], based only on each row's full text.

        The score is the language's share of the positive regression outputs; ties are broken
        alphabetically. The result is `und` with score 0 if the text is null or has no letters, or
        if the model had no training examples. Existing columns with these names are replaced,
        duplicate rows get the same prediction, and empty input produces empty output.
        """
        return with_fields(docs, self._prediction(docs))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.25,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep rows predicted as one of `languages` (default: all) scoring at least `min_score`."""
        is_target_language = col("found.lang_pred").isin(*(languages or self.languages))
        scored_docs = pack_row(docs, found=self._prediction(docs))
        return unpack_row(
            scored_docs.filter(is_target_language & (col("found.score") >= min_score))
        )

    def _prediction(self, docs: DataFrame) -> Column:
        classify = partial(_classify, self.languages, self.vocabulary, self.weights)
        return map_texts(
            "text", broadcast_model(docs.sparkSession, classify), _PREDICTION_SCHEMA
        )


def ngram_spectrum(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct hash slots of a text's character n-grams.

    The text is lowercased, and each run of ASCII non-letters is collapsed to a single space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_separator = (codes < ord("a")) | (codes > ord("z")) & (codes < 128)
    codes = np.where(is_separator, ord(" "), codes)[
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    ]
    slots = codes[:0]
    for start in range(0, len(codes), _CHARACTERS_AT_ONCE):
        chunk = codes[start : start + _CHARACTERS_AT_ONCE + max_ngram_length - 1]
        slot_arrays = [slots]
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for offset in range(min(max_ngram_length, len(chunk))):
            hashes = (hashes[:-1] ^ chunk[offset:]) * _HASH_MULTIPLIER
            # Skip the space unigram: every text has it, so it would inflate unseen scripts' scores.
            slot_arrays.append(
                (hashes if offset else hashes[chunk != ord(" ")]) >> 32 - _SLOT_BITS
            )
        slots = np.sort(np.concatenate(slot_arrays))
        slots = np.concatenate([slots[:1], slots[1:][slots[1:] != slots[:-1]]])
    return slots.view(np.int32)


def _classify(
    languages: Sequence[str],
    vocabulary: _Vocabulary,
    weights: np.ndarray,
    texts: list[str],
) -> list[tuple[str, float]]:
    if not languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    outputs = vocabulary.product(texts, weights.__getitem__)
    clipped_outputs = outputs.clip(min=0)
    scores = (
        clipped_outputs.max(axis=1) / (clipped_outputs.sum(axis=1) + _UNKNOWN_OUTPUT)
    ).round(6)
    return [
        (
            (languages[best_index], score)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, best_index, score in zip(
            texts, outputs.argmax(axis=1), scores.tolist()
        )
    ]


def _sample_examples(labelled: DataFrame, max_examples: int) -> tuple[SizedTable, int]:
    """Return a hash-based stratified sample of training texts and the number of languages.

    Sampling rates count only distinct texts containing a letter, so invalid rows and duplicates
    do not shrink the sample.
    """
    docs = labelled.select("lang", "text").filter("lang IS NOT NULL")
    has_letter = col("text").rlike(r"\pL")
    distinct_hashes = (
        docs.filter(has_letter).select("lang", xxhash64("text")).distinct()
    )
    lang_counts = SizedTable.store(distinct_hashes.groupBy("lang").count())
    is_sampled = (
        deterministic_uniform("text") * col("count") * lang_counts.n_rows < max_examples
    )
    sampled_docs = lookup_join(docs, lang_counts, ["lang"]).filter(
        when(is_sampled, has_letter)
    )
    sampled_docs = sampled_docs.select("lang", make_valid_utf8("text").alias("text"))
    return SizedTable.store(sampled_docs.distinct()), lang_counts.n_rows


def _select_landmarks(
    examples: DataFrame, n_per_language: int, max_ngram_length: int
) -> tuple[list, list]:
    """Return the sorted languages and the n-gram spectra of up to `n_per_language` texts each."""

    def compute_spectra(texts: list[str]) -> list[np.ndarray]:
        return [ngram_spectrum(text, max_ngram_length) for text in texts]

    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    landmarks = examples.withColumn("rank", rank).filter(col("rank") <= n_per_language)
    ngrams = map_texts("text", lambda: compute_spectra, "array<int>").alias("grams")
    table = landmarks.select("lang", "rank", ngrams).toArrow()
    table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
    return table["lang"].unique().to_pylist(), list(table["grams"].to_numpy())


def _normal_equations(
    examples: SizedTable, languages: Sequence[str], kernel: Callable
) -> np.ndarray:
    """Return [K'K | K'Y], flattened row-major, for kernel values K and one-vs-rest targets Y."""
    load_kernel = broadcast_model(examples.rows.sparkSession, kernel)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = load_kernel()
        for batch in batches:
            features = kernel(batch["text"].to_pylist())
            targets = np.equal.outer(batch["lang"].to_pylist(), languages)
            yield pa.record_batch(
                {"sums": [(features.T @ np.hstack([features, targets])).ravel()]}
            )

    partitioned = examples.rows.repartition(examples.n_rows // _EXAMPLES_PER_TASK + 1)
    return (
        partitioned.mapInArrow(compute_partial_sums, "sums array<double>")
        .toArrow()["sums"]
        .to_numpy()
        .sum()
    )

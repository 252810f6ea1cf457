"""Count the terms of a corpus by sorting them as machine words.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Terms are
bucketed by length and zero-padded to one, two, four or more 64-bit words. Buckets of one or two
words are radix-sorted, wider ones are sorted as bytes, and equal terms are counted as runs. Terms
are never converted to Python objects, and each task pre-aggregates to one row per term and group.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formlearn.llm.columns import text_or_empty
from formlearn.session import ensure_parallelism

_CHUNK_BYTES = 2 * 2**20
# A task flushes its partial counts once they use this much memory.
_TALLY_BYTES = 64 * 2**20
_WORD_BYTES = 8
_MAX_RADIX_WORDS = 2
# Lowercases A to Z and maps every delimiter byte to zero.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
# Entry n keeps the first n bytes of a little-endian word.
_PREFIX_MASKS = np.array([256**n - 1 for n in range(_WORD_BYTES + 1)], "<u8")


class _TermCounts(NamedTuple):
    """Equal-width terms packed as rows of words, with group ids, term and document counts."""

    words: np.ndarray
    groups: np.ndarray
    counts: np.ndarray
    n_docs: np.ndarray


def count_terms(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the occurrence `count` and document frequency `n_docs` of each `term` per group.

    Rows are grouped by the `by` columns cast to string. Nulls in those columns and in `text` are
    treated as empty strings, and duplicate rows count each time.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_to_id, counts_by_width, n_bytes = {}, defaultdict(list), 0
        for chunk in _chunks(batches):
            keys = zip(*(chunk[name].to_pylist() for name in by))
            groups = np.array(
                [key_to_id.setdefault(key, len(key_to_id)) for key in keys], np.uint32
            )
            for term_counts in _count_terms_by_width(chunk["text"].to_pylist(), groups):
                counts_by_width[term_counts.words.shape[1]].append(term_counts)
                n_bytes += sum(values.nbytes for values in term_counts)
            if n_bytes >= _TALLY_BYTES:
                yield from (
                    _to_record_batch(partials, list(key_to_id), by)
                    for partials in counts_by_width.values()
                )
                key_to_id, counts_by_width, n_bytes = {}, defaultdict(list), 0
        yield from (
            _to_record_batch(partials, list(key_to_id), by)
            for partials in counts_by_width.values()
        )

    keys = (
        text_or_empty(col(name).cast("string")).cast("binary").alias(name)
        for name in by
    )
    texts = ensure_parallelism(
        docs.select(*keys, text_or_empty().cast("binary").alias("text"))
    )
    key_columns = [*by, "term"]
    schema = ", ".join(
        [*(f"{name} binary" for name in key_columns), "count bigint", "n_docs bigint"]
    )
    partial_counts = texts.mapInArrow(count_partition, schema)
    grouped = partial_counts.groupBy(
        *(col(name).cast("string").alias(name) for name in key_columns)
    )
    return grouped.agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))


def radix_argsort(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Stably sort the row indices in `order` by their key bytes, 16 bits at a time."""
    for digits in keys.view(">u2").T[::-1]:
        if (digits := digits.astype(np.uint16)).any():
            # NumPy's stable sort of 16-bit numbers is a counting sort.
            order = order.take(digits.take(order).argsort(kind="stable"))
    return order


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            *np.flatnonzero(np.diff(cumulative_bytes // _CHUNK_BYTES, prepend=-1)),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _count_terms_by_width(
    texts: list[bytes], groups: np.ndarray
) -> Iterator[_TermCounts]:
    """Yield partial term counts for each packed term width found in `texts`."""
    group_order = groups.argsort(kind="stable")
    texts, groups = [texts[row] for row in group_order], groups[group_order]
    normalised = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
    )
    boundaries = np.flatnonzero(np.diff(normalised != 0)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    row_offsets = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(row_offsets))

    width = 1
    while len(starts):
        fits_width = lengths <= width * _WORD_BYTES
        if len(selected := np.flatnonzero(fits_width)):
            words = _pack_terms(normalised, starts[selected], lengths[selected], width)
            order = _argsort_terms(words, np.arange(len(words)))
            words = words.take(order, axis=0)
            term_rows = rows[selected].take(order)
            run_starts = _run_starts(words, groups.take(term_rows))
            is_new_row = np.diff(term_rows, prepend=-1) != 0
            is_new_row[run_starts] = True
            n_docs = np.add.reduceat(is_new_row, run_starts, dtype=np.uint32)
            counts = np.diff(run_starts, append=len(words)).astype(np.uint32)
            yield _TermCounts(
                words[run_starts], groups[term_rows[run_starts]], counts, n_docs
            )
        longer = np.flatnonzero(~fits_width)
        starts = starts[longer]
        lengths = lengths[longer]
        rows = rows[longer]
        width = 2 * width


def _pack_terms(
    normalised: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Pack terms into zero-padded rows of `width` 64-bit words."""
    padded = np.pad(normalised, (0, (width + 1) * _WORD_BYTES))
    word_view = np.ndarray(len(padded) - _WORD_BYTES, "<u8", padded, strides=1)
    word_offsets = np.arange(width) * _WORD_BYTES
    masks = _PREFIX_MASKS.take(lengths[:, None] - word_offsets, mode="clip")
    return word_view[starts[:, None] + word_offsets] & masks


def _argsort_terms(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Stably sort the row indices in `order` by term."""
    if words.shape[1] <= _MAX_RADIX_WORDS:
        return radix_argsort(words, order)
    as_bytes = words.view(f"S{words.shape[1] * _WORD_BYTES}")[order, 0]
    return order[as_bytes.argsort(kind="stable")]


def _run_starts(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    key_changed = (groups[1:] != groups[:-1]) | (words[1:] != words[:-1]).any(axis=1)
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _merge_counts(partials: list[_TermCounts]) -> _TermCounts:
    words, groups, *counts = map(np.concatenate, zip(*partials))
    order = _argsort_terms(
        words, radix_argsort(groups[:, None], np.arange(len(groups)))
    )
    run_starts = _run_starts(words.take(order, axis=0), groups.take(order))
    sums = (
        np.add.reduceat(values.take(order), run_starts, dtype=np.int64)
        for values in counts
    )
    return _TermCounts(words[order[run_starts]], groups[order[run_starts]], *sums)


def _to_record_batch(
    partials: list[_TermCounts], keys: list[tuple], by: Sequence[str]
) -> pa.RecordBatch:
    merged = _merge_counts(partials)
    term_bytes = merged.words.view(np.uint8)
    offsets = np.cumsum(
        np.append(0, np.count_nonzero(term_bytes, axis=1)), dtype=np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(term_bytes[term_bytes != 0])]
    terms = pa.Array.from_buffers(pa.binary(), len(term_bytes), buffers)
    group_columns = (
        pa.array(values, pa.binary()).take(merged.groups) for values in zip(*keys)
    )
    columns = [*group_columns, terms, merged.counts, merged.n_docs]
    return pa.record_batch(columns, names=[*by, "term", "count", "n_docs"])

"""Multi-pattern byte string matching, based on Wu and Manber (1994).

A window the length of the shortest pattern slides over the text. A shift table maps the window's
suffix block to a safe skip distance. When the shift is zero, the suffix hash selects a bucket of
patterns, the prefix hash narrows it, and a byte comparison verifies the match. The text is split
into lanes whose windows advance together in vectorized operations.

Templated patterns all collide in one bucket, so buckets store only pattern lengths, and a hash of
that many bytes selects the pattern to compare. Patterns are possibly overlapping ranges of a shared
buffer, with about 40 bytes of overhead each regardless of length.
"""

from collections.abc import Iterator

import numpy as np

from formlearn.llm.tasks import expand_ranges

_LANE_BYTES = 256
_MAX_WINDOW_BYTES = 128
_WORD_BYTES = 8
_MAX_TABLE_BITS = 25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Patterns shorter than each threshold are searched separately so they don't limit every shift.
_LENGTH_CLASSES = (10, 24)
# Batch size for processing text offsets, candidates and candidate bytes.
_ITEMS_AT_ONCE = 2**21
# Mask n keeps the first n bytes of a little-endian word.
_PREFIX_MASKS = np.array([256**n - 1 for n in range(_WORD_BYTES + 1)], "<u8")


class WuManber:
    """Matcher for non-empty patterns, defined by their `starts` and `lengths` in `data`.

    Patterns are deduplicated. `representatives` maps each pattern to the index reported for it.
    """

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray):
        self._data = data + bytes(_WORD_BYTES)
        self._starts = starts.astype(np.int32)
        self._lengths = lengths.astype(np.int32)
        words = _sliding_uint64_view(self._data)
        hashes = _hashes(words, starts, lengths)
        self.representatives = self._first_equals(hashes)
        unique_ids = np.flatnonzero(self.representatives == np.arange(len(starts)))
        self._by_hash = unique_ids[hashes[unique_ids].argsort()].astype(np.int32)
        self._hashes = hashes[self._by_hash]
        length_classes = np.searchsorted(
            _LENGTH_CLASSES, lengths[unique_ids], side="right"
        )
        groups = (
            unique_ids[length_classes == class_id]
            for class_id in np.unique(length_classes)
        )
        self._tables = [
            _SearchTables(words, starts[ids], lengths[ids]) for ids in groups
        ]

    def find(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (offsets, pattern ids) for all matches, including overlapping ones."""
        words = _sliding_uint64_view(text + bytes(_WORD_BYTES))
        for tables in self._tables:
            for offsets, lengths in tables.candidates(words):
                for key_idx, table_idx in _lookup_in_batches(
                    self._hashes, _hashes(words, offsets, lengths)
                ):
                    pattern_ids = self._by_hash[table_idx]
                    is_match = self._equals(
                        pattern_ids, words, offsets[key_idx], lengths[key_idx]
                    )
                    yield offsets[key_idx[is_match]], pattern_ids[is_match]

    def _equals(
        self,
        pattern_ids: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compare patterns with ranges of a text, byte for byte."""
        is_equal = self._lengths[pattern_ids] == lengths
        indices = np.flatnonzero(is_equal)
        pattern_batches = _iter_range_words(
            _sliding_uint64_view(self._data),
            self._starts[pattern_ids[indices]],
            lengths[indices],
        )
        text_batches = _iter_range_words(words, starts[indices], lengths[indices])
        for (batch, range_offsets, _, pattern_words), (*_, text_words) in zip(
            pattern_batches, text_batches
        ):
            is_equal[indices[batch]] = np.logical_and.reduceat(
                pattern_words == text_words, range_offsets
            )
        return is_equal

    def _first_equals(self, hashes: np.ndarray) -> np.ndarray:
        """Map each pattern to the first with the same hash, or to itself if their bytes differ."""
        _, first_ids, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first_ids = first_ids[inverse].astype(np.int32)
        duplicate_ids = np.flatnonzero(first_ids != np.arange(len(first_ids)))
        ranges = (
            _sliding_uint64_view(self._data),
            self._starts[duplicate_ids],
            self._lengths[duplicate_ids],
        )
        collision_ids = duplicate_ids[~self._equals(first_ids[duplicate_ids], *ranges)]
        first_ids[collision_ids] = collision_ids
        return first_ids


class _SearchTables:
    """Shift table and hash buckets for the patterns in one length class."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.window = min(_MAX_WINDOW_BYTES, int(lengths.min()))
        self.block = min(_WORD_BYTES, self.window // 2 + 1)
        self.last_block = self.window - self.block
        n_blocks = len(starts) * (self.last_block + 1)
        self.n_bits = min(_MAX_TABLE_BITS, (16 * n_blocks).bit_length())

        self.shifts = np.full(2**self.n_bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._hash(words[starts + offset])] = self.last_block - offset
        keys = self._bucket_keys(words, starts)
        order = np.lexsort((lengths, keys))
        order = order[
            (np.diff(keys[order], prepend=-1) | np.diff(lengths[order], prepend=0)) != 0
        ]
        self.keys = keys[order]
        self.lengths = lengths[order].astype(np.int32)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches pairing each zero-shift offset with every pattern length in its bucket."""
        n_starts = len(words) - self.window + 1
        for start in range(0, n_starts, _ITEMS_AT_ONCE):
            zero_shift_offsets = self._stops(
                words, start, min(start + _ITEMS_AT_ONCE, n_starts)
            )
            for key_idx, table_idx in _lookup_in_batches(
                self.keys, self._bucket_keys(words, zero_shift_offsets)
            ):
                offsets = zero_shift_offsets[key_idx]
                lengths = self.lengths[table_idx]
                in_bounds = offsets + lengths <= len(words)
                yield offsets[in_bounds], lengths[in_bounds]

    def _stops(self, words: np.ndarray, start: int, end: int) -> np.ndarray:
        starts = np.arange(start, end, _LANE_BYTES)
        ends = np.minimum(starts + _LANE_BYTES, end)
        zero_shift_offsets = []
        while len(starts):
            shifts = self.shifts[self._hash(words[starts + self.last_block])]
            zero_shift_offsets.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            is_active = starts < ends
            starts, ends = starts[is_active], ends[is_active]
        return np.concatenate(zero_shift_offsets)

    def _hash(self, words: np.ndarray) -> np.ndarray:
        blocks = words & _PREFIX_MASKS[self.block]
        return (blocks * _HASH_MULTIPLIER >> 64 - self.n_bits).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffixes = self._hash(words[starts + self.last_block])
        prefixes = self._hash(words[starts])
        return suffixes << self.n_bits | prefixes


def _sliding_uint64_view(padded: bytes) -> np.ndarray:
    """Return a view whose element i is the little-endian uint64 at byte offset i."""
    return np.ndarray(len(padded) - _WORD_BYTES, "<u8", padded, strides=(1,))


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices whose total size, excluding the first item, is at most `_ITEMS_AT_ONCE`."""
    batch_ids = np.cumsum(sizes, dtype=np.int64) // _ITEMS_AT_ONCE
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def _lookup_in_batches(
    table: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (key indices, table indices) for all matches of `keys` in a sorted table."""
    starts = table.searchsorted(keys)
    key_idx = np.flatnonzero(table.take(starts, mode="clip") == keys)
    starts = starts[key_idx]
    ends = table.searchsorted(keys[key_idx], "right")
    for batch in _batch_slices(ends - starts):
        range_idx, table_idx = expand_ranges(starts[batch], ends[batch])
        yield key_idx[batch][range_idx], table_idx


def _iter_range_words(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple]:
    """Read byte ranges as 64-bit words, in batches.

    Yields the batch slice, the index of each range's first word, the bytes remaining in the range
    at each word, and the words with out-of-range bytes zeroed.
    """
    for batch in _batch_slices(lengths):
        n_words = (lengths[batch].astype(np.int64) - 1) // _WORD_BYTES + 1
        range_idx, word_idx = expand_ranges(np.zeros_like(n_words), n_words)
        remaining_bytes = lengths[batch][range_idx] - word_idx * _WORD_BYTES
        range_words = words[starts[batch][range_idx] + word_idx * _WORD_BYTES]
        yield batch, n_words.cumsum() - n_words, remaining_bytes, range_words & _PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )


def _hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for batch, range_offsets, remaining_bytes, mixed in _iter_range_words(
        words, starts, lengths
    ):
        for _ in range(2):
            mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER + remaining_bytes.view(
                np.uint64
            )
        hashes[batch] = np.add.reduceat(mixed ^ mixed >> 32, range_offsets)
    return hashes

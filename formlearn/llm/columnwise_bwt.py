"""Column-wise suffix array construction for a collection of short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). There is one row per suffix, in sorted order. Each row
stores the symbol preceding the suffix, which forms the Burrows-Wheeler transform (BWT), and the
length of the longest common prefix (LCP) with the previous row. Each round inserts one more suffix
per string during a sequential copy of the previous round's file. Symbol counts collected during the
copy give the next round's insert positions, so suffixes are never compared directly.

Columns are processed right to left. A string becomes active when its end is reached, and all
strings finish in the same round, so no byte value has to be reserved as a sentinel.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formlearn.sources.stores import FileSystemCache

_BLOCK_ROWS = 2**16
_N_SYMBOLS = 256
# Rows are packed as `LCP << 8 | symbol`, and sort keys as `symbol << 24 | row index in block`.
_SYMBOL_BITS = 8
_KEY_BITS = 24


class SuffixArray(NamedTuple):
    """Start offsets and LCPs of the sorted non-empty suffixes, which stop at string boundaries."""

    starts: np.ndarray
    common_prefixes: np.ndarray


class RoundFiles:
    """Sequential spill files for one task. Each round reads the previous file and writes a new one.

    Files go in a temporary subdirectory of `folder` that is deleted on exit. Output of at most
    `buffer_bytes` is kept in memory instead.
    """

    def __init__(self, folder: str, buffer_bytes: int):
        self._store, self._folder = FileSystemCache().locate(
            f"{folder}/formlearn-rounds-{uuid.uuid4().hex}"
        )
        self._buffer_bytes = buffer_bytes
        self._latest: pa.Buffer | str = pa.py_buffer(b"")

    def __enter__(self) -> "RoundFiles":
        self._store.create_dir(self._folder)
        return self

    def __exit__(self, *error) -> None:
        self._store.delete_dir(self._folder)

    def read(self) -> pa.NativeFile:
        """Open the latest round's output for reading."""
        if isinstance(self._latest, str):
            return self._store.open_input_stream(self._latest)
        return pa.BufferReader(self._latest)

    @contextmanager
    def write(self, n_bytes: int) -> Iterator[pa.NativeFile]:
        """Yield an output stream whose contents replace the previous round's output on exit."""
        path = (
            f"{self._folder}/{uuid.uuid4().hex}"
            if n_bytes > self._buffer_bytes
            else None
        )
        with (
            self._store.open_output_stream(path) if path else pa.BufferOutputStream()
        ) as sink:
            yield sink
        if isinstance(self._latest, str):
            self._store.delete_file(self._latest)
        self._latest = path or sink.getvalue()


def suffix_array(
    text: bytes, lengths: np.ndarray, depth: int, files: RoundFiles
) -> SuffixArray:
    """Build the suffix array of the strings concatenated in `text`. Requires at least one string.

    LCP values are capped at `depth` bytes.
    """
    symbols = np.frombuffer(text, np.uint8)
    offsets = np.cumsum(lengths) - lengths
    row_dtype = np.min_scalar_type(depth << _SYMBOL_BITS)
    counts = np.zeros(_N_SYMBOLS, np.int64)
    suffixes = lcps = _Placed(np.empty(0, np.int64), np.empty(0, np.int64))
    n_strings = 0
    for column in range(lengths.max(), -1, -1):
        # Empty suffixes sort first, so newly active strings shift all other rows down.
        new_string_ids = np.flatnonzero(lengths == column)
        empty_rows = np.arange(n_strings, n_strings + len(new_string_ids))
        n_strings += len(new_string_ids)
        string_ids = np.concatenate([new_string_ids, suffixes.values])
        rows = np.concatenate([empty_rows, suffixes.rows + n_strings])
        inserts = _Placed(rows, symbols[offsets[string_ids] + column - 1])
        counts += np.bincount(inserts.values, minlength=_N_SYMBOLS)

        scanner = _RoundScanner(counts, depth)
        lcp_updates = _Placed(lcps.rows + n_strings, lcps.values)
        for start, block in _rewrite_blocks(
            files, int(counts.sum()), row_dtype, inserts, lcp_updates
        ):
            scanner.add(block, _Placed(rows, string_ids).within(start, len(block)))
        suffixes = _Placed.merged(scanner.suffixes)
        lcps = _Placed.merged(scanner.prefixes)

    with files.read() as source:
        packed_rows = np.frombuffer(source.read(), row_dtype)
    starts = _starts(packed_rows.astype(np.uint8), _Placed(rows, offsets[string_ids]))
    return SuffixArray(starts, packed_rows[n_strings:] >> _SYMBOL_BITS)


class _Placed(NamedTuple):
    """A sparse vector, stored as row indices and their values."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def merged(cls, parts: list["_Placed"]) -> "_Placed":
        rows, values = map(np.concatenate, zip(*parts))
        order = rows.argsort()
        return cls(rows[order], values[order])

    def within(self, start: int, n_rows: int) -> "_Placed":
        """Return the entries in a block, with block-relative indices. `rows` must be sorted."""
        block_slice = slice(*self.rows.searchsorted([start, start + n_rows]))
        return _Placed(self.rows[block_slice] - start, self.values[block_slice])


def _rewrite_blocks(
    files: RoundFiles,
    n_rows: int,
    row_dtype: np.dtype,
    inserts: _Placed,
    lcp_updates: _Placed,
) -> Iterator[tuple[int, np.ndarray]]:
    """Copy the rows, applying inserts and LCP updates, and yield each block with its start row."""
    with files.write(n_rows * row_dtype.itemsize) as sink, files.read() as source:
        for start in range(0, n_rows, _BLOCK_ROWS):
            size = min(_BLOCK_ROWS, n_rows - start)
            inserted, updated = inserts.within(start, size), lcp_updates.within(
                start, size
            )
            existing = source.read((size - len(inserted.rows)) * row_dtype.itemsize)
            block, is_existing = np.empty(size, row_dtype), np.ones(size, bool)
            is_existing[inserted.rows] = False
            block[is_existing] = np.frombuffer(existing, row_dtype)
            block[inserted.rows] = inserted.values
            symbols = block[updated.rows].astype(np.uint8)
            block[updated.rows] = updated.values << _SYMBOL_BITS | symbols
            sink.write(block)
            yield start, block


class _RoundScanner:
    """Scans a round's blocks in order for the next round's `suffixes` and LCP updates (`prefixes`).

    Prepending each row's symbol to its suffix preserves the order of rows with the same symbol
    (LF mapping). Consecutive occurrences of a symbol become adjacent rows, and their LCP is one
    plus the minimum LCP over the range between them.
    """

    def __init__(self, symbol_counts: np.ndarray, depth: int):
        self.suffixes: list[_Placed] = []
        self.prefixes: list[_Placed] = []
        self._depth = depth
        self._next_row = np.cumsum(symbol_counts) - symbol_counts
        # Minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
        self._least_since = np.full(_N_SYMBOLS, -1)
        self._numbers = np.arange(
            min(symbol_counts.sum(), _BLOCK_ROWS), dtype=np.uint32
        )

    def add(self, block: np.ndarray, inserted: _Placed) -> None:
        """Process a block, given the rows and string ids of the suffixes just inserted into it."""
        keys = block.astype(np.uint32)
        keys <<= _KEY_BITS
        keys |= self._numbers[: len(block)]
        inserted_keys = keys[inserted.rows]
        keys.sort()
        starts = keys.searchsorted(np.arange(_N_SYMBOLS, dtype=np.uint32) << _KEY_BITS)
        ends = np.append(starts[1:], len(keys))
        is_present = starts < ends
        offsets = self._next_row - starts
        self._next_row += ends - starts

        ranks = keys.searchsorted(inserted_keys)
        self.suffixes.append(
            _Placed(ranks + offsets[inserted_keys >> _KEY_BITS], inserted.values)
        )

        # An insert also changes the LCP of the next row, which may start a later block.
        needs_update = np.zeros(len(keys) + 1, bool)
        needs_update[ranks] = needs_update[ranks + 1] = needs_update[starts] = True
        update_idx = np.flatnonzero(needs_update[:-1])
        symbols = keys[update_idx] >> _KEY_BITS
        is_first = update_idx == starts[symbols]
        range_starts, range_ends, tail_starts = (
            keys[idx] % 2**_KEY_BITS + 1
            for idx in (update_idx - 1, update_idx, ends[is_present] - 1)
        )
        min_lcp = _range_min_lcp(block, np.where(is_first, 0, range_starts), range_ends)
        min_lcp[is_first] = np.minimum(min_lcp[is_first], self._least_since[is_present])
        self.prefixes.append(
            _Placed(update_idx + offsets[symbols], np.minimum(min_lcp + 1, self._depth))
        )

        self._least_since = np.minimum(self._least_since, block.min() >> _SYMBOL_BITS)
        self._least_since[is_present] = _range_min_lcp(
            block, tail_starts, np.full_like(tail_starts, len(block))
        )


def _range_min_lcp(
    block: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each row range. Only a range at the block's end may be empty."""
    padded = np.append(block, block.dtype.type(np.iinfo(block.dtype).max))
    # Sort descending so that `reduceat` does not scan the gaps between ranges.
    order = starts.argsort()[::-1]
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    min_lcp = np.empty(len(order), np.int64)
    min_lcp[order] = np.minimum.reduceat(padded, bounds)[::2] >> _SYMBOL_BITS
    return min_lcp


def _starts(bwt: np.ndarray, string_starts: _Placed) -> np.ndarray:
    """Invert the BWT, traversing each string to recover the start offset of every suffix."""
    rows, offsets = string_starts
    n_strings = len(rows)
    symbols = bwt.astype(np.uint16)
    symbols[rows] = _N_SYMBOLS
    inverse_lf = symbols.argsort(kind="stable")
    starts = np.empty(len(bwt) - n_strings, np.int64)
    while (is_active := rows >= n_strings).any():
        ranks = rows[is_active] - n_strings
        offsets = offsets[is_active]
        starts[ranks] = offsets
        rows, offsets = inverse_lf[ranks], offsets + 1
    return starts

"""Split texts into short pieces so that identical byte windows get the same key.

A window's anchor is its minimum n-gram hash (its minimizer; Roberts et al., 2004), so it depends
only on the window's bytes. A piece is a run of windows anchored on the same n-gram occurrence.
Every window belongs to exactly one piece, and no piece contains two identical windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PASSAGE_KEY = ["doc", "offset"]
DIGEST_COLUMNS = ["digest_high", "digest_low"]
MIN_GRAM_BYTES = 8

_FIELDS = ["start", "end", "reach", "copies", "anchor", *DIGEST_COLUMNS]
_WINDOWS_PER_CHUNK = 2**16
_BATCH_PIECES = 50_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut_pieces(passages: DataFrame, window: int, gram: int) -> DataFrame:
    """Split each passage's `text` into pieces.

    A passage starts at `offset` in its `doc`, and `copies` is its occurrence count. Each output row
    has the passage key, the piece's `start` and `end` within the passage, its `anchor` and a
    128-bit digest. Consecutive identical pieces, as in periodic text, are merged into one row with
    their `copies` summed; `reach` is the end offset of the last one.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, buffer, n_pieces = [], [], 0
            for i, (text, copies) in enumerate(
                zip(batch["text"], batch["copies"].to_pylist())
            ):
                for pieces in _pieces(text.as_py(), copies, window, gram):
                    row_indices.append(i)
                    buffer.append(pieces)
                    n_pieces += len(pieces)
                    if n_pieces >= _BATCH_PIECES:
                        yield _to_record_batch(batch, row_indices, buffer)
                        row_indices, buffer, n_pieces = [], [], 0
            if buffer:
                yield _to_record_batch(batch, row_indices, buffer)

    schema = StructType([passages.schema[name] for name in PASSAGE_KEY]).toNullable()
    for name in _FIELDS:
        schema.add(name, "long")
    return passages.mapInArrow(split_batches, schema)


def _pieces(text: bytes, copies: int, window: int, gram: int) -> Iterator[np.ndarray]:
    """Yield matrices with one row of `_FIELDS` per piece. Long texts are processed in chunks."""
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _gram_hashes(
            text[offset : offset + _WINDOWS_PER_CHUNK + window - 1], gram
        )
        anchors = hashes
        for step in _doubling_steps(1, window - gram + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        is_piece_start = anchors == hashes[window - gram :]
        is_piece_start[0] = True
        is_piece_start[1:] |= anchors[1:] != anchors[:-1]

        local_starts = np.flatnonzero(is_piece_start)
        starts = local_starts + offset
        ends = np.append(starts[1:], offset + len(anchors)) + (window - 1)
        slices = map(slice, starts.tolist(), ends.tolist())
        digests = b"".join(map(xxhash.xxh3_128_digest, map(text.__getitem__, slices)))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        digest_changed = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        run_bounds = np.flatnonzero(np.concatenate([[True], digest_changed, [True]]))
        run_starts = run_bounds[:-1]
        run_ends = run_bounds[1:]
        fields = [
            starts[run_starts],
            ends[run_starts],
            ends[run_ends - 1],
            (run_ends - run_starts) * copies,
        ]
        yield np.array(
            [
                *fields,
                anchors[local_starts[run_starts]],
                high[run_starts],
                low[run_starts],
            ]
        ).T


def _gram_hashes(text: bytes, gram: int) -> np.ndarray:
    """Hash every n-gram of `gram` bytes by combining hashes of progressively longer substrings."""
    words = np.ndarray(len(text) - MIN_GRAM_BYTES + 1, "<u8", text, strides=1)
    hashes = words * _HASH_MULTIPLIER
    for step in _doubling_steps(MIN_GRAM_BYTES, gram):
        left = hashes[:-step]
        hashes = (left ^ left >> 29) * _HASH_MULTIPLIER + hashes[step:]
    return hashes.view(np.int64)


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow `width` to `target` by merging overlapping or adjacent ranges."""
    while width < target:
        step = min(width, target - width)
        yield step
        width += step


def _to_record_batch(
    passages: pa.RecordBatch, row_indices: list[int], pieces: list[np.ndarray]
) -> pa.RecordBatch:
    keys = passages.select(PASSAGE_KEY).take(
        np.repeat(row_indices, list(map(len, pieces)))
    )
    fields = np.ascontiguousarray(np.concatenate(pieces).T)
    return pa.record_batch([*keys.columns, *fields], names=[*PASSAGE_KEY, *_FIELDS])

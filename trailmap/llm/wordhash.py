"""Hashes of the words of many texts at once, with numpy over Arrow's own buffers.

A word is a longest run of bytes other than space and \\t \\n \\v \\f \\r. Equal
words get equal 64-bit hashes in every process; two different words share one
with a chance of about 2**-64, so hashes stand for words in all comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTE = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTE, np.frombuffer(b" \t\n\v\f\r", np.uint8))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POWERS = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(_BYTE.astype(np.uint64), 7)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers up to n and those of its inverse; kept for blocks of usual size."""
    size = max(BLOCK_BYTES, n) + 1
    if size not in _POWERS:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > BLOCK_BYTES + 1:
            return made[0], made[1]
        _POWERS[size] = (made[0], made[1])
    return _POWERS[size]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, row after the last, bytes, row offsets).

    A run holds about ``block_bytes`` bytes, or one longer text. Null counts as
    empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, where, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the index of its first word (and the total).

    ``between`` tells for each of the 256 bytes whether it separates words.
    """
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of each word's bytes, with A-Z lower-cased if ``fold_case``."""
    powers, inverse = _powers(len(data))
    codes = _CODE[_LOWER] if fold_case else _CODE
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` successive words; runs may cross texts."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(out)


def sorted_pairs(row: np.ndarray, value: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays in order of row, then value."""
    order = np.argsort(value)
    small = row[order].astype(np.uint16 if n_rows < 1 << 16 else np.int64)
    order = order[np.argsort(small, kind="stable")]
    return row[order], value[order]


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: (text index, hash), sorted by both.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    runs = window_hashes(words, width)
    whole = row[: len(runs)] == row[width - 1 :] if len(runs) else np.zeros(0, bool)
    rows, hashes = [row[: len(runs)][whole]], [runs[whole]]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            at = bounds[short]
            value = np.full(len(short), size, np.uint64)
            for i in range(size):
                value = value * np.uint64(0xD6E8FEB86659FD93) + words[at + i]
            rows.append(short)
            hashes.append(mix(value))
    row, value = np.concatenate(rows), np.concatenate(hashes)
    row, value = sorted_pairs(row, value, len(counts))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every text of a column, as :func:`shingles` gives them."""
    rows, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, offsets in text_blocks(column):
        starts, ends, bounds = word_spans(data, offsets)
        row, value = shingles(word_hashes(data, starts, ends), bounds, width)
        rows.append(row + first)
        values.append(value)
    return np.concatenate(rows), np.concatenate(values)


def slices_by_size(batch: pa.RecordBatch, columns: list[int], slice_bytes: int = 8 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about ``slice_bytes`` bytes, or one row."""
    size = np.zeros(batch.num_rows, np.int64)
    for i in columns:
        size += pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, first = np.concatenate([[0], np.cumsum(size)]), 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(total, total[first] + slice_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last

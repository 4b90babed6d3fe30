"""Words and hashes of whole Arrow text columns, as NumPy arrays.

A word is a run of bytes other than space and the controls tab to carriage return;
in UTF-8 those bytes never occur inside another character. Hashes have 64 bits. They
are computed for all words of a batch at once from running polynomial sums, so no
Python code runs per word. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Text bytes handled at once; a longer document is still handled whole.
PIECE_BYTES = 4 << 20

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``PIECE_BYTES`` of text each, at least one row."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, and where each row starts and the last one ends."""
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each row's offsets."""
    running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(running[offsets])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a text column.

    ``hash``, ``start`` and ``end`` hold one value per word (byte positions in the
    joined text); the words of row r are those from ``first[r]`` to ``first[r + 1]``.
    With ``fold``, letters A to Z hash like a to z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: bool = False):
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        at = 0
        while at < len(data):
            end = _cut(data, at)
            parts.append(_chunk_words(data, at, end, offsets, _FOLDED if fold else _BYTES))
            at = end
        self.hash, self.start, self.end = (np.concatenate(x) for x in zip(*parts))
        self.first = np.searchsorted(self.start, offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and how many each row has.

        The runs of row r begin at ``first[r]`` of the hashes. A row with fewer words
        counts as one run of all its words; a row without words has none.
        """
        size = np.diff(self.first)
        runs = np.zeros(len(self.hash), np.uint64)
        if len(runs) >= width:
            runs[:len(runs) - width + 1] = self._runs(np.arange(len(runs) - width + 1), width)
        for short in range(1, width):
            starts = self.first[:-1][size == short]
            runs[starts] = self._runs(starts, short)
        return runs, np.where(size >= width, size - width + 1, np.minimum(size, 1))

    def _runs(self, starts: np.ndarray, width: int) -> np.ndarray:
        total = np.full(len(starts), width, np.uint64)
        for k in range(width):
            total = total * _STEP + self.hash[starts + k]
        return mix(total)


def _cut(data: np.ndarray, at: int) -> int:
    """End of the chunk from ``at``, placed after a space so that no word is split."""
    end = at + _CHUNK
    if end >= len(data):
        return len(data)
    spaces = np.flatnonzero(SPACE[data[at:end]])
    if len(spaces):
        return at + int(spaces[-1]) + 1
    while end < len(data):
        spaces = np.flatnonzero(SPACE[data[end:end + _CHUNK]])
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += _CHUNK
    return len(data)


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers.get(base, ())) < size:
        table = np.full(max(size, _CHUNK + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def _chunk_words(data, at, end, offsets, values):
    part = data[at:end]
    inside = ~SPACE[part]
    joined = inside[1:] & inside[:-1]
    breaks = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end)]
    joined[breaks - at - 1] = False
    starts, ends = inside.copy(), inside
    starts[1:] &= ~joined
    ends[:-1] &= ~joined
    start, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values[part] * _power_table(_BASE, len(part))[:len(part)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(part))
    return mix((sums[stop] - sums[start]) * inverse[start]), start + at, stop + at

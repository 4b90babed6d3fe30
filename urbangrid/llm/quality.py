"""Quality rules for documents: word counts, repetition and compression bands.

Text that repeats itself compresses too well, and noise such as encoded data hardly at
all. The zstandard ratio (compressed by plain bytes) of natural text lies between these
and falls with length, so each length has its own band. Ratios are taken over the whole
document and over fixed chunks, which shows a repetitive stretch inside a long document
that looks normal as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.llm.text import SPACE, Words, per_row, pieces, text_bytes

SYMBOLS = b"#*$%&|<>"
BLANK = b" \t\n\v\f\r"
WINDOW_WORDS = 8

COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "ratio": "double", "n_chunks": "long", "n_odd_chunks": "long",
    "base_failed": "boolean", "kept": "boolean",
}


@dataclass(frozen=True)
class Limits:
    """Limits of the rules.

    ``bands`` holds (least text bytes, lowest ratio, highest ratio) in ascending order;
    the last band that a length reaches applies. ``chunk_band`` applies to each whole
    chunk of ``chunk_bytes``, the last of which ends with the text and may overlap the one
    before, and ``odd_chunk_share`` is the largest share of chunks that may lie outside it.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.25, 1.30), (256, 0.25, 1.00), (1024, 0.22, 0.85),
        (4096, 0.20, 0.75), (16384, 0.18, 0.70))
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (0.15, 0.75)
    odd_chunk_share: float = 0.2


def quality_report(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``doc_id`` and the measures and verdict of ``COLUMNS`` for each row of ``docs``.

    ``n_repeat_words`` counts the words inside windows of eight words that occur more
    than once in the text. ``base_failed`` marks texts that are too short or repeat too
    many words; ``kept`` also needs the compression bands. Null and empty texts have no
    words and fail. Repeated rows are judged one by one; other columns are ignored.
    """
    fields = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                measures = _measure(piece.column("text"), limits)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *measures], ["doc_id", *COLUMNS])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        report, f"doc_id {kind}, {fields}")


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield piece.filter(_measure(piece.column("text"), limits)[-1])

    return docs.mapInArrow(keep, docs.schema)


def _measure(column: pa.Array, limits: Limits) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    words = Words(data, offsets)
    n_words = np.diff(words.first)
    characters = per_row(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols = per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)
    repeated = _repeated_words(words)
    base_failed = (n_words < limits.min_words) | (
        100 * repeated > limits.max_repeat_percent * n_words)
    packer = zstandard.ZstdCompressor(level=3)
    texts = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
    lines = np.array([_repeated_lines(text) for text in texts], np.int64)
    packed = [_compression(packer, text, limits) for text in texts]
    kept = ~base_failed & np.array([good for *_, good in packed], bool)
    return [pa.array(n_words), pa.array(characters), pa.array(symbols), pa.array(lines),
            pa.array(repeated), pa.array([x[0] for x in packed], pa.float64()),
            pa.array([x[1] for x in packed], pa.int64()),
            pa.array([x[2] for x in packed], pa.int64()), pa.array(base_failed), pa.array(kept)]


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each row that lie in a window found more than once in the row."""
    runs, size = words.shingles(WINDOW_WORDS)
    found = np.zeros(len(size), np.int64)
    for row in np.flatnonzero(size > 1):
        own = runs[words.first[row]:words.first[row] + size[row]]
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            edges = np.zeros(len(own) + WINDOW_WORDS, np.int64)
            twice = np.zeros(len(own), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            edges[:len(own)] += twice
            edges[WINDOW_WORDS:] -= twice
            found[row] = np.count_nonzero(np.cumsum(edges))
    return found


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def _compression(packer: zstandard.ZstdCompressor, text: bytes,
                 limits: Limits) -> tuple[float | None, int, int, bool]:
    """Whole ratio, number of whole chunks, how many are out of band, and the verdict."""
    if not text:
        return None, 0, 0, False
    ratio = len(packer.compress(text)) / len(text)
    low, high = next((low, high) for least, low, high in reversed(limits.bands)
                     if len(text) >= least)
    step = limits.chunk_bytes
    starts = list(range(0, len(text) - step + 1, step))
    if starts and len(text) % step:
        starts.append(len(text) - step)
    chunks = [len(packer.compress(text[at:at + step])) / step for at in starts]
    odd = sum(not limits.chunk_band[0] <= x <= limits.chunk_band[1] for x in chunks)
    good = low <= ratio <= high and odd <= limits.odd_chunk_share * len(chunks)
    return ratio, len(chunks), odd, good

"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than the model sees.
Here each document is encoded once. The tokens' byte lengths give their spans in the
text, and each token is joined to the section whose interval holds its first byte. A
token that crosses a boundary therefore counts for the section in which it starts, and
the sections' counts always add up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.llm.text import pieces, text_bytes

#: How text is cut before byte pairs are merged, as byte-level vocabularies expect.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Blank characters of the split pattern. Its look ahead fails on a million of them in a row.
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")
LONG_RUN = 100_000


def encode(encoding: tiktoken.Encoding, ranks: dict[bytes, int], text: str,
           long_run: int = LONG_RUN) -> np.ndarray:
    """The tokens of a whole text, which may hold runs of blanks of any length.

    The split pattern takes a run as one piece, without its last blank if other text
    follows. Long runs are cut out by that rule and encoded as the pieces that they are.
    """
    cuts = []
    if len(text) >= long_run:
        cuts = [(run.start(), run.end() - (run.end() < len(text)))
                for run in BLANKS.finditer(text) if run.end() - run.start() >= long_run]
    tokens, at = [], 0
    for start, end in cuts:
        whole = tiktoken.Encoding("piece", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        tokens += [encoding.encode_to_numpy(text[at:start], disallowed_special=()),
                   whole.encode_to_numpy(text[start:end], disallowed_special=())]
        at = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks of a byte-pair vocabulary file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encoder(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a vocabulary, and the byte length of each of its tokens."""
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={}), lengths


def section_token_counts(docs: DataFrame, ranks: dict[bytes, int],
                         separator: str = "\n") -> DataFrame:
    """``doc_id, n_tokens, sections`` for each row of ``docs``.

    ``sections`` is an array of ``start, end, n_tokens``: character positions in the text,
    ``end`` exclusive, and the tokens that start between them. A section ends after each
    ``separator``, so the sections cover the whole text. Null and empty texts have no
    sections and no tokens. Repeated rows are counted one by one; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    mark = separator.encode()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = encoder(shared.value)
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield _count_piece(
                    piece, mark, lambda text: encode(encoding, shared.value, text), lengths)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        count, f"doc_id {kind}, n_tokens long, "
               "sections array<struct<start: long, end: long, n_tokens: long>>")


def _count_piece(piece: pa.RecordBatch, mark: bytes, encode_text: Callable[[str], np.ndarray],
                 lengths: np.ndarray) -> pa.RecordBatch:
    data, offsets = text_bytes(piece.column("text"))
    total, starts, ends, counts = [], [], [], []
    for at, stop in zip(offsets, offsets[1:]):
        own = data[at:stop]
        text = own.tobytes()
        tokens = encode_text(text.decode())
        edges = _section_edges(text, mark)
        places = np.cumsum(lengths[tokens]) - lengths[tokens]
        characters = np.concatenate(([0], np.cumsum((own & 0xC0) != 0x80)))[edges]
        total.append(len(tokens))
        starts.append(characters[:-1])
        ends.append(characters[1:])
        counts.append(np.diff(np.searchsorted(places, edges)))
    rows = np.concatenate(([0], np.cumsum([len(x) for x in counts]))).astype(np.int32)
    fields = [pa.array(np.concatenate(x).astype(np.int64)) for x in (starts, ends, counts)]
    sections = pa.ListArray.from_arrays(
        pa.array(rows), pa.StructArray.from_arrays(fields, ["start", "end", "n_tokens"]))
    return pa.RecordBatch.from_arrays(
        [piece.column("doc_id"), pa.array(total, pa.int64()), sections],
        ["doc_id", "n_tokens", "sections"])


def _section_edges(text: bytes, mark: bytes) -> np.ndarray:
    """Byte positions at which sections begin, and the end of the text."""
    edges, at = [0], text.find(mark)
    while at >= 0:
        edges.append(at + len(mark))
        at = text.find(mark, at + len(mark))
    if edges[-1] < len(text):
        edges.append(len(text))
    return np.array(edges, np.int64)

"""Fill-in-the-middle training text: a document cut in three and reordered.

One match of ``(unit)*`` over the whole text keeps the end of every repetition, so the
number of units and both cut offsets come from a single call. Marks name the parts, and
``restore_text`` puts them back in order exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.llm.text import pieces

LINES = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Marks:
    """Strings put before the parts. No mark may begin with the end of another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if not all(marks) or len(set(marks)) < 3 or any(
                (a != b and a in b) or any(b.startswith(a[k:]) for k in range(1, len(a)))
                for a in marks for b in marks):
            raise ValueError(f"the marks {marks} can't be told apart")


def fill_in_middle(docs: DataFrame, unit: str = LINES, seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50, marks: Marks = Marks()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``docs``.

    The text is cut between units (``n`` of them, by default lines) at two places drawn
    from ``seed`` and the id, so every run gives the same result. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, where ``output`` is the
    text itself and the lengths are null. ``percent`` of the documents are reordered, of
    these ``suffix_first_percent`` as ``spm``.

    A text stays plain if it is null (like empty), empty, holds a mark, or isn't made of
    units throughout (``n`` is then 0). Repeated rows give equal results, a null id counts
    as an empty one, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    units = regex.compile(f"({unit})*")

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = [_reorder(text or "", key, units, seed, percent, suffix_first_percent,
                                 marks) for key, text in zip(piece.column("key").to_pylist(),
                                                             piece.column("text").to_pylist())]
                columns = [pa.array(values, type_) for values, type_ in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *columns],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    return docs.select("doc_id", key, F.col("text").cast("string")).mapInArrow(
        reorder, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                 "output string")


def _reorder(text: str, key: str, units: regex.Pattern, seed: int, percent: int,
             suffix_first_percent: int, marks: Marks) -> tuple:
    found = units.fullmatch(text)
    ends = found.ends(1) if found else []
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    draws = [int.from_bytes(digest[at:at + 4]) for at in (0, 4, 8, 12)]
    if not ends or draws[2] % 100 >= percent or any(
            mark in text for mark in (marks.prefix, marks.suffix, marks.middle)):
        return len(ends), "plain", None, None, text
    first, second = (([0] + ends)[k] for k in sorted(x % (len(ends) + 1) for x in draws[:2]))
    prefix = marks.prefix + text[:first]
    suffix = marks.suffix + text[second:]
    middle = marks.middle + text[first:second]
    if draws[3] % 100 < suffix_first_percent:
        return len(ends), "spm", first, second - first, suffix + prefix + middle
    return len(ends), "psm", first, second - first, prefix + suffix + middle


def restore_text(form: Column, output: Column, marks: Marks = Marks()) -> Column:
    """The original text of a row of ``fill_in_middle``."""
    def between(before: str, after: str) -> Column:
        return F.substring_index(F.substring_index(output, before, -1), after, 1)

    middle = F.substring_index(output, marks.middle, -1)
    return F.when(form == "psm", F.concat(between(marks.prefix, marks.suffix), middle,
                                          between(marks.suffix, marks.middle))).when(
        form == "spm", F.concat(between(marks.prefix, marks.middle), middle,
                                between(marks.suffix, marks.prefix))).otherwise(output)

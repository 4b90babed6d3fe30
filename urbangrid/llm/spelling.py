"""Spelling variants: rare words one edit away from a much more frequent one.

Comparing every word with all others is out of the question, and so is listing all words
one edit away, as the alphabet is large. Letters are therefore hashed to a few symbols,
with the most frequent letters kept apart. The one-edit neighbourhood of such a reduced word is small enough to list in full, and it
meets the reduced form of every word that is one edit away. Those pairs are then checked on
the original spelling.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.llm.text import mix
from urbangrid.operators.layout import materialize, materialize_columns
from urbangrid.session import checkpoint_root

#: Latin letters, with those of the Latin-1 block.
LETTERS = r"A-Za-zÀ-ÿ"
#: Neighbours built and sent at once.
ROWS = 1 << 20
#: Largest bitmap of reduced words, in bits to the power of two (64 MB).
MAX_BITS = 29

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def words_of(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, word``: every run of at least ``min_length`` letters, A to Z lower-cased.

    Null and empty texts have no words.
    """
    found = F.explode(F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"([{LETTERS}]{{{min_length},}})"), F.lit(1)))
    word = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", found.alias("word")).select("doc_id", word.alias("word"))


def spelling_forms(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                   symbols: int = 16) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each distinct ``word`` of the rows.

    Words with fewer than ``min_length`` characters or ``min_count`` rows are left out, as
    are nulls. ``n_near`` counts the other words that one inserted, deleted or replaced
    character away. ``form`` is the most frequent of them (of equals the first in character
    order) if it is at least ``ratio`` times as frequent as the word, ``form_n`` its count.
    ``root`` is where following the forms ends, the word itself without one. Other columns
    are ignored, and an empty table gives no rows.

    ``symbols`` is the size of the reduced alphabet: more symbols mean longer
    neighbourhoods but fewer pairs to check, with the same result.
    """
    checkpoint_root(words.sparkSession)
    counts = materialize_columns(
        words.where(F.length("word") >= min_length).groupBy("word").agg(
            F.count("*").alias("n")).where(F.col("n") >= min_count).withColumn(
            "id", F.xxhash64("word")))
    near = _near_words(counts, symbols)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    found = materialize(near.groupBy("id", "word", "n").agg(
        F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", *[F.when(-F.col("best.rank") >= ratio * F.col("n"), value).alias(name)
                            for name, value in (("form", F.col("best.near")),
                                                ("form_n", -F.col("best.rank")))]))
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return counts.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form",
        "form_n", F.coalesce("root", "word").alias("root"))


def _near_words(counts: DataFrame, symbols: int) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of words one edit apart, in both directions.

    The rows are dealt by ``id``, which the caller's grouping by word can use.
    """
    table = _letter_symbols(counts, symbols)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, symbols):
                key = mix(_Reduced(part.column("word"), table).total)
                yield pa.RecordBatch.from_arrays(
                    [part.column("word"), part.column("n"), pa.array(key.view(np.int64))],
                    ["near", "near_n", "key"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, symbols):
                ids = part.column("id").to_numpy()
                for word, key in _Reduced(part.column("word"), table).neighbours():
                    key = mix(key)
                    held = _holds(present.value, key)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[word[held]]), pa.array(key[held].view(np.int64))],
                        ["id", "key"])

    own = counts.mapInArrow(keys, "near string, near_n long, key long")
    present = counts.sparkSession.sparkContext.broadcast(_bitmap(own, counts.count()))
    # Only the id of the asking word goes through this join, as a long word has many rows.
    pairs = counts.select("id", "word").mapInArrow(neighbours, "id long, key long").join(
        own, "key").drop("key")
    return pairs.join(counts, "id").where(F.levenshtein("word", "near", 1) == 1)


def _letter_symbols(counts: DataFrame, symbols: int) -> np.ndarray:
    """The symbol, from 1, of every code point.

    The few thousand most frequent characters are dealt out in turn, there and back, so that
    each symbol gets about the same share of the letters; the rest are hashed.
    """
    letters = counts.select(F.explode(F.split("word", "")).alias("letter")).groupBy(
        "letter").count().orderBy(F.desc("count"), "letter").limit(4096).collect()
    table = mix(np.arange(0x110000, dtype=np.uint64)) % np.uint64(symbols) + np.uint64(1)
    for rank, (letter, _) in enumerate(x for x in letters if x.letter):
        turn, place = divmod(rank, symbols)
        table[ord(letter)] = symbols - place if turn % 2 else place + 1
    return table.astype(np.uint16)


def _bitmap(own: DataFrame, words: int) -> np.ndarray:
    """Which keys occur, by their low bits, with 16 bits for each word while they fit.

    Neighbours that no word reduces to are dropped before the shuffle. A crowded bitmap
    only lets more of them through.
    """
    bits = min(max((16 * words).bit_length(), 15), MAX_BITS)
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    blocks = own.groupBy((F.bitmap_bucket_number(place) - 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held")).collect()
    found = np.zeros((1 << bits) // 32768 * 4096, np.uint8)
    for block, held in blocks:
        found[block * 4096:(block + 1) * 4096] = np.frombuffer(held, np.uint8)
    return found


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _slices(batch: pa.RecordBatch, symbols: int) -> Iterator[pa.RecordBatch]:
    """Slices whose neighbourhoods have about ``ROWS`` rows, at least one word each."""
    ends = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy()) * 2 * symbols
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + ROWS, "right")))
        yield batch.slice(at, end - at)
        at = end


class _Reduced:
    """Words over the reduced alphabet, each with the sum of symbol times base^place.

    An edit changes that sum by a term that depends only on the symbols before the edit,
    so a neighbour's sum takes constant time, whatever the word's length.
    """

    def __init__(self, words: pa.Array, table: np.ndarray):
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        size = pc.utf8_length(words).to_numpy().astype(np.int64)
        first = np.concatenate(([0], np.cumsum(size)))
        self.symbols = int(table.max())
        self.word = np.repeat(np.arange(len(size)), size)
        self.symbol = table[points].astype(np.uint64)
        powers = np.full(int(size.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        place = np.arange(len(points)) - first[self.word]
        self.power, self.end_power = powers[place], powers[size]
        sums = np.concatenate((np.zeros(1, np.uint64),
                               np.cumsum(self.symbol * self.power, dtype=np.uint64)))
        self.before = sums[:-1] - sums[first[self.word]]
        self.total = sums[first[1:]] - sums[first[:-1]]
        # In a run of equal symbols, deleting any of them gives the same word, and so does
        # inserting one more anywhere in the run: only the run's start counts.
        self.previous = np.concatenate((np.zeros(1, np.uint64), self.symbol[:-1]))[:len(points)]
        self.previous[place == 0] = 0

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and sums of the words themselves and of each distinct neighbour."""
        every = np.arange(len(self.total))
        yield every, self.total
        total = self.total[self.word]
        after = total - self.before
        starts = self.symbol != self.previous
        yield self.word[starts], (self.before + (after - self.symbol * self.power)
                                  * _INVERSE)[starts]
        last = np.zeros(len(every), np.uint64)
        last[self.word] = self.symbol
        for new in np.arange(1, self.symbols + 1, dtype=np.uint64):
            other = self.symbol != new
            yield self.word[other], (total + (new - self.symbol) * self.power)[other]
            fits = self.previous != new
            yield self.word[fits], (self.before + new * self.power
                                    + after * np.uint64(_BASE))[fits]
            yield every[last != new], (self.total + new * self.end_power)[last != new]


def _follow(steps: DataFrame) -> DataFrame:
    """``word, root`` with each root replaced by the end of its chain.

    A form is more frequent than its word, so chains end, and each pass doubles the
    distance covered.
    """
    steps = materialize(steps)
    while True:
        onward = steps.toDF("root", "next")
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))

"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The join works on a token-group matrix. Documents that link to a common leader form
groups; each group stores the union of its members' tokens (a token is a hashed
shingle). A document can link to a member of a group only if enough of its own tokens
lie in the group's union, so only groups that reach this bound are opened and compared
member by member.

Which document and group meet at all is settled by shared rare tokens. Tokens are
ordered by how often the corpus holds them, and two documents that link must share one
among the first few of each. Documents with equal token sets are joined once, through
the one with the least id. No list of a token's documents is ever gathered, and pairs
inside a group of near copies are not enumerated.

Unions and first comparisons work on sketches: bitmaps with a few bits for each token of a
set. Different tokens can share a bit, so a sketch can hide a difference but never makes
one up, and no similar pair is lost. Only pairs that pass are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from urbangrid.llm.text import Words, pieces, text_bytes
from urbangrid.operators.components import connected_components
from urbangrid.operators.layout import broadcast_if_small, materialize, materialize_columns
from urbangrid.session import checkpoint_root

#: Least bits of a sketch for each token; more bits let fewer different sets pass.
SKETCH_BITS = 4


def similarity_components(docs: DataFrame, percent: int = 80, width: int = 5,
                          count_bits: int = 18, group_size: int = 32) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's set
    holds its distinct runs of ``width`` lower-cased words, or all its words as one run
    if it has fewer. Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100. ``component_id`` is the least id reachable over links.

    - Null, empty or blank text: no shingles, linked with nothing.
    - Repeated rows are each returned. Rows that share an id count as one document that
      links through any of their texts.
    - Null id: returned with a null component, linked with nothing.

    ``count_bits`` sets the size of the token-count table, 8 bytes times 2 to its power,
    which every task holds; ``group_size`` bounds a group's members. Neither changes
    the result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = spark.sparkContext.broadcast(_token_counts(docs, width, count_bits))
    found = docs.mapInArrow(lambda batches: _profiles(batches, width, percent, counts.value),
                            "doc_id long, n_shingles long, digest binary, sketch binary, "
                            "rare array<long>")
    # The rare tokens are found a second time below, as they are too large to store.
    profiles = materialize(found.drop("rare"))
    filled = profiles.where("n_shingles > 0 and doc_id is not null")
    sketches = filled.select("doc_id", "n_shingles", "sketch")
    equal = materialize(filled.groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies = materialize(filled.select("doc_id", "digest").join(
        broadcast_if_small(equal, equal.count()), "digest").where("doc_id <> doc").select(
        "doc_id", "digest", "doc"))
    single = found.where("n_shingles > 0 and doc_id is not null").join(
        broadcast_if_small(copies.select("doc_id", "digest"), copies.count()),
        ["doc_id", "digest"], "left_anti")
    shared = materialize_columns(_shared_tokens(single))

    other = F.col("leader")
    leaders = materialize(shared.where(_may_link(percent, other.size, other.place)).select(
        "doc", other.doc.alias("other")).where("doc <> other").distinct())
    near = materialize(_linked(docs, leaders, sketches, width, percent))
    groups = _groups(near, group_size)
    meetings = materialize(_meetings(shared, groups, percent))
    more = materialize(_open_groups(docs, meetings, groups, sketches, width, percent))

    links = near.union(more).union(copies.select("doc_id", "doc"))
    parts = connected_components(links.toDF("a", "b"))
    return profiles.select("doc_id", "n_shingles").join(
        parts, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _token_counts(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """How many tokens of the corpus fall into each of 2^bits hash buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(*text_bytes(piece.column("text")), fold=True)
                runs, _ = words.shingles(width)
                seen += np.bincount(_bucket(runs, len(seen)), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(seen[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _bucket(tokens: np.ndarray, buckets: int) -> np.ndarray:
    return (tokens & np.uint64(buckets - 1)).astype(np.int64)


def _distinct(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return tokens[np.concatenate(([True], tokens[1:] != tokens[:-1]))] if len(tokens) else tokens


def _sets(batches: Iterator[pa.RecordBatch],
          width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Pieces of the batches with the distinct tokens of each row, in ascending order."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = Words(*text_bytes(piece.column("text")), fold=True)
            runs, size = words.shingles(width)
            yield piece, [_distinct(runs[at:at + n]) for at, n in zip(words.first, size)]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in values]))).astype(np.int32)
    held = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(held))


def _profiles(batches, width: int, percent: int, counts: np.ndarray):
    """Each document's set size, a digest and a sketch of its set, and its rarest tokens.

    A document of n tokens shares at least ``percent`` of them with any document that it
    links to, so one of its first n - ceil(n * percent / 100) + 1 tokens is shared.
    """
    for piece, sets in _sets(batches, width):
        rare = []
        for tokens in sets:
            keep = len(tokens) + (-len(tokens) * percent // 100) + 1 if len(tokens) else 0
            order = np.argsort(counts[_bucket(tokens, len(counts))], kind="stable")
            rare.append(tokens[order[:keep]])
        digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
             pa.array(digests, pa.binary()), pa.array(map(_sketch, sets), pa.binary()),
             _lists(rare)],
            ["doc_id", "n_shingles", "digest", "sketch", "rare"])


def _sketch(tokens: np.ndarray) -> bytes:
    """A bitmap with at least ``SKETCH_BITS`` bits for each token, a power of two in all."""
    bits = np.zeros(1 << max(6, (SKETCH_BITS * len(tokens) - 1).bit_length()), bool)
    bits[_bucket(tokens, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _same_length(sketches: list[bytes]) -> list[np.ndarray]:
    """The sketches as bytes, the longer ones folded to the shortest one's length."""
    size = min(map(len, sketches))
    return [np.bitwise_or.reduce(np.frombuffer(x, np.uint8).reshape(-1, size), axis=0)
            for x in sketches]


def _missing(sketch: np.ndarray, other: np.ndarray) -> int:
    """A number of tokens that the first set surely holds and the other one lacks."""
    return int(np.bitwise_count(sketch & ~other).sum())


def _shared_tokens(single: DataFrame) -> DataFrame:
    """Rare tokens that several documents hold, each row with the token's least document.

    Most tokens occur once, so summing them up before the shuffle would not shrink it. The
    rows are dealt by token once, and both the aggregation and the join use that.
    """
    held = single.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"),
                         F.posexplode("rare").alias("place", "token")).repartition("token")
    leaders = held.groupBy("token").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "size", "place")).alias("leader")
    ).where("n > 1").drop("n")
    return held.join(leaders, "token")


def _may_link(percent: int, size, place, own_size=None, own_place=None):
    """Whether two sets can be similar if a token at these places is their first in common."""
    own_size = F.col("size") if own_size is None else own_size
    own_place = F.col("place") if own_place is None else own_place
    return ((100 * F.least(size, own_size) >= percent * F.greatest(size, own_size))
            & ((100 + percent) * F.least(size - place, own_size - own_place)
               >= percent * (size + own_size)))


def _linked(docs: DataFrame, pairs: DataFrame, sketches: DataFrame, width: int,
            percent: int) -> DataFrame:
    """The pairs ``doc, other`` whose exact similarity reaches the limit."""
    close = materialize(_close(pairs, sketches, percent))
    sets = _token_sets(docs, close, width)
    common = F.size(F.array_intersect("tokens", "other_tokens"))
    return close.join(sets, "doc").join(sets.toDF("other", "other_tokens"), "other").where(
        common * (100 + percent) >= percent * (F.size("tokens") + F.size("other_tokens"))
    ).select("doc", "other").distinct()


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave room for the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size, sketch, other_size, other_sketch in zip(
                    *(batch.column(k).to_pylist() for k in range(2, 6))):
                own, other = _same_length([sketch, other_sketch])
                common = min(size - _missing(own, other), other_size - _missing(other, own))
                keep.append(common * (100 + percent) >= percent * (size + other_size))
            yield batch.select(["doc", "other"]).filter(pa.array(keep, pa.bool_()))

    rows = pairs.count()
    others = pairs.select("other").distinct()
    first = sketches.toDF("doc", "size", "sketch").join(broadcast_if_small(pairs, rows), "doc")
    second = sketches.toDF("other", "other_size", "other_sketch").join(
        broadcast_if_small(others, rows), "other", "left_semi")
    return first.join(second, "other").select(
        "doc", "other", "size", "sketch", "other_size", "other_sketch").mapInArrow(
        compare, "doc long, other long").distinct()


def _token_sets(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``doc, tokens`` of every document named in ``pairs``."""
    wanted = materialize(pairs.select("doc").union(pairs.select("other")).distinct())
    texts = docs.join(broadcast_if_small(wanted, wanted.count()),
                      F.col("doc_id") == F.col("doc"), "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, found in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), _lists(found)],
                                             ["doc", "tokens"])

    return texts.mapInArrow(sets, "doc long, tokens array<long>")


def _groups(near: DataFrame, size: int) -> DataFrame:
    """``doc, part, slot``: linked documents, cut into groups of about ``size`` members.

    ``part`` is the component found so far and ``slot`` the group inside it. A document that
    is not listed is a group of its own, with its id as ``part`` and 0 as ``slot``.
    """
    parts = materialize(connected_components(near.toDF("a", "b")))
    sizes = parts.groupBy("component").agg(F.ceil(F.count("*") / size).alias("slots"))
    return materialize(parts.join(sizes, "component").select(
        F.col("node").alias("doc"), F.col("component").alias("part"),
        F.pmod(F.xxhash64("node"), "slots").alias("slot")))


def _meetings(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Documents and groups of other components that may hold a similar one.

    Most tokens stay within one component, that of their least document, and are dropped
    first. For each other token, the component with most of its documents meets only the
    others, so a large group of near copies is never paired with itself.
    """
    known = groups.count()
    leaders = groups.select(F.col("doc").alias("lead"), F.col("part").alias("lead_part"))
    held = shared.withColumn("lead", F.col("leader.doc")).join(
        broadcast_if_small(groups, known), "doc", "left").join(
        broadcast_if_small(leaders, known), "lead", "left").select(
        "token", "doc", "size", "place", F.coalesce("part", "doc").alias("part"),
        F.coalesce("slot", F.lit(0)).alias("slot"),
        F.coalesce("lead_part", "lead").alias("lead_part"))
    several = materialize(held.where("part <> lead_part").select("token").distinct())
    held = materialize(held.drop("lead_part").join(
        broadcast_if_small(several, several.count()), "token", "left_semi"))
    main = held.groupBy("token", "part").count().groupBy("token").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"))
    asking = held.join(main, "token").where("part <> main").select(
        "token", "doc", F.col("part").alias("own_part"), F.col("size").alias("own_size"),
        F.col("place").alias("own_place"))
    return asking.join(held.drop("doc"), "token").where(
        (F.col("part") != F.col("own_part"))
        & _may_link(percent, F.col("size"), F.col("place"), F.col("own_size"),
                    F.col("own_place"))).select("doc", "part", "slot").distinct()


def _open_groups(docs: DataFrame, meetings: DataFrame, groups: DataFrame,
                 sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents and members of the groups whose token union allows one."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.bitwise_or.reduce(_same_length(x)).tobytes()
                    for x in batch.column("sketches").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("slot"), pa.array(held, pa.binary())],
                ["part", "slot", "held"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [100 * _missing(*_same_length([sketch, held])) <= (100 - percent) * size
                    for size, sketch, held in zip(
                        *(batch.column(k).to_pylist() for k in range(3, 6)))]
            yield batch.select(["doc", "part", "slot"]).filter(pa.array(keep, pa.bool_()))

    key = ["part", "slot"]
    held = sketches.toDF("doc", "size", "sketch")
    members = materialize(meetings.select(*key).distinct().join(groups, key, "left").select(
        F.coalesce("doc", "part").alias("doc"), *key))
    matrix = held.join(broadcast_if_small(members, members.count()), "doc").groupBy(
        *key).agg(F.collect_list("sketch").alias("sketches")).mapInArrow(
        unite, "part long, slot long, held binary")
    opened = held.join(broadcast_if_small(meetings, meetings.count()), "doc").join(
        matrix, key).select("doc", *key, "size", "sketch", "held").mapInArrow(
        compare, "doc long, part long, slot long")
    pairs = materialize(opened.join(members.withColumnRenamed("doc", "other"), key).select(
        "doc", "other").distinct())
    return _linked(docs, pairs, sketches, width, percent)


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the least of its component, with all columns.

    Of rows that share such an id, one with the least hash stays. Rows without id stay.
    """
    found = similarity_components(docs, percent)
    ids = materialize(found.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n")))
    extra = ids.where("doc_id <> component_id or n > 1").select("doc_id")
    kept = docs.join(broadcast_if_small(extra, extra.count()), "doc_id", "left_anti")
    repeated = ids.where("doc_id = component_id and n > 1").select("doc_id")
    if not repeated.isEmpty():
        rows = docs.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"))
        first = rows.groupBy("row.doc_id").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
        kept = kept.select(*docs.columns).union(first.select("row.*"))
    return kept.select(*docs.columns)

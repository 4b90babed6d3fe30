"""Benchmark items inside documents, by containment of word shingles.

An item is short and a document may be long, so their Jaccard similarity says little;
what counts is the share of the item's shingles that the document holds. Items are
partitioned by size. Each partition has a MinHash sketch length at which a document that
holds the required share of an item must also hold one of its sketch's hashes, so the
search misses nothing. Documents that meet a sketch are then verified against all
shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.operators.layout import broadcast_if_small, materialize
from urbangrid.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANK = " \t\n\x0b\x0c\r"
#: Item sizes within one partition differ by at most this factor.
SIZE_STEP = 1.25


def shingle_rows(texts: DataFrame, key: str, width: int = 5) -> DataFrame:
    """``key, token``: the hash of each run of ``width`` lower-cased words.

    A text with fewer words counts as one run; one without words gives no row.
    """
    words = F.split(F.btrim(F.translate("text", UPPER, LOWER), F.lit(BLANK)), r"[ \t-\r]+")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    places = texts.select(key, words.alias("words")).select(
        key, "words", F.explode(F.when(F.get("words", F.lit(0)) != "", starts)).alias("at"))
    return places.select(key, F.xxhash64(*[
        F.get("words", F.col("at") + k) for k in range(width)]).alias("token"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, percent: int = 80,
                    width: int = 5) -> DataFrame:
    """Documents that hold at least ``percent`` of an item's distinct shingles.

    Returns ``doc_id, item_id, n_shingles, n_shared``, one row per document and item.
    ``docs`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; other columns
    are ignored. Rows without id or words match nothing. Rows that share an id count as
    one document or item, and repeated rows count once.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string")).where("doc_id is not null")
    tokens = materialize(shingle_rows(items.where("item_id is not null").select(
        "item_id", F.col("text").cast("string")), "item_id", width).distinct())
    n_tokens = tokens.count()
    sizes = tokens.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    sketch = _sketches(tokens, sizes, percent)

    met = materialize(shingle_rows(docs, "doc_id", width).join(
        broadcast_if_small(sketch, n_tokens), "token").select("doc_id", "item_id").distinct())
    found = met.select("doc_id").distinct()
    texts = docs.join(broadcast_if_small(found, met.count()), "doc_id", "left_semi")
    shared = shingle_rows(texts, "doc_id", width).join(
        broadcast_if_small(tokens, n_tokens), "token").distinct().groupBy(
        "doc_id", "item_id").agg(F.count("*").alias("n_shared"))
    return shared.join(met, ["doc_id", "item_id"], "left_semi").join(
        broadcast_if_small(sizes, n_tokens), "item_id").where(
        100 * F.col("n_shared") >= percent * F.col("n_shingles")).select(
        "doc_id", "item_id", "n_shingles", "n_shared")


def _sketches(tokens: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``item_id, token``: each item's least hashes, as many as its size partition needs.

    Of n shingles, a matching document lacks at most n - ceil(n * percent / 100), so among
    one more than that it holds at least one.
    """
    part = F.floor(F.log("n_shingles") / F.log(F.lit(SIZE_STEP)) + 1e-9)
    most = F.max("n_shingles").over(Window.partitionBy(part))
    length = most - F.ceil(most * percent / 100) + 1
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("token"))
    return tokens.join(sizes.select("item_id", length.alias("length")), "item_id").withColumn(
        "place", place).where("place <= length").select("item_id", "token")


def drop_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item, with all columns."""
    leaks = materialize(benchmark_leaks(docs, items, percent).select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaks, leaks.count()), "doc_id", "left_anti").select(
        *docs.columns)

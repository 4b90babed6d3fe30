"""Toxic passages and a toxicity score per document.

Every word gets a log-odds weight: how much likelier it is in toxic documents than in
others, with a Dirichlet prior that follows the word frequencies of the whole corpus, so
that rare words need evidence. Words also count by their first letters, as inflected forms
are too rare to tell anything by themselves. Words of ordinary text weigh slightly less than
zero, so a stretch of text adds up to much only where toxic words gather. One linear scan finds all
maximal stretches. The best sum that chance alone reaches in a text of given length follows
an extreme-value distribution; measured against it, documents of any length compare, and
a logistic curve turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.llm.text import Words, mix, pieces, text_bytes
from urbangrid.operators.layout import materialize, materialize_columns

#: ASCII punctuation and digits part words, like blanks do.
_PARTED = np.arange(256, dtype=np.uint8)
_PARTED[[k for k in range(33, 127) if not chr(k).isalpha()]] = 32

#: Lengths in bytes of the beginnings by which longer words count too.
STEMS = (4, 5, 6, 7, 8)

PASSAGES = "passages array<struct<start:long,end:long,weight:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hash bucket, the downward drift of each word, the extreme-value scale, and
    the logistic curve."""

    weights: np.ndarray
    drift: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 200_000,
                 bucket_bits: int = 18, prior: float = 2000.0,
                 certainty: float = 3.0) -> ToxicityModel:
    """Fit a model on the ``doc_id, text`` of ``docs`` with the ``doc_id, toxic`` of ``labels``.

    Labelled documents beyond ``max_rows`` are sampled by a hash of their id; word
    frequencies come from all documents. ``prior`` is the weight of the corpus frequencies
    in words, and a weight counts only as far as it exceeds ``certainty`` standard errors.
    Labels other than 0 and 1 and null ids are ignored. Without documents of both kinds all
    scores are the share of toxic labels (0.5 without any).
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    n = labels.count()
    if n > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < max_rows)
    labels = materialize(labels)
    kinds = dict(labels.groupBy("toxic").count().collect())
    if len(kinds) < 2:
        share = (kinds.get(1, 0) + 0.5) / (sum(kinds.values()) + 1)
        return ToxicityModel(np.zeros(1 << bucket_bits), slope=0.0,
                             offset=float(np.log(share / (1 - share))))

    texts = docs.select("doc_id", F.col("text").cast("string"))
    labelled = materialize_columns(texts.join(F.broadcast(labels), "doc_id"))
    corpus = _counts(texts, bucket_bits)
    clean, toxic = (_counts(labelled.where(F.col("toxic") == k), bucket_bits) for k in (0, 1))
    draft = ToxicityModel(_log_odds(clean, toxic, corpus, prior, certainty))
    draft = replace(draft, drift=_drift(labelled.where("toxic = 0"), draft))
    best = _scan(labelled, draft, "toxic").select("toxic", "n_words", "best").toArrow()
    kind, n_words, weight = (best.column(k).to_numpy() for k in range(3))
    # Maximum likelihood of the scale, as n_words * exp(-weight) is then exponential.
    chance = (n_words * np.exp(-weight))[kind == 0]
    scale = float(len(chance) / max(chance.sum(), 1e-9))
    slope, offset = _logistic(_evidence(weight, n_words, scale), kind)
    return replace(draft, scale=scale, slope=slope, offset=offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, level: float = 0.01) -> DataFrame:
    """``doc_id, score, passages`` for each row of ``docs``.

    ``score`` is the probability that the document is toxic. ``passages`` lists the start and
    end (in code points, the end exclusive) and the weight of every stretch that chance
    would produce in less than ``level`` of such texts. Null and empty texts have no passage
    and the lowest score. Repeated rows are scored alike, and other columns are ignored.
    """
    found = _scan(docs.select("doc_id", F.col("text").cast("string")), model, "doc_id", level)
    return found.select("doc_id", "score", "passages")


def _buckets(column: pa.Array, size: int) -> tuple[np.ndarray, Words]:
    """Hash buckets of every word and of its stems, one row for each length, and the words."""
    data, offsets = text_bytes(column)
    data = _PARTED[data]
    words = Words(data, offsets, fold=True)
    found, stem = [words.hash], np.zeros(len(words.hash), np.uint64)
    for k in range(max(STEMS)):
        letter = data[np.minimum(words.start + k, len(data) - 1)].astype(np.uint64)
        stem = stem << np.uint64(8) | (letter | np.uint64(32))
        if k + 1 in STEMS:
            found.append(np.where(words.end - words.start > k + 1, mix(stem), words.hash))
    return (np.stack(found) & np.uint64(size - 1)).astype(np.int64), words


def _counts(texts: DataFrame, bits: int) -> np.ndarray:
    """In how many texts the words and stems of each of 2^bits buckets occur.

    Texts count, not words, as one text that repeats a word says no more about it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                bucket, words = _buckets(piece.column("text"), len(seen))
                for a, b in zip(words.first, words.first[1:]):
                    held = np.unique(bucket[:, a:b])
                    seen[held] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(seen[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _log_odds(clean: np.ndarray, toxic: np.ndarray, corpus: np.ndarray, prior: float,
              certainty: float) -> np.ndarray:
    """Log-odds weights, each brought towards zero by its margin of error."""
    alpha = prior * (corpus + 1e-3) / np.sum(corpus + 1e-3)
    clean, toxic = clean + alpha, toxic + alpha
    gap = np.log(toxic / (toxic.sum() - toxic)) - np.log(clean / (clean.sum() - clean))
    margin = certainty * np.sqrt(1 / clean + 1 / toxic)
    return np.sign(gap) * np.maximum(np.abs(gap) - margin, 0)


def _word_weights(bucket: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's weight: its own or that of a stem, whichever says most."""
    found = weights[bucket]
    return np.take_along_axis(found, np.abs(found).argmax(axis=0)[None], axis=0)[0]


def _drift(clean: DataFrame, model: ToxicityModel) -> float:
    """The drift that brings the mean of exp(weight) over clean words to 1.

    The chance of a best sum then falls as exp(-sum).
    """
    shared = clean.sparkSession.sparkContext.broadcast(model.weights)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                bucket, _ = _buckets(piece.column("text"), len(shared.value))
                odds = np.exp(_word_weights(bucket, shared.value))
                yield pa.RecordBatch.from_pydict({"odds": [odds.sum()], "n": [len(odds)]})

    odds, n = clean.select("text").mapInArrow(total, "odds double, n long").agg(
        F.sum("odds"), F.sum("n")).first()
    return float(np.log(odds / n)) if n else 0.0


def _evidence(weight, n_words, scale: float):
    """How far the best sum exceeds what chance reaches in a text of that length."""
    return weight - np.log(scale * np.maximum(n_words, 1))


def _scan(texts: DataFrame, model: ToxicityModel, key: str, level: float = 0.01) -> DataFrame:
    """``key, n_words, best, score, passages`` of each text."""
    kind = texts.schema[key].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                bucket, words = _buckets(piece.column("text"), len(model.weights))
                n_words = np.diff(words.first)
                found = _stretches(_word_weights(bucket, model.weights) - model.drift, words.first)
                best = np.array([max((w for *_, w in x), default=0.0) for x in found])
                least = np.log(model.scale * np.maximum(n_words, 1) / level)
                x = model.offset + model.slope * _evidence(best, n_words, model.scale)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(key), pa.array(n_words), pa.array(best),
                     pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500)))),
                     _passages(piece.column("text"), words, found, least)],
                    [key, "n_words", "best", "score", "passages"])

    return texts.select(key, "text").mapInArrow(
        scan, f"{key} {kind}, n_words long, best double, score double, {PASSAGES}")


def _passages(column: pa.Array, words: Words, found: list, least: np.ndarray) -> pa.Array:
    """The stretches of at least the least weight, as code point spans."""
    data, offsets = text_bytes(column)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                               ("weight", pa.float64())]))
    return pa.array([[
        {"start": int(points[words.start[a]] - points[start]),
         "end": int(points[words.end[b - 1]] - points[start]), "weight": weight}
        for a, b, weight in row if weight >= limit]
        for row, start, limit in zip(found, offsets, least)], kind)


def _stretches(weights: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, float]]]:
    """Maximal stretches of each row as ``(first word, end, weight)``.

    Only words of positive weight can begin or end one, so only those are visited.
    """
    running = np.concatenate(([0.0], np.cumsum(weights)))
    raising = np.flatnonzero(weights > 0)
    edge = np.searchsorted(raising, first)
    return [maximal_stretches(at.tolist(), running[at].tolist(), running[at + 1].tolist())
            for at in (raising[a:b] for a, b in zip(edge, edge[1:]))]


def maximal_stretches(places: list[int], before: list[float],
                      after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches of a sequence, in linear time.

    ``places`` are the positions of positive weights, ``before`` and ``after`` the running
    sum on either side. A new stretch joins earlier ones back to the nearest that starts
    from a lower sum, if it ends higher than that one; each stretch remembers which one
    that is, so none is passed twice.
    """
    open_: list[tuple[int, int, float, float, int]] = []
    for place, low, high in zip(places, before, after):
        start, at = place, len(open_) - 1
        while True:
            while at >= 0 and open_[at][2] >= low:
                at = open_[at][4]
            if at < 0 or open_[at][3] >= high:
                break
            start, _, low, _, back = open_[at]
            del open_[at:]
            at = back
        open_.append((start, place + 1, low, high, at))
    return [(start, end, high - low) for start, end, low, high, _ in open_]


def _logistic(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight ridge."""
    design = np.column_stack((x, np.ones(len(x))))
    fit = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -500, 500)))
        slope = design.T @ (label - p) - 1e-3 * fit
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit = fit + step
        if np.abs(step).max() < 1e-9:
            break
    return float(fit[0]), float(fit[1])

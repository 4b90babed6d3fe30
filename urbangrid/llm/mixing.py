"""Repeat rates that mix a corpus to target shares of its domains.

Domains overlap, so documents are members by degree: a classifier fitted on a labelled
table gives each document a probability for every domain. Every document gets a rate,
how often it should appear in training. The rates are nonnegative and close to one, and
the expected tokens of each domain under them match its target. They come from least
squares by projected gradient steps. One step needs one sum per domain over all
documents, and nothing else leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.layout import materialize
from urbangrid.session import checkpoint_root

BLANK = " \t\n\x0b\x0c\r"
#: Tokens end at white space and where punctuation follows a letter or digit.
TOKEN_BREAK = r"[ \t-\r]+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N} \t-\r])"


def fit_domains(labelled: DataFrame, domains: Sequence[str], max_rows: int = 50_000,
                vocabulary: int = 1 << 15, least_rows: int = 10) -> PipelineModel:
    """A classifier of ``text`` into ``domains``, from rows with ``domain`` and ``text``.

    Rows with a null text or a domain outside the list are left out. Of more than
    ``max_rows`` others, about as many are taken, picked by hash. The model looks at which
    of the ``vocabulary`` most frequent tokens a text holds, if at least ``least_rows``
    labelled rows hold them; rarer ones would only let it learn single texts by heart.
    """
    rows = labelled.where(F.col("domain").isin(*domains) & F.col("text").isNotNull())
    found = rows.count()
    if not found:
        raise ValueError("no labelled row has a text and one of the domains")
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * max_rows / found
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    ready = materialize(_with_tokens(rows.where(picked)).select(
        label.cast("double").alias("label"), "tokens"))
    counter = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocabulary,
                              minDF=float(min(least_rows, found)), binary=True).fit(ready)
    model = LogisticRegression(family="multinomial", regParam=2e-3, elasticNetParam=1.0,
                               maxIter=25, tol=1e-4).fit(
        # A few partitions send their gradients straight to the driver at every step; more
        # would shuffle them first, in proportion to the number of partitions.
        counter.transform(ready).coalesce(4))
    return PipelineModel([counter, model])


def memberships(docs: DataFrame, model: PipelineModel, domains: Sequence[str]) -> DataFrame:
    """Each row as ``row`` with ``n_tokens``, and ``share``, one value per domain."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    scored = model.transform(_with_tokens(rows))
    found = vector_to_array("probability")
    return scored.select("row", F.expr("size(filter(tokens, x -> x <> ''))").cast(
        "long").alias("n_tokens"), F.array(*[
            F.coalesce(F.get(found, F.lit(k)), F.lit(0.0)) for k in range(len(domains))])
        .alias("share"))


def _with_tokens(docs: DataFrame) -> DataFrame:
    text = F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(BLANK))
    return docs.withColumn("tokens", F.split(text, TOKEN_BREAK))


def fit_rates(members: DataFrame, targets: Sequence[float], size: float = 1.0,
              steps: int = 12, tolerance: float = 1e-4) -> Column:
    """The rate as an expression of ``share``, fitted on rows with ``n_tokens, share``.

    ``targets`` are the domains' shares of the mixed tokens, whose total is ``size`` times
    that of the input. Each step adds a multiple of every domain's share to the rates and cuts them at
    zero, so a document's rate follows from its shares and the few step vectors. Errors
    are weighed by the inverse overlap of the domains among documents with a rate above
    zero; a step that does not reduce the largest error is halved. Fitting ends when that
    error is ``tolerance`` of all tokens, or where the targets cannot all be met, when
    short steps bring nothing or after ``steps`` steps.
    """
    domains = len(targets)
    share = [F.get("share", F.lit(k)) for k in range(domains)]
    tokens = F.col("n_tokens")
    total = float(members.agg(F.sum(tokens)).first()[0] or 0)
    wanted = size * total * np.array(targets, float) / sum(targets)
    best, move, length = np.inf, np.zeros(domains), 1.0
    rate = tried = F.lit(1.0)
    for _ in range(steps if total else 0):
        sums = members.select(tokens, "share", tried.alias("rate")).agg(
            *[F.sum(tokens * F.col("rate") * x) for x in share],
            *[F.sum(F.when(F.col("rate") > 0, tokens * a * b).otherwise(0.0))
              for a in share for b in share]).first()
        missing = wanted - np.array(sums[:domains], float)
        if abs(missing).max() < best:
            best, rate, length = abs(missing).max(), tried, 1.0
            move = np.linalg.pinv(np.array(sums[domains:], float).reshape(domains, domains),
                                  rcond=1e-9) @ missing
        else:
            length /= 2
        if best <= tolerance * total or length < 0.1:
            break
        tried = F.greatest(F.lit(0.0), sum(
            (x * float(length * v) for x, v in zip(share, move)), rate))
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                 max_rows: int = 50_000) -> DataFrame:
    """``doc_id, n_tokens, shares, rate`` for each row of ``docs``.

    ``targets`` maps each domain to its wanted share of the tokens, and ``labelled`` holds
    rows of ``domain, text``. ``shares`` maps each domain to the row's probability. Null
    and empty texts have no tokens, and their rate follows from their shares like any
    other. Repeated rows get equal rates; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    domains = list(targets)
    model = fit_domains(labelled, domains, max_rows)
    members = materialize(memberships(docs.select("doc_id", "text"), model, domains).select(
        "row.doc_id", "n_tokens", "share"))
    names = F.array(*map(F.lit, domains))
    return members.select("doc_id", "n_tokens", F.map_from_arrays(names, "share").alias("shares"),
                          fit_rates(members, list(targets.values())).alias("rate"))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                  max_rows: int = 50_000, size: float = 1.0, least: float = 0.0,
                  unwanted: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says, with all their columns.

    A rate of 2.3 gives two copies, and a third for 3 of 10 documents, picked by the hash
    of the text. ``size`` is the wanted number of tokens in parts of the input's, and
    ``least`` raises lower rates. Documents that are mostly of an ``unwanted`` domain go:
    its target is not the given one, but the share that it has in all other documents.
    """
    checkpoint_root(docs.sparkSession)
    domains = list(targets)
    model = fit_domains(labelled, domains, max_rows)
    members = memberships(docs, model, domains)
    weights = materialize(members.select("n_tokens", "share"))
    rate = fit_rates(weights, _targets_without(weights, targets, unwanted), size)
    draw = F.pmod(F.xxhash64("row.text"), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.greatest(rate, F.lit(float(least))) + draw).cast("int")
    return members.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


def _targets_without(members: DataFrame, targets: Mapping[str, float],
                     unwanted: Sequence[str]) -> list[float]:
    """The targets, with what is left of each unwanted domain once its own documents go."""
    domains = list(targets)
    places = [domains.index(name) for name in unwanted]
    if not places:
        return list(targets.values())
    best = F.array_position("share", F.array_max("share")) - 1
    other = F.when(~best.isin(places), F.col("n_tokens"))
    total, *left = members.agg(F.sum(other), *[
        F.sum(other * F.get("share", F.lit(k))) for k in places]).first()
    left = {k: float(x or 0) / (total or 1) for k, x in zip(places, left)}
    wanted = sum(x for k, x in enumerate(targets.values()) if k not in left)
    return [left[k] if k in left else x / wanted * (1 - sum(left.values()))
            for k, x in enumerate(targets.values())]

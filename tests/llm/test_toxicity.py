"""Maximal stretches against brute force, and accuracy on documents kept from the fit."""

import random

import pytest
from pyspark.sql import functions as F

from urbangrid.llm import queries
from urbangrid.llm.toxicity import ToxicityModel, fit_toxicity, maximal_stretches, toxicity_scores


def stretches(weights, low=0):
    """Highest stretch first, then the parts left and right of it."""
    best = max(((sum(weights[a:b]), a - b, -a) for a in range(len(weights))
                for b in range(a + 1, len(weights) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    start = -best[2]
    end = start - best[1]
    return (stretches(weights[:start], low) + [(low + start, low + end, best[0])]
            + stretches(weights[end:], low + end))


def test_maximal_stretches_equal_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        # Powers of two make all sums differ, so that there is one right answer.
        weights = [draw.choice((-1, 1)) * draw.randint(1, 9) + 2.0 ** -(k + 1) for k in range(14)]
        running = [sum(weights[:k]) for k in range(len(weights) + 1)]
        raising = [k for k, w in enumerate(weights) if w > 0]
        got = maximal_stretches(raising, [running[k] for k in raising],
                                [running[k + 1] for k in raising])
        want = stretches(weights)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert [w for *_, w in got] == pytest.approx([w for *_, w in want])


def test_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = queries.document_toxicity(spark, root)
    rows = scores.where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.97
    assert rows.predicted[rows.toxic == 1].mean() > 0.8
    assert rows.predicted[rows.toxic == 0].mean() < 0.02


def made_up_documents(spark):
    """Made-up documents: a few invented slurs between common words."""
    draw = random.Random(8)
    common = "the ferry left harbour before sunrise carried mail and timber to islands".split()
    rows = []
    for k in range(400):
        words = [draw.choice(common) for _ in range(120)]
        if k % 4 == 0:
            words[50:60] = [draw.choice(("grobnik", "zlorfer", "Grobniks")) for _ in range(10)]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_passages_and_odd_rows(spark):
    rows = made_up_documents(spark)
    model = fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    # The slurs are made up for this test.
    ferry = "the ferry left harbour before sunrise " * 30
    odd = [(1, None), (2, ""), (3, " \n"), (4, ferry), (5, f"é {ferry}grobnik zlorfer grobnik, "
            f"zlorfer grobnik {ferry}"), (5, ferry), (None, ferry * 2000)]
    got = toxicity_scores(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert len(got) == len(odd) and all(0 <= row.score <= 1 for row in got)
    found = [row for row in got if row.passages]
    assert [row.doc_id for row in found] == [5] and found[0].score > 0.5
    assert all(row.score < 0.5 for row in got if not row.passages)
    passage, text = found[0].passages[0], odd[4][1]
    assert text[passage.start:passage.end] == "grobnik zlorfer grobnik, zlorfer grobnik"


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "other")], "doc_id long, text string")
    for labels, want in (([], 0.5), ([(1, 0), (2, 0), (None, 1)], 1 / 6)):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert isinstance(model, ToxicityModel)
        assert toxicity_scores(docs, model).agg(F.max("score")).first()[0] == pytest.approx(want)

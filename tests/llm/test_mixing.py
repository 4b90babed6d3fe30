"""Held-out accuracy of the domain classifier, and rates that meet their targets."""

import pytest
from pyspark.sql import functions as F

from urbangrid.llm import queries
from urbangrid.llm.mixing import fit_domains, fit_rates, memberships, mix_documents, mixing_rates

DOMAINS = list(queries.DOMAIN_TARGETS)


def test_held_out_accuracy(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    rows = queries.labelled_domains(read("documents"), read("labels")).repartition(4)
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = fit_domains(rows.where(~held_out), DOMAINS)
    scored = memberships(rows.where(held_out), model, DOMAINS)
    best = F.array_position("share", F.array_max("share"))
    right = scored.select(F.get(F.array(*map(F.lit, DOMAINS)), best.cast("int") - 1)
                          == F.col("row.domain")).toPandas().iloc[:, 0]
    assert len(right) > 500 and right.mean() > 0.93


def test_rates_meet_targets(spark):
    shares = [(100 + k, [(k % 10) / 20, 0.5 - (k % 10) / 20, 0.5]) for k in range(300)]
    shares += [(50, [1.0, 0.0, 0.0]), (70, [0.0, 0.0, 1.0]), (5000, [0.0, 1.0, 0.0])]
    members = spark.createDataFrame(shares, "n_tokens long, share array<double>").cache()
    total = sum(n for n, _ in shares)
    for targets in ([0.3, 0.3, 0.4], [0.2, 0.2, 0.6], [0.28, 0.12, 0.6]):
        rated = members.select("*", fit_rates(members, targets).alias("rate")).collect()
        assert min(row.rate for row in rated) >= 0
        for k, target in enumerate(targets):
            got = sum(row.n_tokens * row.rate * row.share[k] for row in rated) / total
            assert got == pytest.approx(target, abs=1e-4)


def test_odd_rows(spark):
    rows = [(k, f"{'sun rain cloud' if k % 2 else 'goal match score'} w{k}", "old")
            for k in range(60)] + [(60, None, "old"), (61, "", "old"), (1, "sun rain cloud w1", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = docs.select(F.when(F.col("doc_id") % 2 == 1, "weather").when(
        F.col("doc_id") < 50, "sport").alias("domain"), "text")
    rated = mixing_rates(docs, labelled, {"weather": 0.8, "sport": 0.2}).collect()
    assert len(rated) == len(rows)
    assert {row.n_tokens for row in rated if row.doc_id > 59} == {0}
    mixed = mix_documents(docs, labelled, {"weather": 0.8, "sport": 0.2}, least=1.0)
    assert mixed.columns == docs.columns
    assert {row.doc_id for row in mixed.collect()} == set(range(62))
    assert mixing_rates(docs.limit(0), labelled, {"weather": 1.0, "sport": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing_rates(docs, labelled.limit(0), {"weather": 1.0})


@pytest.mark.parametrize("toxic", [15, 100])
def test_unwanted_documents_go(spark, toxic):
    """Made-up documents, of which 1.5 or 10% are toxic."""
    words = {"toxic": "insult threat slur", "good": "river bridge harbour", "plain": "buy now here"}
    kinds = ["toxic"] * toxic + ["plain"] * 50 + ["good"] * (950 - toxic)
    rows = [(k, f"{words[kind]} w{k}", kind) for k, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mix_documents(docs, docs.select("domain", "text"), queries.DOMAIN_TARGETS, size=1.2,
                          unwanted=["toxic"])
    assert {row.doc_id for row in mixed.collect()} == set(range(toxic, 1000))

"""Cut documents against a plain version, and exact round trips."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from urbangrid.llm.fill_middle import Marks, fill_in_middle, restore_text

TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\n\n\nb\n", "é\n漢字 \U0001f600\r\nß", "has <P> inside\n",
         "<", "<\n<S\nM>\n", "x" * 300_000 + "\n" + "y\n" * 50_000, "P>\n<\n"]


def cut(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_version_and_restores(spark):
    rows = [(k * 100 + j, text, "x") for k in range(5) for j, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, output string")
    got = fill_in_middle(docs).withColumn("restored", restore_text(F.col("form"), F.col("output")))
    found = got.collect()
    assert len(found) == len(rows) + 1
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    for row in found:
        assert tuple(row)[1:6] == cut(row.doc_id, texts[row.doc_id])
        assert row.restored == texts[row.doc_id]
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_shares_and_other_units(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three ").alias("text"))
    got = fill_in_middle(docs, unit=r"\S+\s*", percent=40, suffix_first_percent=0)
    forms = {row.form: row["count"] for row in got.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 700 < forms["psm"] < 900
    assert {row.n for row in got.select("n").distinct().collect()} == {3}
    assert fill_in_middle(docs.limit(1), unit="x").first().form == "plain"


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    assert fill_in_middle(spark.createDataFrame([(None, "a\nb")], schema)).first().n == 2


def test_marks_that_run_together_are_refused():
    with pytest.raises(ValueError):
        Marks("<P>", ">S", "<M>")

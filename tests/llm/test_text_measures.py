"""Quality rules, URL verdicts and token counts against plain Python versions."""

import os
import random
import re
from urllib.parse import urlsplit

import pytest

from tests.llm.brute import WORD
from urbangrid.llm import queries
from urbangrid.llm.quality import keep_good_documents, quality_report
from urbangrid.llm.token_counts import (encode, encoder, read_vocabulary,
                                        section_token_counts)
from urbangrid.llm.url_filter import judge_urls

PROSE = ("The ferry left the harbour before sunrise and carried mail, timber and nine "
         "passengers to the northern islands.\nNobody on board expected the fog, which "
         "settled over the strait by noon and hid every light along the coast.\n")


def texts():
    """Made-up rows with the odd cases that a corpus holds."""
    draw = random.Random(5)
    noise = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40_000))
    return [None, "", " \n\t ", "one", PROSE, PROSE * 2, "word " * 500, "a b c d e f g h " * 2,
            "line\nline\n\n \nline\nother", "é ü\u00a0ß 漢字 #$ <|>", noise, PROSE + "x" * 9000,
            " ".join(noise[k:k + 7] for k in range(0, 40_000, 7)), "\x0b\x0ctab\x0b"]


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    inside = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), failed)


def test_quality_measures(spark):
    rows = [(k, text, "x") for k, text in enumerate(texts()) if k != 12]
    docs = spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, n_words string")
    got = quality_report(docs).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert tuple(row)[1:6] + (row.base_failed,) == measures(texts()[row.doc_id]), row


def test_compression_bands(spark):
    draw = random.Random(2)
    stems, ends = PROSE.split(), ("", "", "s", "ing", "ed", "er")
    fresh = " ".join(draw.choice(stems) + draw.choice(ends) for _ in range(800))
    encoded = " ".join("".join(draw.choice("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/\u00e9\u00fc")
                               for _ in range(60)) for _ in range(400))
    slots = " ".join(f"item {k} costs nothing" for k in range(3000))
    docs = spark.createDataFrame([(0, PROSE, 1), (1, fresh, 1), (2, encoded, 1), (3, slots, 1)],
                                 "doc_id long, text string, kept int")
    kept = {row.doc_id: row.kept for row in quality_report(docs).collect()}
    assert kept == {0: True, 1: True, 2: False, 3: False}
    left = keep_good_documents(docs)
    assert left.schema == docs.schema and {row.doc_id for row in left.collect()} == {0, 1}


def test_encoded_end_of_a_text_counts(spark):
    """Made-up prose of a little over one chunk, alone and before made-up encoded data."""
    draw = random.Random(3)
    prose = " ".join(draw.choice(PROSE.split()) + draw.choice(("", "s", "ing", "ed"))
                     for _ in range(800))[:4100]
    encoded = "".join(chr(draw.randrange(33, 127)) for _ in range(4000))
    docs = spark.createDataFrame([(0, prose), (1, f"{prose} {encoded}")], "doc_id long, text string")
    got = {row.doc_id: (row.n_chunks, row.kept) for row in quality_report(docs).collect()}
    assert got == {0: (2, True), 1: (2, False)}


def test_quality_keeps_labelled_prose(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    kept = queries.document_quality(spark, root).join(labels, "doc_id").where("n_words >= 20")
    assert kept.where("not kept and not base_failed").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, url string")
    assert quality_report(docs).count() == 0
    assert judge_urls(docs, [("allow", "com/")], "doc_id").count() == 0


RULES = queries.URL_RULES


def expected_place(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [rule for _, rule in RULES
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))
            and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_url_rules_and_terms(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?b#c",
            "https://a.example.com/en/1", "https://example.com/en", "https://x.net/es/1",
            "https://x.net/de/1", "http://com", "http://com/", "https://notcom.org/a://b.com/en/",
            "https://porn.example.org/", "https://essex.example.org/sussex/", "x://É.ORG/É?q=porn",
            "https://casino.example.org/win", "https://casino.example.org/casino",
            "https://a.org/%70orn/", "https://a.org/\nfree\nspam" + "y" * 50_000,
            "https://a.org/search?q=cheap+pills", "https://a.org/#warez", "porn.example.org/a"]
    pages = spark.createDataFrame([(k, u, "p") for k, u in enumerate(urls)],
                                  "page_id long, url string, path string")
    got = {row.page_id: row for row in judge_urls(pages, RULES).collect()}
    for k, url in enumerate(urls):
        assert (got[k].host, got[k].path, got[k].rule) == expected_place(url), url
    blocked = {k for k, row in got.items() if row.verdict == "block"}
    assert blocked == {5, 7, 12, 14, 15, 17, 19, 20, 21}
    assert (got[16].soft_hits, got[12].strict_hits, got[13].soft_hits) == (1, 1, 0)


def test_url_hosts_of_pages(spark, data_dir):
    pages = {row.page_id: row.url for row in spark.read.parquet(
        f"{data_dir}/odd/pages.parquet").collect()}
    for row in queries.url_verdicts(spark, f"{data_dir}/odd").collect():
        if row.page_id in pages and pages[row.page_id]:
            assert row.host == urlsplit(pages[row.page_id]).netloc.lower()


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_section_tokens(spark, ranks):
    encoding, _ = encoder(ranks)
    rows = list(enumerate(texts() + ["a\n\n\nb", "\n", "x\n  y\n", "漢\n字\n é" * 30]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in section_token_counts(docs, ranks).collect():
        text = rows[row.doc_id][1] or ""
        tokens = encoding.encode_ordinary(text)
        assert row.n_tokens == len(tokens) == sum(x.n_tokens for x in row.sections)
        pieces = [text[x.start:x.end] for x in row.sections]
        assert pieces == text.splitlines(keepends=True) if "\x0b" not in text else pieces
        starts, at = [], 0
        for token in tokens:
            starts.append(at)
            at += len(encoding.decode_single_token_bytes(token))
        for part in row.sections:
            low, high = (len(text[:k].encode()) for k in (part.start, part.end))
            assert part.n_tokens == sum(low <= s < high for s in starts)


def test_long_runs_of_blanks():
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding, _ = encoder(ranks)
    for text in ("a   b", "\n\n\n\nword", "    ", "x \u00a0\u2003 \n\n(y)  \x1c  \x1d z\t\t\tq",
                 "   12   \n   .   end   "):
        assert encode(encoding, ranks, text, 2).tolist() == encoding.encode_ordinary(text)
    for blank in " \n":
        tokens = encode(encoding, ranks, blank * 1_000_000 + "word")
        assert encoding.decode(tokens.tolist()) == blank * 1_000_000 + "word"

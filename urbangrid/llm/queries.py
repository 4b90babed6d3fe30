"""The corpus operations applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm.decontamination import benchmark_leaks
from urbangrid.llm.fill_middle import fill_in_middle, restore_text
from urbangrid.llm.jaccard_join import similarity_components
from urbangrid.llm.mixing import mixing_rates
from urbangrid.llm.quality import quality_report
from urbangrid.llm.secrets import secret_report
from urbangrid.llm.sharding import place_on_shards
from urbangrid.llm.token_counts import read_vocabulary, section_token_counts
from urbangrid.llm.toxicity import fit_toxicity, toxicity_scores
from urbangrid.llm.url_filter import judge_urls
from urbangrid.sources.tables import read_table

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
#: Wanted shares of the corpus tokens by domain.
DOMAIN_TARGETS = {"good": 0.90, "plain": 0.08, "toxic": 0.02}
SHARDS = tuple(f"shard-{k:03d}" for k in range(256))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate component over five-word shingles."""
    return similarity_components(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, out of 256."""
    return place_on_shards(read_table(spark, root, "documents").select("doc_id", "source"),
                           SHARDS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts, repetition, compression and verdict."""
    return quality_report(read_table(spark, root, "documents"))


def line_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document by line, from one encoding of each document.

    ``vocabulary`` is a byte-pair rank file; by default the 50k one in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_token_counts(read_table(spark, root, "documents"), read_vocabulary(path))


def labelled_domains(documents: DataFrame, labels: DataFrame,
                     max_rows: int = 50_000) -> DataFrame:
    """``domain, text`` of labelled documents: toxic, good or plain.

    Of more than ``max_rows`` labels about as many are taken, picked by the hash of the id.
    Only their ids go to the documents, so that no text is shuffled.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(
        F.col("quality") == 0, "plain")
    known = labels.select("doc_id", domain.alias("domain")).where("domain is not null")
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < max_rows
    return documents.select("doc_id", "text").join(
        F.broadcast(known.where(picked)), "doc_id").select("domain", "text")


def domain_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's domain shares and its rate in the mixed corpus."""
    documents = read_table(spark, root, "documents")
    labelled = labelled_domains(documents, read_table(spark, root, "labels"))
    return mixing_rates(documents, labelled, DOMAIN_TARGETS)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts, digest and spans."""
    return secret_report(read_table(spark, root, "documents"))


def benchmark_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the shared shingles."""
    return benchmark_leaks(read_table(spark, root, "documents"),
                           read_table(spark, root, "benchmark"))


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut and reordered, with digests of the output and of the text
    restored from it."""
    cut = fill_in_middle(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restore_text(F.col("form"), F.col("output")), 256)
                      .alias("restored_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels.

    ``held_out`` marks the documents whose label the model never saw.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    documents = read_table(spark, root, "documents")
    model = fit_toxicity(documents, read_table(spark, root, "labels").where(fold != 0))
    return toxicity_scores(documents, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))

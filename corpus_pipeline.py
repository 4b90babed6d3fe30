"""From raw documents to sharded training text, in five stages.

Each stage takes ``(spark, docs, root)`` and returns documents. ``run`` stores every
stage's result as Parquet and reads it back for the next one, so that a stage never
depends on recomputing earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from urbangrid.llm.decontamination import drop_leaks
from urbangrid.llm.jaccard_join import keep_one_of_each
from urbangrid.llm.mixing import mix_documents
from urbangrid.llm.quality import keep_good_documents
from urbangrid.llm.queries import DOMAIN_TARGETS, SHARDS, labelled_domains
from urbangrid.llm.sharding import place_on_shards
from urbangrid.session import checkpoint_root
from urbangrid.sources.tables import read_table

#: Tokens after mixing in parts of those before; above 1, so that good documents stay.
MIXED_SIZE = 1.2


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the word, repetition or compression rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate component."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents; repeat or thin out others to reach the domains' target shares."""
    labelled = labelled_domains(docs, read_table(spark, root, "labels"))
    return mix_documents(docs, labelled, DOMAIN_TARGETS, size=MIXED_SIZE,
                         unwanted=["toxic"])


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's shard."""
    return place_on_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents below ``root``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

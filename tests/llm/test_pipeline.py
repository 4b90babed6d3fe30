"""The corpus stages in order, each on what the one before it kept."""

import corpus_pipeline
from urbangrid.llm.jaccard_join import keep_one_of_each


def test_stages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, root).checkpoint()
        counts[name] = docs.count()
        assert docs.columns[:5] == before.columns[:5]
        if name != "source_mixing":
            assert docs.select("doc_id").distinct().count() <= before.count()
    assert docs.columns[-1] == "shard" and 500 < counts["near_duplicates"] < 1000
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    toxic = spark.read.parquet(f"{root}/labels.parquet").where("toxic = 1").collect()
    assert len(ids & {row.doc_id for row in toxic}) <= len(toxic) / 20


def test_one_row_of_each_component(spark):
    text = " ".join(f"word{k}" for k in range(50))
    rows = [(1, text, 0), (1, text, 0), (2, text, 5), (3, text + " more", 0), (4, None, 0),
            (5, None, 0), (None, text, 0), (6, "other", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    left = keep_one_of_each(docs)
    assert left.schema == docs.schema
    assert sorted(str(row.doc_id) for row in left.collect()) == ["1", "4", "5", "6", "None"]

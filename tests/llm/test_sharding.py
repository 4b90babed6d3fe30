"""Slots are shared evenly, few move when shards change, and no row is lost."""

from collections import Counter

import pytest

from urbangrid.llm.sharding import claim_slots, place_on_shards, write_shards


def test_slots_are_even_and_stable():
    names = [f"s{k}" for k in range(20)]
    before, after = claim_slots(names, 4999), claim_slots(names[:-1], 4999)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.15 * 4999
    with pytest.raises(ValueError):
        claim_slots(names, 5000)
    with pytest.raises(ValueError):
        claim_slots(["a", "a"], 7)


def test_rows_keep_their_columns(spark, tmp_path):
    rows = [(k, f"t{k}", 9) for k in range(2000)] + [(None, None, 1), (5, "t5", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, slot string, shard int")
    placed = place_on_shards(docs, ["a", "b", "c", "d"], slots=499)
    got = placed.collect()
    assert sorted(((r.doc_id, r.slot) for r in got), key=str) == sorted(
        ((a, b) for a, b, _ in rows), key=str)
    assert len({r.shard for r in got if r.doc_id == 5}) == 1
    assert min(Counter(r.shard for r in got).values()) > 400
    assert place_on_shards(docs.limit(0), ["a"], slots=7).count() == 0
    write_shards(placed, str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)

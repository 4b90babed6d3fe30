"""Per-window merge into the stored clean-cell table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from urbangrid.plans import inputs
from urbangrid.sources import clean_table
from urbangrid.sources.clean_table import lay_out_pixels, merge_windows, read_clean_table
from urbangrid.streaming.tile_stream import start_clean_cell_stream

SCHEMA = ("tile_id long, px_row int, px_col int, lon double, lat double, population double, "
          "year int")


def _cells(spark, tile, n, value=1.0):
    return spark.createDataFrame([(tile, i, 0, 70.0, 30.0, value, 2020) for i in range(n)], SCHEMA)


def _windows(spark, *tiles):
    return spark.createDataFrame([(t,) for t in tiles], "tile_id long")


def _rows(spark, target):
    return sorted(tuple(r) for r in read_clean_table(spark, target).collect())


def test_merge_order_and_repeats_give_the_same_table(spark):
    a = tempfile.mkdtemp(prefix="run-") + "/t"
    b = tempfile.mkdtemp(prefix="run-") + "/t"
    batches = [(_cells(spark, 1, 3), _windows(spark, 1)), (_cells(spark, 2, 2), _windows(spark, 2)),
               (_cells(spark, 3, 4), _windows(spark, 3))]
    for cells, wins in batches:
        merge_windows(spark, a, cells, wins, buckets=4)
    for cells, wins in [batches[2], batches[0], batches[1], batches[0]]:
        merge_windows(spark, b, cells, wins, buckets=4)
    assert _rows(spark, a) == _rows(spark, b)
    assert len(_rows(spark, a)) == 9


def test_window_replaced_and_emptied(spark):
    target = tempfile.mkdtemp(prefix="run-") + "/t"
    merge_windows(spark, target, _cells(spark, 1, 3).unionByName(_cells(spark, 2, 2)),
                  _windows(spark, 1, 2), buckets=64)
    merge_windows(spark, target, _cells(spark, 1, 1, value=9.0), _windows(spark, 1), buckets=64)
    rows = _rows(spark, target)
    assert [r for r in rows if r[0] == 1] == [(1, 0, 0, 70.0, 30.0, 9.0, 2020)]
    empty = spark.createDataFrame([], SCHEMA)
    merge_windows(spark, target, empty, _windows(spark, 2), buckets=64)
    left = read_clean_table(spark, target)
    assert left.filter(F.col("tile_id") == 2).count() == 0
    assert left.count() == 1


def test_stopped_merge_leaves_the_old_table(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-") + "/t"
    merge_windows(spark, target, _cells(spark, 1, 3), _windows(spark, 1), buckets=2)
    before = _rows(spark, target)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(clean_table, "publish_text", stop)
        with pytest.raises(RuntimeError):
            merge_windows(spark, target, _cells(spark, 1, 5, value=2.0), _windows(spark, 1))
    assert _rows(spark, target) == before
    merge_windows(spark, target, _cells(spark, 1, 5, value=2.0), _windows(spark, 1))
    assert len(_rows(spark, target)) == 5


def test_a_merge_that_another_one_overtook_fails(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-") + "/t"
    merge_windows(spark, target, _cells(spark, 1, 3), _windows(spark, 1))
    old = clean_table._manifest(spark, target)
    merge_windows(spark, target, _cells(spark, 2, 2), _windows(spark, 2))
    before = _rows(spark, target)
    with monkeypatch.context() as patch:
        patch.setattr(clean_table, "_manifest", lambda *_: old)
        with pytest.raises(Exception, match="exist"):
            merge_windows(spark, target, _cells(spark, 3, 4), _windows(spark, 3))
    assert _rows(spark, target) == before


def test_missing_table_is_empty(spark):
    assert read_clean_table(spark, tempfile.mkdtemp(prefix="run-")).count() == 0


def test_window_delivered_again_is_stored_once(spark, data_dir):
    root, run = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    tiles = spark.read.parquet(f"{root}/raster_tiles.parquet").orderBy("tile_id").limit(6)
    pixels = lay_out_pixels(spark.read.parquet(f"{root}/raster_pixels.parquet"), f"{run}/pixels")
    for _ in range(2):
        tiles.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        start_clean_cell_stream(spark, f"{run}/landing", pixels, f"{run}/cells",
                                f"{run}/checkpoint", tiles.schema).awaitTermination()
    got = read_clean_table(spark, f"{run}/cells")
    want = inputs.clean(spark, root).join(tiles.select("tile_id"), "tile_id", "left_semi")
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(*got.columns)).isEmpty()
    window = tiles.first().tile_id
    plan = clean_table.pixels_of(pixels, [window])._jdf.queryExecution().executedPlan().toString()
    assert "tile_bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_merge_writes_only_its_own_windows(spark):
    target = tempfile.mkdtemp(prefix="run-") + "/t"
    merge_windows(spark, target, _cells(spark, 1, 50), _windows(spark, 1), buckets=1)
    merge_windows(spark, target, _cells(spark, 2, 3), _windows(spark, 2))
    merge_windows(spark, target, _cells(spark, 1, 4), _windows(spark, 1))
    assert spark.read.parquet(f"{target}/data/*/tile_bucket=0").count() == 50 + 3 + 4
    assert len(_rows(spark, target)) == 3 + 4


def test_many_merges_combine_their_parts(spark, monkeypatch):
    monkeypatch.setattr(clean_table, "PARTS", 3)
    target, want = tempfile.mkdtemp(prefix="run-") + "/t", {}
    for k in range(12):
        tile, n = k % 5, k % 4
        merge_windows(spark, target, _cells(spark, tile, n, float(k)), _windows(spark, tile),
                      buckets=2)
        want[tile] = [(tile, i, 0, 70.0, 30.0, float(k), 2020) for i in range(n)]
        assert _rows(spark, target) == sorted(row for rows in want.values() for row in rows)
    parts = clean_table._manifest(spark, target)[1]["parts"]
    assert max(len(held) for held in parts.values()) <= 6


def test_older_table_is_read_and_merged(spark):
    target = tempfile.mkdtemp(prefix="run-") + "/t"
    _cells(spark, 1, 3).unionByName(_cells(spark, 2, 2)).write.parquet(
        f"{target}/data/a/tile_bucket=0")
    clean_table.publish_text(spark, f"{target}/manifests/v{1:012d}.json",
                             '{"buckets": 1, "folders": {"0": "data/a"}}')
    assert len(_rows(spark, target)) == 5
    merge_windows(spark, target, _cells(spark, 1, 1), _windows(spark, 1))
    assert [row[0] for row in _rows(spark, target)] == [1, 2, 2]

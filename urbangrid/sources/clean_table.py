"""The stored clean-cell table, in versions that are published at once.

Cells lie in folders by a hash bucket of ``tile_id``. Files are never changed: a merge writes
only its own cells to a new folder, and a list of all windows with the number of the merge that
brought each last. Readers leave out cells of windows that a later merge brought again. Once a
bucket has several parts of like age, a merge combines them, so a cell is written again only a
few times however many merges follow.

Then a manifest is published that names, for each bucket, the folders that hold it now.
Publishing is one rename, so readers see the table before the merge or after it, and a merge
that stops at any point leaves the old one. Two merges at once can't lose rows: the one that
publishes later fails. Folders of earlier versions stay until the user clears them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.operators.cells import CLEAN_COLUMNS
from urbangrid.sources.files import matching_paths, publish_text, read_text

BUCKET = "tile_bucket"
SCHEMA = ("tile_id bigint, px_row int, px_col int, lon double, lat double, population double, "
          "year int")
#: Number of the merge that wrote a cell, or that brought a window last.
MERGE = "merge"
#: A bucket's parts are combined when there are so many of one level.
PARTS = 8


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("tile_id")), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, target: str) -> tuple[int, dict]:
    """Number and content of the newest manifest; 0 and nothing for a new table."""
    found = matching_paths(spark, f"{target}/manifests", "v*.json", recursive=False)
    if not found:
        return 0, {}
    state = json.loads(read_text(spark, found[-1]))
    if "folders" in state:  # an older table, with one part for each bucket
        state = {"buckets": state["buckets"], "windows": None,
                 "parts": {k: [[folder, 0]] for k, folder in state["folders"].items()}}
    return int(found[-1].rsplit("/v", 1)[1][:-5]), state


def _read(spark: SparkSession, target: str, parts: dict[str, list]) -> DataFrame:
    """Cells of some parts of each bucket, with the merge that wrote them."""
    schema = f"{SCHEMA}, {MERGE} bigint"
    paths = [f"{target}/{folder}/{BUCKET}={bucket}"
             for bucket, held in sorted(parts.items()) for folder, _ in held]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).withColumn(
        MERGE, F.coalesce(MERGE, F.lit(0).cast("bigint")))


def _current(cells: DataFrame, windows: DataFrame) -> DataFrame:
    """Cells whose window no later merge has brought again."""
    later = windows.select("tile_id", F.col(MERGE).alias("last"))
    return cells.join(later, (cells.tile_id == later.tile_id) & (later.last > cells[MERGE]),
                      "left_anti")


def _to_combine(parts: list) -> tuple[list, int]:
    """The newest parts that the next one takes in, and its level.

    Each level holds fewer than ``PARTS`` parts; the next one fills it and moves up.
    """
    level, taken = 0, 0
    while True:
        alike = sum(held == level for _, held in parts)
        if alike < PARTS - 1:
            return parts[len(parts) - taken:], level
        taken, level = taken + alike, level + 1


def merge_windows(spark: SparkSession, target: str, batch_cells: DataFrame,
                  batch_windows: DataFrame, buckets: int = 64) -> None:
    """Replace the stored rows of ``batch_windows`` with ``batch_cells``.

    ``batch_windows`` lists every window of the batch, including those left
    with no cells, so their old rows are removed too. ``buckets`` sets the number of
    buckets of a new table; later merges keep it.
    """
    version, state = _manifest(spark, target)
    state = state or {"buckets": buckets, "parts": {}, "windows": None}
    bucket, merge = bucket_of(state["buckets"]), F.lit(version + 1).cast("bigint")
    run = uuid.uuid4().hex
    folder, listed = f"data/{run}", f"windows/{run}"
    windows = batch_windows.select("tile_id", merge.alias(MERGE))
    windows.unionByName(_windows(spark, target, state)).groupBy("tile_id").agg(F.max(MERGE).alias(MERGE)).write.parquet(f"{target}/{listed}")
    state["windows"] = listed

    full = {k: _to_combine(parts) for k, parts in state["parts"].items()}
    merged = batch_cells.select(*CLEAN_COLUMNS, merge.alias(MERGE))
    if any(taken for taken, _ in full.values()):
        merged = merged.unionByName(_current(
            _read(spark, target, {k: taken for k, (taken, _) in full.items()}),
            _windows(spark, target, state)))
    # Rebalancing writes few files for a small bucket and splits one with a large window.
    merged.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(
        BUCKET).parquet(f"{target}/{folder}")
    written = {path.rsplit("=", 1)[1] for path in matching_paths(
        spark, f"{target}/{folder}", f"{BUCKET}=*", recursive=False)}
    for k in written | set(full):
        taken, level = full.get(k, ([], 0))
        parts = state["parts"].pop(k, [])
        parts = parts[:len(parts) - len(taken)] + [[folder, level]] * (k in written)
        if parts:
            state["parts"][k] = parts
    publish_text(spark, f"{target}/manifests/v{version + 1:012d}.json", json.dumps(state))


def _windows(spark: SparkSession, target: str, state: dict) -> DataFrame:
    """Every window ever merged, with the merge that brought it last."""
    schema = f"tile_id bigint, {MERGE} bigint"
    if not state.get("windows"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/{state['windows']}")


def read_clean_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest published version."""
    state = _manifest(spark, target)[1]
    return _current(_read(spark, target, state.get("parts", {})),
                    _windows(spark, target, state)).select(*CLEAN_COLUMNS)


def lay_out_pixels(pixels: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Store a pixel table by the bucket of its window, so that jobs open only those they need.

    Returns the stored table, with the bucket in a column of its own.
    """
    pixels.withColumn(BUCKET, bucket_of(buckets)).hint("rebalance", BUCKET).write.partitionBy(
        BUCKET).parquet(path)
    return pixels.sparkSession.read.parquet(path)


def pixels_of(pixels: DataFrame, windows: list[int], buckets: int = 64) -> DataFrame:
    """The pixels of some windows; of a table laid out by bucket only their files are read."""
    own = pixels.where(F.col("tile_id").isin(windows))
    if BUCKET not in pixels.columns:
        return own
    ids = pixels.sparkSession.createDataFrame([(x,) for x in windows], "tile_id long")
    held = [row[0] for row in ids.select(bucket_of(buckets)).distinct().collect()]
    return own.where(F.col(BUCKET).isin(held)).drop(BUCKET)

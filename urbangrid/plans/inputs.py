"""Shared inputs of the jobs: raw tables and the lazily derived cell tables."""

from __future__ import annotations

import functools
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.functions.geo import window_centre_lat, window_centre_lon
from urbangrid.operators import cells as C
from urbangrid.operators import forecast as FC
from urbangrid.operators import growth as G
from urbangrid.session import checkpoint_root
from urbangrid.sources.tables import read_table


# Stored derived tables that jobs may read instead of recomputing them, keyed by
# (input root, table). Only a running job registers its own fresh outputs.
_STORED: dict[tuple[str, str], str] = {}
# Input roots whose clean cells the running job wants stored at their first use.
_ONCE: set[str] = set()


@contextmanager
def stored_inputs(root: str, **paths: str):
    """Within the block, jobs on ``root`` read the given stored tables.

    ``paths`` maps ``clean`` or ``features`` to the folder a stage has just
    written, so later stages skip the pixel scan and de-duplication.
    """
    keys = [(root, name) for name in paths]
    _STORED.update({(root, name): path for name, path in paths.items()})
    try:
        yield
    finally:
        for key in keys:
            _STORED.pop(key, None)


def cells_computed_once(job):
    """Let a job that reads the clean cells several times store them at the first use.

    The pixels are then scanned and de-duplicated once, also for the jobs that this one calls.
    Later jobs start from the raw tables again. The stored cells stay until the user clears
    the checkpoint folder, since the job's result may be read from them.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        if root in _ONCE or (root, "clean") in _STORED or (root, "features") in _STORED:
            return job(spark, root, *args, **kwargs)
        _ONCE.add(root)
        try:
            return job(spark, root, *args, **kwargs)
        finally:
            _ONCE.discard(root)
            _STORED.pop((root, "clean"), None)
    return run


def features_stored(root: str) -> bool:
    """Whether ``features`` reads a stored table, so that reading it again costs little."""
    return (root, "features") in _STORED


def _registered(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = _STORED.get((root, name))
    return spark.read.parquet(path) if path else None


def pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raster_pixels")


def tiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raster_tiles")


def census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_units")


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean base-year cells computed from the raw tables."""
    stored = _registered(spark, root, "clean")
    if stored is not None:
        return stored.select(*C.CLEAN_COLUMNS)
    cells = C.clean_cells(pixels(spark, root), tiles(spark, root))
    if root not in _ONCE:
        return cells
    path = f"{checkpoint_root(spark)}/cells-{uuid.uuid4().hex}"
    cells.write.option("compression", "zstd").parquet(path)
    _STORED[root, "clean"] = path
    return spark.read.parquet(path)


def features(spark: SparkSession, root: str) -> DataFrame:
    """Feature cells: clean cells with block key, urban label and density score."""
    stored = _registered(spark, root, "features")
    if stored is not None:
        return stored
    return C.feature_cells(clean(spark, root))


def grown(spark: SparkSession, root: str, rate: float = 0.024, base_year: int = 2020,
          target_year: int = 2030) -> DataFrame:
    return G.compound_growth(features(spark, root), rate, base_year, target_year)


def rule_scored(spark: SparkSession, root: str) -> DataFrame:
    """Grown cells with the threshold rule standing in for the classifier."""
    return FC.threshold_prediction(grown(spark, root))


def rule_transitions(spark: SparkSession, root: str) -> DataFrame:
    return FC.urban_transitions(rule_scored(spark, root)).select(*FC.SPRAWL_COLUMNS)


def window_centres(spark: SparkSession, root: str) -> DataFrame:
    """One stand-in centre per window, at the window's middle."""
    return tiles(spark, root).select(F.col("tile_id").alias("center_id"),
                                     window_centre_lat().alias("lat"),
                                     window_centre_lon().alias("lon"))

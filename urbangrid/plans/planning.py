"""Jobs for planners: settlements, map tiles, catchments of growth centres, a grid that agrees
with the census, and a classifier tuned to find towns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.functions.draws import uniform_draw
from urbangrid.operators import classify
from urbangrid.operators.cells import PIXEL_KEY
from urbangrid.operators.layout import materialize, materialize_columns
from urbangrid.operators.reach import catchments
from urbangrid.operators.settlements import map_tiles, settlement_growth
from urbangrid.plans import inputs, jobs
from urbangrid.session import workspace
from urbangrid.sources.sinks import write_table

log = logging.getLogger("urbangrid")


def settlement_growth_2030(spark: SparkSession, root: str, rate: float = 0.024) -> DataFrame:
    """Connected urban areas of 2030, and whether they are new, growing or merged."""
    return settlement_growth(inputs.features(spark, root), (1 + rate) ** 10)


def map_tiles_by_year(spark: SparkSession, root: str,
                      years: tuple[int, ...] = (1998, 2017, 2022, 2030),
                      rate: float = 0.024) -> DataFrame:
    """Web-map tiles of the grid for every year of the dashboard, stored as a table."""
    path = workspace(spark, root, "map_tiles")
    write_table(map_tiles(inputs.clean(spark, root), years, rate), path)
    return spark.read.parquet(path)


def census_calibrated_cells(spark: SparkSession, root: str, rate: float = 0.024,
                            years: int = 3) -> DataFrame:
    """Clean cells scaled to the census total of the grid's year, stored as a table."""
    counted = jobs.census_totals(spark, root).first()["total_pop"]
    cells = materialize(inputs.clean(spark, root))
    total = cells.agg(F.sum("population")).first()[0]
    target = None if counted is None else counted * (1 + rate) ** years
    factor = target / total if target is not None and total else None
    log.info("census target %s, grid total %s, factor %s", target, total, factor)
    scaled = (F.col("population") * F.lit(target) / F.lit(total)).cast("double")
    path = workspace(spark, root, "calibrated_cells")
    write_table(cells.select("tile_id", "px_row", "px_col", "lat", "lon", "population",
                             scaled.alias("calibrated_population")), path)
    return spark.read.parquet(path)


@inputs.cells_computed_once
def centre_catchment_population(spark: SparkSession, root: str,
                                radii: tuple[int, ...] = (10, 25, 50)) -> DataFrame:
    """Cells and people within some km of each growth centre, now and in 2030."""
    centres = materialize(jobs.stored_ranking(spark, root).select(
        "center_id", F.round("center_lat", 4).alias("center_lat"),
        F.round("center_lon", 4).alias("center_lon")))
    return catchments(inputs.grown(spark, root), centres, radii)


TUNED_MODEL_DIR = "urban_forest_tuned"


def urban_classifier_tuning(spark: SparkSession, root: str,
                            settings: tuple[int, ...] = (32, 256, 1024), folds: int = 5,
                            seed: int = 42) -> DataFrame:
    """Forest settings compared on raster windows that they were not fitted on.

    Neighbouring cells resemble each other, so a window lies whole in one fold. The best
    setting is fitted again on all cells and saved, replacing an earlier tuned model.
    """
    fold = F.floor(uniform_draw("tuning_folds", seed, "tile_id") * folds).cast("int")
    cells = materialize_columns(inputs.features(spark, root).select(
        *PIXEL_KEY, *classify.FEATURES, "is_urban", fold.alias("fold")))
    laid = classify.training_rows(cells, "fold")
    result = materialize(classify.choose_setting(
        classify.compare_settings(cells, laid, settings, folds, seed)))
    if not laid.isEmpty():
        chosen = result.where("chosen").first()
        log.info("chosen settings: %s", chosen)
        classify.save_model(classify.train_classifier(laid, max_bins=chosen.max_bins, seed=seed),
                            workspace(spark, root, TUNED_MODEL_DIR))
    return result

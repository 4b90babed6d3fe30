"""Temporary views for SQL users.

``register_views`` names the raw tables and the derived cell tables so that
analysts can write ``spark.sql("SELECT ... FROM feature_cells ...")``. The
derived views are lazy plans over the raw tables, not copies.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from urbangrid.plans import inputs


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Create or replace the views; returns their names."""
    frames = {
        "raster_pixels": inputs.pixels(spark, root),
        "raster_tiles": inputs.tiles(spark, root),
        "census_units": inputs.census(spark, root),
        "clean_cells": inputs.clean(spark, root),
        "feature_cells": inputs.features(spark, root),
        "grown_cells_2030": inputs.grown(spark, root),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)

"""Connected urban areas and web-map tiles of the population grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.components import connected_components
from urbangrid.operators.layout import materialize


def urban_areas(blocks: DataFrame) -> DataFrame:
    """``node, area`` for ``blocks`` with ``node, y, x``; neighbours, corners too, share an area.

    ``area`` is the least node of its area.
    """
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                      for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])
    ahead = blocks.select(F.col("node").alias("a"), "y", "x", F.explode(steps).alias("step"))
    links = ahead.select("a", (F.col("y") + F.col("step.dy")).alias("y"),
                         (F.col("x") + F.col("step.dx")).alias("x")).join(
        blocks.withColumnRenamed("node", "b"), ["y", "x"]).select("a", "b")
    return blocks.select("node").join(connected_components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("area"))


def settlement_growth(cells: DataFrame, growth: float, threshold: float = 50.0) -> DataFrame:
    """One row per urban area after ``growth``, with the earlier areas that it grew from.

    ``cells`` needs ``grid_id`` and ``population``. A block is urban when any of its cells is.
    """
    future = F.col("population") * growth
    place = F.split("grid_id", "_")
    y, x = (F.round(place[k].cast("double") * 100).cast("long") for k in (0, 1))
    blocks = materialize(cells.groupBy("grid_id").agg(
        F.max("population").alias("most"), F.sum("population").alias("population"),
        F.max(future).alias("most_future"), F.sum(future).alias("future_population")
    ).where(F.col("most_future") > threshold).withColumns({"y": y, "x": x}).withColumn(
        "node", (F.col("y") + 9_000) * 100_000 + F.col("x") + 18_000))
    now = urban_areas(blocks.where(F.col("most") > threshold).select("node", "y", "x"))
    later = urban_areas(blocks.select("node", "y", "x"))
    joined = blocks.join(later, "node").join(now.toDF("node", "area_now"), "node", "left")
    before, after, parts = (F.col(c) for c in ("blocks_2020", "blocks_2030", "areas_2020"))
    return joined.groupBy("area").agg(
        F.min_by("grid_id", "node").alias("area_id"), F.count("area_now").alias("blocks_2020"),
        F.count("*").alias("blocks_2030"), F.sum("population").alias("population"),
        F.sum("future_population").alias("future_population"),
        F.count_distinct("area_now").alias("areas_2020")).drop("area").withColumn(
        "pattern", F.when(parts == 0, "new").when(parts > 1, "merged").when(
            after > before, "expanded").otherwise("unchanged"))


def map_tiles(cells: DataFrame, years: Sequence[int], rate: float, base_year: int = 2020,
              zooms: range = range(6, 13), threshold: float = 50.0) -> DataFrame:
    """Cells, urban cells and people per year and web-map tile.

    Cells are summed once into the tiles of the highest zoom; every lower zoom halves the
    tile numbers.
    """
    top, people = max(zooms), F.col("population")
    x = F.floor((F.col("lon") + 180) / 360 * 2 ** top)
    y = F.floor((1 - F.asinh(F.tan(F.radians("lat"))) / F.pi()) / 2 * 2 ** top)
    sums = []
    for year in years:
        grown = people * (1 + rate) ** (year - base_year)
        sums.append(F.struct(
            F.lit(year).alias("year"), F.count_if(grown > threshold).alias("urban_cells"),
            F.count_if((grown > threshold) & (people <= threshold)).alias("new_urban_cells"),
            F.sum(grown).alias("people")))
    tiles = cells.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count("*").alias("cells"), F.array(*sums).alias("years"))
    cut = lambda c: F.floor(F.col(c) / F.pow(F.lit(2), top - F.col("zoom"))).cast("int").alias(c)
    spread = tiles.select("*", F.explode(F.array(*map(F.lit, zooms))).alias("zoom")).select(
        "zoom", cut("x"), cut("y"), "cells", F.explode("years").alias("of"))
    return spread.groupBy("of.year", "zoom", "x", "y").agg(
        F.sum("cells").alias("cells"), F.sum("of.urban_cells").alias("urban_cells"),
        F.sum("of.new_urban_cells").alias("new_urban_cells"), F.sum("of.people").alias("people"))

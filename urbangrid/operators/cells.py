"""Raster pixels to clean cells to feature cells.

The pixel table is the largest input and is skewed (one metro window holds a
large share of all pixels), so the per-pixel work is narrow: filters and
projections that run inside one code-generated stage. The window table joins
on ``tile_id``; it is small next to the pixels, and Spark broadcasts it only
while its measured size is under the broadcast threshold, otherwise adaptive
execution splits the skewed join partitions. The one shuffle is the removal
of exact repeated pixel rows, hashed on the window and the pixel's row so that no
window lands on a single task and neighbouring pixels stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.functions.geo import STUDY_LAT, STUDY_LON, in_box, pixel_lat, pixel_lon
from urbangrid.functions.numbers import above_f32, round_half_up

PIXEL_KEY = ["tile_id", "px_row", "px_col"]
CLEAN_COLUMNS = ["tile_id", "px_row", "px_col", "lon", "lat", "population", "year"]


def populated_pixels(pixels: DataFrame, min_population: float = 0.1) -> DataFrame:
    """Pixels holding people: value not null, not NaN and above the cut in 32-bit.

    No-data markers are large negatives and fall out with the comparison.
    """
    return pixels.filter(above_f32("value", min_population))


def _windows(tiles: DataFrame) -> DataFrame:
    return tiles.select("tile_id", "transform")


def pixel_coordinates(pixels: DataFrame, tiles: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Attach each pixel's centre ``lon``/``lat`` from its window's transform.

    Pixels of a window missing from ``tiles`` drop, or keep null coordinates
    with ``keep_unmatched``.
    """
    how = "left" if keep_unmatched else "inner"
    return (pixels.join(_windows(tiles), "tile_id", how)
            .select("tile_id", "px_row", "px_col",
                    pixel_lon().alias("lon"), pixel_lat().alias("lat"), "value"))


def clip_to_box(df: DataFrame, lat=STUDY_LAT, lon=STUDY_LON) -> DataFrame:
    """Rows whose unrounded centre lies in the box, all edges inclusive."""
    return df.filter(in_box("lat", "lon", lat, lon))


def complete_cells(df: DataFrame, nan_columns=("value", "lon", "lat")) -> DataFrame:
    """Drop rows with a null in any column or a NaN in a floating column."""
    cond = F.lit(True)
    for name in nan_columns:
        cond = cond & ~F.isnan(F.col(name))
    return df.dropna(how="any").filter(cond)


def standardize_cells(df: DataFrame, decimals: int = 5, year: int = 2020) -> DataFrame:
    """Stored cell form: rounded coordinates, double population, base year."""
    return df.select(
        "tile_id", "px_row", "px_col",
        round_half_up("lon", decimals).alias("lon"),
        round_half_up("lat", decimals).alias("lat"),
        F.col("population").cast("double").alias("population"),
        F.lit(year).cast("int").alias("year"))


def clipped_cells(pixels: DataFrame, tiles: DataFrame, min_population: float = 0.1,
                  lat=STUDY_LAT, lon=STUDY_LON) -> DataFrame:
    """Populated, georeferenced pixels inside the box; ``population`` as double."""
    located = pixel_coordinates(populated_pixels(pixels, min_population), tiles)
    return (clip_to_box(located, lat, lon)
            .select("tile_id", "px_row", "px_col", "lon", "lat",
                    F.col("value").cast("double").alias("population")))


def clean_cells(pixels: DataFrame, tiles: DataFrame, min_population: float = 0.1,
                lat=STUDY_LAT, lon=STUDY_LON, decimals: int = 5, year: int = 2020) -> DataFrame:
    """Clean base-year cells, one row per surviving pixel.

    Repeated pixel rows are exact copies, so the de-duplication runs on the
    narrow populated rows (key and float value) right after the pushed-down
    filter; georeferencing and the box test follow on the distinct rows.
    """
    distinct = populated_pixels(pixels, min_population).select(*PIXEL_KEY, "value").repartition(
        "tile_id", "px_row").distinct()
    located = pixel_coordinates(distinct, tiles)
    clipped = (clip_to_box(located, lat, lon)
               .select("tile_id", "px_row", "px_col", "lon", "lat",
                       F.col("value").cast("double").alias("population")))
    return standardize_cells(clipped, decimals, year)


def add_grid_id(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Key of the roughly 1 km block: ``"<lat>_<lon>"`` of the rounded values."""
    lat = round_half_up("lat", decimals).cast("string")
    lon = round_half_up("lon", decimals).cast("string")
    return df.withColumn("grid_id", F.concat_ws("_", lat, lon))


def label_urban(df: DataFrame, threshold: float = 50.0, source: str = "population") -> DataFrame:
    """``is_urban`` 1 when the population is strictly above the threshold."""
    return df.withColumn("is_urban", F.when(F.col(source) > threshold, 1).otherwise(0).cast("int"))


def add_density_score(df: DataFrame, source: str = "population") -> DataFrame:
    """``density_score = ln(1 + source)``."""
    return df.withColumn("density_score", F.log1p(F.col(source)))


def feature_cells(clean: DataFrame, grid_decimals: int = 2, threshold: float = 50.0) -> DataFrame:
    """Clean cells plus ``grid_id``, ``is_urban`` and ``density_score``."""
    return add_density_score(label_urban(add_grid_id(clean, grid_decimals), threshold))


def shares(counted: DataFrame) -> DataFrame:
    """Total, urban and rural cell counts with percentage shares."""
    total = F.count(F.lit(1))
    urban = F.count_if(F.col("is_urban") == 1)
    rural = F.count_if(F.col("is_urban") == 0)
    agg = counted.agg(total.alias("total_cells"), urban.alias("urban_cells"),
                      rural.alias("rural_cells"))

    def pct(c):
        return F.try_divide(100.0 * F.col(c), F.col("total_cells"))

    return agg.select("total_cells", "urban_cells", "rural_cells",
                      pct("urban_cells").alias("urban_pct"), pct("rural_cells").alias("rural_pct"))

"""Data-quality profiles of the raw inputs.

Per-window counts are computed in two levels: first per stretch of 64 pixels in a row
(not skewed, since the key includes row and stretch), where one bit stands for each pixel,
then per window, where partial aggregation leaves at most one row per window and partition.
A window that holds a large share of the pixels therefore never lands on one task. Where
neighbouring pixels are stored together, a stretch is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from urbangrid.functions.geo import STUDY_LAT, STUDY_LON, in_box, pixel_lat, pixel_lon
from urbangrid.functions.numbers import above_f32


def tile_quality(pixels: DataFrame, tiles: DataFrame, min_population: float = 0.1,
                 lat=STUDY_LAT, lon=STUDY_LON) -> DataFrame:
    """One row per window found in either table, with its counts."""
    meta = tiles.select("tile_id", "transform", "nodata")
    located = pixels.join(meta, "tile_id", "left")
    value = F.col("value")
    populated = above_f32(value, min_population)
    nodata_hit = F.col("nodata").isNotNull() & (value == F.col("nodata").cast("float"))
    outside = ~in_box(pixel_lat(), pixel_lon(), lat, lon)
    bit = F.coalesce(F.expr("shiftleft(1L, px_col & 63)"), F.lit(1).cast("bigint"))
    per_stretch = located.groupBy("tile_id", "px_row", F.shiftright("px_col", 6)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(F.isnan(value)).alias("nans"),
        F.count_if(nodata_hit).alias("nodata"),
        F.bit_or(bit).alias("pixels"),
        F.bit_or(F.when(populated, bit)).alias("populated"),
        F.bit_or(F.when(populated & outside, bit)).alias("outside"))
    per_tile = per_stretch.groupBy("tile_id").agg(
        F.sum("rows").alias("pixel_rows"),
        F.sum(F.bit_count("pixels")).alias("distinct_pixels"),
        F.sum("nulls").alias("null_values"), F.sum("nans").alias("nan_values"),
        F.sum("nodata").alias("nodata_values"),
        F.coalesce(F.sum(F.bit_count("populated")), F.lit(0)).alias("populated_pixels"),
        F.coalesce(F.sum(F.bit_count("outside")), F.lit(0)).alias("outside_pixels"))
    sizes = tiles.select("tile_id", (F.col("width").cast("long") * F.col("height"))
                         .alias("expected_pixels"))
    both = per_tile.join(sizes, "tile_id", "full_outer")
    zero = F.lit(0).cast("bigint")

    def counted(c):
        return F.coalesce(F.col(c).cast("bigint"), zero)

    known = F.col("expected_pixels").isNotNull()
    return both.select(
        "tile_id", counted("pixel_rows").alias("pixel_rows"),
        counted("distinct_pixels").alias("distinct_pixels"),
        F.col("expected_pixels").cast("bigint").alias("expected_pixels"),
        counted("null_values").alias("null_values"), counted("nan_values").alias("nan_values"),
        counted("nodata_values").alias("nodata_values"),
        counted("populated_pixels").alias("populated_pixels"),
        F.when(known, counted("outside_pixels")).alias("outside_pixels"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, table row count, nulls and NaNs (one pass each)."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
            if isinstance(field.dataType, (FloatType, DoubleType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"_x{i}"))
        summary = df.agg(*aggs)
        rows = []
        for i, field in enumerate(df.schema.fields):
            nan = (F.col(f"_x{i}") if isinstance(field.dataType, (FloatType, DoubleType))
                   else F.lit(None).cast("bigint"))
            rows.append(F.struct(F.lit(field.name).alias("column_name"),
                                 F.lit(field.dataType.simpleString()).alias("column_type"),
                                 F.col(f"_n{i}").cast("bigint").alias("null_count"),
                                 nan.cast("bigint").alias("nan_count")))
        part = summary.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                              F.explode(F.array(*rows)).alias("c"))
        part = part.select("table_name", "c.column_name", "c.column_type",
                           F.col("row_count").cast("bigint").alias("row_count"),
                           "c.null_count", "c.nan_count")
        out = part if out is None else out.unionByName(part)
    return out


def schema_profile(df: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per column in stored order: name, type, 1-based position, row count."""
    cols = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("column_type"),
                     F.lit(i + 1).alias("position"))
            for i, f in enumerate(df.schema.fields)]
    summary = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    out = summary.select(F.explode(F.array(*cols)).alias("c"), "row_count").select(
        "c.column_name", "c.column_type", F.col("c.position").cast("int").alias("position"),
        "row_count")
    for name, value in (extra or {}).items():
        out = out.withColumn(name, value)
    return out


def glob_regex(pattern: str) -> str:
    """Shell wildcard ('*' any run, '?' one character) as an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "$"


def matching_windows(tiles: DataFrame, pattern: str = "*.tif",
                     columns: Sequence[str] = ("tile_id", "file_path")) -> DataFrame:
    """Windows whose file name (last path segment) matches ``pattern``."""
    name = F.regexp_extract(F.col("file_path"), "([^/]*)$", 1)
    return tiles.filter(name.rlike(glob_regex(pattern))).select(*columns)


# Spellings of the study area's coordinate system seen in window metadata.
WGS84_SPELLINGS = ("EPSG:4326", "WGS 84", "WGS84", "WGS_1984")


def window_metadata_audit(tiles: DataFrame, on_time_days: int = 14) -> DataFrame:
    """Per window: canonical CRS, respelled or unknown CRS, missing no-data, arrival lag.

    ``lag_days`` counts whole days after the first window's arrival date;
    ``late`` marks windows landing more than ``on_time_days`` after it.
    """
    stored = F.col("crs")
    plain = F.upper(F.trim(stored))
    canonical = F.when(plain.isin(*WGS84_SPELLINGS), F.lit("EPSG:4326")).otherwise(plain)
    first_day = tiles.agg(F.min(F.to_date("ingested_at")).alias("d")).first()["d"]
    lag = F.datediff(F.to_date("ingested_at"), F.lit(first_day))
    return tiles.select(
        "tile_id", "file_path", stored.alias("crs_stored"), canonical.alias("crs"),
        (stored != canonical).alias("crs_respelled"),
        (canonical != F.lit("EPSG:4326")).alias("crs_unknown"),
        F.col("nodata").isNull().alias("nodata_missing"),
        lag.alias("lag_days"), (lag > on_time_days).alias("late"))

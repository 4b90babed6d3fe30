"""Georeferencing expressions for raster windows.

A window's affine transform ``(a, b, c, d, e, f)`` maps pixel (row, col) to the
centre coordinates ``lon = a*(col+.5) + b*(row+.5) + c`` and
``lat = d*(col+.5) + e*(row+.5) + f``. Everything stays a JVM expression so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Study-area bounding box in degrees, all four edges inclusive.
STUDY_LAT = (23.0, 37.0)
STUDY_LON = (60.0, 77.0)


def _t(transform: str, part: str) -> Column:
    return F.col(f"{transform}.{part}")


def pixel_lon(transform: str = "transform", row: str = "px_row", col: str = "px_col") -> Column:
    return ((_t(transform, "a") * (F.col(col) + 0.5)) + (_t(transform, "b") * (F.col(row) + 0.5))
            + _t(transform, "c"))


def pixel_lat(transform: str = "transform", row: str = "px_row", col: str = "px_col") -> Column:
    return ((_t(transform, "d") * (F.col(col) + 0.5)) + (_t(transform, "e") * (F.col(row) + 0.5))
            + _t(transform, "f"))


def window_centre_lon(transform: str = "transform", width: str = "width",
                      height: str = "height") -> Column:
    return ((_t(transform, "a") * F.col(width) / 2) + (_t(transform, "b") * F.col(height) / 2)
            + _t(transform, "c"))


def window_centre_lat(transform: str = "transform", width: str = "width",
                      height: str = "height") -> Column:
    return ((_t(transform, "d") * F.col(width) / 2) + (_t(transform, "e") * F.col(height) / 2)
            + _t(transform, "f"))


def in_box(lat: Column | str, lon: Column | str, lat_range=STUDY_LAT, lon_range=STUDY_LON) -> Column:
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return (lat.between(float(lat_range[0]), float(lat_range[1]))
            & lon.between(float(lon_range[0]), float(lon_range[1])))

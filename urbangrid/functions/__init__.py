"""Column expressions shared by the operators; all are built-in Spark functions."""

from urbangrid.functions.draws import uniform_draw
from urbangrid.functions.geo import (
    STUDY_LAT, STUDY_LON, in_box, pixel_lat, pixel_lon, window_centre_lat, window_centre_lon,
)
from urbangrid.functions.numbers import above_f32, growth_factor, parse_whole_number, round_half_up
from urbangrid.functions.text import one_decimal, thousands

__all__ = [
    "uniform_draw", "STUDY_LAT", "STUDY_LON", "in_box", "pixel_lat", "pixel_lon",
    "window_centre_lat", "window_centre_lon", "above_f32", "growth_factor",
    "parse_whole_number", "round_half_up", "one_decimal", "thousands",
]

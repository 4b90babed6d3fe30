"""Incremental cleaning of raster windows as their metadata files land."""

from urbangrid.streaming.tile_stream import start_clean_cell_stream

__all__ = ["start_clean_cell_stream"]

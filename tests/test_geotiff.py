"""The GeoTIFF source: every layout read back, byte ranges, large files and errors."""

import os
import tempfile

import numpy as np
import pytest
from pyarrow import fs

from tests.tiff import tiff_bytes
from urbangrid.sources import geotiff

ROTATED = (0.0003, 0.0001, 66.5, -0.0002, -0.0004, 31.25)
UPRIGHT = (0.5, 0.0, 60.0, 0.0, -0.25, 37.0)
LAYOUTS = {
    "plain": {}, "moto": {"order": ">"}, "big": {"big": True}, "big_moto": {"big": True, "order": ">"},
    "tiles": {"tile": 16}, "packed": {"deflate": True}, "packed_tiles": {"deflate": True, "tile": 16},
    "steps": {"deflate": True, "predictor": 2}, "steps_moto": {"predictor": 2, "order": ">"},
    "planes": {"deflate": True, "predictor": 3}, "plane_tiles": {"predictor": 3, "tile": 16},
    "one_strip": {"strip": 37}, "scaled": {"scaled": True, "transform": UPRIGHT},
}


def write(folder, name, data):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(data)


@pytest.fixture(scope="module")
def raster():
    """A folder with one file for each layout, and the grid that they all hold."""
    folder = tempfile.mkdtemp(prefix="run-")
    grid = np.random.default_rng(1).gamma(0.3, 40, (37, 29)).astype("f4")
    grid[3, 4], grid[5, 6] = -99999, np.nan
    for name, layout in LAYOUTS.items():
        write(folder, f"{name[0]}/{name}.tif",
              tiff_bytes(grid, **{"transform": ROTATED, "nodata": -99999.0, **layout}))
    write(folder, "notes.txt", b"not a raster")
    return folder, grid


def test_metadata_of_every_layout(spark, raster):
    rows = geotiff.read_windows(spark, raster[0]).collect()
    assert sorted(os.path.basename(row.path) for row in rows) == sorted(f"{x}.tif" for x in LAYOUTS)
    for row in rows:
        want = UPRIGHT if "scaled" in row.path else ROTATED
        assert tuple(row)[1:] == (29, 37, "float32", *want, -99999.0)


@pytest.mark.parametrize("split_bytes", [700, 64 << 20])
def test_pixels_of_every_layout(spark, raster, split_bytes):
    folder, grid = raster
    rows = geotiff.read_pixels(spark, folder, split_bytes=split_bytes).toPandas()
    assert len(rows) == grid.size * len(LAYOUTS)
    assert not rows.duplicated(["path", "px_row", "px_col"]).any()
    np.testing.assert_array_equal(rows.value.to_numpy(), grid[rows.px_row, rows.px_col])


def test_optional_parts(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    grid = np.ones((9, 4), "f4")
    write(folder, "bare.tif", tiff_bytes(grid))
    write(folder, "nan.tif", tiff_bytes(grid, nodata=float("nan")))
    write(folder, "point.tif", tiff_bytes(grid, transform=UPRIGHT, point=True))
    write(folder, "sparse.tif", tiff_bytes(grid, nodata=-1.0, empty=[1], deflate=True))
    write(folder, "sparse_plain.tif", tiff_bytes(grid, nodata=-1.0, empty=[1]))
    found = {os.path.basename(row.path)[:-4]: row
             for row in geotiff.read_windows(spark, folder).collect()}
    assert tuple(found["bare"])[4:] == (None,) * 7
    assert np.isnan(found["nan"].nodata) and found["nan"].a is None
    assert (found["point"].c, found["point"].f) == (59.75, 37.125)
    pixels = geotiff.read_pixels(spark, folder, "sparse*.tif").toPandas()
    assert len(pixels) == 2 * 36 and (pixels.value == np.where(
        pixels.px_row.between(3, 5), -1, 1)).all()


def test_file_of_more_than_two_gigabytes():
    folder = tempfile.mkdtemp(prefix="run-")
    side, value = 28_000, np.float32(7.5)
    small = tiff_bytes(np.zeros((2, 2), "f4"), transform=ROTATED, strip=2)
    # The same header for one strip of 3.1 GB; the file system stores its zeros as a hole.
    size = 4 * side * side
    head = small[:4] + (8 + size).to_bytes(4, "little")
    table = bytearray(small[8 + 16:])
    old, move = 8 + 16, size - 16
    for at in range(2, 2 + 12 * int.from_bytes(table[:2], "little"), 12):
        tag = int.from_bytes(table[at:at + 2], "little")
        held = int.from_bytes(table[at + 8:at + 12], "little")
        new = {256: side, 257: side, 278: side, 279: size}.get(tag, held + move if tag > 30000 else held)
        if tag == 278:
            table[at + 2:at + 4] = (4).to_bytes(2, "little")
        table[at + 8:at + 12] = new.to_bytes(4, "little")
    path = f"{folder}/large.tif"
    with open(path, "wb") as file:
        file.write(head)
        file.seek(8 + 4 * (side * 27_000 + 11))
        file.write(value.tobytes())
        file.seek(8 + size)
        file.write(table)
    assert old == 24 and os.path.getsize(path) > 3_000_000_000
    assert geotiff.matching_files(folder, "*.tif") == [(path, os.path.getsize(path))]
    storage = fs.LocalFileSystem()
    row = geotiff._window_rows(storage, [path]).to_pylist()[0]
    assert (row["width"], row["height"], row["a"], row["f"]) == (side, side, ROTATED[0], ROTATED[5])
    ranges = [x.parts for x in geotiff.plan_ranges([(path, os.path.getsize(path))], 64 << 20)]
    hit = next(parts for parts in ranges if parts[0][1] > 4 * side * 27_000 - (64 << 20))
    found = [batch.filter(batch.column("value").to_numpy() > 0).to_pylist()
             for parts in (hit, ranges[ranges.index(hit) + 1]) for p in parts
             for batch in geotiff._pixel_rows(storage, *p)]
    assert [x for rows in found for x in rows] == [
        {"path": path, "px_row": 27_000, "px_col": 11, "value": 7.5}]


def test_ranges_cover_each_byte_once():
    files = [("a", 10), ("b", 3), ("c", 0), ("d", 25), ("e", 1)]
    ranges = list(geotiff.plan_ranges(files, 10))
    assert all(sum(end - first for _, first, end in x.parts) <= 10 for x in ranges)
    for name, size in files:
        held = [k for x in ranges for path, first, end in x.parts if path == name
                for k in range(first, end)]
        assert held == list(range(size))


def test_errors_name_the_cause(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(Exception, match="no file matching"):
        geotiff.read_windows(spark, folder).collect()
    write(folder, "broken.tif", b"II*")
    with pytest.raises(Exception, match="broken.tif"):
        geotiff.read_windows(spark, folder).collect()

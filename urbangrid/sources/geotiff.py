"""GeoTIFF rasters as a Spark data source: window metadata and pixels.

``read_windows`` reads the headers of all files and nothing else. ``read_pixels`` plans its
tasks as byte ranges of the files, from their sizes alone. A task reads the headers of its
files and then the strips or tiles that begin in its range, so a large raster is spread over
many tasks, of which none holds more than one strip; uncompressed strips are cut further.

Read are classic TIFF and BigTIFF of either byte order with one band of 32-bit floats, in
strips or tiles, plain or DEFLATE, with any predictor. Other files fail with an error that
names them. Files may lie on any storage that PyArrow can open.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# TIFF tags.
WIDTH, HEIGHT, BITS, COMPRESSION, SAMPLES, PREDICTOR, SAMPLE_FORMAT = \
    256, 257, 258, 259, 277, 317, 339
STRIP_OFFSETS, ROWS_PER_STRIP, STRIP_BYTES = 273, 278, 279
TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTES = 322, 323, 324, 325
PIXEL_SCALE, TIEPOINT, MODEL_TRANSFORM, GEO_KEYS, GDAL_NODATA = 33550, 33922, 34264, 34735, 42113
#: Geographic key that tells whether coordinates name a pixel's corner (1) or middle (2).
RASTER_TYPE = 1025
#: NumPy types by TIFF field type.
FIELD_TYPES = {1: "u1", 2: "S1", 3: "u2", 4: "u4", 5: "u8", 6: "i1", 8: "i2", 9: "i4",
               11: "f4", 12: "f8", 16: "u8", 17: "i8"}
COMPRESSIONS = {1: None, 8: "deflate", 32946: "deflate"}

WINDOW_SCHEMA = ("path string, width int, height int, dtype string, a double, b double, "
                 "c double, d double, e double, f double, nodata double")
PIXEL_SCHEMA = "path string, px_row int, px_col int, value float"
#: Bytes of an uncompressed strip, and pixels of any block, that are handled at once.
BLOCK_BYTES = 4 << 20


def read_windows(spark: SparkSession, root: str, pattern: str = "*.tif") -> DataFrame:
    """One row per file below ``root`` whose name matches ``pattern``.

    ``a`` to ``f`` place the outer corner of pixel (row, col) at lon = a col + b row + c and
    lat = d col + e row + f. They are null without a transform, as is ``nodata`` where the
    file declares none. Raises an error if no file matches.
    """
    return _load(spark, root, pattern, "windows")


def read_pixels(spark: SparkSession, root: str, pattern: str = "*.tif",
                split_bytes: int = 64 << 20) -> DataFrame:
    """One row per pixel of the same files: ``path, px_row, px_col, value``.

    ``split_bytes`` is the size of a task's share of the files.
    """
    return _load(spark, root, pattern, "pixels", split_bytes=str(split_bytes))


def with_window_ids(files: DataFrame, root: str, tiles: DataFrame) -> DataFrame:
    """Rows of either reader with the ``tile_id`` and ``file_path`` of the window table.

    ``tiles`` names each window's file by its path below ``root``; files that it doesn't
    name are left out.
    """
    _, top = open_storage(root)
    name = F.substr("path", F.lit(len(top.rstrip("/")) + 2))
    return files.withColumn("file_path", name).drop("path").join(
        tiles.select("tile_id", "file_path"), "file_path")


def _load(spark: SparkSession, root: str, pattern: str, rows: str, **options: str) -> DataFrame:
    # Workers get this module with their tasks and need only NumPy and PyArrow.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(GeoTiffSource)
    return spark.read.format(GeoTiffSource.name()).options(
        pattern=pattern, rows=rows, **options).load(root)


class GeoTiffSource(DataSource):
    """``spark.read.format("geotiff").option("rows", "windows" or "pixels").load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "geotiff"

    def schema(self) -> str:
        return WINDOW_SCHEMA if self.options.get("rows") == "windows" else PIXEL_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


@dataclass
class _Ranges(InputPartition):
    """Parts of files, each a path with its first and end byte."""

    parts: list[tuple[str, int, int]]


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.root = options["path"]
        self.pattern = options.get("pattern", "*.tif")
        self.windows = options.get("rows") == "windows"
        self.split = int(options.get("split_bytes", 64 << 20))

    def partitions(self) -> list[_Ranges]:
        files = matching_files(self.root, self.pattern)
        if not files:
            raise FileNotFoundError(f"no file matching {self.pattern!r} below {self.root}")
        if self.windows:
            return [_Ranges([(path, 0, size) for path, size in files[at:at + 64]])
                    for at in range(0, len(files), 64)]
        return list(plan_ranges(files, self.split))

    def read(self, partition: _Ranges) -> Iterator[pa.RecordBatch]:
        storage, _ = open_storage(self.root)
        if self.windows:
            yield _window_rows(storage, [path for path, *_ in partition.parts])
            return
        for path, first, end in partition.parts:
            yield from _pixel_rows(storage, path, first, end)


def open_storage(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if root.startswith("file:"):
        root = "/" + root[5:].lstrip("/")
    return fs.FileSystem.from_uri(root)


def matching_files(root: str, pattern: str) -> list[tuple[str, int]]:
    """Path and size of every file at or below ``root`` whose name matches, by path."""
    storage, top = open_storage(root)
    found = storage.get_file_info(top)
    if found.type == fs.FileType.Directory:
        files = storage.get_file_info(fs.FileSelector(top, recursive=True))
    else:
        files = [found]
    return sorted((info.path, info.size) for info in files
                  if info.type == fs.FileType.File and fnmatchcase(info.base_name, pattern))


def plan_ranges(files: list[tuple[str, int]], split: int) -> Iterator[_Ranges]:
    """Cut the files into ranges of at most ``split`` bytes; small files share a task."""
    parts, held = [], 0
    for path, size in files:
        for first in range(0, size, split):
            end = min(first + split, size)
            if held and held + end - first > split:
                yield _Ranges(parts)
                parts, held = [], 0
            parts.append((path, first, end))
            held += end - first
    if parts:
        yield _Ranges(parts)


class Header:
    """The tags of a file's first image, read from the file as they are asked for."""

    def __init__(self, file, path: str):
        self.file, self.path = file, path
        start = file.read_at(16, 0)
        self.order = {b"II": "<", b"MM": ">"}.get(start[:2]) if len(start) == 16 else None
        kind = struct.unpack(self.order + "H", start[2:4])[0] if self.order else 0
        if kind == 42:
            at, count, entry, self.word = self._unpack("I", start[4:8]), "H", 12, "I"
        elif kind == 43:
            at, count, entry, self.word = self._unpack("Q", start[8:16]), "Q", 20, "Q"
        else:
            raise ValueError(f"{path} is not a TIFF file")
        size = struct.calcsize(self.order + count)
        n = self._unpack(count, file.read_at(size, at))
        table = file.read_at(n * entry, at + size)
        self.entries = {}
        for k in range(0, len(table), entry):
            tag, field = struct.unpack(self.order + "HH", table[k:k + 4])
            self.entries[tag] = field, table[k + 4:k + entry]
        self._check()

    def _unpack(self, kind: str, data: bytes) -> int:
        return struct.unpack(self.order + kind, data)[0]

    def _check(self) -> None:
        found = [self.first(tag, default) for tag, default in (
            (BITS, 1), (SAMPLE_FORMAT, 1), (SAMPLES, 1))]
        if found != [32, 3, 1]:
            raise ValueError(f"{self.path} does not hold one band of 32-bit floats")

    def values(self, tag: int) -> np.ndarray | bytes | None:
        """All values of a tag: bytes for text, otherwise an array in native byte order."""
        if tag not in self.entries:
            return None
        field, data = self.entries[tag]
        size = struct.calcsize(self.order + self.word)
        n = self._unpack(self.word, data[:size])
        kind = np.dtype(FIELD_TYPES[field]).newbyteorder(self.order)
        held = data[size:]
        if n * kind.itemsize > size:
            held = self.file.read_at(n * kind.itemsize, self._unpack(self.word, held))
        if field == 2:
            return held[:n].split(b"\0")[0]
        found = np.frombuffer(held, kind, n)
        return found.astype(found.dtype.newbyteorder("="))

    def first(self, tag: int, default: int) -> int:
        found = self.values(tag)
        return default if found is None else int(found[0])

    def transform(self) -> tuple[float, ...] | None:
        """a to f of ``read_windows``."""
        matrix, scale, tie = (self.values(x) for x in (MODEL_TRANSFORM, PIXEL_SCALE, TIEPOINT))
        if matrix is not None:
            a, b, c, d, e, f = matrix[[0, 1, 3, 4, 5, 7]].tolist()
        elif scale is not None and tie is not None:
            a, b, d, e = float(scale[0]), 0.0, 0.0, -float(scale[1])
            c, f = float(tie[3] - tie[0] * a), float(tie[4] - tie[1] * e)
        else:
            return None
        keys = self.values(GEO_KEYS)
        if keys is not None and [RASTER_TYPE, 0, 1, 2] in keys.reshape(-1, 4).tolist():
            c, f = c - (a + b) / 2, f - (d + e) / 2
        return a, b, c, d, e, f

    def nodata(self) -> float | None:
        text = (self.values(GDAL_NODATA) or b"").strip()
        return float(text) if text else None


def _window_rows(storage: fs.FileSystem, paths: list[str]) -> pa.RecordBatch:
    rows = []
    for path in paths:
        with storage.open_input_file(path) as file:
            head = Header(file, path)
            rows.append({"path": path, "width": head.first(WIDTH, 0), "height": head.first(HEIGHT, 0),
                         "dtype": "float32", "nodata": head.nodata(),
                         **dict(zip("abcdef", head.transform() or [None] * 6))})
    kinds = {"path": pa.string(), "width": pa.int32(), "height": pa.int32(), "dtype": pa.string(),
             **{name: pa.float64() for name in (*"abcdef", "nodata")}}
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _pixel_rows(storage: fs.FileSystem, path: str, first: int,
                end: int) -> Iterator[pa.RecordBatch]:
    """The pixels of the blocks whose data begin between the two bytes of the file."""
    with storage.open_input_file(path) as file:
        head = Header(file, path)
        width, height = head.first(WIDTH, 0), head.first(HEIGHT, 0)
        method, predictor = head.first(COMPRESSION, 1), head.first(PREDICTOR, 1)
        if method not in COMPRESSIONS or predictor not in (1, 2, 3):
            raise ValueError(f"{path}: compression {method} with predictor {predictor} can't be read")
        blank = head.nodata() or 0.0
        for offset, size, row, col, rows, cols in _blocks(head, width, height, first, end):
            if size:
                data = file.read_at(size, offset)
                data = zlib.decompress(data) if COMPRESSIONS[method] else data
                grid = _unpredict(data, predictor, head.order, rows, cols)
            else:
                # A block without data is one that the writer left out as empty.
                grid = np.full((rows, cols), blank, np.float32)
            grid = grid[:height - row, :width - col]
            step = max(1, BLOCK_BYTES // 4 // grid.shape[1])
            for at in range(0, len(grid), step):
                yield _pixel_batch(path, grid[at:at + step], row + at, col)


def _blocks(head: Header, width: int, height: int, first: int,
            end: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Offset, bytes, first row and column, rows and columns of the blocks in a byte range."""
    if TILE_OFFSETS in head.entries:
        cols, rows = head.first(TILE_WIDTH, 0), head.first(TILE_LENGTH, 0)
        offsets, sizes = head.values(TILE_OFFSETS), head.values(TILE_BYTES)
    else:
        cols, rows = width, min(head.first(ROWS_PER_STRIP, height), height)
        offsets, sizes = head.values(STRIP_OFFSETS), head.values(STRIP_BYTES)
    across = -(-width // cols)
    plain = (TILE_OFFSETS not in head.entries and head.first(COMPRESSION, 1) == 1
             and head.first(PREDICTOR, 1) == 1)
    starts, sizes = offsets.astype(np.int64), sizes.astype(np.int64)
    # The data of an uncompressed strip may reach into the range from before it.
    reach = np.maximum(sizes, 1) if plain else 1
    for k in np.flatnonzero((starts < end) & (starts + reach > first)).tolist():
        offset, size = int(starts[k]), int(sizes[k])
        row, col = k // across * rows, k % across * cols
        deep = rows if TILE_OFFSETS in head.entries else min(rows, height - row)
        if not plain or not size:
            if first <= offset < end:
                yield offset, size, row, col, deep, cols
            continue
        step = max(1, BLOCK_BYTES // (4 * width))
        for at in range(0, deep, step):
            place = offset + 4 * width * at
            if first <= place < end:
                part = min(step, deep - at)
                yield place, 4 * width * part, row + at, 0, part, width


def _unpredict(data: bytes, predictor: int, order: str, rows: int, cols: int) -> np.ndarray:
    """The grid of a block, with the differences that a predictor stored summed up again."""
    if predictor == 3:
        # Rows hold all first bytes, then all second ones and so on, as byte differences.
        planes = np.cumsum(np.frombuffer(data, np.uint8, 4 * rows * cols).reshape(rows, -1),
                           axis=1, dtype=np.uint8)
        return np.ascontiguousarray(planes.reshape(rows, 4, cols).transpose(0, 2, 1)).view(
            ">f4")[..., 0].astype(np.float32)
    if predictor == 2:
        steps = np.frombuffer(data, order + "u4", rows * cols).reshape(rows, cols)
        return np.cumsum(steps, axis=1, dtype=np.uint32).view(np.float32)
    return np.frombuffer(data, order + "f4", rows * cols).reshape(rows, cols).astype(np.float32)


def _pixel_batch(path: str, grid: np.ndarray, row: int, col: int) -> pa.RecordBatch:
    rows, cols = (np.arange(n, dtype=np.int32) for n in grid.shape)
    return pa.RecordBatch.from_arrays(
        [pa.array([path]).take(pa.array(np.zeros(grid.size, np.int8))),
         pa.array(np.repeat(rows + row, grid.shape[1])),
         pa.array(np.tile(cols + col, grid.shape[0])), pa.array(grid.ravel())],
        ["path", "px_row", "px_col", "value"])

"""Discovery of input files and tables by name pattern."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; other storage errors are raised."""
    place, files = _file_system(spark, path)
    return files.exists(place)


def matching_paths(spark: SparkSession, root: str, pattern: str, recursive: bool = True,
                   exclude: Sequence[str] = ()) -> list[str]:
    """Files and folders below ``root`` whose own name matches the glob ``pattern``.

    A table stored as a folder of part files counts once, under the folder's name.
    Folders named in ``exclude`` are not entered.
    """
    top, files = _file_system(spark, root)
    found, folders = [], [top] if files.exists(top) else []
    while folders:
        for entry in files.listStatus(folders.pop()):
            name = entry.getPath().getName()
            if name in exclude:
                continue
            if fnmatchcase(name, pattern):
                found.append(entry.getPath().toString())
            elif recursive and entry.isDirectory():
                folders.append(entry.getPath())
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    place, files = _file_system(spark, path)
    stream = files.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears under its name only when it is complete.

    Fails if the file exists, so of two writers only one succeeds. The storage must rename
    files atomically, as HDFS and local disks do.
    """
    draft, files = _file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
    context.rename(draft, hadoop.Path(path), spark.sparkContext._gateway.new_array(
        getattr(hadoop, "Options$Rename"), 0))


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def read_matching(spark: SparkSession, root: str, pattern: str, fmt: str = "parquet",
                  recursive: bool = True, exclude: Sequence[str] = (),
                  **options: str) -> DataFrame:
    """Read every file or folder table below ``root`` whose name matches ``pattern``.

    Raises ``FileNotFoundError`` when nothing matches, instead of returning an
    empty table that would silently yield zero totals downstream.
    """
    paths = matching_paths(spark, root, pattern, recursive, exclude)
    if not paths:
        raise FileNotFoundError(f"no file matching {pattern!r} below {root}")
    return spark.read.format(fmt).options(**options).load(paths)

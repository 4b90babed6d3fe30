"""Named Parquet tables below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; Parquet keeps filter and column pushdown."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

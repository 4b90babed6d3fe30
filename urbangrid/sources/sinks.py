"""Table and report writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report_csv(df: DataFrame, path: str, order_by: list[str]) -> None:
    """One ordered CSV file with a header, for report-sized tables.

    The table is range-partitioned into a single partition and sorted inside
    it, so the one output file is in ``order_by`` order. Only bounded report
    tables (one row per cluster, per metric) should come here.
    """
    (df.repartition(1).sortWithinPartitions(*order_by)
       .write.mode("overwrite")
       .option("header", "true")
       .option("escape", '"')
       .csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its types."""
    return (spark.read.option("header", "true").option("escape", '"')
            .schema(schema).csv(path))

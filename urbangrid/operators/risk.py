"""Cluster impact, centre positions, ranking, risk tiers and display columns.

These tables have one row per cluster, so ranking windows and the min/max of
the heat value run over a bounded table; only the impact aggregation touches
cells, and it combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.functions.numbers import round_half_up
from urbangrid.functions.text import one_decimal, thousands
from urbangrid.operators.selection import global_row_number


def cluster_impact(assigned: DataFrame, cluster: str = "center_id") -> DataFrame:
    """Per cluster: ``sprawl_pixels`` (rows) and ``impacted_population`` (sum)."""
    return assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("sprawl_pixels"),
        F.sum("future_population").alias("impacted_population"))


def attach_centres(impact: DataFrame, centres: DataFrame, decimals: int = 4) -> DataFrame:
    """Inner join on ``center_id``; centre position rounded for the report.

    The centre table has one row per cluster; Spark broadcasts it while its
    measured size stays under the broadcast threshold.
    """
    pos = centres.select("center_id", round_half_up("lat", decimals).alias("center_lat"),
                         round_half_up("lon", decimals).alias("center_lon"))
    return impact.join(pos, "center_id", "inner")


def rank_clusters(table: DataFrame, count: str = "sprawl_pixels") -> DataFrame:
    """``risk_rank`` 1..n by count descending, ties to the lower ``center_id``.

    With one stand-in cluster per window the table grows with the raster, so
    the numbering is the range-partitioned global row number.
    """
    return global_row_number(table, [F.desc(count), F.asc("center_id")], "risk_rank")


def risk_tiers(ranked: DataFrame, high: int = 3, medium: int = 7) -> DataFrame:
    """HIGH for ranks 1..high, MEDIUM up to medium, LOWER after."""
    tier = (F.when(F.col("risk_rank") <= high, "HIGH")
            .when(F.col("risk_rank") <= medium, "MEDIUM").otherwise("LOWER"))
    return ranked.withColumn("risk_tier", tier)


def top_cluster_labels(tiered: DataFrame, n: int = 15) -> DataFrame:
    """Clusters ranked at most ``n``, labelled '(lat, lon)' to one decimal."""
    label = F.concat(F.lit("("), one_decimal("center_lat"), F.lit(", "),
                     one_decimal("center_lon"), F.lit(")"))
    return (tiered.filter(F.col("risk_rank") <= n)
            .select("center_id", "risk_rank", label.alias("label"), "sprawl_pixels", "risk_tier"))


def risk_report(ranked: DataFrame) -> DataFrame:
    """Display columns: centre name, area text, population text and heat."""
    bounds = ranked.agg(F.min("sprawl_pixels").alias("lo"), F.max("sprawl_pixels").alias("hi")).first()
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    heat = F.when(hi > lo, (F.col("sprawl_pixels") - lo).cast("double") / (hi - lo)) \
        .otherwise(F.lit(0.0))
    return ranked.select(
        "center_id", "risk_rank",
        F.concat(F.lit("Center "), F.col("center_id").cast("string")).alias("centre"),
        F.concat(F.col("sprawl_pixels").cast("string"), F.lit(" sq units")).alias("area"),
        thousands("impacted_population").alias("population"),
        heat.alias("heat"))

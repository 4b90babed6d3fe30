"""Urban transitions, rural filler and the capped sprawl table.

A transition is a cell that is rural in the base year and predicted urban
after growth. Filler cells top the sprawl table up to its cap: either a
seeded uniform draw from rural cells with more than two people, or the
densest rural cells. The cap cut never funnels the table through one task:
first-n selection (see ``selection``) finds the cut with histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.operators.cells import PIXEL_KEY
from urbangrid.operators.layout import materialize
from urbangrid.operators.sampling import random_first_n
from urbangrid.operators.selection import first_n, global_row_number

SPRAWL_COLUMNS = ["tile_id", "px_row", "px_col", "lat", "lon", "future_population"]
# Largest cap whose candidate keys are broadcast for the overlap test.
BROADCAST_CAP = 1_000_000


def threshold_prediction(df: DataFrame, threshold: float = 50.0,
                         source: str = "future_population") -> DataFrame:
    """Rule-based ``prediction``: 1.0 when ``source`` is strictly above the threshold."""
    return df.withColumn("prediction",
                         F.when(F.col(source) > threshold, 1.0).otherwise(0.0).cast("double"))


def urban_transitions(scored: DataFrame) -> DataFrame:
    """Cells rural now and predicted urban; all columns pass through."""
    return scored.filter((F.col("is_urban") == 0) & (F.col("prediction") == 1.0))


def rural_candidates(grown: DataFrame, min_population: float = 2.0) -> DataFrame:
    """Rural cells whose base-year population is strictly above ``min_population``."""
    return grown.filter((F.col("is_urban") == 0) & (F.col("population") > min_population))


def random_filler(candidates: DataFrame, n: int = 5000, seed: int = 777) -> DataFrame:
    """``min(n, candidates)`` candidates drawn uniformly without replacement."""
    return random_first_n(candidates, n, seed, "random_filler")


def densest_rural(grown: DataFrame, n: int = 5000) -> DataFrame:
    """The ``n`` most populous rural cells, ranked 1.. (ties to the smaller key)."""
    rural = grown.filter(F.col("is_urban") == 0).withColumn("_neg", -F.col("population"))
    top = first_n(rural, n, ["_neg", *PIXEL_KEY])
    order = Window.orderBy(F.col("_neg"), *PIXEL_KEY)
    return top.withColumn("rank", F.row_number().over(order).cast("int")).drop("_neg")


def top_up(primary: DataFrame, filler: DataFrame, cap: int = 5000, seed: int = 777,
           dedupe: bool = False) -> DataFrame:
    """Primary rows first, then filler rows, ``cap`` rows in all, tagged by ``source``.

    A cell in both inputs may appear twice, once per source, unless ``dedupe``
    drops filler cells already among the primary rows before the draw. When
    the primary rows exceed the cap, a seeded uniform draw picks which survive.
    """
    primary = materialize(primary.select(*SPRAWL_COLUMNS))
    filler = filler.select(*SPRAWL_COLUMNS)
    model_rows = primary.count()
    if model_rows >= cap:
        kept = random_first_n(primary, cap, seed, "sprawl_cut", materialized=True)
        return kept.withColumn("source", F.lit("model"))
    if dedupe:
        filler = filler.join(primary.select(*PIXEL_KEY), PIXEL_KEY, "left_anti")
    extra = random_first_n(filler, cap - model_rows, seed, "random_filler")
    return (primary.withColumn("source", F.lit("model"))
            .unionByName(extra.withColumn("source", F.lit("filler"))))


def densest_top_up(primary: DataFrame, grown: DataFrame, cap: int = 5000) -> DataFrame:
    """Primary rows (densest future first), then the densest rural cells not
    among them, each cell at most once, ``cap`` rows in all.

    Only the ``cap`` densest rural cells can ever be used, so the overlap test
    against the primary rows runs on that bounded set.
    """
    primary = materialize(primary.select(*SPRAWL_COLUMNS)
                          .withColumn("_neg", -F.col("future_population")))
    model_rows = primary.count()
    if model_rows >= cap:
        kept = first_n(primary, cap, ["_neg", *PIXEL_KEY], materialized=True).drop("_neg")
        return kept.withColumn("source", F.lit("model"))
    dense = densest_rural(grown, cap).select(*SPRAWL_COLUMNS, "rank")

    def small(df):
        return F.broadcast(df) if cap <= BROADCAST_CAP else df

    overlap = primary.select(*PIXEL_KEY).join(small(dense.select(*PIXEL_KEY)), PIXEL_KEY,
                                              "left_semi")
    fresh = dense.join(small(overlap), PIXEL_KEY, "left_anti")
    extra = fresh.filter(F.col("rank") <= F.lit(cap)).withColumn("_neg", F.col("rank"))
    extra = first_n(extra, cap - model_rows, ["_neg", *PIXEL_KEY]).drop("_neg", "rank")
    return (primary.drop("_neg").withColumn("source", F.lit("model"))
            .unionByName(extra.withColumn("source", F.lit("filler"))))


def transitions_by_tile(scored: DataFrame) -> DataFrame:
    """Windows ranked by their count of transitions (ties to the smaller id)."""
    per_tile = (urban_transitions(scored).groupBy("tile_id")
                .agg(F.count(F.lit(1)).alias("new_urban_cells"),
                     F.sum("future_population").alias("new_urban_population")))
    return global_row_number(per_tile, [F.desc("new_urban_cells"), F.asc("tile_id")], "rank")


def source_summary(sprawl: DataFrame) -> DataFrame:
    """Rows and summed future population per sprawl source."""
    return sprawl.groupBy("source").agg(F.count(F.lit(1)).alias("sprawl_cells"),
                                        F.sum("future_population").alias("future_population"))

"""Population growth scenarios over feature cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.functions.numbers import growth_factor

GROWN_COLUMNS = ["tile_id", "px_row", "px_col", "lat", "lon", "population", "is_urban",
                 "future_population", "density_score"]


def _grown(features: DataFrame, factor: float) -> DataFrame:
    future = F.col("population") * F.lit(float(factor))
    return (features.withColumn("future_population", future)
            .withColumn("density_score", F.log1p(F.col("future_population"))))


def compound_growth(features: DataFrame, rate: float = 0.024, base_year: int = 2020,
                    target_year: int = 2030) -> DataFrame:
    """``future_population = population * (1 + rate) ** years``; density rescored.

    ``is_urban`` keeps its base-year value.
    """
    return _grown(features, growth_factor(rate, target_year - base_year))


def flat_growth(features: DataFrame, factor: float = 1.5) -> DataFrame:
    """``future_population = population * factor``; density rescored."""
    return _grown(features, factor)

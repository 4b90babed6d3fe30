"""Tables behind the charts, the dashboard and the map.

Year series explode a bounded list of years against one aggregation pass. The density
curve sums a few powers of the values per narrow bin, from which the kernel sum follows at
any point, so no value is paired with the points of the curve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.functions.numbers import growth_factor
from urbangrid.operators.layout import materialize

YEARS = (1998, 2017, 2022, 2030)
#: Bins per bandwidth and powers summed per bin, for an error below 1e-11 of a kernel's height.
BINS_PER_BANDWIDTH, MOMENTS = 2, 12


def year_status(year: Column | str, base_year: int = 2020):
    y = F.col(year) if isinstance(year, str) else year
    return F.when(y < base_year, "back-cast").when(y == base_year, "base").otherwise("projected")


def population_timeline(cells: DataFrame, years: Sequence[int] = YEARS, rate: float = 0.024,
                        base_year: int = 2020) -> DataFrame:
    """Population in millions per year, grown or discounted from the base year."""
    years = list(dict.fromkeys(int(y) for y in years))
    sums = cells.agg(*[
        F.coalesce(F.sum(F.col("population") * F.lit(growth_factor(rate, y - base_year))),
                   F.lit(0.0)).alias(f"y{i}") for i, y in enumerate(years)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), (F.col(f"y{i}") / 1_000_000.0).alias("population_millions"))
        for i, y in enumerate(years)])).alias("r")
    return sums.select(rows).select(
        F.col("r.year").cast("int").alias("year"), "r.population_millions",
        year_status(F.col("r.year"), base_year).alias("status"))


def urbanization_trend(cells: DataFrame, years: Sequence[int] = YEARS, rate: float = 0.024,
                       base_year: int = 2020, threshold: float = 50.0) -> DataFrame:
    """Urban and rural share of people per year after regrowing and relabelling."""
    years = list(dict.fromkeys(int(y) for y in years))
    aggs = []
    for i, y in enumerate(years):
        grown = F.col("population") * F.lit(growth_factor(rate, y - base_year))
        aggs += [F.sum(grown).alias(f"t{i}"),
                 F.coalesce(F.sum(F.when(grown > threshold, grown)), F.lit(0.0)).alias(f"u{i}")]
    sums = cells.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"),
                 F.try_divide(100.0 * F.col(f"u{i}"), F.col(f"t{i}")).alias("urban_pct"))
        for i, y in enumerate(years)])).alias("r")
    return sums.select(rows).select(
        F.col("r.year").cast("int").alias("year"), "r.urban_pct",
        (F.lit(100.0) - F.col("r.urban_pct")).alias("rural_pct"),
        year_status(F.col("r.year"), base_year).alias("status"))


def density_curve(values: DataFrame, column: str = "density_score", points: int = 200,
                  cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density estimate on an evenly spaced grid.

    Bandwidth ``h = stddev_samp * n ** (-1/5)``; the grid runs from
    ``min - cut*h`` to ``max + cut*h``. Every value contributes to every grid point. Empty
    when fewer than two values or all are equal.

    With t and s the distances of a grid point and of a value from the middle of the value's
    bin, in bandwidths, the kernel ``exp(-(t - s)^2 / 2)`` equals ``exp(-t^2 / 2)`` times the sum
    over k of ``s^k / k! * He_k(t)`` (Hermite polynomials). Cramer's bound on these and
    ``|s| <= 1/4`` limit what is left out after 12 terms to ``1.1 * sum(4^-k / sqrt(k!))`` for
    k from 12, which is 4e-12.
    """
    spark = values.sparkSession
    empty = spark.createDataFrame([], "point_index int, x double, density double")
    values = materialize(values.select(column))
    st = values.agg(F.count(column).alias("n"), F.stddev_samp(column).alias("sd"),
                    F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    n, sd = st["n"], st["sd"]
    if n is None or n < 2 or sd is None or sd == 0.0 or st["lo"] == st["hi"]:
        return empty
    h = sd * n ** (-0.2)
    x0, x1 = st["lo"] - cut * h, st["hi"] + cut * h
    step = (x1 - x0) / (points - 1)
    width = h / BINS_PER_BANDWIDTH
    bin_ = F.floor((F.col(column) - F.lit(st["lo"])) / F.lit(width))
    middle = F.lit(st["lo"]) + (F.col("bin") + 0.5) * F.lit(width)
    s = (F.col(column) - middle) / F.lit(h)
    powers = list(accumulate([F.lit(1.0)] + [s] * (MOMENTS - 1), mul))
    bins = values.where(F.col(column).isNotNull()).withColumn("bin", bin_).groupBy("bin").agg(
        *[F.sum(power).alias(f"m{k}") for k, power in enumerate(powers)])
    every = bins.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    t = (F.lit(x0) + F.col("point_index") * F.lit(step) - middle) / F.lit(h)
    terms = []
    for k in range(MOMENTS):
        powers = herme2poly([0] * k + [1 / math.factorial(k)])
        terms.append(F.col(f"m{k}") * sum((F.lit(float(c)) * F.col("t") ** j
                                           for j, c in enumerate(powers) if c), F.lit(0.0)))
    kernel = F.exp(-0.5 * F.col("t") ** 2) * sum(terms, F.lit(0.0))
    sums = every.withColumn("t", t).groupBy("point_index").agg(F.sum(kernel).alias("k"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point_index"))
    norm = F.lit(1.0 / (n * h * math.sqrt(2 * math.pi)))
    return (grid.join(sums, "point_index", "left")
            .select("point_index", (F.lit(x0) + F.col("point_index") * F.lit(step)).alias("x"),
                    (F.coalesce(F.col("k"), F.lit(0.0)) * norm).alias("density")))


def grade_metrics(metrics: DataFrame) -> DataFrame:
    """Named grade per metric row (``metric``, ``value``)."""
    m, v = F.col("metric"), F.col("value")
    grade = (F.when(v.isNull(), F.lit(None))
             .when(m == "accuracy", F.when(v > 0.85, "EXCELLENT").when(v > 0.70, "GOOD")
                   .otherwise("NEEDS TUNING"))
             .when(m == "silhouette", F.when(v > 0.5, "STRONG").when(v > 0.25, "MODERATE")
                   .otherwise("WEAK")))
    return metrics.withColumn("grade", grade.cast("string"))


def metric_rows(**values: DataFrame) -> DataFrame:
    """Stack one-row, one-column metric tables into (metric, value) rows."""
    frames = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("double")
                        .alias("value")) for name, df in values.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def map_layers(peri_urban: DataFrame, sprawl: DataFrame, centres: DataFrame,
               keep=("tile_id", "px_row", "px_col", "center_id")) -> DataFrame:
    """Stack the three point layers in draw order with ``layer`` and ``z_order``."""
    def cells(df, layer, z):
        return df.select(F.lit(layer).alias("layer"), F.lit(z).alias("z_order"),
                         *[c for c in keep if c in df.columns and c != "center_id"],
                         "lat", "lon", "future_population",
                         F.lit(None).cast("string").alias("label"))
    centre_rows = centres.select(
        F.lit("centre").alias("layer"), F.lit(3).alias("z_order"),
        *([F.col("center_id")] if "center_id" in keep else []),
        F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"),
        F.lit(None).cast("double").alias("future_population"),
        F.concat(F.lit("Center "), F.col("center_id").cast("string")).alias("label"))
    out = cells(peri_urban, "peri_urban", 1).unionByName(cells(sprawl, "sprawl", 2),
                                                        allowMissingColumns=True)
    return out.unionByName(centre_rows, allowMissingColumns=True)

"""Growth centres: k-means on raw degrees, nearest-centre assignment, silhouette.

The fit is MLlib's k-means, run once; its at most ``k`` centres are a bounded
summary, so assignment inlines them as literals and picks the nearest with
``array_min`` over (distance, id) structs: no join, no shuffle, ties to the
lower id. Silhouette under squared Euclidean distance needs only each cluster's size,
mean and spread instead of all point pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.layout import broadcast_if_small, canonical_layout, materialize
from urbangrid.operators.spatial import (BROADCAST_LISTS, inline_nearest, least_value,
                                         reachable_centres, without_own)

CENTRE_SCHEMA = "center_id int, lat double, lon double"


def fit_centres(points: DataFrame, k: int = 15, seed: int = 42, max_iter: int = 20,
                tol: float = 1e-4, lat: str = "lat", lon: str = "lon",
                order: Sequence[str] | None = None,
                materialized: bool = False) -> list[tuple[float, float]]:
    """Fit k-means once; return centres sorted by (lat, lon). Empty input gives []."""
    pts = points.select(lat, lon, *[c for c in (order or []) if c not in (lat, lon)])
    if not materialized:
        pts = materialize(pts)
    if pts.isEmpty():
        return []
    laid = canonical_layout(pts, [lat, lon, *[c for c in (order or []) if c not in (lat, lon)]])
    data = VectorAssembler(inputCols=[lat, lon], outputCol="_xy").transform(laid)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_xy",
                   distanceMeasure="euclidean").fit(data)
    centres = sorted({(float(c[0]), float(c[1])) for c in model.clusterCenters()})
    return centres


def assign_centres(points: DataFrame, centres: Sequence[tuple[int, float, float]]) -> DataFrame:
    """Add ``center_id`` and squared ``distance`` of each point's nearest centre.

    Points carry ``lat`` and ``lon``; ties go to the lower id. The centres are
    a bounded list (at most ``k``), inlined into one expression, so assignment
    is a narrow projection.
    """
    if not centres:
        return (points.withColumn("center_id", F.lit(None).cast("long"))
                .withColumn("distance", F.lit(None).cast("double")).limit(0))
    rows = [{"id": cid, "lat": clat, "lon": clon, "w": 0.0} for cid, clat, clon in centres]
    return (inline_nearest(points, rows).withColumnRenamed("best_id", "center_id")
            .withColumnRenamed("best_value", "distance"))


def cluster_stats(assigned: DataFrame, cluster: str = "center_id") -> DataFrame:
    """``id, n, lat, lon, w`` per cluster: members, mean position and mean squared distance
    of the members from it."""
    return assigned.groupBy(F.col(cluster).alias("id")).agg(
        F.count("*").alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        (F.var_pop("lat") + F.var_pop("lon")).alias("w"))


def silhouette(assigned: DataFrame, cluster: str = "center_id",
               count_self: bool = True) -> DataFrame:
    """``silhouette, clusters, points``: the mean silhouette under squared distance; one row.

    The mean squared distance from a point p to the members of a cluster is
    ``|p - m|^2 + w``, with m their mean position and w their spread. So a point needs only
    its own cluster's summary and the nearest other one by that measure (see ``spatial``),
    never another point. ``count_self`` tells whether a point is one of the members that its
    own cluster's mean distance is taken over. A point alone in its cluster scores 0; the
    result is null with fewer than two clusters.
    """
    points = materialize(assigned.select(F.col(cluster).alias("_own"), "lat", "lon"))
    stats = materialize(cluster_stats(points, "_own"))
    sizes = stats.agg(F.count("*").alias("clusters"), F.sum("n").alias("n")).first()
    if sizes.clusters < 2:
        return assigned.sparkSession.createDataFrame(
            [(None, sizes.clusters, sizes.n or 0)],
            "silhouette double, clusters bigint, points bigint")
    keyed, lists, keys = reachable_centres(points, stats.drop("n"), "_own")
    own = stats.select(F.col("id").alias("_own"), *[F.col(c).alias(f"own_{c}")
                                                    for c in ("n", "lat", "lon", "w")])
    lists = materialize(without_own(lists, "_own").join(
        broadcast_if_small(own, sizes.clusters), "_own"))
    scored = keyed.join(broadcast_if_small(lists, lists.count(), BROADCAST_LISTS), keys)
    n = F.col("own_n")
    a = (F.col("lat") - F.col("own_lat")) ** 2 + (F.col("lon") - F.col("own_lon")) ** 2 \
        + F.col("own_w")
    a = a if count_self else F.try_divide(a * n, n - 1)
    scored = scored.select("own_n", a.alias("a"), least_value().alias("b"))
    n, a, b = F.col("own_n"), F.col("a"), F.col("b")
    s = F.when(n > 1, F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))).otherwise(0.0)
    return scored.agg(F.avg(s).alias("silhouette")).select(
        "silhouette", F.lit(sizes.clusters).cast("bigint").alias("clusters"),
        F.lit(sizes.n).cast("bigint").alias("points"))

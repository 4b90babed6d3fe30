"""Clustering, silhouette and density curve against NumPy brute force."""

import math

import numpy as np
import pytest

from urbangrid.operators import cluster as K
from urbangrid.operators import reports as R
from urbangrid.operators.spatial import (SHORT_LIST, least_value, nearest_weighted,
                                         reachable_centres, without_own)


def _points(spark, pts, clusters=None):
    rows = [(float(a), float(b), int(c)) for (a, b), c in zip(pts, clusters or [0] * len(pts))]
    return spark.createDataFrame(rows, "lat double, lon double, center_id long")


def test_kmeans_on_four_points_gives_four_centres(spark):
    pts = [(30.0, 70.0), (31.0, 71.0), (32.0, 70.5), (33.0, 72.0)]
    centres = K.fit_centres(_points(spark, pts * 3))
    assert sorted(centres) == sorted(pts)


def test_kmeans_on_no_points(spark):
    assert K.fit_centres(_points(spark, [])) == []


def test_kmeans_centres_are_member_means_and_repeatable(spark):
    rng = np.random.default_rng(3)
    blobs = np.concatenate([rng.normal(loc, 0.05, size=(60, 2)) for loc in
                            [(30, 70), (31, 73), (34, 66), (25, 75)]])
    df = _points(spark, blobs.tolist())
    c1 = K.fit_centres(df, k=4)
    c2 = K.fit_centres(df.repartition(6), k=4)
    assert c1 == c2
    numbered = [(i + 1, a, b) for i, (a, b) in enumerate(c1)]
    assigned = K.assign_centres(df.drop("center_id"), numbered).toPandas()
    for cid, lat, lon in numbered:
        members = assigned[assigned.center_id == cid]
        assert abs(members.lat.mean() - lat) < 1e-3 and abs(members.lon.mean() - lon) < 1e-3


def test_nearest_centre_ties_go_to_lower_id(spark):
    df = _points(spark, [(30.0, 70.0)]).drop("center_id")
    out = K.assign_centres(df, [(2, 30.0, 71.0), (1, 30.0, 69.0)]).first()
    assert out["center_id"] == 1 and out["distance"] == 1.0


def _brute_silhouette(xy, lab, count_self=True):
    xy, lab = np.asarray(xy), np.asarray(lab)
    d = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(xy)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - (not count_self))
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    xy = np.concatenate([rng.normal(loc, 0.3, size=(n, 2)) for loc, n in
                         [((30, 70), 25), ((31, 71), 14), ((29, 72), 1)]])
    lab = [1] * 25 + [2] * 14 + [3]
    got = K.silhouette(_points(spark, xy.tolist(), lab)).first()
    assert got["clusters"] == 3
    assert math.isclose(got["silhouette"], _brute_silhouette(xy, lab), rel_tol=1e-9)


def test_silhouette_is_null_for_one_cluster(spark):
    got = K.silhouette(_points(spark, [(30.0, 70.0), (31.0, 70.0)])).first()
    assert got["silhouette"] is None and got["clusters"] == 1


def test_density_curve_matches_numpy_and_integrates_to_one(spark):
    rng = np.random.default_rng(7)
    v = np.concatenate([rng.exponential(1.0, 3000), [0.0, 0.0, 5.5, 40.0]])
    df = spark.createDataFrame([(float(x),) for x in v], "density_score double")
    got = R.density_curve(df).toPandas().sort_values("point_index")
    n, h = len(v), v.std(ddof=1) * len(v) ** (-0.2)
    x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose(got.x.values, x, rtol=1e-12, atol=1e-12)
    assert np.allclose(got.density.values, want, rtol=1e-9, atol=1e-12)
    assert abs(np.trapezoid(got.density.values, got.x.values) - 1) < 0.01


@pytest.mark.parametrize("values", [[2.0] * 10, [1.0]])
def test_density_curve_empty_for_degenerate_input(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "density_score double")
    assert R.density_curve(df).count() == 0


@pytest.mark.parametrize("count_self", [True, False])
def test_silhouette_of_many_clusters_matches_brute_force(spark, count_self):
    rng = np.random.default_rng(11)
    centres = np.concatenate([rng.uniform([24, 61], [36, 76], size=(60, 2)),
                              rng.normal([31, 70], 0.01, size=(140, 2)), [[30.5, 66.25]] * 3])
    sizes = [*rng.integers(1, 9, size=200), 1, 4, 4]
    spread = [*rng.choice([0.0, 0.002, 0.3, 4.0], size=200), 0, 0, 0]
    xy = np.concatenate([rng.normal(c, s, size=(n, 2)) for c, n, s in zip(centres, sizes, spread)])
    lab = [i for i, n in enumerate(sizes) for _ in range(n)]
    got = K.silhouette(_points(spark, xy.tolist(), lab), count_self=count_self).first()
    assert (got.clusters, got.points) == (len(sizes), len(xy))
    assert math.isclose(got.silhouette, _brute_silhouette(xy, lab, count_self), rel_tol=1e-9)


def test_silhouette_ignores_cluster_names(spark):
    rng = np.random.default_rng(12)
    xy, lab = rng.uniform(0, 9, size=(300, 2)), rng.integers(0, 40, size=300)
    a, b = (K.silhouette(_points(spark, xy.tolist(), names)).first().silhouette
            for names in (lab.tolist(), (1000 - 7 * lab).tolist()))
    assert math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("count", [1, 12, 3000])
def test_nearest_centre_matches_brute_force(spark, count):
    rng = np.random.default_rng(13)
    # Half of the centres crowd into one spot, some share a place, and points lie far outside.
    at = np.concatenate([rng.uniform([23, 60], [37, 77], size=(count - count // 2, 2)),
                         rng.normal([31, 70], 0.001, size=(count // 2, 2))]).round(4)
    w = rng.choice([0.0, 0.0, 0.5, 30.0], size=count)
    xy = np.concatenate([rng.uniform([13, 40], [57, 97], size=(300, 2)),
                         rng.normal([31, 70], 0.002, size=(300, 2))])
    points = spark.createDataFrame(
        [(i, *map(float, p)) for i, p in enumerate(xy)] + [(-1, None, 70.0), (-2, float("nan"), 1.0)],
        "k long, lat double, lon double")
    centres = spark.createDataFrame(
        [(i, *map(float, p), float(x)) for i, (p, x) in enumerate(zip(at, w))] + [(-5, None, 1.0, 0.0)],
        "id long, lat double, lon double, w double")
    got = {row.k: row for row in nearest_weighted(points, centres).collect()}
    assert len(got) == len(xy) + 2 and got[-1].best_id is None and got[-2].best_id is None
    value = ((xy[:, None, :] - at[None]) ** 2).sum(-1) + w
    assert [got[i].best_id for i in range(len(xy))] == value.argmin(axis=1).tolist()
    assert np.allclose([got[i].best_value for i in range(len(xy))], value.min(axis=1), rtol=1e-12)


def test_points_open_few_of_many_centres(spark):
    side = np.arange(100) / 100
    centres = spark.createDataFrame([(100 * i + j, 30 + float(a), 70 + float(b), 1e-6)
                                     for i, a in enumerate(side) for j, b in enumerate(side)],
                                    "id long, lat double, lon double, w double")
    points = centres.selectExpr("id as own", "lat + 0.001 as lat", "lon - 0.002 as lon")
    _, lists, _ = reachable_centres(points, centres, "own")
    most = lists.selectExpr("max(size(_near)) as most", "count(*) as n").first()
    assert most.n >= 10_000 and most.most <= 8


def test_least_value_of_short_and_long_lists(spark):
    """Lists with no other centre, a few and more than are compared without a loop."""
    lists = [(n, 30.0, 70.0, [(k, k, 30.0 + n - k, 70.0, 0.5) for k in range(n + 1)])
             for n in (0, 1, SHORT_LIST, SHORT_LIST + 1, 3 * SHORT_LIST)]
    rows = spark.createDataFrame(lists, "own int, lat double, lon double, _near array<struct<"
                                 "id: int, other: int, lat: double, lon: double, w: double>>")
    got = without_own(rows, "own").select("own", least_value().alias("v")).collect()
    assert {row.own: row.v for row in got} == {n: 1.5 if n else None for n, *_ in lists}

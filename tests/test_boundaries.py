"""Threshold and edge cases on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from urbangrid.functions.geo import pixel_lat, pixel_lon
from urbangrid.operators import cells as C
from urbangrid.operators import census as CE
from urbangrid.operators import forecast as FC
from urbangrid.operators import reports as R
from urbangrid.operators import risk as RK

NAN = float("nan")


def test_populated_keeps_only_values_above_cut_in_float(spark):
    df = spark.createDataFrame([(1, 0, i, v) for i, v in enumerate(
        [0.1, 0.1001, 0.0, -99999.0, NAN, None])], "tile_id long, px_row int, px_col int, value float")
    kept = [r["value"] for r in C.populated_pixels(df).collect()]
    assert len(kept) == 1 and math.isclose(kept[0], 0.1001, rel_tol=1e-6)


def test_pixel_centre_of_first_pixel(spark):
    df = spark.createDataFrame([((0.004, 0.0, 59.5, 0.0, -0.004, 37.5), 0, 0)],
                               "transform struct<a:double,b:double,c:double,d:double,e:double,"
                               "f:double>, px_row int, px_col int")
    r = df.select(pixel_lon().alias("lon"), pixel_lat().alias("lat")).first()
    assert math.isclose(r["lon"], 59.502) and math.isclose(r["lat"], 37.498)


def test_box_edges_inclusive_on_unrounded_values(spark):
    df = spark.createDataFrame([(23.0, 70.0), (37.0, 70.0), (37.000001, 70.0), (30.0, 60.0),
                                (30.0, 77.0), (30.0, 59.9999)], "lat double, lon double")
    kept = sorted((r["lat"], r["lon"]) for r in C.clip_to_box(df).collect())
    assert kept == [(23.0, 70.0), (30.0, 60.0), (30.0, 77.0), (37.0, 70.0)]


def test_grid_id_format(spark):
    df = spark.createDataFrame([(30.1, 70.0), (29.999, 70.004), (31.115, 70.12345)],
                               "lat double, lon double")
    assert [r["grid_id"] for r in C.add_grid_id(df).collect()] == [
        "30.1_70.0", "30.0_70.0", "31.12_70.12"]


def test_urban_label_is_strict_and_null_is_rural(spark):
    df = spark.createDataFrame([(50.0,), (50.0001,), (None,)], "population double")
    assert [r["is_urban"] for r in C.label_urban(df).collect()] == [0, 1, 0]


def test_compound_growth_threshold(spark):
    df = spark.createDataFrame([(39.44, 0), (39.45, 0)], "population double, is_urban int")
    from urbangrid.operators.growth import compound_growth
    grown = [r["future_population"] for r in compound_growth(df).collect()]
    assert grown[0] < 50 < grown[1]


def test_rural_candidates_use_base_population(spark):
    df = spark.createDataFrame([(2.0, 0), (2.01, 0), (60.0, 1)], "population double, is_urban int")
    assert [r["population"] for r in FC.rural_candidates(df).collect()] == [2.01]


def test_band_bounds_in_float(spark):
    from urbangrid.plans.jobs import _band
    df = spark.createDataFrame([(0.39, 0), (0.40, 0), (0.70, 0), (0.71, 0), (0.5, 1)],
                               "p double, is_urban int")
    df = df.withColumn("urban_probability", F.col("p").cast("float"))
    assert sorted(round(r["p"], 2) for r in _band(df).collect()) == [0.40, 0.70]


def test_parse_counts(spark):
    # Made-up printed totals in the dirty forms a census sheet carries.
    df = spark.createDataFrame([(" 1,234 ",), (" - ",), ("",), (None,), ("3,000,000,000",),
                                (" 12.7 ",), (" 12,345 (provisional) ",), (" 120 ",),
                                ("\t7\n",), ("-5",), ("99999999999999999999",)], "total_pop string")
    got = [r["total_pop"] for r in CE.parse_counts(df).collect()]
    assert got == [1234, None, None, None, 3000000000, None, None, None, 7, -5, None]


@pytest.mark.parametrize("cols,expect", [
    ([], (51.0, 49.0)),
    (["Total_male_population"], (60.0, 40.0)),
    (["Total_female_population"], (30.0, 70.0)),
    (["Total_male_population", "Total_female_population"], (60.0, 70.0)),
])
def test_sex_split_rules(spark, cols, expect):
    values = {"Total_male_population": 60.0, "Total_female_population": 70.0}
    schema = ", ".join(["total_pop bigint"] + [f"{c} double" for c in cols])
    df = spark.createDataFrame([tuple([100] + [values[c] for c in cols])], schema)
    r = CE.sex_split(df).first()
    assert (r["Total_male_population"], r["Total_female_population"]) == expect


def test_projection_truncates_and_grows_unrounded_sum(spark):
    df = spark.createDataFrame([(207774522,)], "total_pop bigint")
    out = {r["metric"]: (r["actual_2017"], r["projected_2022"]) for r in
           CE.project_totals(CE.census_totals(CE.sex_split(df))).collect()}
    assert out == {"total": (207774522, 233933314), "male": (105965006, 119305990),
                   "female": (101809515, 114627324)}


def test_rank_ties_and_tiers(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 9, 9, 1, 5, 5, 5, 0, 2], start=1)],
                               "center_id long, sprawl_pixels long")
    ranked = RK.risk_tiers(RK.rank_clusters(df))
    rows = {r["center_id"]: (r["risk_rank"], r["risk_tier"]) for r in ranked.collect()}
    assert rows[2] == (1, "HIGH") and rows[3] == (2, "HIGH") and rows[1] == (3, "HIGH")
    assert rows[5] == (4, "MEDIUM") and rows[7] == (6, "MEDIUM")
    assert rows[9] == (7, "MEDIUM") and rows[4] == (8, "LOWER")


def test_grades(spark):
    df = spark.createDataFrame([("accuracy", 0.85), ("accuracy", 0.70), ("accuracy", 0.86),
                                ("silhouette", 0.5), ("silhouette", 0.25), ("silhouette", 0.51),
                                ("weighted_f1", 0.9), ("accuracy", None)], "metric string, value double")
    assert [r["grade"] for r in R.grade_metrics(df).collect()] == [
        "GOOD", "NEEDS TUNING", "EXCELLENT", "MODERATE", "WEAK", "STRONG", None, None]


def test_shares_of_empty_table(spark):
    df = spark.createDataFrame([], "is_urban int")
    r = C.shares(df).first()
    assert (r["total_cells"], r["urban_cells"], r["rural_cells"]) == (0, 0, 0)
    assert r["urban_pct"] is None and r["rural_pct"] is None


def test_risk_report_formats(spark):
    df = spark.createDataFrame([(7, 851, 65996.9, 1), (3, 10, 12.2, 2)],
                               "center_id long, sprawl_pixels long, impacted_population double, "
                               "risk_rank int")
    rows = {r["center_id"]: r for r in RK.risk_report(df).collect()}
    assert rows[7]["centre"] == "Center 7" and rows[7]["area"] == "851 sq units"
    assert rows[7]["population"] == "65,996" and rows[7]["heat"] == 1.0 and rows[3]["heat"] == 0.0


def test_one_decimal_labels(spark):
    df = spark.createDataFrame([(1, 1, 30.25, -0.05, 3, "HIGH")],
                               "center_id long, risk_rank int, center_lat double, "
                               "center_lon double, sprawl_pixels long, risk_tier string")
    assert RK.top_cluster_labels(df).first()["label"] == "(30.3, -0.1)"

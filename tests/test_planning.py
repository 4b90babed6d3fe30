"""Settlements, map tiles and calibrated cells against plain recomputation."""

import math
from collections import defaultdict

import pytest

from urbangrid.operators.census import FEMALE, MALE, sex_split
from urbangrid.operators.settlements import map_tiles, settlement_growth
from urbangrid.plans import planning


def test_settlement_patterns(spark):
    cells = [("30.01_70.01", 60.0), ("30.02_70.02", 45.0), ("30.03_70.03", 80.0),
             ("31.0_70.0", 45.0), ("32.0_70.0", 99.0), ("32.01_70.0", 2.0),
             ("33.0_70.0", 70.0), ("33.0_70.01", 41.0), ("33.0_70.01", 1.0)]
    got = {row.area_id: row for row in settlement_growth(
        spark.createDataFrame(cells, "grid_id string, population double"), 1.25).collect()}
    assert {k: (r.blocks_2020, r.blocks_2030, r.areas_2020, r.pattern) for k, r in got.items()} == {
        "30.01_70.01": (2, 3, 2, "merged"), "31.0_70.0": (0, 1, 0, "new"),
        "32.0_70.0": (1, 1, 1, "unchanged"), "33.0_70.0": (1, 2, 1, "expanded")}
    assert got["33.0_70.0"].population == 112.0


def test_map_tiles_add_up(spark):
    cells = [(30 + k * 0.37 % 5, 62 + k * 0.71 % 9, 5.0 + k % 90) for k in range(500)]
    got = map_tiles(spark.createDataFrame(cells, "lat double, lon double, population double"),
                    (1998, 2030), 0.024).collect()
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for lat, lon, people in cells:
        for year in (1998, 2030):
            for zoom in range(6, 13):
                n, grown = 2 ** zoom, people * 1.024 ** (year - 2020)
                y = (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * n
                tile = want[year, zoom, int((lon + 180) / 360 * n), int(y)]
                tile[0] += 1
                tile[1] += grown > 50
                tile[2] += grown > 50 >= people
                tile[3] += grown
    assert {(r.year, r.zoom, r.x, r.y): (r.cells, r.urban_cells, r.new_urban_cells)
            for r in got} == {k: tuple(v[:3]) for k, v in want.items()}
    assert sum(r.people for r in got) == pytest.approx(sum(v[3] for v in want.values()))


def test_calibrated_cells_reach_the_census_total(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = planning.census_calibrated_cells(spark, root).toPandas()
    total = planning.jobs.census_totals(spark, root).first()["total_pop"]
    assert rows.calibrated_population.sum() == pytest.approx(total * 1.024 ** 3)
    ratio = rows.calibrated_population / rows.population
    assert ratio.min() == pytest.approx(ratio.max())


def test_printed_sex_columns_are_parsed(spark):
    rows = [("2000", " 1,100 ", "900"), ("10", "-", "4")]
    got = sex_split(spark.createDataFrame(rows, f"total_pop string, {MALE} string, {FEMALE} string"))
    assert [(r[MALE], r[FEMALE]) for r in got.collect()] == [(1100.0, 900.0), (None, 4.0)]

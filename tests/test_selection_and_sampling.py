"""First-n selection, global numbering and seeded draws against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbangrid.operators import forecast as FC
from urbangrid.operators import sampling as S
from urbangrid.operators import selection
from urbangrid.operators.layout import materialize
from urbangrid.operators.selection import first_n, global_row_number


def _cells(spark, n, seed=1, ties=True):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 5), rng.randint(0, 400), rng.randint(0, 400),
             float(rng.choice([1.0, 2.0, 3.0])) if ties else rng.random())
            for _ in range(n)]
    return spark.createDataFrame(rows, "tile_id long, px_row int, px_col int, v double") \
        .dropDuplicates(["tile_id", "px_row", "px_col"])


@pytest.mark.parametrize("n", [1, 7, 500, 2999, 5000])
def test_first_n_equals_sorted_prefix(spark, n):
    df = _cells(spark, 4000)
    order = ["v", "tile_id", "px_row", "px_col"]
    want = sorted(tuple(r) for r in df.select(*order).collect())[:n]
    got = first_n(df, n, order, final_rows=50, buckets=8)
    assert sorted(tuple(r) for r in got.select(*order).collect()) == want


def test_first_n_stores_few_rows(spark, monkeypatch):
    stored = []

    def store(df):
        stored.append(df.count())
        return materialize(df)

    monkeypatch.setattr(selection, "materialize", store)
    df = spark.range(200_000).select(F.col("id").alias("k"), (F.col("id") % 50_021).alias("v"))
    got = first_n(df, 2_000, ["v", "k"])
    want = df.orderBy("v", "k").limit(2_000)
    assert got.count() == 2_000 and got.exceptAll(want).count() == 0
    assert len(stored) == 1 and 2_000 <= stored[0] <= 4_000


def test_first_n_does_not_depend_on_partitioning(spark):
    df = _cells(spark, 3000, ties=False)
    order = ["v", "tile_id", "px_row", "px_col"]
    a = first_n(df, 321, order, final_rows=40, buckets=16).select(*order).collect()
    b = first_n(df.repartition(7), 321, order, final_rows=40, buckets=16).select(*order).collect()
    assert sorted(a) == sorted(b)


def test_global_row_number_in_ranges(spark):
    df = _cells(spark, 3000, ties=False)
    got = global_row_number(df, [F.desc("v"), "tile_id", "px_row", "px_col"], "rank",
                            range_rows=500)
    rows = got.select("rank", "v").collect()
    ranks = sorted(r["rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    by_rank = [r["v"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank, reverse=True)


@pytest.mark.parametrize("rows,cap,expected", [(99, 100, 99), (100, 100, 100), (101, 100, 100)])
def test_capped_sample_sizes(spark, rows, cap, expected):
    df = spark.createDataFrame([(1, i, 0, float(i)) for i in range(rows)],
                               "tile_id long, px_row int, px_col int, value float")
    got = S.capped_sample(df, cap)
    assert got.count() == expected
    assert got.select("px_row").distinct().count() == expected


def test_capped_sample_is_uniform_enough(spark):
    df = spark.createDataFrame([(1, i, 0, float(i)) for i in range(20000)],
                               "tile_id long, px_row int, px_col int, value float")
    vals = np.array([r["value"] for r in S.capped_sample(df, 1000).collect()])
    mean, se = 9999.5, np.std(np.arange(20000)) / np.sqrt(1000)
    assert abs(vals.mean() - mean) < 4 * se


def test_split_and_sample_are_independent_and_stable(spark):
    df = spark.createDataFrame([(1, i, j) for i in range(100) for j in range(100)],
                               "tile_id long, px_row int, px_col int")
    split = S.assign_split(df)
    test_share = split.filter(F.col("split") == "test").count() / 10000
    assert abs(test_share - 0.2) < 4 * np.sqrt(0.16 / 10000)
    again = S.assign_split(df.repartition(5)).filter(F.col("split") == "test")
    assert again.count() == split.filter(F.col("split") == "test").count()
    kept = S.bernoulli_sample(df).count()
    assert abs(kept - 500) < 4 * np.sqrt(10000 * 0.05 * 0.95)
    capped = S.capped_sample(df, 2000).join(split, ["tile_id", "px_row", "px_col"])
    share = capped.filter(F.col("split") == "test").count() / 2000
    assert abs(share - 0.2) < 4 * np.sqrt(0.16 / 2000)


def _sprawl(spark, rows, tag):
    return spark.createDataFrame([(1, i, tag, 30.0, 70.0, float(i)) for i in range(rows)],
                                 "tile_id long, px_row int, px_col int, lat double, lon double, "
                                 "future_population double")


@pytest.mark.parametrize("model,filler,cap,want_model,want_total", [
    (0, 30, 10, 0, 10), (4, 30, 10, 4, 10), (15, 30, 10, 10, 10), (4, 3, 10, 4, 7)])
def test_top_up_counts(spark, model, filler, cap, want_model, want_total):
    out = FC.top_up(_sprawl(spark, model, 0), _sprawl(spark, filler, 1), cap)
    assert out.count() == want_total
    assert out.filter(F.col("source") == "model").count() == want_model


def test_top_up_keeps_a_cell_from_both_inputs_twice(spark):
    same = _sprawl(spark, 1, 0)
    assert FC.top_up(same, same, 10).count() == 2
    assert FC.top_up(same, same, 10, dedupe=True).count() == 1


def test_densest_top_up_counts_each_cell_once(spark):
    grown = spark.createDataFrame(
        [(1, i, 0, 30.0, 70.0, float(i), float(i) * 1.2, 0) for i in range(20)],
        "tile_id long, px_row int, px_col int, lat double, lon double, population double, "
        "future_population double, is_urban int")
    model = grown.filter(F.col("population") >= 15).select(*FC.SPRAWL_COLUMNS)
    out = FC.densest_top_up(model, grown, cap=8).collect()
    keys = [r["px_row"] for r in out]
    assert len(keys) == len(set(keys)) == 8
    assert keys[:5] == [19, 18, 17, 16, 15] or sorted(keys[:5]) == [15, 16, 17, 18, 19]
    assert sorted(keys[5:]) == [12, 13, 14]


def test_first_n_on_adjacent_doubles(spark):
    import math as m
    base = 1.0
    values = [base, m.nextafter(base, 2.0), m.nextafter(m.nextafter(base, 2.0), 2.0)]
    rows = [(i, values[i % 3]) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = first_n(df, 150, ["v", "k"], final_rows=10, buckets=4)
    want = sorted(rows, key=lambda r: (r[1], r[0]))[:150]
    assert sorted(tuple(r) for r in got.select("k", "v").collect()) == sorted(want)

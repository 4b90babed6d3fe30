"""File and window discovery: every match is read, and no match is an error."""

import tempfile

import pytest

from urbangrid.plans import jobs
from urbangrid.sources.files import read_matching


def test_census_projection_fails_without_census_files(spark):
    empty = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(FileNotFoundError):
        jobs.census_projection_report(spark, empty)


def test_read_matching_reads_every_match(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for i in range(3):
        spark.createDataFrame([(i,)], "x int").write.parquet(f"{folder}/census_part{i}.parquet")
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{folder}/other.parquet")
    got = read_matching(spark, folder, "*.parquet", recursive=True)
    assert sorted(r["x"] for r in got.collect()) == [0, 1, 2, 9]
    got = read_matching(spark, folder, "census*.parquet", recursive=False)
    assert sorted(r["x"] for r in got.collect()) == [0, 1, 2]


def test_census_sheet_stored_as_a_folder(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    sheet = spark.read.parquet(f"{data_dir}/sf0.001/census_units.parquet")
    sheet.repartition(3).write.parquet(f"{folder}/census_units.parquet")
    want = jobs.census_projection_report(spark, f"{data_dir}/sf0.001").collect()
    assert jobs.census_projection_report(spark, folder).collect() == want


def test_raster_discovery_matches_whole_names_and_fails_on_none(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert jobs.raster_file_discovery(spark, root, "pop_2020_metro_*.tif").count() == 1
    assert jobs.raster_file_discovery(spark, root, "pop_2020_r0??_c00?.tif").count() >= 1
    with pytest.raises(FileNotFoundError):
        jobs.raster_file_discovery(spark, root, "*.TIF")


def test_census_csv_sheets_found_recursively_outside_tool_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up sheet with the padded header and printed totals of a census export.
    sheet = '"admin3Pcode"," Total_pop "\n"U1"," 1,200 "\n"U2","800"\n'
    import os
    for sub in ("raw/census", "venv/lib", ".git/objects"):
        os.makedirs(f"{folder}/{sub}")
        with open(f"{folder}/{sub}/Admin2.csv", "w") as fh:
            fh.write(sheet if sub == "raw/census" else "x,y\n1,2\n")
    out = {r["metric"]: r["actual_2017"] for r in jobs.census_projection_report(
        spark, folder, pattern="*Admin*.csv", fmt="csv", total="Total_pop").collect()}
    assert out["total"] == 2000


def test_views_answer_sql(spark, data_dir):
    from urbangrid.plans.views import register_views
    root = f"{data_dir}/sf0.001"
    names = register_views(spark, root)
    assert "feature_cells" in names
    urban = spark.sql("SELECT count(*) AS n FROM feature_cells WHERE is_urban = 1").first()["n"]
    assert urban == jobs.urban_class_shares(spark, root).first()["urban_cells"]

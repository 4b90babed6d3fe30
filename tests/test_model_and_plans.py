"""Classifier properties and physical-plan checks on the smallest tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from urbangrid.plans import inputs, jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_training_reports_consistent_metrics(spark, root):
    out = jobs.urban_classifier_training(spark, root).first()
    cells = jobs.feature_cells_build(spark, root).count()
    assert out["train_rows"] + out["test_rows"] == cells
    assert out["holdout_accuracy"] >= out["majority_share"] - 0.01


def test_probabilities_and_prediction(spark, root):
    scored = jobs.cell_scoring(spark, root)
    bad = scored.filter((F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1)
                         > 1e-9) | (F.col("prediction") != F.when(
                             F.col("probability")[1] > F.col("probability")[0], 1.0)
                             .otherwise(0.0)))
    assert bad.count() == 0


def test_sprawl_forecast_laws(spark, root):
    sprawl = jobs.sprawl_forecast_2030(spark, root)
    model_rows = sprawl.filter(F.col("source") == "model").count()
    assert sprawl.count() <= 5000
    assert model_rows >= 5000 or sprawl.filter(F.col("source") == "filler").count() > 0


def test_ranking_laws(spark, root):
    ranked = jobs.growth_centre_risk_ranking(spark, root).orderBy("risk_rank").collect()
    sprawl = jobs.stored_sprawl(spark, root).count()
    assert sum(r["sprawl_pixels"] for r in ranked) == sprawl
    counts = [r["sprawl_pixels"] for r in ranked]
    assert counts == sorted(counts, reverse=True)
    assert [r["risk_rank"] for r in ranked] == list(range(1, len(ranked) + 1))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_cells_plan_pushes_filter_and_stays_in_the_jvm(spark, root):
    plan = _plan(inputs.clean(spark, root))
    assert "PushedFilters: [IsNotNull(value), GreaterThan(value,0.1)" in plan
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, root):
    plan = _plan(jobs.urban_class_shares(spark, root))
    assert "ReadSchema: struct<tile_id:bigint,transform:struct" in plan
    assert "file_path" not in plan


def test_densest_forecast_counts_each_cell_once(spark, root):
    out = jobs.sprawl_forecast_densest_2030(spark, root)
    total = out.count()
    assert total == out.select("tile_id", "px_row", "px_col").distinct().count()
    assert total <= 5000


def test_window_profile_combines_neighbouring_pixels(spark):
    from urbangrid.operators.quality import tile_quality
    step = {"a": 0.01, "b": 0.0, "c": 70.0, "d": 0.0, "e": -0.01, "f": 30.0}
    tiles = spark.createDataFrame(
        [(1, 200, 2, step, -9.0)], "tile_id long, width int, height int, "
        "transform struct<a: double, b: double, c: double, d: double, e: double, f: double>, "
        "nodata double")
    rows = [(1, row, col, float(col % 3)) for row in range(2) for col in range(-70, 130)]
    rows += rows[:90] + [(1, 5, 7, None), (1, 5, 8, float("nan")), (1, 5, 9, -9.0),
                         (1, None, 63, 1.0), (1, 4, None, 1.0), (1, 3000, 64, 1.0), (2, 0, 0, 1.0)]
    pixels = spark.createDataFrame(rows, "tile_id long, px_row int, px_col int, value float")
    out = tile_quality(pixels, tiles)
    assert "px_col#" not in "".join(
        line for line in _plan(out).splitlines() if "Exchange hashpartitioning" in line)
    populated = sum(value > 0 for *_, value in rows[:400])
    assert sorted(map(tuple, out.collect())) == [
        (1, 496, 406, 400, 1, 1, 1, populated + 3, 1), (2, 1, 1, None, 0, 0, 0, 1, None)]


@pytest.mark.parametrize("name", [
    "populated_pixels", "bbox_clip_cells", "standardized_cells", "grid_id_cells",
    "compound_growth_2030", "grid_block_population", "tile_quality_report",
    "census_admin_rollup", "census_projection_report", "urban_transitions_standin",
    "peri_urban_band_standin", "population_timeline", "urbanization_trend",
    "cluster_impact_standin", "confusion_counts_standin", "window_metadata_audit"])
def test_job_plans_stay_in_the_jvm(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if "raster_pixels" in plan and "raster_pixels.parquet" in plan:
        assert "PushedFilters" in plan


def test_refresh_without_census_stops_before_cleaning(spark, root, tmp_path):
    from urbangrid.plans.refresh import full_refresh_run
    for name in ("raster_tiles", "raster_pixels"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(FileNotFoundError):
        full_refresh_run(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        spark.read.parquet(jobs.workspace(spark, str(tmp_path), "clean_cells"))


def test_refresh_resumes_after_a_stop(spark, root):
    import uuid

    from urbangrid.plans.refresh import STAGES, full_refresh_run
    run_id = f"resume-{uuid.uuid4().hex[:8]}"
    first = full_refresh_run(spark, root, run_id=run_id, stop_after="feature_cells")
    assert sorted(r["stage"] for r in first.collect()) == [
        "clean_cells", "feature_cells", "ingest_profile"]
    rest = {r["stage"]: r["status"] for r in
            full_refresh_run(spark, root, run_id=run_id).collect()}
    assert len(rest) == len(STAGES)
    assert rest["clean_cells"] == "resumed" and rest["risk_map"] == "ran"

"""Fits on more cells than are held one by one, and cells that a job reads several times."""

from pyspark.sql import functions as F
from urbangrid.plans import inputs, jobs


def _cells(spark, rows=20_000):
    people = (F.col("id") * 7919 % 1000) / 10.0
    return spark.range(rows).select(
        F.lit(1).alias("tile_id"), F.col("id").cast("int").alias("px_row"),
        F.lit(0).alias("px_col"), (30 + F.col("id") % 40 / 1000).alias("lat"),
        (70 + F.col("id") % 30 / 1000).alias("lon"), F.log1p(people).alias("density_score"),
        (people > 50).cast("int").alias("is_urban"), (F.col("id") % 2).cast("int").alias("fold"))


def test_stored_features_are_not_stored_again_for_training(spark, data_dir, tmp_path):
    root, path = f"{data_dir}/sf0.001", str(tmp_path / "features")
    inputs.features(spark, root).write.parquet(path)
    with inputs.stored_inputs(root, features=path):
        _, split = jobs._fit_classifier(spark, root)
    assert split.inputFiles() and all("/features/" in name for name in split.inputFiles())


def test_a_job_scans_the_pixels_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"

    @inputs.cells_computed_once
    def files(spark, root):
        return [set(inputs.clean(spark, root).inputFiles()) for _ in range(2)]

    first, second = files(spark, root)
    assert first == second and not any("raster_pixels" in name for name in first)
    assert any("raster_pixels" in name for name in inputs.clean(spark, root).inputFiles())
    stored, = {name.rsplit("/", 1)[0] for name in first}
    assert spark.read.parquet(stored).exceptAll(inputs.clean(spark, root)).isEmpty()

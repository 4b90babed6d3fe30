"""Full refresh: every stage from raw tables to reports, resumable.

Each finished stage appends a row to the run's stage log (a small Parquet
table in the shared checkpoint folder). Running again with the same
``run_id`` skips the stages already logged and continues with the first
unfinished one, so a run stopped by a lost driver resumes where it stopped.
Once the clean-cell and feature tables are stored, later stages read them
instead of scanning and de-duplicating the pixels again. The first stage profiles
the census files, so a run without any fails before the long work starts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.plans import inputs, jobs
from urbangrid.session import workspace
from urbangrid.sources.sinks import write_table

# Stage name, job, and whether the job stores its own output.
STAGES = [
    ("ingest_profile", jobs.census_ingest_profile, False),
    ("clean_cells", jobs.raster_clean_cells, True),
    ("feature_cells", jobs.feature_cells_build, True),
    ("classifier", jobs.urban_classifier_training, False),
    ("sprawl_2030", jobs.sprawl_forecast_2030, True),
    ("peri_urban_2030", jobs.peri_urban_forecast_2030, True),
    ("risk_ranking", jobs.growth_centre_risk_ranking, True),
    ("census_projection", jobs.census_projection_report, False),
    ("model_report_card", jobs.model_report_card, False),
    ("chart_data", jobs.chart_data_tables, False),
    ("risk_map", jobs.risk_map_layers, False),
]
# Stages whose stored table later stages read: stage -> (input name, folder).
REUSED = {"clean_cells": ("clean", "clean_cells"), "feature_cells": ("features", "feature_cells")}
LOG_SCHEMA = "stage string, position int, row_count bigint, finished_at timestamp"


def _finished(spark: SparkSession, log_path: str) -> set[str]:
    try:
        return {r["stage"] for r in spark.read.parquet(log_path).select("stage").collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise


def _run_stage(spark: SparkSession, root: str, run: str, log_path: str, position: int,
               name: str, job, stores: bool) -> None:
    result = job(spark, root)
    if not stores:
        write_table(result, f"{run}/{name}")
        result = spark.read.parquet(f"{run}/{name}")
    entry = spark.createDataFrame(
        [(name, position, result.count(), dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
    entry.write.mode("append").parquet(log_path)


def full_refresh_run(spark: SparkSession, root: str, run_id: str | None = None,
                     stop_after: str | None = None) -> DataFrame:
    """Run the stages in order; returns the stage log with each stage's status."""
    run_id = run_id or uuid.uuid4().hex[:12]
    run = workspace(spark, root, "runs", run_id)
    log_path = f"{run}/stage_log"
    done_before = _finished(spark, log_path)
    reused: dict[str, str] = {}
    for position, (name, job, stores) in enumerate(STAGES, start=1):
        if name not in done_before:
            with inputs.stored_inputs(root, **reused):
                _run_stage(spark, root, run, log_path, position, name, job, stores)
        if name in REUSED:
            key, folder = REUSED[name]
            reused[key] = workspace(spark, root, folder)
        if stop_after == name:
            break
    log = spark.read.parquet(log_path)
    status = F.when(F.col("stage").isin(sorted(done_before) or [""]), "resumed").otherwise("ran")
    return log.withColumn("status", status).select("stage", "position", "row_count",
                                                   "finished_at", "status")

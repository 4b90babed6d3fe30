"""One job per report or table, each a function of ``(spark, root)``.

``root`` is the folder holding the raw tables ``raster_pixels``,
``raster_tiles`` and ``census_units``. Every job reads those tables, so its
work grows with them. Jobs that store a table write it below the session's
shared checkpoint folder and return the stored table read back.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.operators import cells as C
from urbangrid.operators import census as CE
from urbangrid.operators import classify as ML
from urbangrid.operators import cluster as K
from urbangrid.operators import forecast as FC
from urbangrid.operators import growth as G
from urbangrid.operators import quality as Q
from urbangrid.operators import reports as R
from urbangrid.operators import risk as RK
from urbangrid.operators import sampling as S
from urbangrid.operators.spatial import nearest_weighted
from urbangrid.operators.cells import PIXEL_KEY
from urbangrid.operators.layout import materialize, materialize_columns
from urbangrid.plans import inputs as I
from urbangrid.session import workspace
from urbangrid.sources.census_csv import read_census_csv
from urbangrid.sources.files import path_exists, read_matching
from urbangrid.sources.sinks import read_report_csv, write_report_csv, write_table

log = logging.getLogger("urbangrid")

CLEAN = ["tile_id", "px_row", "px_col", "lon", "lat", "population", "year"]
GROWN = G.GROWN_COLUMNS


# ---------------------------------------------------------------- raster cells

def populated_pixels(spark: SparkSession, root: str, min_population: float = 0.1) -> DataFrame:
    """Pixels that hold people (value above the cut in 32-bit, not NaN or null)."""
    return C.populated_pixels(I.pixels(spark, root), min_population)


def pixel_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel with the centre coordinates of its window's transform."""
    return C.pixel_coordinates(I.pixels(spark, root), I.tiles(spark, root))


def bbox_clip_cells(spark: SparkSession, root: str) -> DataFrame:
    """Populated, georeferenced pixels inside the study area."""
    return C.clipped_cells(I.pixels(spark, root), I.tiles(spark, root))


def complete_cells(spark: SparkSession, root: str) -> DataFrame:
    """Georeferenced pixels with no null and no NaN in any column."""
    located = C.pixel_coordinates(I.pixels(spark, root), I.tiles(spark, root),
                                  keep_unmatched=True)
    return C.complete_cells(located)


def standardized_cells(spark: SparkSession, root: str) -> DataFrame:
    """Clipped cells in stored form (rounded coordinates, base year)."""
    return C.standardize_cells(bbox_clip_cells(spark, root))


def capped_cell_sample(spark: SparkSession, root: str, n: int = 3_000_000,
                       seed: int = 42) -> DataFrame:
    """At most ``n`` distinct populated pixels, drawn uniformly before clipping."""
    distinct = populated_pixels(spark, root).dropDuplicates(PIXEL_KEY)
    return S.capped_sample(distinct, n, seed)


def raster_clean_cells(spark: SparkSession, root: str) -> DataFrame:
    """Clean base-year cells, stored as the clean-cell table."""
    path = workspace(spark, root, "clean_cells")
    write_table(I.clean(spark, root), path)
    stored = spark.read.parquet(path)
    log.info("clean cells: %d", stored.count())
    return stored


def grid_id_cells(spark: SparkSession, root: str) -> DataFrame:
    """Clean cells keyed by their 1 km block."""
    return C.add_grid_id(I.clean(spark, root)).select(*PIXEL_KEY, "grid_id")


def urban_labels(spark: SparkSession, root: str, threshold: float = 50.0) -> DataFrame:
    """Clean cells labelled urban above the population threshold."""
    return C.label_urban(I.clean(spark, root), threshold).select(*PIXEL_KEY, "population",
                                                                 "is_urban")


def density_scores(spark: SparkSession, root: str) -> DataFrame:
    """Clean cells with the log density score."""
    return C.add_density_score(I.clean(spark, root)).select(*PIXEL_KEY, "density_score")


def feature_cells_build(spark: SparkSession, root: str) -> DataFrame:
    """Feature cells, stored as the feature table; logs the class shares."""
    path = workspace(spark, root, "feature_cells")
    write_table(I.features(spark, root), path)
    stored = spark.read.parquet(path)
    share = C.shares(stored).first()
    log.info("cells %s, urban %s (%s%%), rural %s (%s%%)", share["total_cells"],
             share["urban_cells"], share["urban_pct"], share["rural_cells"], share["rural_pct"])
    return stored


def compound_growth_2030(spark: SparkSession, root: str, rate: float = 0.024,
                         base_year: int = 2020, target_year: int = 2030) -> DataFrame:
    """Feature cells grown to the target year at one compound rate."""
    return I.grown(spark, root, rate, base_year, target_year).select(*GROWN)


def flat_growth_scenario(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Feature cells grown by one flat factor."""
    return G.flat_growth(I.features(spark, root), factor).select(*GROWN)


def grid_block_population(spark: SparkSession, root: str) -> DataFrame:
    """Cells, people and urban cells per 1 km block."""
    return I.features(spark, root).groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("population").alias("population"),
        F.count_if(F.col("is_urban") == 1).alias("urban_cells"))


def urban_class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Total, urban and rural feature cells with their shares."""
    return C.shares(I.features(spark, root))


# ---------------------------------------------------------------- quality

def tile_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-window counts of rows, repeats, missing, no-data, populated and outside pixels."""
    return Q.tile_quality(I.pixels(spark, root), I.tiles(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column type, nulls and NaNs of the three raw tables."""
    return Q.table_profile({"raster_pixels": I.pixels(spark, root),
                            "raster_tiles": I.tiles(spark, root),
                            "census_units": I.census(spark, root)})


def raster_file_discovery(spark: SparkSession, root: str, pattern: str = "*.tif") -> DataFrame:
    """Staged windows whose file name matches ``pattern``; error when none does."""
    found = Q.matching_windows(I.tiles(spark, root), pattern)
    if found.isEmpty():
        raise FileNotFoundError(f"no staged raster file matches {pattern!r}")
    return found


def window_metadata_audit(spark: SparkSession, root: str, on_time_days: int = 14) -> DataFrame:
    """Windows' coordinate-system spelling, missing no-data and arrival lag."""
    return Q.window_metadata_audit(I.tiles(spark, root), on_time_days)


def _census_files(spark: SparkSession, root: str, pattern: str = "census*.parquet",
                  fmt: str = "parquet") -> DataFrame:
    """Every census sheet below ``root`` matching ``pattern``, as Parquet or CSV."""
    if fmt == "csv":
        return read_census_csv(spark, root, pattern)
    return read_matching(spark, root, pattern, "parquet", recursive=False)


def census_ingest_profile(spark: SparkSession, root: str, pattern: str = "census*.parquet",
                          fmt: str = "parquet") -> DataFrame:
    """Census schema and row count, with the number of staged raster files."""
    census = _census_files(spark, root, pattern, fmt)
    rasters = I.tiles(spark, root).filter(F.lower(F.col("file_path")).endswith(".tif"))
    n_raster = rasters.count()
    if n_raster == 0:
        log.warning("no raster file is staged below %s", root)
    return Q.schema_profile(census, {"raster_files": F.lit(n_raster).cast("bigint")})


# ---------------------------------------------------------------- census

def census_header_trim(spark: SparkSession, root: str) -> DataFrame:
    """The census sheet with outer white space stripped from column names."""
    return CE.trim_headers(I.census(spark, root))


def census_counts_parsed(spark: SparkSession, root: str) -> DataFrame:
    """The census sheet with printed totals parsed to whole numbers."""
    return CE.parse_counts(CE.trim_headers(I.census(spark, root)))


def census_sex_split(spark: SparkSession, root: str) -> DataFrame:
    """Parsed census rows with male and female population."""
    return CE.sex_split(census_counts_parsed(spark, root)).select(
        "admin3_pcode", "total_pop", CE.MALE, CE.FEMALE)


def census_totals(spark: SparkSession, root: str) -> DataFrame:
    """Country sums of total, male and female population."""
    return CE.census_totals(CE.sex_split(census_counts_parsed(spark, root)))


def census_admin_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units, population and five-year projection per district, province and country."""
    return CE.admin_rollup(census_counts_parsed(spark, root))


def census_projection_report(spark: SparkSession, root: str, pattern: str = "census*.parquet",
                             fmt: str = "parquet", total: str = "total_pop") -> DataFrame:
    """Country total, male and female population now and five years on.

    With ``fmt="csv"`` the sheets are delimited text; their padded header
    names are trimmed and ``total`` names the count column after trimming.
    """
    sheet = CE.trim_headers(_census_files(spark, root, pattern, fmt))
    if total != "total_pop":
        sheet = sheet.withColumnRenamed(total, "total_pop")
    sheet = CE.parse_counts(sheet)
    return CE.project_totals(CE.census_totals(CE.sex_split(sheet)))


def census_validation(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable census rows with a reason, written to a quarantine table."""
    rejected = CE.validation_reasons(I.census(spark, root))
    path = workspace(spark, root, "census_quarantine")
    write_table(rejected, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- rule forecasts

def rural_filler_candidates(spark: SparkSession, root: str,
                            min_population: float = 2.0) -> DataFrame:
    """Rural cells with more than two people in the base year."""
    return FC.rural_candidates(I.grown(spark, root), min_population).select(*FC.SPRAWL_COLUMNS)


def random_rural_filler(spark: SparkSession, root: str, n: int = 5000,
                        seed: int = 777) -> DataFrame:
    """A seeded uniform draw of up to ``n`` filler cells."""
    return FC.random_filler(rural_filler_candidates(spark, root), n, seed)


def densest_rural_cells(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    """The ``n`` most populous rural cells, ranked."""
    return FC.densest_rural(I.grown(spark, root), n).select(
        *PIXEL_KEY, "lat", "lon", "population", "future_population", "rank")


def urban_transitions_standin(spark: SparkSession, root: str) -> DataFrame:
    """Rural cells the threshold rule turns urban by 2030."""
    return I.rule_transitions(spark, root)


def threshold_transitions_by_tile(spark: SparkSession, root: str) -> DataFrame:
    """Windows ranked by their count of rule-based transitions."""
    return FC.transitions_by_tile(I.rule_scored(spark, root))


def _rule_probability(df: DataFrame) -> DataFrame:
    q = F.col("future_population") / (F.col("future_population") + F.lit(50.0))
    return df.withColumn("urban_probability", q.cast("float"))


def _band(df: DataFrame, low: float = 0.40, high: float = 0.70) -> DataFrame:
    p = F.col("urban_probability")
    return df.filter((F.col("is_urban") == 0)
                     & (p >= F.lit(low).cast("float")) & (p <= F.lit(high).cast("float")))


def peri_urban_band_standin(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Rural cells whose rule-based probability after 1.5x growth is in the band."""
    grown = G.flat_growth(I.features(spark, root), factor)
    return _band(_rule_probability(grown)).select(*FC.SPRAWL_COLUMNS, "urban_probability")


def sprawl_top_up_standin(spark: SparkSession, root: str, cap: int = 5000) -> DataFrame:
    """Rule transitions topped up with random rural filler to the cap."""
    return FC.top_up(I.rule_transitions(spark, root), rural_filler_candidates(spark, root), cap)


def sprawl_densest_top_up_standin(spark: SparkSession, root: str, cap: int = 5000) -> DataFrame:
    """Rule transitions topped up with the densest rural cells to the cap."""
    return FC.densest_top_up(I.rule_transitions(spark, root), I.grown(spark, root), cap)


def sprawl_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and future population per sprawl source."""
    return FC.source_summary(sprawl_densest_top_up_standin(spark, root))


# ---------------------------------------------------------------- samples, curves

def train_test_assignment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each feature cell's seeded train or test split."""
    return S.assign_split(I.features(spark, root), seed=seed).select(*PIXEL_KEY, "split")


def bernoulli_cell_sample(spark: SparkSession, root: str, fraction: float = 0.05,
                          seed: int = 42) -> DataFrame:
    """A seeded 5% Bernoulli sample of feature cells."""
    return S.bernoulli_sample(I.features(spark, root), fraction, seed).select(
        *PIXEL_KEY, "density_score")


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density curve of all density scores."""
    return R.density_curve(I.features(spark, root).select("density_score"))


def density_curve_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Density curve of the 5% cell sample."""
    return R.density_curve(bernoulli_cell_sample(spark, root).select("density_score"))


def population_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Population in millions per year, back-cast and projected."""
    return R.population_timeline(I.clean(spark, root))


def urbanization_trend(spark: SparkSession, root: str) -> DataFrame:
    """Urban and rural share of people per year."""
    return R.urbanization_trend(I.clean(spark, root))


# ---------------------------------------------------------------- rule metrics

def confusion_counts_standin(spark: SparkSession, root: str) -> DataFrame:
    """Cells per (label, rule prediction) pair."""
    return ML.confusion_counts(I.rule_scored(spark, root))


def classification_accuracy_standin(spark: SparkSession, root: str) -> DataFrame:
    """Rule accuracy over all cells."""
    return ML.accuracy(confusion_counts_standin(spark, root))


def holdout_accuracy_standin(spark: SparkSession, root: str) -> DataFrame:
    """Rule accuracy over the test split only."""
    scored = S.assign_split(I.rule_scored(spark, root)).filter(F.col("split") == "test")
    acc = ML.accuracy(ML.confusion_counts(scored))
    return acc.select(F.col("cells").alias("test_cells"), "correct", "accuracy")


def weighted_f1_standin(spark: SparkSession, root: str) -> DataFrame:
    """Class-size weighted F1 of the rule over all cells."""
    return ML.weighted_f1(confusion_counts_standin(spark, root))


def urban_recall_baseline_standin(spark: SparkSession, root: str) -> DataFrame:
    """Rule accuracy beside urban recall and the majority baseline."""
    return ML.recall_baseline(confusion_counts_standin(spark, root))


def year_kpis(spark: SparkSession, root: str, year: int = 2030) -> DataFrame:
    """Population, urbanisation and stand-in accuracy for one year."""
    clean = I.clean(spark, root)
    pop = R.population_timeline(clean, [year]).select("year", "population_millions", "status")
    urb = R.urbanization_trend(clean, [year]).select("year", "urban_pct")
    acc = classification_accuracy_standin(spark, root).select("accuracy")
    accuracy = acc.first()["accuracy"]
    return pop.join(urb, "year").select(
        "year", "population_millions", "urban_pct",
        F.lit(accuracy).cast("double").alias("accuracy"), "status")


# ---------------------------------------------------------------- stand-in clusters

def nearest_centre_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Transition cells tagged with the nearest window-middle centre."""
    centres = I.window_centres(spark, root).select(
        F.col("center_id").alias("id"), "lat", "lon", F.lit(0.0).alias("w"))
    tagged = nearest_weighted(I.rule_transitions(spark, root), centres)
    return tagged.select(*PIXEL_KEY, "lat", "lon", F.col("best_id").alias("center_id"),
                         F.col("best_value").alias("distance"))


def cluster_impact_standin(spark: SparkSession, root: str) -> DataFrame:
    """Transition cells and their future population per window."""
    cells = I.rule_transitions(spark, root).withColumnRenamed("tile_id", "center_id")
    return RK.cluster_impact(cells)


def cluster_centre_join(spark: SparkSession, root: str) -> DataFrame:
    """Window impact rows with the window-middle centre position."""
    return RK.attach_centres(cluster_impact_standin(spark, root),
                             I.window_centres(spark, root))


def cluster_rank_standin(spark: SparkSession, root: str) -> DataFrame:
    """Window impact rows ranked by transition count."""
    return RK.rank_clusters(cluster_centre_join(spark, root))


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Ranked windows banded into risk tiers."""
    return RK.risk_tiers(cluster_rank_standin(spark, root)).select(
        "center_id", "risk_rank", "risk_tier")


def top_cluster_labels(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The top ranked windows labelled with their centre position."""
    return RK.top_cluster_labels(RK.risk_tiers(cluster_rank_standin(spark, root)), n)


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Display columns of the ranked windows."""
    return RK.risk_report(cluster_rank_standin(spark, root))


RANKING_COLUMNS = ["center_id", "risk_rank", "risk_tier", "sprawl_pixels",
                   "impacted_population", "center_lat", "center_lon"]
RANKING_SCHEMA = ("center_id bigint, risk_rank int, risk_tier string, sprawl_pixels bigint, "
                  "impacted_population double, center_lat double, center_lon double")


def centre_report_files(spark: SparkSession, root: str) -> DataFrame:
    """The ranking as one ordered CSV report, read back."""
    ranked = RK.risk_tiers(cluster_rank_standin(spark, root)).select(*RANKING_COLUMNS)
    path = workspace(spark, root, "reports", "risk_ranking_standin")
    write_report_csv(ranked, path, ["risk_rank"])
    return read_report_csv(spark, path, RANKING_SCHEMA)


def silhouette_standin(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the transition cells grouped by window."""
    cells = I.rule_transitions(spark, root).withColumn("center_id", F.col("tile_id"))
    return K.silhouette(cells).select("silhouette", "clusters")


def silhouette_many_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of all feature cells grouped by their 1 km block, thousands of clusters.

    A cell's mean distance within its block is taken over the other cells only.
    """
    return K.silhouette(I.features(spark, root), "grid_id", count_self=False)


def model_grades(spark: SparkSession, root: str) -> DataFrame:
    """Graded rule accuracy, weighted F1 and window silhouette."""
    metrics = R.metric_rows(
        accuracy=classification_accuracy_standin(spark, root).select("accuracy"),
        weighted_f1=weighted_f1_standin(spark, root),
        silhouette=silhouette_standin(spark, root).select("silhouette"))
    return R.grade_metrics(metrics)


def map_layers_standin(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based peri-urban, sprawl and centre layers as one point table."""
    return R.map_layers(peri_urban_band_standin(spark, root),
                        sprawl_densest_top_up_standin(spark, root),
                        cluster_centre_join(spark, root)).select(
        "layer", "z_order", "tile_id", "px_row", "px_col", "center_id", "lat", "lon",
        "future_population", "label")


# ---------------------------------------------------------------- k-means centres

def _centres(points: DataFrame, k: int = 15, seed: int = 42, max_iter: int = 20,
             tol: float = 1e-4, order=None, materialized: bool = False
             ) -> list[tuple[int, float, float]]:
    fitted = K.fit_centres(points, k, seed, max_iter, tol, order=order,
                           materialized=materialized)
    return [(i + 1, lat, lon) for i, (lat, lon) in enumerate(fitted)]


def _centre_frame(spark: SparkSession, centres) -> DataFrame:
    return spark.createDataFrame(centres, K.CENTRE_SCHEMA)


def kmeans_growth_centres(spark: SparkSession, root: str, k: int = 15,
                          seed: int = 42) -> DataFrame:
    """Up to ``k`` growth centres of the transition cells, with member counts."""
    points = materialize(I.rule_transitions(spark, root))
    centres = _centres(points, k, seed, order=PIXEL_KEY, materialized=True)
    members = K.assign_centres(points, centres).groupBy("center_id").agg(
        F.count(F.lit(1)).alias("members"))
    table = _centre_frame(spark, centres).select(
        "center_id", F.round("lat", 4).alias("lat"), F.round("lon", 4).alias("lon"))
    return table.join(members, "center_id", "inner").select(
        F.col("center_id").cast("int"), "lat", "lon", F.col("members").cast("bigint"))


# ---------------------------------------------------------------- classifier

MODEL_DIR = "urban_forest_v1"


def _stored(spark: SparkSession, path: str):
    """The table stored at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if ("PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text
                or "does not exist" in text):
            return None
        raise


def _fit_classifier(spark: SparkSession, root: str, seed: int = 42, **forest):
    """The forest fitted on the training part of an 80/20 split, and the split cells."""
    split = S.assign_split(I.features(spark, root), seed=seed).select(
        *PIXEL_KEY, "lat", "lon", "density_score", "is_urban", "split")
    if not I.features_stored(root):
        split = materialize_columns(split)
    train = ML.training_rows(split, "split").filter(F.col("split") == "train")
    return ML.train_classifier(train, seed=seed, **forest), split


def urban_classifier_training(spark: SparkSession, root: str, seed: int = 42,
                              **forest) -> DataFrame:
    """Fit the forest on an 80/20 split, save it, and report holdout metrics."""
    model, split = _fit_classifier(spark, root, seed, **forest)
    ML.save_model(model, workspace(spark, root, MODEL_DIR))
    scored = ML.score_cells(model, split.filter(F.col("split") == "test"))
    metrics = ML.recall_baseline(ML.confusion_counts(scored))
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                     F.count_if(F.col("split") == "test").alias("test_rows")).first()
    m = metrics.first()
    row = (int(sizes["train_rows"]), int(sizes["test_rows"]), m["accuracy"], m["urban_recall"],
           m["majority_share"])
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, "
                                 "holdout_accuracy double, urban_recall double, "
                                 "majority_share double")


def saved_model(spark: SparkSession, root: str):
    """The saved forest, trained first when none is stored for ``root``."""
    path = workspace(spark, root, MODEL_DIR)
    if not path_exists(spark, path):
        urban_classifier_training(spark, root)
    return ML.load_model(path)


@I.cells_computed_once
def cell_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Feature cells scored by the saved forest."""
    scored = ML.score_cells(saved_model(spark, root), I.features(spark, root))
    return scored.select(*PIXEL_KEY, "is_urban", "probability", "prediction")


def urban_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each scored cell's urban probability as a float."""
    return ML.urban_probability(cell_scoring(spark, root)).select(*PIXEL_KEY,
                                                                  "urban_probability")


@I.cells_computed_once
def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Score with the fitted model and with a copy saved and reloaded in a new session.

    Both models score the same rows in one plan (the first model's outputs are
    renamed before the second runs), so no join is needed to compare them.
    """
    model, _ = _fit_classifier(spark, root)
    copy_path = workspace(spark, root, MODEL_DIR + "_copy")
    ML.save_model(model, copy_path)
    reloaded = ML.load_model(copy_path, session=spark.newSession())
    cells = I.features(spark, root).select(*PIXEL_KEY, "lat", "lon", "density_score")
    first = ML.score_cells(model, cells).select(
        *PIXEL_KEY, "lat", "lon", "density_score",
        F.col("prediction").alias("first_prediction"),
        F.col("probability").getItem(1).alias("first_probability"))
    second = ML.score_cells(reloaded, first)
    return second.select(*PIXEL_KEY, F.col("first_prediction").alias("prediction"),
                         F.col("prediction").alias("reloaded_prediction"),
                         F.col("first_probability").alias("urban_probability"),
                         F.col("probability").getItem(1).alias("reloaded_urban_probability"))


def _sprawl_2030(spark: SparkSession, root: str, cap: int = 5000, seed: int = 777,
                 rate: float = 0.024) -> DataFrame:
    grown = I.grown(spark, root, rate)
    scored = ML.score_cells(saved_model(spark, root), grown)
    model_rows = FC.urban_transitions(scored).select(*FC.SPRAWL_COLUMNS)
    candidates = FC.rural_candidates(grown).select(*FC.SPRAWL_COLUMNS)
    return FC.top_up(model_rows, candidates, cap, seed)


@I.cells_computed_once
def sprawl_forecast_densest_2030(spark: SparkSession, root: str, cap: int = 5000) -> DataFrame:
    """Model transitions first, then the densest rural cells not among them, to ``cap``.

    The densest cells replace the random draw as filler, so the top-up favours
    the places most likely to urbanise next; each cell appears at most once.
    """
    grown = I.grown(spark, root)
    scored = ML.score_cells(saved_model(spark, root), grown)
    model_rows = FC.urban_transitions(scored).select(*FC.SPRAWL_COLUMNS)
    return FC.densest_top_up(model_rows, grown, cap)


@I.cells_computed_once
def sprawl_forecast_2030(spark: SparkSession, root: str) -> DataFrame:
    """Rural cells the saved model turns urban by 2030, topped up with filler."""
    path = workspace(spark, root, "sprawl_2030")
    write_table(_sprawl_2030(spark, root), path)
    stored = spark.read.parquet(path)
    log.info("sprawl rows: %d", stored.count())
    return stored


def _peri_urban(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    grown = G.flat_growth(I.features(spark, root), factor)
    scored = ML.urban_probability(ML.score_cells(saved_model(spark, root), grown))
    return _band(scored).select(*FC.SPRAWL_COLUMNS, "urban_probability")


@I.cells_computed_once
def peri_urban_forecast_2030(spark: SparkSession, root: str) -> DataFrame:
    """Rural cells whose model probability after 1.5x growth is in the band."""
    path = workspace(spark, root, "peri_urban_2030")
    write_table(_peri_urban(spark, root), path)
    stored = spark.read.parquet(path)
    log.info("peri-urban rows: %d", stored.count())
    return stored


def _stored_or_built(spark: SparkSession, root: str, name: str, job) -> DataFrame:
    found = _stored(spark, workspace(spark, root, name))
    return found if found is not None else job(spark, root)


def stored_sprawl(spark: SparkSession, root: str) -> DataFrame:
    """The stored 2030 sprawl table, built first when missing."""
    return _stored_or_built(spark, root, "sprawl_2030", sprawl_forecast_2030)


def stored_peri_urban(spark: SparkSession, root: str) -> DataFrame:
    """The stored peri-urban table, built first when missing."""
    return _stored_or_built(spark, root, "peri_urban_2030", peri_urban_forecast_2030)


CENTRE_FILE_SCHEMA = "center_id int, lat double, lon double"


def sprawl_centres(spark: SparkSession, root: str, k: int = 15, seed: int = 42,
                   refit: bool = False) -> list[tuple[int, float, float]]:
    """Growth centres of the sprawl table, fitted once and stored as a report file.

    The stored file keeps full precision; later callers (ranking, report card,
    map) reuse it instead of refitting. Its name carries the version of the
    sprawl table, so a rewritten table gets centres of its own.
    """
    sprawl = stored_sprawl(spark, root)
    # Every write gives the table's files new names.
    version = hashlib.sha1("".join(sorted(sprawl.inputFiles())).encode()).hexdigest()[:12]
    path = workspace(spark, root, "reports", f"growth_centres_{version}")
    if not refit:
        try:
            rows = read_report_csv(spark, path, CENTRE_FILE_SCHEMA).orderBy("center_id").collect()
            return [(r["center_id"], r["lat"], r["lon"]) for r in rows]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    centres = _centres(sprawl, k, seed, order=[*PIXEL_KEY, "future_population"])
    write_report_csv(_centre_frame(spark, centres), path, ["center_id"])
    return centres


@I.cells_computed_once
def growth_centre_risk_ranking(spark: SparkSession, root: str, k: int = 15,
                               seed: int = 42) -> DataFrame:
    """Sprawl cells clustered into growth centres, ranked by cells attracted."""
    centres = sprawl_centres(spark, root, k, seed, refit=True)
    sprawl = stored_sprawl(spark, root)
    impact = RK.cluster_impact(K.assign_centres(sprawl, centres))
    ranked = RK.risk_tiers(RK.rank_clusters(
        RK.attach_centres(impact, _centre_frame(spark, centres))))
    out = ranked.select(F.col("center_id").cast("int"), "center_lat", "center_lon",
                        "sprawl_pixels", "impacted_population", "risk_rank", "risk_tier")
    path = workspace(spark, root, "reports", "risk_ranking_2030")
    write_report_csv(out, path, ["risk_rank"])
    return read_report_csv(spark, path, "center_id int, center_lat double, center_lon double, "
                           "sprawl_pixels bigint, impacted_population double, risk_rank int, "
                           "risk_tier string")


def stored_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The stored growth-centre ranking report, built first when missing."""
    path = workspace(spark, root, "reports", "risk_ranking_2030")
    try:
        ranking = read_report_csv(spark, path, "center_id int, center_lat double, "
                                  "center_lon double, sprawl_pixels bigint, "
                                  "impacted_population double, risk_rank int, risk_tier string")
        return ranking
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return growth_centre_risk_ranking(spark, root)


@I.cells_computed_once
def model_report_card(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 of the saved model on all cells, silhouette of
    the growth-centre clustering, each graded."""
    scored = ML.score_cells(saved_model(spark, root), I.features(spark, root))
    counts = ML.confusion_counts(scored)
    centres = sprawl_centres(spark, root)
    assigned = K.assign_centres(stored_sprawl(spark, root), centres)
    metrics = R.metric_rows(accuracy=ML.accuracy(counts).select("accuracy"),
                            weighted_f1=ML.weighted_f1(counts),
                            silhouette=K.silhouette(assigned).select("silhouette"))
    return R.grade_metrics(metrics)


@I.cells_computed_once
def risk_map_layers(spark: SparkSession, root: str) -> DataFrame:
    """Peri-urban cells, sprawl cells and growth centres as one point table."""
    return R.map_layers(stored_peri_urban(spark, root), stored_sprawl(spark, root),
                        stored_ranking(spark, root), keep=()).select(
        "layer", "z_order", "lat", "lon", "future_population", "label")


@I.cells_computed_once
def chart_data_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every chart's data as long rows: chart, series, x, y, label."""
    def rows(df, chart, series, x, y, label=None):
        return df.select(F.lit(chart).alias("chart"), series.alias("series"),
                         x.cast("double").alias("x"), y.cast("double").alias("y"),
                         (label if label is not None else F.lit(None)).cast("string")
                         .alias("label"))
    clean = I.clean(spark, root)
    feats = I.features(spark, root)
    timeline = rows(R.population_timeline(clean), "population_timeline", F.lit("population"),
                    F.col("year"), F.col("population_millions"), F.col("status"))
    trend = R.urbanization_trend(clean)
    urban = rows(trend, "urbanization_trend", F.lit("urban"), F.col("year"), F.col("urban_pct"),
                 F.col("status"))
    rural = rows(trend, "urbanization_trend", F.lit("rural"), F.col("year"), F.col("rural_pct"),
                 F.col("status"))
    top = rows(RK.top_cluster_labels(stored_ranking(spark, root)), "top_clusters",
               F.col("risk_tier"), F.col("risk_rank"), F.col("sprawl_pixels"), F.col("label"))
    share = C.shares(feats)
    shares = (rows(share, "class_shares", F.lit("urban"), F.col("urban_cells"),
                   F.col("urban_pct"))
              .unionByName(rows(share, "class_shares", F.lit("rural"), F.col("rural_cells"),
                                F.col("rural_pct"))))
    curve = rows(R.density_curve(feats.select("density_score")),
                 "density_curve", F.lit("density_score"), F.col("x"), F.col("density"),
                 F.col("point_index"))
    out = timeline
    for part in (urban, rural, top, shares, curve):
        out = out.unionByName(part)
    return out


@I.cells_computed_once
def dashboard_kpis(spark: SparkSession, root: str, year: int = 2030) -> DataFrame:
    """Headline figures for ``year`` beside each ranked growth centre."""
    clean = I.clean(spark, root)
    pop = R.population_timeline(clean, [year]).first()
    urb = R.urbanization_trend(clean, [year]).first()
    scored = ML.score_cells(saved_model(spark, root), I.features(spark, root))
    acc = ML.accuracy(ML.confusion_counts(scored)).first()["accuracy"]
    table = RK.risk_report(stored_ranking(spark, root))
    tiers = stored_ranking(spark, root).select("center_id", "risk_tier")
    return table.join(tiers, "center_id").select(
        F.lit(year).cast("int").alias("year"),
        F.lit(pop["population_millions"]).cast("double").alias("population_millions"),
        F.lit(urb["urban_pct"]).cast("double").alias("urban_pct"),
        F.lit(acc).cast("double").alias("accuracy"),
        F.lit(pop["status"]).alias("status"),
        "center_id", "risk_rank", "risk_tier", "centre", "area", "population", "heat")

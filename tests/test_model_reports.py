"""Rows of the model-based forecasts and reports, recomputed from the saved model."""

import pytest
from pyspark.sql import functions as F
from urbangrid.operators.cells import PIXEL_KEY
from urbangrid.operators.growth import flat_growth
from urbangrid.operators.layout import materialize
from urbangrid.operators.sampling import assign_split
from urbangrid.plans import inputs, jobs
from urbangrid.sources.sinks import write_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def keys(df):
    return set(map(tuple, df.select(*PIXEL_KEY).collect()))


def test_holdout_accuracy_counts_the_test_split_only(spark, root):
    cells = assign_split(inputs.rule_scored(spark, root)).where("split = 'test'")
    want = cells.agg(F.avg((F.col("prediction") == F.col("is_urban")).cast("int"))).first()[0]
    got = jobs.holdout_accuracy_standin(spark, root).first().asDict()
    assert pytest.approx(want) in got.values()


def test_map_stacks_its_three_inputs(spark, root):
    layers = {row.layer: row["count"] for row in
              jobs.risk_map_layers(spark, root).groupBy("layer").count().collect()}
    want = [table(spark, root).count() for table in
            (jobs.stored_peri_urban, jobs.stored_sprawl, jobs.stored_ranking)]
    assert sorted(layers.values()) == sorted(x for x in want if x)


def test_dashboard_joins_year_figures_to_every_centre(spark, root):
    rows = jobs.dashboard_kpis(spark, root, 2030).collect()
    assert {row.center_id for row in rows} == {
        row.center_id for row in jobs.stored_ranking(spark, root).collect()}
    people = jobs.population_timeline(spark, root).where("year = 2030").first()
    assert [row.population_millions for row in rows] == pytest.approx(
        [people.population_millions] * len(rows))


def test_charts_hold_the_tables_that_they_draw(spark, root):
    rows = jobs.chart_data_tables(spark, root).toPandas()
    assert set(rows.chart) == {"population_timeline", "urbanization_trend", "top_clusters",
                               "class_shares", "density_curve"}
    curve = rows[rows.chart == "density_curve"].sort_values("x")
    want = jobs.density_curve(spark, root).toPandas().sort_values("x")
    assert curve.y.tolist() == pytest.approx(want.density.tolist())


def test_rewritten_sprawl_table_gets_centres_of_its_own(spark, root):
    def silhouette():
        return {row.metric: row.value for row in
                jobs.model_report_card(spark, root).select("metric", "value").collect()}["silhouette"]

    before, centres = silhouette(), jobs.sprawl_centres(spark, root)
    assert jobs.sprawl_centres(spark, root) == centres
    sprawl = materialize(jobs.stored_sprawl(spark, root))
    path = jobs.workspace(spark, root, "sprawl_2030")
    write_table(sprawl.where("lat > 30"), path)
    try:
        assert jobs.sprawl_centres(spark, root) != centres
        assert min(lat for _, lat, _ in jobs.sprawl_centres(spark, root)) > 30
        assert silhouette() != before
    finally:
        write_table(sprawl, path)

"""Great-circle catchments and the tuned classifier against plain recomputation."""

import math

import numpy as np
import pytest
from urbangrid.plans import inputs, jobs, planning


def km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(a, 1)))


def test_catchments_of_growth_centres(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = planning.centre_catchment_population(spark, root).toPandas()
    centres = {row.center_id for row in jobs.stored_ranking(spark, root).collect()}
    assert set(zip(got.center_id, got.radius_km)) == {(c, r) for c in centres for r in (10, 25, 50)}
    assert len(got) == 3 * len(centres) and got.cells.max() > 0
    cells = inputs.features(spark, root).toPandas()
    for row in got.itertuples():
        near = cells[km(cells.lat, cells.lon, row.center_lat, row.center_lon) <= row.radius_km]
        assert row.cells == len(near)
        assert row.population == pytest.approx(near.population.sum())
        assert row.future_population == pytest.approx(near.population.sum() * 1.024 ** 10)

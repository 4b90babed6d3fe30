"""Every job whose rows the tables determine equals its reference SQL."""

import pytest

from tests.oracle import assert_same_rows, duck_rows
from urbangrid.plans import jobs
from urbangrid.plans.expected_sql import EXPECTED


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    assert_same_rows(getattr(jobs, name)(spark, root), duck_rows(root, EXPECTED[name]))

"""Each job with reference SQL returns exactly what DuckDB computes from that SQL."""

import pytest

from kedai.plans import reference_sql, reference_sql_names
from kedai.plans.registry import JOBS

from compare import assert_same

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, root), root, reference_sql(name))

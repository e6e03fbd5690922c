"""Every named job runs on the small dirty tables (nulls, repeats, repeated keys)."""

import pytest

from kedai.plans.registry import JOBS


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()

"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from snapshot_history.plans import jobs
from snapshot_history.plans.sql import available, reference_sql
from tests.helpers import assert_same, data_dir, duck

# Jobs that replay the data day by day or batch by batch; their fixed cost per
# step makes the middle scale slow without testing anything new.
STEPWISE = {"incremental_dimension_update", "stream_feeds_to_fact", "stream_inventory_counts", "stream_station_dimension"}

CASES = [
    (name, scale)
    for name in available()
    for scale in ("sf0.001", "sf0.01", "odd")
    if not (name in STEPWISE and scale == "sf0.01")
]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    con = duck(tables)
    assert_same(jobs.JOBS[name](spark, tables), con, reference_sql(name), f"{name}@{scale}")

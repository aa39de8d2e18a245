"""Physical plans: filters reach the scan, lookups are broadcast, no Python runs per row."""

import re

import pytest

from snapshot_history.operators import history as H
from snapshot_history.plans import dimension, feeds, loads, reports
from snapshot_history.sources import stations as S
from tests.helpers import data_dir

TABLES = "sf0.001"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_feed_scan(spark):
    tables = data_dir(TABLES)
    countries = loads.read_countries(spark, tables)
    result = loads.load_snapshot(loads.read_feed(spark, tables, S.GT_LAYOUT), countries, "2024-03-15")
    plan = plan_text(result.flagged)
    assert "PushedFilters: [IsNotNull(ppn_dt), GreaterThanOrEqual(ppn_dt,2024-03-15)" in plan
    assert "extract_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "BroadcastHashJoin" in plan


def test_rebuild_never_groups_wide_rows_by_station_and_day_alone(spark):
    dim = H.build_scd2(dimension.read_fact(spark, data_dir(TABLES)), "2024-02-02")
    text = dim._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = re.findall(r"\) Exchange\nInput \[(\d+)\]:.*\nArguments: (.*)", text)
    wide = [keys for columns, keys in exchanges if "attrs" in text and "CNTRL_HASH" in keys and int(columns) < 5]
    assert wide
    assert all("CNTRL_HASH" in keys for columns, keys in exchanges if int(columns) > 10), exchanges


@pytest.mark.parametrize(
    "job",
    [
        dimension.change_flags, dimension.station_runs, dimension.attach_version_keys, dimension.version_chain,
        dimension.dimension_fact_consistency, dimension.dimension_diff, dimension.country_rollup,
        reports.station_lifecycle_summary, reports.daily_change_summary, reports.attribute_change_log,
        reports.coordinate_quality, reports.vendor_technology_pivot, reports.approx_altitude_quantiles,
        reports.audit_sample, feeds.column_profile, feeds.fact_feed_reconciliation, feeds.station_fingerprints,
        feeds.quarantine_invalid_feed_rows, feeds.lookup_country_keys,
    ],
)
def test_no_python_udf_in_plan(spark, job):
    plan = plan_text(job(spark, data_dir(TABLES)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan

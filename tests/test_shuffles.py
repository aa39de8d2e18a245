"""Wide rows are shuffled no more often than needed. All rows here are made up for the tests."""

import re

import pytest

from snapshot_history.operators import history as H
from snapshot_history.plans import load_audit, loads
from snapshot_history.sources import io
from snapshot_history.sources import stations as S
from tests.test_load_audit import DAY, snapshots


def wide_exchanges(df) -> int:
    """Shuffles of more than 20 columns in the plan of ``df``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return sum(int(n) > 20 for n in re.findall(r"\) Exchange\nInput \[(\d+)\]:", text))


@pytest.fixture
def countries(spark):
    return loads.Countries(spark.createDataFrame([("BO", 1)], "CNTRY_CD string, CNTRY_KEY long"), 1)


@pytest.fixture
def rows(spark):
    return snapshots(spark, [("BO", DAY, "BO", "a", "x"), ("BO", DAY, "BO", "b", "x"), ("BO", DAY, "BO", "b", "y")])


def test_load_shuffles_wide_rows_once(spark, countries, rows):
    result = loads.load_snapshot(rows, countries, DAY)
    assert wide_exchanges(result.facts) == 1
    staged = loads.stage_load(spark, result, f"{io.new_run_folder(spark, 'shuffle_test')}/staged")
    assert wide_exchanges(staged.flagged) == 0
    assert sorted((r.RBS_NM, r.reason) for r in staged.quarantine.collect()) == [("b", "conflicting_rows")] * 2


def test_audited_load_writes_its_rows_without_another_shuffle(spark, countries, rows, monkeypatch):
    written, replace = [], io.replace_partitions

    def record(df, *args, **kwargs):
        written.append(wide_exchanges(df))
        replace(df, *args, **kwargs)

    monkeypatch.setattr(io, "replace_partitions", record)
    wh = loads.Warehouse(io.new_run_folder(spark, "audit_shuffle_test"))
    load_audit.load_with_audit(spark, wh, rows, countries, DAY, DAY)
    assert written == [0, 0]


def test_only_repeated_station_days_are_set_apart_for_a_shuffle(rows):
    once, repeated = loads.split_repeated_days(rows)
    assert [r.RBSName for r in once.collect()] == ["a"]
    assert [r.RBSName for r in repeated.collect()] == ["b", "b"]
    assert wide_exchanges(once) == 0


def test_attributes_stay_where_they_met_their_run(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    held = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        path = f"{io.new_run_folder(spark, 'shuffle_test')}/fact"
        io.write_table(spark.createDataFrame([], S.FACT_SCHEMA), path)
        starts = H.run_starts(spark.read.parquet(path), H.CARRY, rank=False)
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        text = starts._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set(limit, held)
    assert not re.search(r"\) Exchange\nInput \[\d+\]: \[.*run_last_dt#.*min#", text)


def test_days_seen_are_read_alike_so_that_their_shuffle_is_shared(spark):
    path = f"{io.new_run_folder(spark, 'shuffle_test')}/fact"
    io.write_table(spark.createDataFrame([], S.FACT_SCHEMA), path)
    plan = H.run_starts(spark.read.parquet(path), H.CARRY, rank=False)._jdf.queryExecution().executedPlan().toString()
    plan = re.sub(r"#\d+L?", "", plan)
    filters = re.findall(r"Filter (.*)\n.*FileScan parquet \[FCT_DT,UNQ_ID_SRC_STM,CNTRL_HASH\]", plan)
    # Items between others on their day are also read without NULL fingerprints.
    assert len(filters) > 2 >= len(set(filters))

"""Attributes of versions on a few rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from snapshot_history.operators import history as H
from snapshot_history.sources import stations as S


def test_unchanged_attributes_are_kept_once_for_many_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(5)]
    fact = spark.createDataFrame(
        [("a", day, "h", -0.0) for day in days], "UNQ_ID_SRC_STM string, FCT_DT date, CNTRL_HASH string, LTT float"
    )
    kept = H.attributes_by_days(fact, ["LTT"]).select(F.sum(F.bit_count("days")), F.count("*")).first()
    assert tuple(kept) == (5, 1)
    start = H.run_starts(fact, ["LTT"]).select("FCT_DT", F.col("attrs.LTT").cast("string")).collect()
    assert [tuple(r) for r in start] == [(days[0], "-0.0")]


def test_incremental_step_broadcasts_nothing(spark):
    rows = spark.createDataFrame([], S.FACT_SCHEMA)
    step = H.advance_versions(spark.createDataFrame([], S.DIMENSION_SCHEMA), rows, "2024-01-02")
    assert "Broadcast" not in step._jdf.queryExecution().sparkPlan().toString()


def test_runs_start_alike_from_stretches_and_from_items(spark):
    """Gaps, returns, 64-day borders and days with several fingerprints give the runs that the items give."""
    first = dt.date(2024, 1, 1)
    timelines = {"a": "aaabb.bba" * 12, "b": "a" * 150, "c": "ab" * 40 + "." * 70 + "b", "d": "aaXXaabbXb" * 9, "e": "X"}
    rows = [
        (station, first + dt.timedelta(days=n), h, station)
        for station, days in timelines.items()
        for n, mark in enumerate(days)
        for h in {".": "", "X": "abc"}.get(mark, mark)
    ]
    fact = spark.createDataFrame(rows + rows[:50], "UNQ_ID_SRC_STM string, FCT_DT date, CNTRL_HASH string, RBS_NM string")
    crowded = H.link_stretches(H.days_seen(fact)).where("crowded").select("UNQ_ID_SRC_STM").distinct()
    assert {r[0] for r in crowded.collect()} == {"d", "e"}
    for rank in (True, False):
        found = H.run_starts(fact, ["RBS_NM"], rank=rank).drop("attrs")
        wanted = H.observation_runs(fact, rank=rank).where("is_start").select(found.columns)
        assert sorted(found.collect()) == sorted(wanted.collect())


def test_unchanged_days_are_one_row_when_runs_are_linked(spark):
    rows = [("a", dt.date(2024, 2, 1) + dt.timedelta(days=n), "h") for n in range(9)]
    fact = spark.createDataFrame(rows, "UNQ_ID_SRC_STM string, FCT_DT date, CNTRL_HASH string")
    stretch = H.link_stretches(H.days_seen(fact)).collect()
    assert [tuple(r) for r in stretch] == [("a", rows[0][1], "h", rows[-1][1], False)]

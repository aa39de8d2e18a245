"""Reports on a few built rows, with answers worked out by hand.

Made up for the test: station A changes on day 3 and misses day 4, B leaves
after day 2, and D has two different rows on day 1.
"""

import datetime as dt
from collections import Counter

import pytest

from snapshot_history.operators import history as H
from snapshot_history.plans import dimension, reports
from snapshot_history.sources import stations as S
from tests.test_history import fact_from_timeline


def day(n):
    return dt.date(2024, 1, n)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def version(station, first, last, fingerprint, active):
    values = dict.fromkeys(S.DIMENSION_COLUMNS)
    values.update(UNQ_ID_SRC_STM=station, RBS_KEY=f"{station}-{first:%Y%m%d}", EFF_DT=first, END_DT=last,
                  CNTRL_HASH=fingerprint, ACTV_F=active)
    return tuple(values[c] for c in S.DIMENSION_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    fact = fact_from_timeline(spark, {"BO-A": "aab.b", "BO-B": "aa", "BO-D": "aa", None: "ab"})
    fact = fact.union(fact_from_timeline(spark, {"BO-D": "b", "BO-A": "a"}))  # the row of A is a repeat
    fact.write.parquet(f"{folder}/station_tracking_fact.parquet")
    published = spark.createDataFrame(
        [version("BO-A", day(1), day(2), "hash-a", "Y"), version("BO-A", day(2), day(3), "hash-b", "N")],
        S.DIMENSION_SCHEMA,
    )
    unchanged = H.build_scd2(fact, "2024-02-02").where("UNQ_ID_SRC_STM = 'BO-B'")
    published.unionByName(unchanged).write.parquet(f"{folder}/station_dimension_prev.parquet")
    return folder


def test_change_log_names_what_changed_between_runs(spark, tables):
    assert rows(reports.attribute_change_log(spark, tables)) == Counter([
        ("BO-A", 1, day(3), "TCHNLGY_CD", "a", "b"),
        ("BO-D", 1, day(1), "TCHNLGY_CD", "a", "b"),
        ("BO-D", 2, day(2), "TCHNLGY_CD", "b", "a"),
    ])


def test_change_counts_per_month(spark, tables):
    assert rows(reports.attribute_change_counts(spark, tables)) == Counter([("BO", "2024-01", "TCHNLGY_CD", 3, 2)])


def test_daily_changes_compare_with_the_day_before(spark, tables):
    # Day 4 has no rows at all, so A counts as added on day 5.
    assert rows(reports.daily_change_summary(spark, tables)) == Counter([
        (day(2), "BO", 0, 0, 1), (day(3), "BO", 0, 2, 1), (day(5), "BO", 1, 0, 0),
    ])


def test_version_lengths_by_what_ended_them(spark, tables):
    found = {r.ended_by: (r.n_versions, r.min_days, r.max_days, round(r.avg_days, 6))
             for r in reports.version_length_profile(spark, tables).collect()}
    assert found == {"change": (3, 1, 2, 1.333333), "gap": (1, 1, 1, 1.0), "last": (3, 1, 2, 1.333333)}


def test_rows_get_the_latest_version_that_covers_their_day(spark, tables):
    found = rows(dimension.attach_version_keys(spark, tables).where("UNQ_ID_SRC_STM != 'BO-B'"))
    assert found == Counter([
        (day(1), "BO-A", "hash-a", "BO-A-20240101", True),
        (day(2), "BO-A", "hash-a", "BO-A-20240102", False),
        (day(3), "BO-A", "hash-b", "BO-A-20240102", True),
        (day(5), "BO-A", "hash-b", None, False),
        (day(1), "BO-D", "hash-a", None, False),
        (day(1), "BO-D", "hash-b", None, False),
        (day(2), "BO-D", "hash-a", None, False),
    ])


def test_diff_lists_new_dropped_and_changed_versions(spark, tables):
    assert rows(dimension.dimension_diff(spark, tables)) == Counter([
        ("BO-A-20240101", "changed", 1, 1),  # still active as published
        ("BO-A-20240102", "dropped", 1, 0),
        ("BO-A-20240103", "new", 0, 1),
        ("BO-A-20240105", "new", 0, 1),
        ("BO-D-20240101", "new", 0, 2),
        ("BO-D-20240102", "new", 0, 1),
    ])

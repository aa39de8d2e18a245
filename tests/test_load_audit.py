"""Batch records and mended country codes on a few built rows, with answers worked out by hand."""

import datetime as dt

import pytest

from snapshot_history.operators import conform as C
from snapshot_history.plans import load_audit, loads
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

DAY = dt.date(2024, 3, 15)
NEXT = DAY + dt.timedelta(days=1)


@pytest.fixture(scope="module")
def countries(spark):
    table = spark.createDataFrame([("BO", 1), ("GT", 2), ("HN", 3)], "CNTRY_CD string, CNTRY_KEY long")
    return loads.Countries(table, 3)


def snapshots(spark, rows):
    """Conformed snapshots from (feed, day, country code, station, site) tuples."""
    names = {"Date": 1, "CountryCode": 2, "RBSName": 3, "SiteName": 4}
    values = [tuple(row[names[c]] if c in names else None for c in S.CANONICAL_NAMES) for row in rows]
    frame = spark.createDataFrame([(*v, row[0]) for v, row in zip(values, rows)],
                                  C.CANONICAL_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", source_feed string")
    return frame


def test_batch_records_count_every_kind_of_change(spark, countries):
    wh = loads.Warehouse(io.new_run_folder(spark, "batch_records_test"))
    first = snapshots(spark, [
        ("BO", DAY, "BO", "same", "x"), ("BO", DAY, "BO", "moved", "x"), ("BO", DAY, "BO", "gone", "x"),
    ])
    load_audit.load_with_audit(spark, wh, first, countries, DAY, DAY)
    second = snapshots(spark, [
        ("BO", DAY, "BO", "same", "x"), ("BO", DAY, "BO", "same", "x"), ("BO", DAY, "BO", "moved", "y"),
        ("BO", DAY, "BO", "new", "x"), ("BO", DAY, "BO", None, "x"), ("BO", DAY, "bo", "unknown", "x"),
        ("BO", DAY, "BO", "twice", "x"), ("BO", DAY, "BO", "twice", "y"), ("BO", None, "BO", "undated", "x"),
    ])
    report = load_audit.load_with_audit(spark, wh, second, countries, DAY, NEXT)
    found = {(r.source_feed, r.day): tuple(r)[2:] for r in report.collect()}
    assert len(found) == 6
    # Read 8, different 7, inserted "new" and the nameless one, updated "moved", deleted "gone", rejected 3.
    assert found.pop(("BO", DAY)) == ("8", "7", "2", "1", "1", "3")
    assert set(found.values()) == {("0",) * 6}
    assert spark.read.parquet(f"{wh.root}/batch_audit").count() == 3 + 6
    names = {r.RBS_NM for r in loads.read_fact(spark, wh.fact).collect()}
    assert names == {"same", "moved", "new", None}


def test_mended_codes_are_recovered_repeated_or_in_conflict(spark, countries):
    wh = loads.Warehouse(io.new_run_folder(spark, "mended_codes_test"))
    rows = snapshots(spark, [
        ("BO", DAY, " bo", "back", "x"), ("BO", DAY, "Bo ", "back", "x"),
        ("BO", DAY, "bo", "known", "x"), ("BO", DAY, "BO", "known", "x"),
        ("GT", DAY, "gt", "split", "x"), ("GT", DAY, "GT", "split", "y"),
        ("GT", DAY, "gt", None, "x"), ("GT", DAY, "GT", None, "y"),
        ("HN", DAY, "zz", "lost", "x"), ("HN", DAY, None, "lost", "x"), ("HN", None, "hn", "undated", "x"),
    ])
    loads.store_load(spark, loads.load_snapshot(rows, countries, DAY), wh, "before",
                     loads.load_scope(DAY, DAY, list(S.FEED_LAYOUTS)))
    expected = {("BO", DAY, 1, "BO-back", "recovered"), ("BO", DAY, 1, "BO-known", "repeat"),
                ("GT", DAY, 2, "GT-split", "conflict"), ("GT", DAY, 2, None, "recovered")}
    for _ in range(2):
        report = load_audit.win_back_rows(spark, wh, rows, countries.table).collect()
        assert len(report) == 4
        assert {(r.source_feed, r.Date, r.CNTRY_KEY, r.station_key, r.outcome) for r in report} == expected
        stored = sorted((r.RBS_NM or "", r.SITE_NM) for r in loads.read_fact(spark, wh.fact).collect())
        assert stored == [("", "x"), ("", "y"), ("back", "x"), ("known", "x")]
        held = spark.read.parquet(wh.quarantine).select("RBS_NM", "SITE_NM").collect()
        assert sorted(map(tuple, held)) == [("split", "x"), ("split", "y")]

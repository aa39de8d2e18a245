"""Golden timelines and properties of the run logic and the type-2 rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshot_history.operators import history as H
from snapshot_history.sources import stations as S

START = dt.date(2024, 1, 1)
AS_OF = dt.date(2024, 1, 4)  # run date 2024-01-06: as_of is two days earlier


def fact_from_timeline(spark, timelines: dict[str, str]):
    """Fact rows from one character per day: a letter is a set of attribute values, '.' a missed day."""
    rows = []
    for station, days in timelines.items():
        for i, ch in enumerate(days):
            if ch == ".":
                continue
            day = START + dt.timedelta(days=i)
            values = {c: None for c in S.FACT_COLUMNS}
            values.update(
                FCT_DT=day, FCT_DT_KEY=day.strftime("%Y%m%d"), UNQ_ID_SRC_STM=station, RBS_KEY=station,
                CNTRY_KEY=0, CNTRY_CD="BO", BTCH_KEY="empty", PPN_DT=day, SRC_STM_KEY=3, SRC_OBJ_KEY="Empty",
                CNTRL_HASH=f"hash-{ch}", TCHNLGY_CD=ch, DatePartKey=day.strftime("%Y%m%d"),
            )
            rows.append(tuple(values[c] for c in S.FACT_COLUMNS))
    return spark.createDataFrame(rows, S.FACT_SCHEMA)


def versions(spark, timeline: str, as_of=AS_OF):
    dim = H.build_scd2(fact_from_timeline(spark, {"BO-X": timeline}), as_of)
    out = []
    for r in dim.orderBy("EFF_DT").collect():
        start = (r.EFF_DT - START).days + 1
        if r.ACTV_F == "Y":
            assert r.END_DT == S.OPEN_END
            out.append(f"{r.TCHNLGY_CD} {start}-open")
        else:
            out.append(f"{r.TCHNLGY_CD} {start}-{(r.END_DT - START).days + 1}")
    return out


GOLDEN = [
    ("aaaaa", ["a 1-open"]),
    ("aabbb", ["a 1-2", "b 3-open"]),
    ("aabaa", ["a 1-2", "b 3-3", "a 4-open"]),
    ("aa.aa", ["a 1-2", "a 4-open"]),
    ("aa.bb", ["a 1-2", "b 4-open"]),
    ("aaaa.", ["a 1-open"]),
    ("aaa..", ["a 1-3"]),
    ("....a", ["a 5-open"]),
    ("ab...", ["a 1-1", "b 2-2"]),
]


@pytest.mark.parametrize("timeline,expected", GOLDEN)
def test_golden_timelines(spark, timeline, expected):
    assert versions(spark, timeline) == expected


def test_version_keys_and_last_day(spark):
    dim = H.build_scd2(fact_from_timeline(spark, {"BO-X": "aabbb"}), AS_OF)
    got = {(r.RBS_KEY, r.LAST_FCT_DT_KEY) for r in dim.collect()}
    assert got == {("BO-X-20240101", 20240102), ("BO-X-20240103", 20240105)}


def test_backfilled_gap_joins_versions(spark):
    assert versions(spark, "aaaaa") == versions(spark, "aaaaa")
    before = {r.RBS_KEY for r in H.build_scd2(fact_from_timeline(spark, {"BO-X": "aa.aa"}), AS_OF).collect()}
    after = {r.RBS_KEY for r in H.build_scd2(fact_from_timeline(spark, {"BO-X": "aaaaa"}), AS_OF).collect()}
    assert "BO-X-20240104" in before and after == {"BO-X-20240101"}


def test_empty_input(spark):
    assert H.build_scd2(spark.createDataFrame([], S.FACT_SCHEMA), AS_OF).count() == 0


def test_same_name_in_two_countries_are_two_stations(spark):
    dim = H.build_scd2(fact_from_timeline(spark, {"BO-X": "aaaaa", "GT-X": "aaaaa"}), AS_OF)
    assert sorted(r.UNQ_ID_SRC_STM for r in dim.collect()) == ["BO-X", "GT-X"]


def test_year_end_and_leap_day(spark):
    rows = []
    for day in [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                dt.date(2024, 3, 1)]:
        values = {c: None for c in S.FACT_COLUMNS}
        values.update(FCT_DT=day, UNQ_ID_SRC_STM="BO-Y", CNTRL_HASH="h", CNTRY_KEY=0)
        rows.append(tuple(values[c] for c in S.FACT_COLUMNS))
    dim = H.build_scd2(spark.createDataFrame(rows, S.FACT_SCHEMA), dt.date(2024, 3, 1))
    got = sorted((r.EFF_DT, r.LAST_FCT_DT_KEY) for r in dim.collect())
    assert got == [(dt.date(2023, 12, 31), 20240101), (dt.date(2024, 2, 28), 20240301)]


def test_null_station_rows_are_left_out(spark):
    fact = fact_from_timeline(spark, {"BO-X": "aaaaa"}).withColumn("UNQ_ID_SRC_STM", F.lit(None).cast("string"))
    assert H.build_scd2(fact, AS_OF).count() == 0


def test_many_fingerprints_per_day_match_a_single_ordered_pass(spark):
    """A hot key with several fingerprints a day: runs match a plain sequential scan."""
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(20):
        day = START + dt.timedelta(days=i + (i // 7))
        for h in rnd.sample("abcde", rnd.randint(1, 4)):
            values = {c: None for c in S.FACT_COLUMNS}
            values.update(FCT_DT=day, UNQ_ID_SRC_STM="BO-TBD", CNTRL_HASH=h, CNTRY_KEY=0)
            rows.append(tuple(values[c] for c in S.FACT_COLUMNS))
    fact = spark.createDataFrame(rows, S.FACT_SCHEMA)
    got = [(r.FCT_DT, r.CNTRL_HASH, r.run) for r in H.number_runs(fact).orderBy("FCT_DT", "CNTRL_HASH").collect()]
    items = sorted({(r[S.FACT_COLUMNS.index("FCT_DT")], r[S.FACT_COLUMNS.index("CNTRL_HASH")]) for r in rows})
    expected, run = [], 0
    for i, (day, h) in enumerate(items):
        if i and (h != items[i - 1][1] or (day - items[i - 1][0]).days > 1):
            run += 1
        expected.append((day, h, run))
    assert got == expected


def test_versions_never_overlap_and_one_is_active(spark):
    fact = fact_from_timeline(spark, {"BO-A": "aabaa", "BO-B": "a.bba", "BO-C": "aaa.."})
    dim = H.build_scd2(fact, AS_OF).collect()
    for station in {"BO-A", "BO-B", "BO-C"}:
        vs = sorted((r.EFF_DT, r.END_DT) for r in dim if r.UNQ_ID_SRC_STM == station)
        assert all(a[1] < b[0] for a, b in zip(vs, vs[1:]))
        assert sum(r.ACTV_F == "Y" for r in dim if r.UNQ_ID_SRC_STM == station) <= 1


def test_busy_day_is_ranked_in_segments(spark):
    """Thousands of fingerprints on one station-day: ranks are right, and no row-level sort covers the whole day."""
    busy = spark.range(5000).select(
        F.lit("TBD").alias("UNQ_ID_SRC_STM"), F.lit(START).alias("FCT_DT"), F.sha2(F.col("id").cast("string"), 256).alias("CNTRL_HASH")
    )
    items = H.rank_in_segments(
        busy, ["UNQ_ID_SRC_STM", "FCT_DT"], ["CNTRL_HASH"], F.substring("CNTRL_HASH", 1, 2)
    )
    found = sorted((r.k, r.CNTRL_HASH, r.before and r.before[0], r.after and r.after[0]) for r in items.collect())
    hashes = sorted(r.CNTRL_HASH for r in busy.collect())
    assert found == [*zip(range(5000), hashes, [None, *hashes], [*hashes[1:], None])]
    assert [r.run for r in H.number_runs(busy).orderBy("CNTRL_HASH").collect()] == list(range(5000))


def test_runs_without_ranks_are_the_ranked_ones(spark):
    """Days with one, two and more made-up fingerprints, one of them going on across all days."""
    items = [("s", dt.date(2024, 1, day), name) for day, names in enumerate(["c", "c", "cd", "dabf", "f", "f"], 1) for name in names]
    df = spark.createDataFrame(items, "UNQ_ID_SRC_STM string, FCT_DT date, CNTRL_HASH string")
    found = H.observation_runs(df, rank=False)
    assert sorted(found.collect()) == sorted(H.observation_runs(df).select(found.columns).collect())

"""Property tests: the distributed run logic against a plain sequential scan."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapshot_history.operators import history as H
from snapshot_history.plans import loads
from snapshot_history.sources import stations as S
from tests.helpers import data_dir

START = dt.date(2024, 2, 25)  # crosses the leap day

observation = st.tuples(
    st.sampled_from(["BO-A", "BO-B", "GT-A"]),
    st.integers(min_value=0, max_value=12),
    st.sampled_from(["h1", "h2", "h3"]),
)


def as_fact(spark, items):
    rows = []
    for station, day, h in items:
        values = {c: None for c in S.FACT_COLUMNS}
        values.update(UNQ_ID_SRC_STM=station, FCT_DT=START + dt.timedelta(days=day), CNTRL_HASH=h, CNTRY_KEY=0,
                      TCHNLGY_CD=h)
        rows.append(tuple(values[c] for c in S.FACT_COLUMNS))
    return spark.createDataFrame(rows, S.FACT_SCHEMA)


def sequential_runs(items):
    """(station, first day, last day, hash) of every run, by a plain ordered scan."""
    out = []
    for station in sorted({s for s, _, _ in items}):
        seq = sorted({(START + dt.timedelta(days=d), h) for s, d, h in items if s == station})
        current = None
        for day, h in seq:
            if current and current[3] == h and (day - current[2]).days <= 1:
                current[2] = day
            else:
                if current:
                    out.append(tuple(current))
                current = [station, day, day, h]
        out.append(tuple(current))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=40))
def test_runs_match_a_sequential_scan(spark, items):
    fact = as_fact(spark, items)
    got = sorted(
        (r.UNQ_ID_SRC_STM, r.first_dt, r.last_dt, r.CNTRL_HASH) for r in H.collapse_runs(fact).collect()
    )
    assert got == sequential_runs(items)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=40), st.integers(min_value=0, max_value=14))
def test_dimension_properties(spark, items, as_of_day):
    as_of = START + dt.timedelta(days=as_of_day)
    dim = H.build_scd2(as_fact(spark, items), as_of).collect()
    runs = sequential_runs(items)
    assert sorted((r.UNQ_ID_SRC_STM, r.EFF_DT, r.CNTRL_HASH) for r in dim) == sorted((s, a, h) for s, a, _, h in runs)
    for station in {s for s, _, _ in items}:
        versions = [r for r in dim if r.UNQ_ID_SRC_STM == station]
        last_day = max(START + dt.timedelta(days=d) for s, d, _ in items if s == station)
        for r in versions:
            seen = dt.datetime.strptime(str(r.LAST_FCT_DT_KEY), "%Y%m%d").date()
            active = seen == last_day and seen >= as_of
            assert (r.ACTV_F == "Y") == active
            assert r.END_DT == (S.OPEN_END if active else seen)
        # Expanding versions to their last day seen gives back exactly the station's days.
        days = set()
        for r in versions:
            seen = dt.datetime.strptime(str(r.LAST_FCT_DT_KEY), "%Y%m%d").date()
            days |= {r.EFF_DT + dt.timedelta(days=i) for i in range((seen - r.EFF_DT).days + 1)}
        assert days == {START + dt.timedelta(days=d) for s, d, _ in items if s == station}


def test_input_order_does_not_matter(spark):
    items = [("BO-A", d % 9, "h1" if d % 4 else "h2") for d in range(30)]
    forward = {tuple(r) for r in H.build_scd2(as_fact(spark, items), START).collect()}
    backward = {tuple(r) for r in H.build_scd2(as_fact(spark, list(reversed(items))).repartition(5), START).collect()}
    assert forward == backward


def test_backfill_equals_union_of_daily_loads(spark):
    tables = data_dir("sf0.001")
    countries = loads.read_countries(spark, tables)
    feeds = loads.read_feeds(spark, tables)
    days = [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    daily = None
    for day in days:
        rows = loads.load_snapshot(feeds, countries, day).rows
        daily = rows if daily is None else daily.unionByName(rows)
    ranged = loads.backfill(feeds, countries, days[0], days[-1]).rows
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, ranged.collect()))
    assert ranged.where(F.col("PPN_DT") != F.col("FCT_DT")).count() == 0

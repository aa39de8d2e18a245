"""Runs kept current item by item against runs computed from all items at once."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from snapshot_history.streaming.dimension import RUNS
from snapshot_history.streaming.station_runs import StationRuns, add_observations


class PlainMap(dict):
    def put(self, key, value):
        if value is None:
            self.pop(key, None)
        else:
            self[key] = value


def runs_of(items):
    """{(first day, fingerprint): (last day,)} by going through the items in order."""
    runs, start, previous = {}, None, None
    for day, fingerprint in sorted(items):
        goes_on = previous and fingerprint == previous[1] and day - previous[0] <= 1
        start = start if goes_on else (day, fingerprint)
        runs[start] = (day,)
        previous = (day, fingerprint)
    return runs


@settings(max_examples=500, deadline=None)
@given(st.permutations([(day, name) for day in range(7) for name in "abc"]), st.integers(1, 21))
def test_runs_are_right_after_every_item_in_any_order(items, n):
    runs = StationRuns(PlainMap(), PlainMap(), PlainMap())
    for at, item in enumerate(items[:n], 1):
        before = dict(runs.starts)
        runs.changed.clear()
        runs.add(*item)
        assert runs.starts == runs_of(items[:at])
        # Whatever differs is reported, so that no version is left behind.
        assert {key for key in before.keys() | runs.starts.keys() if before.get(key) != runs.starts.get(key)} <= runs.changed
    assert runs.ends == {(end, name): (start,) for (start, name), (end,) in runs.starts.items()}


def test_runs_of_many_stations_follow_each_batch(spark):
    """Days of made-up stations arrive in any order and in batches; each station's runs are as if followed alone."""
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    items = [(station, day, rng.choice("aab")) for station in "xyz" for day in range(30) if rng.random() < 0.9]
    items += [(station, rng.randrange(30), "c") for station in "xyz" for _ in range(3)]
    late = {item for item in items if rng.random() < 0.2}
    batches = [[i for i in items if i not in late and i[1] // 10 == part] for part in range(3)]
    batches += [[i for i in late if i[1] % 2], [i for i in late if not i[1] % 2], []]
    alone = {station: StationRuns(PlainMap(), PlainMap(), PlainMap()) for station in "xyz"}
    known, runs = set(), spark.createDataFrame([], RUNS)
    for batch in batches:
        for station, *item in set(batch) - known:
            alone[station].add(*item)
        known |= set(batch)
        rows = [(station, start + dt.timedelta(days=day), name) for station, day, name in batch]
        arrived = spark.createDataFrame(rows, "UNQ_ID_SRC_STM string, FCT_DT date, CNTRL_HASH string")
        found = add_observations(runs, arrived).select(RUNS.names).collect()
        assert sorted((r[0], (r[2] - start).days, r[1], (r[3] - start).days) for r in found) == sorted(
            (station, *key, last) for station, one in alone.items() for key, (last,) in one.starts.items()
        )
        runs = spark.createDataFrame(found, RUNS)

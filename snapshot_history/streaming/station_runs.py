"""Runs of equal, gap-free days, kept current while observations arrive.

Observations are (day, fingerprint) items, ordered by day, then fingerprint.
Two neighbouring days belong to one run if the last fingerprint of the first
equals the first fingerprint of the second. An item changes at most the links
between its day and the two days beside it, so the rest of the history need
not be looked at.

``add_observations`` adds the items of many stations at once. ``StationRuns``
follows a single station item by item.
"""

from __future__ import annotations

import datetime as _dt
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_history.operators import history as H


def add_observations(runs: DataFrame, items: DataFrame, spec: H.HistorySpec = H.STATIONS) -> DataFrame:
    """``runs`` (key, fingerprint, ``first_day``, ``last_day``) after the arrival of ``items`` (key, date, fingerprint).

    A run stands for one item on each of its days. Only the days from the one
    before the earliest new item to the one after the latest are spelled out
    and linked again. Runs that reach beyond these days are then put together
    with their outer parts.
    """
    key, date, fingerprint = spec.key, spec.date, spec.hash
    earliest, latest = items.agg(F.min(date), F.max(date)).first()
    if earliest is None:
        return runs
    left, right = F.lit(earliest - _dt.timedelta(days=1)), F.lit(latest + _dt.timedelta(days=1))
    first, last = F.col("first_day"), F.col("last_day")
    near = (last >= left) & (first <= right)
    days = F.explode(F.sequence(F.greatest(first, left), F.least(last, right)))
    known = runs.where(near).select(key, days.alias(date), fingerprint)
    linked = (
        H.observation_runs(known.unionByName(items), spec, rank=False)
        .where("is_start")
        .select(key, fingerprint, F.col(date).alias("first_day"), F.col("run_last_dt").alias("last_day"))
    )
    begun = runs.where(near & (first < left)).select(key, fingerprint, first.alias("begun"), left.alias("first_day"))
    going_on = runs.where(near & (last > right)).select(key, fingerprint, last.alias("end"), right.alias("last_day"))
    whole = linked.join(begun, [key, fingerprint, "first_day"], "left").join(
        going_on, [key, fingerprint, "last_day"], "left"
    )
    return runs.where(~near).unionByName(
        whole.select(
            key, fingerprint, F.coalesce("begun", first).alias("first_day"), F.coalesce("end", last).alias("last_day")
        )
    )


class Map(Protocol):
    """What ``StationRuns`` needs of a map: None stands for a missing key."""

    def get(self, key: tuple) -> tuple | None: ...

    def put(self, key: tuple, value: tuple | None) -> None: ...


class StationRuns:
    """Runs of one station.

    ``days`` maps (day,) to the day's first and last fingerprint, ``starts``
    maps (first day, fingerprint) of a run to its last day, and ``ends`` maps
    (last day, fingerprint) to its first.
    """

    def __init__(self, days: Map, starts: Map, ends: Map) -> None:
        self.days, self.starts, self.ends = days, starts, ends
        #: (first day, fingerprint) of every run that was made, changed or removed.
        self.changed: set[tuple[int, str]] = set()

    def add(self, day: int, fingerprint: str) -> None:
        """Add an item that the station does not have yet."""
        known = self.days.get((day,))
        first, last = known or (fingerprint, fingerprint)
        if fingerprint < first:
            self._cut(day, first)
        if fingerprint > last:
            self._cut(day + 1, last)
        self.days.put((day,), (min(first, fingerprint), max(last, fingerprint)))
        self._set(day, day, fingerprint)
        if known is None or fingerprint < first:
            self._join(day)
        if known is None or fingerprint > last:
            self._join(day + 1)

    def _set(self, start: int, end: int, fingerprint: str) -> None:
        self.starts.put((start, fingerprint), (end,))
        self.ends.put((end, fingerprint), (start,))
        self.changed.add((start, fingerprint))

    def _linked(self, day: int) -> str | None:
        """The fingerprint that goes on from the day before into ``day``, if any."""
        before, after = self.days.get((day - 1,)), self.days.get((day,))
        return after[0] if before and after and before[1] == after[0] else None

    def _cut(self, day: int, fingerprint: str) -> None:
        """Let the run that goes on into ``day`` end the day before, and start anew on ``day``."""
        if self._linked(day) != fingerprint:
            return
        start = day - 1
        while (end := self.starts.get((start, fingerprint))) is None:
            start -= 1
        self._set(start, day - 1, fingerprint)
        self._set(day, end[0], fingerprint)

    def _join(self, day: int) -> None:
        """Make one run of the one that ends the day before and the one that starts on ``day``."""
        if (fingerprint := self._linked(day)) is None:
            return
        (start,), (end,) = self.ends.get((day - 1, fingerprint)), self.starts.get((day, fingerprint))
        self.starts.put((day, fingerprint), None)
        self.ends.put((day - 1, fingerprint), None)
        self.changed.add((day, fingerprint))
        self._set(start, end, fingerprint)

"""Versions without noise and their survival, against plain loops and a hand-worked table."""

import datetime as dt
from itertools import groupby

import pytest

from snapshot_history.plans import stability
from snapshot_history.sources import stations as S
from tests.helpers import data_dir

DAY = dt.date(2024, 1, 1)


def fact_rows(spark, rows):
    """Fact rows from (station, day number, fingerprint, attributes)."""
    names = S.FACT_SCHEMA.fieldNames()
    full = [
        {"UNQ_ID_SRC_STM": station, "FCT_DT": DAY + dt.timedelta(day), "CNTRL_HASH": mark, **attributes}
        for station, day, mark, attributes in rows
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], S.FACT_SCHEMA)


def plain_versions(fact):
    """First and last day of every stable version, by a loop over each station's days."""
    measured = stability.TOLERANCES

    def tidy(name, value):
        return value.strip(" ").upper() if isinstance(value, str) else value

    rows = [r.asDict() for r in fact.where("UNQ_ID_SRC_STM IS NOT NULL").collect()]
    days = {}
    for r in rows:
        days.setdefault((r["UNQ_ID_SRC_STM"], r["FCT_DT"]), set()).add(tuple(tidy(c, r[c]) for c in S.HASH_COLUMNS))
    clear = sorted((*k, next(iter(v))) for k, v in days.items() if len(v) == 1)

    def same(a, b):
        for name, x, y in zip(S.HASH_COLUMNS, a, b):
            if name in measured and x is not None and y is not None:
                if round(abs(x - y), 5) > measured[name]:
                    return False
            elif x != y:
                return False
        return True

    versions = []
    for station, group in groupby(clear, key=lambda x: x[0]):
        first = last = state = None
        for _, day, now in group:
            if first is None or day != last + dt.timedelta(1) or not same(state, now):
                if first:
                    versions.append((station, first, last))
                first, state = day, now
            last = day
        versions.append((station, first, last))
    return sorted(versions)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stable_versions_match_a_plain_loop(spark, scale):
    fact = spark.read.parquet(f"{data_dir(scale)}/station_tracking_fact.parquet")
    found = stability.stable_versions(stability.station_days(fact)).collect()
    assert sorted(map(tuple, found)) == plain_versions(fact)


def test_jitter_opens_no_version_but_drift_does(spark):
    jitter = [("A", d, f"h{d}", {"LTT": -12.0 + 0.0009 * (d % 2), "VNDR_NM": [" X", "x"][d % 2]}) for d in range(6)]
    drift = [("B", d, f"h{d}", {"LTT": -12.0 + 0.0004 * d, "MAMSL": None}) for d in range(6)]
    unclear = [("C", 0, "h", {}), ("C", 1, "h", {}), ("C", 1, "i", {"ROLE_NM": ""}), ("C", 2, "h", {}), (None, 0, "h", {})]
    fact = fact_rows(spark, jitter + drift + unclear + jitter[:2])
    dim = stability.stable_dimension(fact, stability.station_days(fact), DAY + dt.timedelta(5))
    found = sorted((r[1], (r.EFF_DT - DAY).days, r.ACTV_F, r.END_DT.year, r.n_hashes) for r in dim.collect())
    assert found == [
        ("A", 0, "Y", 2040, 6), ("B", 0, "N", 2024, 3), ("B", 3, "Y", 2040, 3), ("C", 0, "N", 2024, 1), ("C", 2, "N", 2024, 1),
    ]
    assert stability.stable_versions(stability.station_days(fact.limit(0))).count() == 0


def test_survival_counts_standing_versions_as_unfinished(spark):
    runs = [("v", 2, True), ("v", 2, True), ("v", 2, False), ("v", 3, False), ("v", 5, True), ("v", 7, False), (None, 1, True)]
    table = spark.createDataFrame(runs, "vendor string, length_days int, ended boolean")
    found = {(r.vendor, r.length_days): tuple(r)[2:] for r in stability.survival_table(table, "vendor").collect()}
    # Of six runs two end at length 2; of the two that reach length 5 one ends there.
    assert found == {
        ("v", 2): (6, 2, pytest.approx(4 / 6)), ("v", 5): (2, 1, pytest.approx(4 / 6 / 2)), (None, 1): (1, 1, 0.0),
    }


def test_runs_from_before_the_first_day_and_placeholders_are_left_out(spark):
    rows = [("A", 0, "h", {}), ("A", 1, "h", {}), ("A", 2, "i", {"VNDR_NM": "w"}), ("B", 1, "h", {"RBS_NM": " tbd "})]
    rows += [("A", 3, "j", {}), ("A", 4, "j", {})]
    found = stability.configuration_runs(fact_rows(spark, rows)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [("w", 1, True), (None, 2, False)]

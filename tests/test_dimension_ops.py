"""Version bookkeeping checked against brute force on generated versions."""

import datetime as dt
import random

from snapshot_history.operators import history as H
from snapshot_history.plans import dimension
from snapshot_history.sources import stations as S

BASE = dt.date(2024, 1, 1)


def generated_dimension(spark, seed=5):
    """Random versions, many of them on one hot key, some overlapping, some starting the same day."""
    rnd = random.Random(seed)
    rows = []
    for station in ["BO-HOT"] * 60 + ["BO-A", "BO-B", "BO-C"] * 5 + ["GT-D"]:
        start = BASE + dt.timedelta(days=rnd.randint(0, 20))
        end = start + dt.timedelta(days=rnd.randint(-1, 6))
        values = {c: None for c in S.DIMENSION_COLUMNS}
        values.update(
            UNQ_ID_SRC_STM=station, EFF_DT=start, END_DT=end, RBS_KEY=f"{station}-{start:%Y%m%d}",
            CNTRL_HASH=f"h{rnd.randint(0, 3)}", ACTV_F=rnd.choice("YN"),
            LAST_FCT_DT_KEY=int(end.strftime("%Y%m%d")),
        )
        rows.append(tuple(values[c] for c in S.DIMENSION_COLUMNS))
    return spark.createDataFrame(rows, S.DIMENSION_SCHEMA), rows


def test_overlap_count_matches_all_pairs(spark):
    df, rows = generated_dimension(spark)
    idx = {c: i for i, c in enumerate(S.DIMENSION_COLUMNS)}
    expected = {}
    by_station = {}
    for r in rows:
        by_station.setdefault(r[idx["UNQ_ID_SRC_STM"]], []).append(r)
    for station, vs in by_station.items():
        pairs = 0
        for i in range(len(vs)):
            for j in range(i + 1, len(vs)):
                a, b = vs[i], vs[j]
                if max(a[idx["EFF_DT"]], b[idx["EFF_DT"]]) <= min(a[idx["END_DT"]], b[idx["END_DT"]]):
                    pairs += 1
        expected[station] = (len(vs), sum(v[idx["ACTV_F"]] == "Y" for v in vs), pairs)
    got = {r.UNQ_ID_SRC_STM: (r.n_versions, r.n_active, r.n_overlaps) for r in dimension.count_overlaps(df).collect()}
    assert got == expected


def test_chain_matches_sorted_order(spark):
    df, rows = generated_dimension(spark, seed=9)
    idx = {c: i for i, c in enumerate(S.DIMENSION_COLUMNS)}
    expected = set()
    by_station = {}
    for r in rows:
        by_station.setdefault(r[idx["UNQ_ID_SRC_STM"]], []).append(r)
    for station, vs in by_station.items():
        vs.sort(key=lambda r: (r[idx["EFF_DT"]], r[idx["RBS_KEY"]], r[idx["CNTRL_HASH"]], r[idx["END_DT"]]))
        for n, r in enumerate(vs):
            prev = vs[n - 1] if n else None
            nxt = vs[n + 1] if n + 1 < len(vs) else None
            expected.add((
                station, n + 1, r[idx["RBS_KEY"]],
                prev[idx["RBS_KEY"]] if prev else None,
                nxt[idx["RBS_KEY"]] if nxt else None,
                (r[idx["EFF_DT"]] - prev[idx["END_DT"]]).days if prev else None,
            ))
    got = {tuple(r) for r in dimension.chain_versions(df).collect()}
    assert got == expected


def test_state_as_of_picks_latest_start_then_key(spark):
    df, rows = generated_dimension(spark, seed=11)
    on = BASE + dt.timedelta(days=8)
    got = {r.UNQ_ID_SRC_STM: r.RBS_KEY for r in dimension.state_as_of(df, on, ["RBS_KEY", "EFF_DT"]).collect()}
    idx = {c: i for i, c in enumerate(S.DIMENSION_COLUMNS)}
    best = {}
    for r in rows:
        if r[idx["EFF_DT"]] <= on <= r[idx["END_DT"]]:
            k = (r[idx["EFF_DT"]], r[idx["RBS_KEY"]])
            s = r[idx["UNQ_ID_SRC_STM"]]
            if s not in best or k > best[s]:
                best[s] = k
    assert got == {s: k[1] for s, k in best.items()}


def test_expansion_skips_versions_ending_before_they_start(spark):
    df, rows = generated_dimension(spark, seed=13)
    got = dimension.expand_versions(df).count()
    idx = {c: i for i, c in enumerate(S.DIMENSION_COLUMNS)}
    expected = sum(max(0, (r[idx["END_DT"]] - r[idx["EFF_DT"]]).days + 1) for r in rows)
    assert got == expected


def test_align_dimension_keeps_declared_types(spark):
    df, _ = generated_dimension(spark)
    assert H.align_dimension(df).schema == S.DIMENSION_SCHEMA

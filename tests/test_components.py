"""Connected components against a plain union-find."""

import random

import pytest

from snapshot_history.operators import components
from snapshot_history.operators.components import connected_components
from snapshot_history.plans import reports
from snapshot_history.sources import io
from tests.helpers import data_dir


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for e, t in pairs:
        find(e)
        by_token.setdefault(t, []).append(e)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in parent:
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_chain_and_star(spark):
    pairs = [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("d", "t3"), ("e", "t4"), ("f", "t4"),
             ("g", "t4"), ("h", "t5")]
    got = {r.e: (r.group_key, r.group_size) for r in connected_components(
        spark.createDataFrame(pairs, "e string, t string"), "e", "t").collect()}
    assert got == union_find(pairs)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    length, rounds = 400, []
    towards = components._towards_least
    monkeypatch.setattr(components, "_towards_least", lambda edges: rounds.append(1) or towards(edges))
    order = random.Random(3).sample(range(length), length)
    edges = spark.createDataFrame([*zip(order, order[1:]), (order[0], order[0]), (None, order[1])], "a int, b int")
    labels = components.component_labels(edges, "a", "b").collect()
    assert {r.node: r.label for r in labels} == {n: 0 for n in range(1, length)}
    assert len(labels) == length - 1
    assert len(rounds) <= 2 * 12


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_station_identity_groups_match_union_find(spark, scale):
    fact = io.read_table(spark, data_dir(scale), "station_tracking_fact")
    links = reports.station_identity_links(fact)
    expected = union_find([(r[0], r[1]) for r in links.collect()])
    got = {r.UNQ_ID_SRC_STM: (r.group_key, r.group_size) for r in reports.station_identity_groups(
        spark, data_dir(scale)).collect()}
    assert got == expected
    assert not any(k.upper().endswith("-TBD") for k in got)


def test_renamed_station_history_chains_each_group(spark):
    from snapshot_history.plans import dimension

    tables = data_dir("sf0.01")
    fact = io.read_table(spark, tables, "station_tracking_fact")
    groups = union_find([(r[0], r[1]) for r in reports.station_identity_links(fact).collect()])
    dim = dimension.read_dimension(spark, tables).where("UNQ_ID_SRC_STM IS NOT NULL").collect()
    by_group = {}
    for r in dim:
        g = groups.get(r.UNQ_ID_SRC_STM, (r.UNQ_ID_SRC_STM, 1))[0]
        by_group.setdefault(g, []).append(r)
    expected = set()
    for g, vs in by_group.items():
        vs.sort(key=lambda r: (r.EFF_DT, r.RBS_KEY, r.CNTRL_HASH, r.END_DT))
        for n, r in enumerate(vs):
            prev = vs[n - 1] if n else None
            nxt = vs[n + 1] if n + 1 < len(vs) else None
            expected.add((g, n + 1, r.UNQ_ID_SRC_STM, r.RBS_KEY, prev.RBS_KEY if prev else None,
                          nxt.RBS_KEY if nxt else None, (r.EFF_DT - prev.END_DT).days if prev else None))
    got = {tuple(r) for r in dimension.renamed_station_history(spark, tables).collect()}
    assert got == expected


def test_rename_events_follow_first_reports(spark):
    tables = data_dir("sf0.01")
    fact = io.read_table(spark, tables, "station_tracking_fact")
    groups = union_find([(r[0], r[1]) for r in reports.station_identity_links(fact).collect()])
    spans = {}
    for r in fact.where("UNQ_ID_SRC_STM IS NOT NULL").select("UNQ_ID_SRC_STM", "FCT_DT").collect():
        lo, hi = spans.get(r[0], (r[1], r[1]))
        spans[r[0]] = (min(lo, r[1]), max(hi, r[1]))
    members = {}
    for key, (g, size) in groups.items():
        if size > 1:
            members.setdefault(g, []).append(key)
    expected = set()
    for g, keys in members.items():
        keys.sort(key=lambda k: (spans[k][0], k))
        for old, new in zip(keys, keys[1:]):
            expected.add((g, old, new, spans[old][1], spans[new][0], (spans[new][0] - spans[old][1]).days))
    got = {tuple(r) for r in reports.station_rename_events(spark, tables).collect()}
    assert got == expected

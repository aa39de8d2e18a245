"""Tree search and hard negatives against plain loops over all pairs."""

import numpy as np
import pytest

from snapshot_history.llm.hard_negatives import MiningRules, SuffixIndex, mine_hard_negatives
from snapshot_history.llm.kmeans_tree import TreeSettings, nearest_neighbours

NAN, INF = float("nan"), float("inf")
#: Vectors that cannot be compared.
UNUSABLE = [(900, None), (901, [1.0, None] * 4), (902, [NAN] * 8), (None, [1.0] * 8), (903, [INF] + [1.0] * 7)]


@pytest.fixture(scope="module")
def vectors():
    """Clusters of unlike sizes, a large group of copies, and two vectors shorter than the others."""
    rng = np.random.default_rng(5)
    near = [(rng.normal(size=8) + 4 * np.eye(8)[i % 3]).round(3).tolist() for i in range(500)]
    return [*enumerate(near), *[(i, [0.5] * 8) for i in range(500, 700)], (700, [2.0, 1.0]), (701, [1.0, 0.5])]


def filled(vector):
    return np.array(vector + [0.0] * (8 - len(vector)))


def test_tree_finds_the_nearest_vectors(spark, vectors):
    table = spark.createDataFrame(
        [(*row, "x") for row in [*vectors, *UNUSABLE, (904, [0.0] * 8), vectors[3]]], "id long, vector array<double>, score string"
    )
    # Small leaves and cells, so that searches cross many leaves and large ones are split.
    settings = TreeSettings(sample=300, leaf_factor=0.7, least=4, first_visits=2, cell_rows=16, cell_queries=4)
    found = {}
    for r in nearest_neighbours(table, "id % 10 = 0", 5, settings).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i, _ in vectors if i % 10 == 0}
    units = {i: filled(v) / np.linalg.norm(filled(v)) for i, v in vectors}
    hits = 0
    for query, rows in found.items():
        cosines = {i: float(u @ units[query]) for i, u in units.items() if i != query}
        best = sorted(cosines, key=lambda i: (-round(cosines[i], 12), i))[:5]
        hits += len(set(best) & {i for i, _ in rows})
        assert len(rows) == 5 and all(abs(cosines[i] - score) < 1e-12 for i, score in rows)
        assert rows == sorted(rows, key=lambda row: (-row[1], row[0]))
    assert hits >= 0.9 * 5 * len(found)
    # All copies have the same neighbours: the smallest ids of the other copies.
    assert [i for i, _ in found[600]] == [500, 501, 502, 503, 504] and [i for i, _ in found[500]] == [501, 502, 503, 504, 505]


def test_search_needs_vectors(spark):
    table = spark.createDataFrame([*UNUSABLE, (904, [0.0] * 8)], "id long, vector array<double>")
    assert nearest_neighbours(table, "id > 0", 5).count() == nearest_neighbours(table.limit(0), "id > 0", 5).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 3.0])], table.schema)
    assert [tuple(r)[:3] for r in nearest_neighbours(two, "id = 1", 5).collect()] == [(1, 1, 2)]
    assert nearest_neighbours(two, "id = 3", 5).count() == nearest_neighbours(two.where("id = 1"), "id = 1", 5).count() == 0


def negatives(rows, anchors, rules):
    """The same by comparing each anchor with every row."""
    out = set()
    for a, va, la in anchors:
        score = {i: int(np.dot(filled(va), filled(v))) for i, v, _ in rows if i != a}
        label = {i: l for i, _, l in rows}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if label[i] == la][: rules.positives]:
            near = [
                i for i in best
                if label[i] != la and rules.least_percent * score[p] <= 100 * score[i] <= 100 * score[p]
            ]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[: rules.negatives], 1)}
    return out


def test_hard_negatives_equal_a_search_of_all_pairs(spark, vectors):
    whole = [(i, np.floor(16 * np.array(v)).tolist(), i % 4 if i < 690 else 7) for i, v in vectors]
    whole += [(800, [-50.0] * 8, 9), (801, [-40.0, 60.0] * 4, 9), (802, [0.0] * 8, 9)]  # positives below or at zero
    odd = [(*row, 1) for row in UNUSABLE] + [(905, [1.0] * 8, None)]
    table = spark.createDataFrame(
        [(*row, 0) for row in [*whole, *odd, whole[0]]], "id long, vector array<double>, label int, anchor int"
    )
    for rules in (MiningRules(), MiningRules(positives=2, negatives=3, least_percent=95)):
        found = [tuple(r) for r in mine_hard_negatives(table, "id % 20 = 0 or id > 799", rules).collect()]
        want = negatives(whole, [row for row in whole if row[0] % 20 == 0 or row[0] > 799], rules)
        assert set(found) == want and len(found) == len(want)
    assert mine_hard_negatives(table.limit(0), "id > 0").count() == mine_hard_negatives(table, "id < 0").count() == 0


def test_index_omits_only_what_cannot_decide():
    rng = np.random.default_rng(3)
    rows, anchors = (np.floor(rng.normal(size=(n, 40)) * 2.0 ** -np.arange(0, 10, 0.25) * 100) for n in (400, 30))
    scores = anchors @ rows.T
    thresholds = np.quantile(scores, 0.98, axis=1).astype(np.int64)
    index = SuffixIndex(rows, (thresholds / np.linalg.norm(anchors, axis=1)).min())
    assert np.any(index.omitted) and index.listed.min() == 0
    places, found = index.join(anchors, thresholds)
    assert len(places) < len(rows) and np.array_equal(found, scores[:, places].astype(np.int64))
    reaching = (scores >= thresholds[:, None]).any(0)
    assert set(np.flatnonzero(reaching)) <= set(places.tolist())

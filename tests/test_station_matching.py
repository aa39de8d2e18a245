"""Stations matched without names and codes: precision, recall and one-to-one choice."""

from snapshot_history.plans import station_matching as matching
from tests.helpers import data_dir


def test_most_stations_are_found_again(spark):
    fact = spark.read.parquet(f"{data_dir('sf0.01')}/station_tracking_fact.parquet")
    days = ["2024-01-10", "2024-02-02"]
    old, new = (matching.inventory(fact, day).cache() for day in days)
    stay = old.join(new, "station").count()
    found = matching.match_stations(old, new).collect()
    right = sum(r.old_key == r.new_key for r in found)
    assert right >= 0.9 * len(found) and right >= 0.9 * stay
    assert len({r.old_key for r in found}) == len({r.new_key for r in found}) == len(found)
    assert all(0.5 <= r.probability <= 1 for r in found)


def test_shared_values_make_no_flood_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(matching, "LARGEST_BLOCK", 5)
    place = {"LTT": "1.0", "LGT": "2.0"}  # the same for all stations

    def stations(prefix):
        rows = [(f"{prefix}{i}", tuple({**place, "MAMSL": str(i)}.get(c) for c in matching.ATTRIBUTES)) for i in range(60)]
        fields = ", ".join(f"{c}: string" for c in matching.ATTRIBUTES)
        return spark.createDataFrame(rows, f"station string, a struct<{fields}>")

    pairs = matching.candidate_pairs(stations("o"), stations("n")).collect()
    assert sorted((r.old_key, r.new_key) for r in pairs) == sorted((f"o{i}", f"n{i}") for i in range(60))


def test_best_pairs_are_taken_first(spark):
    pairs = [("a", "x", 9.0), ("a", "y", 8.0), ("b", "x", 7.0), ("b", "y", 1.0), ("c", "y", 2.0), ("d", "z", 0.5)]
    chosen = matching.best_one_to_one(spark.createDataFrame(pairs, "old_key string, new_key string, weight double"))
    assert sorted(tuple(r)[:2] for r in chosen.collect()) == [("a", "x"), ("c", "y"), ("d", "z")]

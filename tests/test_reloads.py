"""Repeated loads, new warehouses: what a corrected or missing input leaves behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshot_history.plans import loads
from snapshot_history.sources import io
from snapshot_history.sources import stations as S
from tests.helpers import data_dir

DAY = dt.date(2024, 3, 15)
KEY = DAY.strftime("%Y%m%d")


@pytest.fixture(scope="module")
def countries(spark):
    return loads.read_countries(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def feed(spark):
    """BO snapshots of one day, without station-days that conflict."""
    rows = loads.read_feed(spark, data_dir("sf0.001"), S.BO_LAYOUT).where(F.col("Date") == F.lit(DAY)).distinct()
    single = rows.groupBy("RBSName").count().where("count = 1").select("RBSName")
    return rows.join(single, "RBSName", "left_semi").select(rows.columns)


def load(spark, wh, snapshots, countries, label):
    result = loads.load_snapshot(snapshots, countries, DAY)
    loads.store_load(spark, result, wh, label, loads.load_scope(DAY, DAY, ["BO"]))
    return loads.read_fact(spark, wh.fact), spark.read.schema(S.FACT_SCHEMA).parquet(wh.quarantine)


def test_second_load_replaces_all_rows_of_its_scope(spark, feed, countries):
    wh = loads.Warehouse(io.new_run_folder(spark, "reload_test"))
    other = io.read_table(spark, data_dir("sf0.001"), "station_tracking_fact", S.FACT_SCHEMA).where(
        "DatePartKey = '20240110'")
    io.write_partitioned(other, wh.fact, S.FACT_PARTITION_COLUMNS)
    kept = other.count()
    fact, quarantine = load(spark, wh, feed, countries, "first")
    stored = fact.where(F.col("DatePartKey") == KEY).count()
    assert stored > 0 and quarantine.count() == 0

    # Every station now comes with two different rows.
    doubled = feed.unionByName(feed.withColumn("SiteOwner", F.lit("made up for this test")))
    fact, quarantine = load(spark, wh, doubled, countries, "second")
    assert fact.where(F.col("DatePartKey") == KEY).count() == 0
    assert quarantine.count() == 2 * stored

    fact, quarantine = load(spark, wh, feed, countries, "third")
    assert fact.where(F.col("DatePartKey") == KEY).count() == stored
    assert quarantine.count() == 0
    assert fact.where("DatePartKey = '20240110'").count() == kept


def test_merged_load_of_a_day_without_feed_rows_stores_nothing(spark):
    assert loads.load_hn_day_merged(spark, data_dir("sf0.01"), "2024-01-15").count() == 0

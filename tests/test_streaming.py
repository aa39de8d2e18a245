"""Streaming jobs across a stop and restart, and with days arriving late.

That each streaming job ends where its batch counterpart does is checked
against reference SQL in test_reference_sql.py.
"""

import datetime as dt

from pyspark.sql import functions as F

from snapshot_history.operators import history as H
from snapshot_history.plans import dimension, loads, reports
from snapshot_history.sources import io
from snapshot_history.sources import stations as S
from snapshot_history.streaming import dimension as stream_dimension
from snapshot_history.streaming import feeds as stream_feeds
from tests.helpers import data_dir, normalize


def same_rows(a, b):
    assert a.columns == b.columns
    assert normalize(a.collect()) == normalize(b.collect())


def test_feed_stream_survives_stop_and_restart(spark):
    tables = data_dir("sf0.001")
    wh = loads.Warehouse(io.new_run_folder(spark, "stream_restart_test"))
    countries = loads.read_countries(spark, tables)
    raw = {feed: io.read_table(spark, tables, layout.table) for feed, layout in S.FEED_LAYOUTS.items()}
    landing = {feed: f"{wh.root}/landing/{feed.lower()}" for feed in raw}
    sources = [(df, stream_feeds._feed_arrival(feed, df), landing[feed]) for feed, df in raw.items()]
    schemas = {f: df.schema for f, df in raw.items()}
    total = stream_feeds.run_feed_replay(spark, sources, landing, schemas, countries, wh, 7, 0, 3)
    assert total > 3
    stream_feeds.run_feed_replay(spark, sources, landing, schemas, countries, wh, 7, 3, None)
    same_rows(loads.read_fact(spark, wh.fact), loads.backfill_days(spark, tables))


def test_late_days_merge_into_the_same_dimension(spark):
    """Replaying by load day delivers some days after later ones; the end state is unchanged."""
    tables = data_dir("sf0.001")
    fact = dimension.read_fact(spark, tables)
    previous = dimension.read_dimension(spark, tables)
    expected = H.build_scd2(fact, dt.date(2024, 2, 2), previous)
    got = stream_dimension.stream_station_dimension(spark, tables, days_per_batch=3, arrival="PPN_DT")
    same_rows(got, expected)


def test_late_days_update_their_own_counts(spark):
    tables = data_dir("sf0.001")
    got = stream_feeds.stream_inventory_counts(spark, tables, days_per_batch=3, arrival="PPN_DT")
    same_rows(got, reports.daily_inventory_counts(spark, tables))


def test_dimension_stream_resumes_from_its_state(spark):
    """A stream that stopped goes on with new rows only, and a late day still joins the versions beside it."""
    fact = dimension.read_fact(spark, data_dir("sf0.001")).where("CNTRY_CD = 'HN'")
    root = io.new_run_folder(spark, "dimension_restart_test")
    late = F.col("FCT_DT") == "2024-01-10"
    for part in (fact.where(~late & (F.col("FCT_DT") < "2024-01-20")), fact.where(~late & (F.col("FCT_DT") >= "2024-01-20")),
                 fact.where(late)):
        part.write.mode("append").parquet(f"{root}/landing")
        query = stream_dimension.start_dimension_stream(spark, f"{root}/landing", root)
        query.processAllAvailable()
        query.stop()
    assert query.lastProgress["numInputRows"] in (0, fact.where(late).count())
    same_rows(stream_dimension.current_dimension(spark, root, "2024-02-02"), H.build_scd2(fact, "2024-02-02"))

"""Streaming loads: feeds into the tracking fact, and live inventory counts.

Each micro-batch is first appended to a bronze table partitioned by day and
batch id (a replayed batch overwrites its own partition, so a restart never
repeats rows). Then every partition the batch touched is recomputed from all of
its bronze rows and replaced. A late row therefore lands on its
own day, and a station-day that becomes conflicting when its last row arrives
is moved to the quarantine. The result equals the batch load of all rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapshot_history.functions import expressions as X
from snapshot_history.operators import conform as C
from snapshot_history.plans import loads as LD
from snapshot_history.plans.reports import inventory_counts
from snapshot_history.sources import io
from snapshot_history.sources import stations as S
from snapshot_history.streaming.replay import replay_by_arrival


def _touched_days(batch: DataFrame, column: str) -> list:
    """Distinct non-NULL days in one micro-batch (a handful: bounded by the arrival window)."""
    return [r[0] for r in batch.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def _append_bronze(batch: DataFrame, bronze: str, day_col: str, batch_id: int) -> None:
    io.write_partitioned(
        batch.withColumns({"bronze_day": X.date_key(day_col), "batch_id": F.lit(batch_id)}),
        bronze,
        ["bronze_day", "batch_id"],
        together=True,
    )


def _bronze_days(spark: SparkSession, bronze: str, days: list) -> DataFrame:
    keys = [d.strftime("%Y%m%d") for d in days]
    day = F.col("bronze_day").cast("string")
    return spark.read.parquet(bronze).where(day.isin(keys)).drop("bronze_day", "batch_id")


def _touched_partitions(spark: SparkSession, bronze: str, batch_id: int, countries: DataFrame) -> dict[str, list[str]]:
    """Country -> days of the fact partitions that one micro-batch adds rows to."""
    arrived = spark.read.parquet(bronze).where((F.col("batch_id") == batch_id) & F.col("Date").isNotNull())
    known = countries.select(F.col("CNTRY_CD").alias("CountryCode"))
    pairs = arrived.select("CountryCode", X.date_key("Date").alias("day")).distinct().join(known, "CountryCode", "left_semi")
    touched: dict[str, list[str]] = {}
    for code, day in pairs.collect():
        touched.setdefault(code, []).append(day)
    return touched


def _in_partitions(touched: dict[str, list[str]], country: str, day: str) -> Column:
    """Whether the columns ``country`` and ``day`` name one of the ``touched`` partitions."""
    return reduce(
        Column.__or__, [(F.col(country) == code) & F.col(day).cast("string").isin(days) for code, days in touched.items()]
    )


def start_feed_stream(
    spark: SparkSession,
    landing: dict[str, str],
    schemas: dict[str, object],
    countries: DataFrame,
    wh: LD.Warehouse,
) -> StreamingQuery:
    """Start the streaming load of the feeds landing in ``landing`` (feed name -> folder)."""
    streams = [
        C.conform(spark.readStream.schema(schemas[feed]).parquet(path), S.FEED_LAYOUTS[feed])
        for feed, path in landing.items()
    ]
    snapshots = reduce(DataFrame.unionByName, streams)
    bronze = f"{wh.root}/bronze_feeds"
    table = countries.table if isinstance(countries, LD.Countries) else countries

    def process(batch: DataFrame, batch_id: int) -> None:
        _append_bronze(batch, bronze, "Date", batch_id)
        touched = _touched_partitions(spark, bronze, batch_id, table)
        if not touched:
            return
        rows = spark.read.parquet(bronze).where(_in_partitions(touched, "CountryCode", "bronze_day"))
        days = [day for found in touched.values() for day in found]
        first, last = (_dt.datetime.strptime(day, "%Y%m%d").date() for day in (min(days), max(days)))
        result = LD.prepare_load(rows.drop("bronze_day", "batch_id"), countries, first, last)
        staged = LD.stage_load(spark, result, wh.staging(f"stream_{batch_id}"))
        scope = _in_partitions(touched, "CNTRY_CD", "DatePartKey")
        io.replace_partitions(staged.rows, wh.fact, S.FACT_PARTITION_COLUMNS, scope, together=True)
        io.replace_partitions(staged.quarantine, wh.quarantine, S.FACT_PARTITION_COLUMNS, scope, together=True)

    return (
        snapshots.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{wh.root}/_checkpoints/feeds")
        .start()
    )


def _feed_arrival(feed: str, df: DataFrame):
    """Arrival day text of a raw feed row: its partition key, or for GT the extraction day."""
    if feed == "GT":
        return F.date_format(F.coalesce(F.to_date(F.col("extract_ts")), F.col("ppn_dt")), "yyyyMMdd")
    return F.col(df.columns[35])


def stream_feeds_to_fact(spark: SparkSession, tables_dir: str, days_per_batch: int = 14) -> DataFrame:
    """Ingest the three feeds as streams, in arrival order, into the tracking fact."""
    wh = LD.Warehouse(io.new_run_folder(spark, "stream_feeds_to_fact"))
    countries = LD.read_countries(spark, tables_dir)
    raw = {feed: io.read_table(spark, tables_dir, layout.table) for feed, layout in S.FEED_LAYOUTS.items()}
    landing = {feed: f"{wh.root}/landing/{feed.lower()}" for feed in raw}
    sources = [(df, _feed_arrival(feed, df), landing[feed]) for feed, df in raw.items()]
    run_feed_replay(spark, sources, landing, {f: df.schema for f, df in raw.items()}, countries, wh, days_per_batch)
    return LD.read_fact(spark, wh.fact)


def run_feed_replay(spark, sources, landing, schemas, countries, wh, days_per_batch, start_chunk=0, stop_chunk=None):
    """Replay feeds into a (new or resumed) streaming load; returns the number of chunks."""
    first = start_chunk
    if start_chunk == 0:
        replay_by_arrival(sources, lambda: None, days_per_batch, 0, 1)
        first = 1
    query = start_feed_stream(spark, landing, schemas, countries, wh)
    try:
        query.processAllAvailable()
        total = replay_by_arrival(sources, query.processAllAvailable, days_per_batch, first, stop_chunk)
    finally:
        query.stop()
    return total


def start_count_stream(spark: SparkSession, landing: str, root: str) -> StreamingQuery:
    """Start keeping per-day inventory counts current from fact rows landing in ``landing``."""
    bronze = f"{root}/bronze_fact"
    counts = f"{root}/inventory_counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        _append_bronze(batch, bronze, "FCT_DT", batch_id)
        days = _touched_days(batch, "FCT_DT")
        if not days:
            return
        rows = _bronze_days(spark, bronze, days).where(F.col("UNQ_ID_SRC_STM").isNotNull()).distinct()
        io.write_partitioned(
            inventory_counts(rows).withColumn("count_day", X.date_key("FCT_DT")), counts, ["count_day"]
        )

    stream = spark.readStream.schema(S.FACT_SCHEMA).parquet(landing)
    return stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoints/counts").start()


def stream_inventory_counts(
    spark: SparkSession, tables_dir: str, days_per_batch: int = 14, arrival: str = "DatePartKey"
) -> DataFrame:
    """Per-day reporting counts kept current while fact rows stream in, late rows included.

    The stored fact is replayed in the order of ``arrival`` (its partition key
    by default; the load day ``PPN_DT`` delivers late days after later ones).
    """
    root = io.new_run_folder(spark, "stream_inventory_counts")
    fact = io.read_table(spark, tables_dir, "station_tracking_fact", S.FACT_SCHEMA)
    landing = f"{root}/landing/fact"
    sources = [(fact, F.col(arrival).cast("string"), landing)]
    replay_by_arrival(sources, lambda: None, days_per_batch, 0, 1)
    query = start_count_stream(spark, landing, root)
    try:
        query.processAllAvailable()
        replay_by_arrival(sources, query.processAllAvailable, days_per_batch, 1)
    finally:
        query.stop()
    return spark.read.parquet(f"{root}/inventory_counts").drop("count_day").select(
        "FCT_DT", "CNTRY_CD", "TCHNLGY_CD", "n_stations", "n_rows"
    )

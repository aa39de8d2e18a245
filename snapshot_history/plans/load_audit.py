"""Accounts of what loads did, and a second chance for rows that they turned away."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.operators import conform as C
from snapshot_history.operators import lookups as L
from snapshot_history.plans import loads as LD
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

KEY = "UNQ_ID_SRC_STM"
COUNTS = ["NBR_RCRD_SRC", "NBR_RCRD_PCS", "NBR_RCRD_ISRT", "NBR_RCRD_UDT", "NBR_RCRD_DEL", "NBR_RCRD_RJCT"]


def _by_own_day(snapshots: DataFrame) -> DataFrame:
    """Snapshots filed under their own date, so copies that arrived on different days are equal."""
    return snapshots.withColumn("DatePartKey", X.date_key("Date"))


def _as_fact(rows: DataFrame, carry: list[str]) -> DataFrame:
    return C.to_fact_rows(rows.withColumn("SRC_STM_KEY", F.lit(S.FACT_SOURCE_SYSTEM_KEY)), carry)


def station_changes(loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Inserted, updated and deleted (station, fingerprint) pairs per source_feed and day.

    Both sides have source_feed, day, station and fingerprint. A station that
    had nothing stored is inserted; a new fingerprint of a known station is an
    update; what is stored for a station that is gone is deleted.
    """
    keys = ["source_feed", "day", KEY]
    pairs = (
        loaded.select(*keys, "CNTRL_HASH", F.lit(1).alias("new"), F.lit(0).alias("old"))
        .unionByName(stored.select(*keys, "CNTRL_HASH", F.lit(0).alias("new"), F.lit(1).alias("old")))
        .groupBy(*keys, "CNTRL_HASH").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    stations = pairs.groupBy(*keys).agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.count_if(F.col("old") == 0).alias("fresh")
    )
    return stations.groupBy("source_feed", "day").agg(
        F.sum(F.when(F.col("old") == 0, F.col("new"))).alias("NBR_RCRD_ISRT"),
        F.sum(F.when(F.col("old") > 0, F.col("fresh"))).alias("NBR_RCRD_UDT"),
        F.sum(F.when(F.col("new") == 0, F.col("old"))).alias("NBR_RCRD_DEL"),
    )


def load_with_audit(
    spark: SparkSession,
    wh: LD.Warehouse,
    snapshots: DataFrame,
    countries: LD.Countries,
    start: _dt.date | str,
    end: _dt.date | str,
) -> DataFrame:
    """Load ``start``..``end`` into ``wh`` and append one batch record per feed and day.

    Returns source_feed, day and the six counts as text. A day without rows
    has a record as well.
    """
    keyed = L.lookup_key(
        C.filter_days(snapshots, "Date", start, end),
        countries.table, "CountryCode", "CNTRY_CD", "CNTRY_KEY", how="left", dim_rows=countries.rows,
    )
    # One row for equal snapshots of all feeds, with how often each feed has it.
    rows = LD.by_partition(keyed).groupBy(*[c for c in S.CANONICAL_NAMES if c != "DatePartKey"], "CNTRY_KEY", "slice").agg(
        *[F.count_if(F.col("source_feed") == feed).alias(f"n_{feed}") for feed in S.FEED_LAYOUTS]
    )
    staging = wh.staging(f"audited_{X.as_date(start):%Y%m%d}_{X.as_date(end):%Y%m%d}")
    io.write_table(_as_fact(rows, [f"n_{feed}" for feed in S.FEED_LAYOUTS]), staging)
    staged = spark.read.parquet(staging)
    known = F.col("CNTRY_KEY").isNotNull()
    conflicts = LD.known_conflicts(LD.conflicting_days(staged.where(known)), staging)
    flagged = staged.join(conflicts.withColumn("reason", F.lit("conflicting_rows")), ["FCT_DT", "RBS_KEY"], "left")
    loaded = known & F.col("reason").isNull()
    feeds = F.array(*[F.struct(F.lit(f).alias("feed"), F.col(f"n_{f}").alias("n")) for f in S.FEED_LAYOUTS])
    by_feed = flagged.select(
        F.explode(F.filter(feeds, lambda f: f["n"] > 0)).alias("f"), F.col("FCT_DT").alias("day"), KEY, "CNTRL_HASH",
        loaded.alias("loaded"),
    ).select("f.feed", "f.n", "day", KEY, "CNTRL_HASH", "loaded").withColumnRenamed("feed", "source_feed")

    scope = LD.load_scope(start, end, list(S.FEED_LAYOUTS))
    stored = LD.read_fact(spark, wh.fact).where(scope).select(
        F.col("CNTRY_CD").alias("source_feed"), F.col("FCT_DT").alias("day"), KEY, "CNTRL_HASH"
    )
    read = by_feed.groupBy("source_feed", "day").agg(
        F.sum("n").alias("NBR_RCRD_SRC"),
        F.count(F.lit(1)).alias("NBR_RCRD_PCS"),
        F.count_if(~F.col("loaded")).alias("NBR_RCRD_RJCT"),
    )
    days = F.sequence(F.lit(X.as_date(start)), F.lit(X.as_date(end)))
    calendar = spark.createDataFrame([(feed,) for feed in S.FEED_LAYOUTS], "source_feed string").select(
        "source_feed", F.explode(days).alias("day")
    )
    counted = (
        calendar.join(read, ["source_feed", "day"], "left")
        .join(station_changes(by_feed.where("loaded"), stored), ["source_feed", "day"], "left")
        .select("source_feed", "day", *[F.coalesce(c, F.lit(0)).cast("string").alias(c) for c in COUNTS])
    )
    # Stored before the fact changes, since it compares with what the fact holds now.
    io.write_table(counted, f"{staging}_counts")
    report = spark.read.parquet(f"{staging}_counts")

    fact = flagged.where(loaded).select(*S.FACT_COLUMNS)
    held = flagged.where("CNTRY_KEY IS NOT NULL AND reason IS NOT NULL").select(*S.FACT_COLUMNS, "reason")
    io.replace_partitions(fact, wh.fact, S.FACT_PARTITION_COLUMNS, scope, together=True)
    io.replace_partitions(held, wh.quarantine, S.FACT_PARTITION_COLUMNS, scope, together=True)
    io.write_table(_batch_records(report), f"{wh.root}/batch_audit", "append")
    return report


def _batch_records(report: DataFrame) -> DataFrame:
    """The report as rows of the batch-audit table; what loads do not know stays NULL."""
    day = F.col("day").cast("string")
    values = {
        "BTCH_KEY": X.composite_key("source_feed", X.date_key("day")),
        "PPN_DT": day,
        "SRC_STM_KEY": F.lit(str(S.FACT_SOURCE_SYSTEM_KEY)),
        "PRD_EFF_DT": day,
        "PRD_END_DT": day,
        "LAST_UDT_DT": F.current_date().cast("string"),
    } | {c: F.col(c) for c in COUNTS}
    return report.select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.BATCH_AUDIT_SCHEMA]
    )


def record_load_batches(
    spark: SparkSession, tables_dir: str, start: str = "2024-02-01", end: str = "2024-03-31"
) -> DataFrame:
    """Per feed and day loaded, the records read, kept apart, inserted, updated, deleted and rejected."""
    wh = LD.Warehouse(io.new_run_folder(spark, "record_load_batches"))
    stored = io.read_table(spark, tables_dir, "station_tracking_fact", S.FACT_SCHEMA)
    in_scope = LD.load_scope(start, end, list(S.FEED_LAYOUTS))
    io.write_partitioned(stored.where(in_scope), wh.fact, S.FACT_PARTITION_COLUMNS)
    countries = LD.read_countries(spark, tables_dir)
    return load_with_audit(spark, wh, LD.read_feeds(spark, tables_dir), countries, start, end)


def mend_country_codes(snapshots: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct snapshots of each feed, with country codes mended that differ only in case or outer spaces.

    Adds ``CNTRY_KEY``, ``mended`` (the row came with such a code) and
    ``held`` (it also came with the exact code). Codes that could mean several
    countries, and rows without a date, stay as they are.
    """
    exact = countries.select(F.col("CNTRY_CD").alias("exact_code"), F.col("CNTRY_KEY").alias("exact_key"))
    alike = (
        countries.groupBy(X.normalized("CNTRY_CD").alias("plain_code"))
        .agg(F.count(F.lit(1)).alias("n"), F.first("CNTRY_CD").alias("code"), F.first("CNTRY_KEY").alias("key"))
        .where("n = 1").drop("n")
    )
    mends = F.col("Date").isNotNull() & F.col("exact_code").isNull() & F.col("code").isNotNull()
    return (
        _by_own_day(snapshots)
        .join(L.bounded_broadcast(exact), F.col("CountryCode") == F.col("exact_code"), "left")
        .join(L.bounded_broadcast(alike), X.normalized("CountryCode") == F.col("plain_code"), "left")
        .withColumn("mends", mends)
        .withColumn("CountryCode", F.when(F.col("mends"), F.col("code")).otherwise(F.col("CountryCode")))
        .withColumn("CNTRY_KEY", F.when(F.col("mends"), F.col("key")).otherwise(F.col("exact_key")))
        .groupBy("source_feed", *S.CANONICAL_NAMES, "CNTRY_KEY")
        .agg(F.max("mends").alias("mended"), F.max(~F.col("mends")).alias("held"))
    )


def win_back_rows(spark: SparkSession, wh: LD.Warehouse, snapshots: DataFrame, countries: DataFrame) -> DataFrame:
    """Add rows with mended country codes to the fact of ``wh`` and report each of them.

    ``outcome`` is ``recovered``, ``repeat`` (the feed also held the row with
    the exact code) or ``conflict`` (the feed now holds different rows for
    that station and day; all of them go to the quarantine, also those that
    were loaded before). Running it again adds nothing.
    """
    staging = wh.staging("mended")
    io.write_table(_as_fact(mend_country_codes(snapshots, countries), ["source_feed", "mended", "held"]), staging)
    staged = spark.read.parquet(staging)
    station_day = ["source_feed", "FCT_DT", KEY]
    conflicts = staged.where(F.col(KEY).isNotNull()).groupBy(*station_day).agg(
        F.count(F.lit(1)).alias("variants"), F.max("mended").alias("touched")
    ).where("variants > 1 AND touched").select(*station_day, F.lit(True).alias("conflict"))
    conflicts = LD.known_conflicts(conflicts, staging)
    outcome = (
        F.when(F.col("conflict"), "conflict").when(F.col("held"), "repeat").otherwise("recovered")
    )
    judged = staged.join(conflicts, station_day, "left").withColumn("outcome", outcome)
    changed = judged.where("conflict OR (mended AND outcome = 'recovered')")

    # Days are few; every partition of a changed day is written anew.
    days = [row[0] for row in changed.select("DatePartKey").distinct().collect()]
    scope = F.col("DatePartKey").isin(days)
    stored = LD.read_fact(spark, wh.fact).where(scope)
    bad_days = LD.known_conflicts(conflicts.select("FCT_DT", KEY).distinct(), f"{staging}_stations")
    added = changed.where("conflict IS NULL").select(*S.FACT_COLUMNS).distinct().alias("a")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("FCT_DT", KEY, "CNTRL_HASH")]
    io.write_table(
        stored.join(bad_days, ["FCT_DT", KEY], "left_anti").select(*S.FACT_COLUMNS)
        .unionByName(added.join(stored.alias("s"), same, "left_anti").hint("rebalance", *S.FACT_PARTITION_COLUMNS)),
        f"{staging}_fact",
    )
    held_back = changed.where("conflict").select(*S.FACT_COLUMNS, F.lit("conflicting_rows").alias("reason"))
    if io.path_exists(spark, wh.quarantine):
        earlier = spark.read.schema(held_back.schema).parquet(wh.quarantine).where(scope)
        held_back = held_back.unionByName(earlier)
    io.write_table(held_back.distinct(), f"{staging}_quarantine")
    io.replace_partitions(
        spark.read.parquet(f"{staging}_fact"), wh.fact, S.FACT_PARTITION_COLUMNS, scope, together=True
    )
    io.replace_partitions(spark.read.parquet(f"{staging}_quarantine"), wh.quarantine, S.FACT_PARTITION_COLUMNS, scope)
    return judged.where("mended").select(
        "source_feed", F.col("FCT_DT").alias("Date"), F.col("CNTRY_KEY").cast(T.LongType()),
        F.col(KEY).alias("station_key"), "CNTRL_HASH", "outcome",
    )


def reprocess_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win back feed rows that loads dropped only for the case of, or spaces around, their country code."""
    wh = LD.Warehouse(io.new_run_folder(spark, "reprocess_rejected_rows"))
    stored = io.read_table(spark, tables_dir, "station_tracking_fact", S.FACT_SCHEMA)
    io.write_partitioned(stored, wh.fact, S.FACT_PARTITION_COLUMNS, together=True)
    countries = LD.read_countries(spark, tables_dir)
    return win_back_rows(spark, wh, LD.read_feeds(spark, tables_dir), countries.table)

"""Loading daily feeds into the tracking fact.

A load conforms a feed, keeps the requested days, resolves the country key
by exact code, builds the 46-column fact rows with the fingerprint, removes
exact repeats and quarantines station-days that carry two different rows.
It then replaces all partitions of its days and countries and no others, so
reruns and backfills are idempotent and corrected data leaves nothing behind. One plan covers one day or a whole range: a
backfill is a single scan with a date range, not one read per day.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.operators import conform as C
from snapshot_history.operators import lookups as L
from snapshot_history.operators.layout_check import require_layout
from snapshot_history.operators.merge import merge_fact
from snapshot_history.sources import io
from snapshot_history.sources import stations as S


#: Rows of one fact partition that are kept together in one task and file.
SLICE_ROWS = 100_000
#: Conflicting station-days that are shipped to every task; beyond, wide rows are shuffled to meet them.
CONFLICT_LIMIT = 1_000_000


@dataclass
class LoadResult:
    """The lazily defined outputs of one load.

    ``facts`` holds every fact row once. ``merge_with``, when set, is the
    stored fact whose rows fill the new rows' NULLs. ``conflicts`` are the
    conflicting station-days, when they are known already.
    """

    facts: DataFrame
    rejected: DataFrame    # (source_feed, reason, n_rows) counts of dropped feed rows
    merge_with: DataFrame | None = None
    conflicts: DataFrame | None = None

    @property
    def flagged(self) -> DataFrame:
        """The fact rows with ``reason``: NULL for rows to store, a text for rows to quarantine."""
        conflicts = conflicting_days(self.facts) if self.conflicts is None else self.conflicts
        return self.facts.join(
            conflicts.withColumn("reason", F.lit("conflicting_rows")), ["FCT_DT", "RBS_KEY"], "left"
        ).select(*S.FACT_COLUMNS, "reason")

    @property
    def rows(self) -> DataFrame:
        kept = self.flagged.where(F.col("reason").isNull()).select(*S.FACT_COLUMNS)
        if self.merge_with is None:
            return kept
        return merge_fact(kept, self.merge_with, S.FACT_SCHEMA)

    @property
    def quarantine(self) -> DataFrame:
        return self.flagged.where(F.col("reason").isNotNull())


def conflicting_days(facts: DataFrame) -> DataFrame:
    """Station-days with two or more different rows.

    They are held back: which row is true cannot be decided, and keeping both
    would give one station two versions on the same day.
    """
    counted = facts.where(F.col("RBS_KEY").isNotNull()).groupBy("FCT_DT", "RBS_KEY").count()
    return counted.where(F.col("count") > 1).select("FCT_DT", "RBS_KEY")


def by_partition(snapshots: DataFrame) -> DataFrame:
    """``snapshots`` shuffled so that those of one fact partition are together; adds ``slice``.

    A partition with very many rows is cut into slices, so that no task holds
    more than its share. Rows that are equal meet in one task, so they can be
    reduced and later written by partition without another shuffle.
    """
    size = snapshots.groupBy("Date", "CountryCode").count().agg(F.max("count")).first()[0] or 0
    names = [c for c in S.CANONICAL_NAMES if c != "DatePartKey"]
    sliced = snapshots.withColumn("slice", F.pmod(F.xxhash64(*names), F.lit(1 + size // SLICE_ROWS)))
    return sliced.repartition("Date", "CountryCode", "slice")


def split_repeated_days(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``snapshots`` of station-days that come once, and of those that come several times.

    Only the second can hold repeats or conflicts, so the first, by far the
    most, need no shuffle. Station-days are told apart by a hash: two that
    share one are merely compared without need.
    """
    day = F.xxhash64("Date", "CountryCode", "RBSName")
    several = snapshots.select(day.alias("station_day")).groupBy("station_day").count().where("count > 1")
    known = L.bounded_broadcast(io.computed_once(several.select("station_day")), CONFLICT_LIMIT)
    marked = snapshots.withColumn("station_day", day)
    return tuple(marked.join(known, "station_day", how).drop("station_day") for how in ("left_anti", "left_semi"))


def read_feed(spark: SparkSession, tables_dir: str, layout: S.FeedLayout) -> DataFrame:
    """Read a feed table, check its columns against the layout, and conform it."""
    raw = io.read_table(spark, tables_dir, layout.table)
    require_layout(raw, layout)
    return C.conform(raw, layout)


def read_feeds(spark: SparkSession, tables_dir: str, feeds: list[str] | None = None) -> DataFrame:
    """All (or the named) feeds conformed and stacked."""
    names = feeds or list(S.FEED_LAYOUTS)
    return C.union_sources([read_feed(spark, tables_dir, S.FEED_LAYOUTS[f]) for f in names])


@dataclass
class Countries:
    """A checked country list (codes and keys present, codes unique) and its row count."""

    table: DataFrame
    rows: int


def read_countries(spark: SparkSession, tables_dir: str) -> Countries:
    """The country list, checked before any load uses it."""
    countries = io.read_table(spark, tables_dir, "country_reference")
    return Countries(countries, L.require_unique_codes(countries))


def prepare_load(
    snapshots: DataFrame,
    countries: DataFrame | Countries,
    start: _dt.date | str,
    end: _dt.date | str | None = None,
    source_system_key: int = S.FACT_SOURCE_SYSTEM_KEY,
) -> LoadResult:
    """Define the fact rows for conformed ``snapshots`` dated ``start``..``end``.

    ``snapshots`` must carry ``source_feed``. ``PPN_DT`` is each row's own date.
    """
    start = X.as_date(start)
    end = X.as_date(end) if end is not None else start
    in_range = C.filter_days(snapshots, "Date", start, end)
    checked = countries if isinstance(countries, Countries) else None
    table = checked.table if checked else countries
    keyed = L.lookup_key(
        in_range, table, "CountryCode", "CNTRY_CD", "CNTRY_KEY", how="left", dim_rows=checked.rows if checked else None
    )
    known = keyed.where(F.col("CNTRY_KEY").isNotNull()).withColumn(
        "SRC_STM_KEY", F.lit(source_system_key).cast(T.LongType())
    )
    once, repeated = split_repeated_days(known)
    fact = C.to_fact_rows(once).unionByName(C.to_fact_rows(repeated).distinct())

    null_date = (
        snapshots.where(F.col("Date").isNull())
        .groupBy("source_feed")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("reason", F.lit("null_date"))
    )
    unknown = (
        keyed.where(F.col("CNTRY_KEY").isNull())
        .groupBy("source_feed")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("reason", F.lit("unknown_country"))
    )
    rejected = null_date.unionByName(unknown).select("source_feed", "reason", "n_rows")
    return LoadResult(fact, rejected)


def load_snapshot(
    snapshots: DataFrame,
    countries: DataFrame | Countries,
    day: _dt.date | str,
    source_system_key: int = S.FACT_SOURCE_SYSTEM_KEY,
) -> LoadResult:
    """One day of conformed snapshots as fact rows."""
    return prepare_load(snapshots, countries, day, day, source_system_key)


def load_snapshot_merged(
    snapshots: DataFrame,
    countries: DataFrame | Countries,
    day: _dt.date | str,
    stored: DataFrame,
    source_system_key: int = S.FACT_SOURCE_SYSTEM_KEY,
) -> LoadResult:
    """One day's fact rows with each NULL filled from a stored row of the same key.

    The key is (FCT_DT_KEY, RBS_KEY, CNTRY_KEY); the fingerprint is kept as
    loaded. Stored rows without a new match are not part of the result.
    """
    result = load_snapshot(snapshots, countries, day, source_system_key)
    day_key = X.as_date(day).strftime("%Y%m%d")
    stored_day = stored.where(F.col("FCT_DT_KEY") == F.lit(day_key))
    return LoadResult(result.facts, result.rejected, stored_day)


@dataclass
class Warehouse:
    """Locations of the warehouse tables under one root folder."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/station_tracking_fact"

    @property
    def dimension(self) -> str:
        return f"{self.root}/station_dimension"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audit(self) -> str:
        return f"{self.root}/load_audit"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"


def load_scope(start: _dt.date | str, end: _dt.date | str, countries: list[str]) -> Column:
    """The fact partitions that a load of ``countries`` over ``start``..``end`` answers for."""
    lo, hi = X.as_date(start).strftime("%Y%m%d"), X.as_date(end).strftime("%Y%m%d")
    return F.col("DatePartKey").between(F.lit(lo), F.lit(hi)) & F.col("CNTRY_CD").isin(countries)


def stage_load(spark: SparkSession, result: LoadResult, path: str) -> LoadResult:
    """``result`` with its fact rows stored at ``path`` and its conflicts known.

    Conflicts are looked for in the stored copy, of which only two columns are read.
    """
    io.write_table(result.facts, path)
    facts = spark.read.parquet(path)
    return LoadResult(facts, result.rejected, result.merge_with, known_conflicts(conflicting_days(facts), path))


def known_conflicts(conflicts: DataFrame, staging: str) -> DataFrame:
    """``conflicts`` stored next to ``staging``, and shipped to every task unless there are very many."""
    io.write_table(conflicts, f"{staging}_conflicts")
    stored = conflicts.sparkSession.read.parquet(f"{staging}_conflicts")
    return L.bounded_broadcast(stored, CONFLICT_LIMIT)


def store_load(spark: SparkSession, result: LoadResult, wh: Warehouse, run_label: str, scope: Column) -> None:
    """Write a load: replace the fact and quarantine partitions in ``scope`` and its audit row.

    The fact rows are materialised once in a staging folder, so the fact
    and the quarantine are both cut from one computation. A merge with stored
    rows is staged again before it replaces the partitions it read.
    """
    staged = stage_load(spark, result, wh.staging(f"load_{run_label}"))
    rows = staged.rows
    if result.merge_with is not None:
        merged_path = wh.staging(f"merged_{run_label}")
        io.write_table(rows, merged_path)
        rows = spark.read.parquet(merged_path)
    io.replace_partitions(rows, wh.fact, S.FACT_PARTITION_COLUMNS, scope, together=result.merge_with is None)
    io.replace_partitions(staged.quarantine, wh.quarantine, S.FACT_PARTITION_COLUMNS, scope, together=True)
    audit = result.rejected.withColumn("run_label", F.lit(run_label))
    io.write_partitioned(audit, wh.audit, ["run_label"], "overwrite")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored fact with its declared types and column order; one not written yet is empty."""
    if not io.path_exists(spark, path):
        return spark.createDataFrame([], S.FACT_SCHEMA)
    return io.scan_parquet(spark, path, S.FACT_SCHEMA)


def _load_one_feed(spark: SparkSession, tables_dir: str, feed: str, day: str) -> DataFrame:
    layout = S.FEED_LAYOUTS[feed]
    countries = read_countries(spark, tables_dir)
    result = load_snapshot(read_feed(spark, tables_dir, layout), countries, day)
    wh = Warehouse(io.new_run_folder(spark, f"load_{feed.lower()}_day"))
    label = f"{feed}_{X.as_date(day):%Y%m%d}"
    store_load(spark, result, wh, label, load_scope(day, day, [feed]))
    day_key = X.as_date(day).strftime("%Y%m%d")
    return read_fact(spark, wh.fact).where(F.col("DatePartKey") == F.lit(day_key))


def load_bo_day(spark: SparkSession, tables_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Load one day of the BO feed (canonical names) into a tracking fact.

    The controller's analytics key takes the site name and the integer
    altitude becomes float. Returns the stored rows of that day.
    """
    return _load_one_feed(spark, tables_dir, "BO", day)


def load_gt_day(spark: SparkSession, tables_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Load one day of the GT feed, whose 35 short names map in order onto the layout.

    Extraction columns are ignored, so re-extracted copies of a row count once.
    """
    return _load_one_feed(spark, tables_dir, "GT", day)


def load_hn_day_merged(spark: SparkSession, tables_dir: str, day: str = "2024-02-02") -> DataFrame:
    """Load one day of the HN feed (bound by position) merged with stored rows.

    The day's stored partitions are first placed in a fresh warehouse; the
    merged day is staged before it replaces the partitions it was read from.
    """
    day_key = X.as_date(day).strftime("%Y%m%d")
    wh = Warehouse(io.new_run_folder(spark, "load_hn_day_merged"))
    stored_src = io.read_table(spark, tables_dir, "station_tracking_fact", S.FACT_SCHEMA)
    io.write_partitioned(
        stored_src.where(F.col("FCT_DT_KEY") == F.lit(day_key)), wh.fact, S.FACT_PARTITION_COLUMNS
    )
    countries = read_countries(spark, tables_dir)
    stored = read_fact(spark, wh.fact)
    result = load_snapshot_merged(read_feed(spark, tables_dir, S.HN_LAYOUT), countries, day, stored)
    store_load(spark, result, wh, f"HN_{day_key}", load_scope(day, day, ["HN"]))
    return read_fact(spark, wh.fact).where(
        (F.col("DatePartKey") == F.lit(day_key)) & (F.col("CNTRY_CD") == F.lit("HN"))
    )


def backfill(
    snapshots: DataFrame,
    countries: DataFrame | Countries,
    start: _dt.date | str,
    end: _dt.date | str,
) -> LoadResult:
    """An inclusive range of days from conformed feeds, as one plan.

    Equals the union of the daily loads of each day; no merge with stored rows.
    """
    return prepare_load(snapshots, countries, start, end)


def backfill_days(
    spark: SparkSession, tables_dir: str, start: str = "2024-02-01", end: str = "2024-03-31"
) -> DataFrame:
    """Backfill all three feeds over ``start``..``end`` in one pass and return the stored rows."""
    countries = read_countries(spark, tables_dir)
    result = backfill(read_feeds(spark, tables_dir), countries, start, end)
    wh = Warehouse(io.new_run_folder(spark, "backfill_days"))
    label = f"backfill_{X.as_date(start):%Y%m%d}_{X.as_date(end):%Y%m%d}"
    store_load(spark, result, wh, label, load_scope(start, end, list(S.FEED_LAYOUTS)))
    lo, hi = X.as_date(start).strftime("%Y%m%d"), X.as_date(end).strftime("%Y%m%d")
    return read_fact(spark, wh.fact).where(F.col("DatePartKey").between(F.lit(lo), F.lit(hi)))


def load_rejections(snapshots: DataFrame, countries: Countries, start, end) -> DataFrame:
    """Rows that each feed's own load over ``start``..``end`` drops or holds back, per day and reason.

    ``null_date`` rows have no day. ``unknown_country`` counts feed rows in
    range whose code matches no country exactly; ``conflicting_rows`` counts
    the distinct fact rows of quarantined station-days.
    """
    in_range = F.col("Date").between(F.lit(X.as_date(start)), F.lit(X.as_date(end)))
    keyed = L.lookup_key(
        snapshots.where(F.col("Date").isNull() | in_range),
        countries.table, "CountryCode", "CNTRY_CD", "CNTRY_KEY", how="left", dim_rows=countries.rows,
    )
    reason = F.when(F.col("Date").isNull(), "null_date").when(F.col("CNTRY_KEY").isNull(), "unknown_country")
    dropped = (
        keyed.select("source_feed", F.col("Date").alias("day"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("source_feed", "day", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = keyed.where(F.col("Date").isNotNull() & F.col("CNTRY_KEY").isNotNull()).withColumn(
        "SRC_STM_KEY", F.lit(S.FACT_SOURCE_SYSTEM_KEY)
    )
    # The fingerprint follows from the other columns, so rows are told apart without it.
    fact = C.to_fact_rows(known, ["source_feed"]).drop("CNTRL_HASH").where(F.col("RBS_KEY").isNotNull()).distinct()
    conflicting = (
        fact.groupBy("source_feed", F.col("FCT_DT").alias("day"), "RBS_KEY")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .groupBy("source_feed", "day")
        .agg(F.lit("conflicting_rows").alias("reason"), F.sum("rows").alias("n_rows"))
    )
    return dropped.unionByName(conflicting)


def load_rejection_counts(
    spark: SparkSession, tables_dir: str, start: str = "2024-02-01", end: str = "2024-03-31"
) -> DataFrame:
    """Per feed, day and reason, the rows each feed's load drops or quarantines over a range of days."""
    return load_rejections(read_feeds(spark, tables_dir), read_countries(spark, tables_dir), start, end)

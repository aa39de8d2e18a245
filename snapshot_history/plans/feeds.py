"""Jobs over the raw country feeds: conforming, checking and profiling them.

All of them conform each feed with its ``FeedLayout`` first, so BO, GT and HN
are compared on one 36-column layout (plus ``source_feed``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.operators import conform as C
from snapshot_history.operators.layout_check import LAYOUT_CHECK_SCHEMA, layout_check_rows
from snapshot_history.operators.lookups import bounded_broadcast
from snapshot_history.plans.loads import read_feeds
from snapshot_history.sources import io
from snapshot_history.sources import stations as S


def conform_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feeds on one 36-column layout, stacked, repeats kept."""
    return read_feeds(spark, tables_dir)


def dedupe_conformed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows without exact repeats; GT re-extractions become one row."""
    return read_feeds(spark, tables_dir).distinct()


def snapshot_fingerprints(snapshots: DataFrame) -> DataFrame:
    """Station key and 34-attribute fingerprint of conformed snapshot rows."""
    attrs = {S.FACT_NAMES[c]: F.col(c) for c in S.CANONICAL_NAMES if S.FACT_NAMES[c] in S.HASH_COLUMNS}
    attrs["CNTLR_KEY"] = X.composite_key("CountryCode", "ControllerName")
    hashed = snapshots.select(
        "source_feed",
        "Date",
        X.composite_key("CountryCode", "RBSName").alias("station_key"),
        *[attrs[c].alias(c) for c in S.HASH_COLUMNS],
    )
    return hashed.select("source_feed", "Date", "station_key", X.fingerprint(S.HASH_COLUMNS).alias("CNTRL_HASH"))


def station_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct conformed row's station key and fingerprint."""
    return snapshot_fingerprints(read_feeds(spark, tables_dir).distinct())


def lookup_country_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's country codes resolved to warehouse keys, with the rows that would be lost."""
    feeds = read_feeds(spark, tables_dir)
    codes = feeds.groupBy("source_feed", "CountryCode").agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"))
    countries = io.read_table(spark, tables_dir, "country_reference").select("CNTRY_CD", "CNTRY_KEY")
    joined = codes.join(bounded_broadcast(countries), F.col("CountryCode") == F.col("CNTRY_CD"), "left")
    return joined.select(
        "source_feed",
        "CountryCode",
        F.col("CNTRY_KEY").cast(T.LongType()),
        "n_rows",
        F.col("CNTRY_KEY").isNotNull().alias("matched"),
    )


def conflicting_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days for which a feed delivers two or more different conformed rows."""
    rows = read_feeds(spark, tables_dir).distinct()
    keyed = rows.select("source_feed", "Date", X.composite_key("CountryCode", "RBSName").alias("station_key"))
    counts = (
        keyed.where(F.col("Date").isNotNull() & F.col("station_key").isNotNull())
        .groupBy("source_feed", "Date", "station_key")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_variants"))
    )
    return counts.where(F.col("n_variants") >= 2)


def invalid_row_reasons(snapshots: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per conformed row and failed check, repeats kept.

    Checks: NULL date, country code with no exact match, NULL station name,
    and an arrival partition that is not the row's own day.
    """
    codes = countries.select(F.col("CNTRY_CD").alias("__code")).distinct().withColumn("__known", F.lit(True))
    joined = snapshots.join(bounded_broadcast(codes), F.col("CountryCode") == F.col("__code"), "left")
    checks = F.array(
        F.when(F.col("Date").isNull(), F.lit("null_date")),
        F.when(F.col("__known").isNull(), F.lit("unknown_country")),
        F.when(F.col("RBSName").isNull(), F.lit("null_name")),
        F.when(
            F.col("Date").isNotNull() & ~F.col("DatePartKey").eqNullSafe(X.date_key("Date")),
            F.lit("partition_mismatch"),
        ),
    )
    exploded = joined.select(
        "source_feed", "Date", "CountryCode", "RBSName", "DatePartKey", F.explode(checks).alias("reason")
    )
    return exploded.where(F.col("reason").isNotNull())


def quarantine_invalid_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows a load would drop or must not trust, each with its reason, written to a quarantine."""
    countries = io.read_table(spark, tables_dir, "country_reference")
    bad = invalid_row_reasons(read_feeds(spark, tables_dir), countries)
    target = io.new_run_folder(spark, "quarantine_invalid_feed_rows")
    io.write_partitioned(bad, target, ["source_feed", "reason"])
    schema = T.StructType(
        [
            T.StructField("source_feed", T.StringType()),
            T.StructField("Date", T.DateType()),
            T.StructField("CountryCode", T.StringType()),
            T.StructField("RBSName", T.StringType()),
            T.StructField("DatePartKey", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return io.scan_parquet(spark, target, schema)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their own date snapshot rows arrived, for BO and HN."""
    frames = []
    for layout in (S.BO_LAYOUT, S.HN_LAYOUT):
        conformed = C.conform(io.read_table(spark, tables_dir, layout.table), layout)
        frames.append(conformed.select("source_feed", "Date", "DatePartKey"))
    rows = reduce(DataFrame.unionByName, frames)
    arrived = X.key_to_date("DatePartKey")
    lagged = rows.where(F.col("Date").isNotNull() & arrived.isNotNull()).select(
        "source_feed", "Date", X.days_between(arrived, "Date").cast(T.IntegerType()).alias("lag_days")
    )
    return (
        lagged.where(F.col("lag_days") != 0)
        .groupBy("source_feed", "Date", "lag_days")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"))
    )


def placeholder_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying the placeholder station name, per feed and day."""
    rows = read_feeds(spark, tables_dir).where(X.normalized("RBSName") == F.lit(S.PLACEHOLDER_NAME))
    return rows.groupBy("source_feed", "Date").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"),
        F.count_distinct("RBSCode").cast(T.LongType()).alias("n_codes"),
    )


def feed_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's columns checked against the layout its load expects."""
    rows: list[tuple] = []
    for layout in S.FEED_LAYOUTS.values():
        rows.extend(layout_check_rows(io.read_table(spark, tables_dir, layout.table).schema, layout))
    return spark.createDataFrame(rows, LAYOUT_CHECK_SCHEMA)


def profile_columns(df: DataFrame, feed: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of ``df``.

    The table is unpivoted to (column, value text) pairs and counted with two
    aggregations, instead of one exact distinct count per column (which Spark
    would expand into one copy of the data per column).
    """
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(T.StringType()).alias("value"))
                      for c in df.columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("n_distinct"),
    )
    return per_column.select(
        F.lit(feed).alias("source_feed"),
        "column_name",
        F.col("n_rows").cast(T.LongType()),
        F.col("n_null").cast(T.LongType()),
        F.col("n_distinct").cast(T.LongType()),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed column profiled: rows, NULLs and distinct values."""
    frames = [
        profile_columns(io.read_table(spark, tables_dir, layout.table), layout.feed)
        for layout in S.FEED_LAYOUTS.values()
    ]
    return reduce(DataFrame.unionByName, frames)


def fact_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows against the feeds' rows, per day and country, where both cover the day."""
    feeds = read_feeds(spark, tables_dir).drop("source_feed").distinct()
    fact = io.read_table(spark, tables_dir, "station_tracking_fact").distinct()
    codes = io.read_table(spark, tables_dir, "country_reference").select("CNTRY_CD").distinct()
    feed_counts = (
        feeds.join(bounded_broadcast(codes), F.col("CountryCode") == F.col("CNTRY_CD"))
        .groupBy(F.col("Date").alias("day"), "CNTRY_CD")
        .agg(F.count(F.lit(1)).alias("n_feed"))
    )
    fact_counts = (
        fact.join(bounded_broadcast(codes), "CNTRY_CD")
        .groupBy(F.col("FCT_DT").alias("day"), "CNTRY_CD")
        .agg(F.count(F.lit(1)).alias("n_fact"))
    )
    bounds = (
        feeds.agg(F.min("Date").alias("feed_lo"), F.max("Date").alias("feed_hi"))
        .crossJoin(fact.agg(F.min("FCT_DT").alias("fact_lo"), F.max("FCT_DT").alias("fact_hi")))
        .select(F.greatest("feed_lo", "fact_lo").alias("lo"), F.least("feed_hi", "fact_hi").alias("hi"))
    )
    both = feed_counts.join(fact_counts, ["day", "CNTRY_CD"], "full").crossJoin(F.broadcast(bounds))
    scoped = both.where(F.col("day").between(F.col("lo"), F.col("hi")))
    n_feed = F.coalesce("n_feed", F.lit(0)).cast(T.LongType())
    n_fact = F.coalesce("n_fact", F.lit(0)).cast(T.LongType())
    return scoped.select(
        "day", "CNTRY_CD", n_feed.alias("n_feed"), n_fact.alias("n_fact"), (n_feed - n_fact).alias("diff")
    ).where((F.col("n_feed") > 0) | (F.col("n_fact") > 0))

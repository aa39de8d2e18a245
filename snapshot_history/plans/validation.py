"""Checks of the fact and the dimension before they are released to users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_history.functions import expressions as X
from snapshot_history.operators.lookups import bounded_broadcast
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

KEY = "UNQ_ID_SRC_STM"


def _as_rules(counts: DataFrame, rules: list[str]) -> DataFrame:
    """One row of counts, a column for each rule, turned into one row for each rule."""
    pairs = [F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).cast("long").alias("n")) for r in rules]
    return counts.select(F.explode(F.array(*pairs)).alias("c")).select("c.rule", F.col("c.n").alias("n_violations"))


def fact_violations(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Violating fact rows by rule. Equal rows are counted once and carried as a number."""
    known = countries.select("CNTRY_KEY", "CNTRY_CD").distinct().withColumn("known", F.lit(True))
    rows = (
        fact.groupBy(*S.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        .join(bounded_broadcast(known), ["CNTRY_KEY", "CNTRY_CD"], "left")
    )
    day = X.date_key("FCT_DT")

    def violating(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    by_day = rows.groupBy(KEY, "FCT_DT").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("different"),
        violating(~F.col("RBS_KEY").eqNullSafe(F.col(KEY))).alias("fact_station_key"),
        violating(~F.col("FCT_DT_KEY").eqNullSafe(day) | ~F.col("DatePartKey").eqNullSafe(day)).alias("fact_day_key"),
        violating(F.col("known").isNull()).alias("fact_country"),
    )
    counts = by_day.agg(
        F.sum(F.col("n") - F.col("different")).alias("fact_repeat"),
        violating(F.col(KEY).isNotNull() & (F.col("different") > 1)).alias("fact_conflict"),
        *[F.sum(rule).alias(rule) for rule in ("fact_station_key", "fact_day_key", "fact_country")],
    )
    return _as_rules(counts, counts.columns)


def overlapping_versions(dim: DataFrame) -> DataFrame:
    """One row with the number of versions that share a day with another version of their station.

    A version overlaps another if, up to its last day, more versions have
    started than had ended before its first day, itself aside. Both numbers
    are running totals over a station's days.
    """
    spans = dim.where(F.col(KEY).isNotNull() & (F.col("END_DT") >= F.col("EFF_DT"))).groupBy(
        KEY, "EFF_DT", "END_DT"
    ).agg(F.count(F.lit(1)).alias("n"))
    days = (
        spans.select(KEY, F.col("EFF_DT").alias("day"), F.col("n").alias("starts"), F.lit(0).alias("ends"))
        .union(spans.select(KEY, "END_DT", F.lit(0), "n"))
        .groupBy(KEY, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    by_day = Window.partitionBy(KEY).orderBy("day")
    started = F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    ended = F.coalesce(F.sum("ends").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = days.select(KEY, "day", started.alias("started"), ended.alias("ended_before"))
    return (
        spans.join(totals.select(KEY, F.col("day").alias("EFF_DT"), "ended_before"), [KEY, "EFF_DT"])
        .join(totals.select(KEY, F.col("day").alias("END_DT"), "started"), [KEY, "END_DT"])
        .where(F.col("started") - F.col("ended_before") > 1)
        .agg(F.sum("n").alias("dim_overlap"))
    )


def dimension_violations(dim: DataFrame, fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Violating versions by rule."""
    known = countries.select("CNTRY_KEY").distinct().withColumn("known", F.lit(True))
    active = F.col("ACTV_F").eqNullSafe(F.lit("Y"))
    open_ended = F.col("END_DT").eqNullSafe(F.lit(S.OPEN_END))
    single = dim.join(bounded_broadcast(known), "CNTRY_KEY", "left").agg(
        F.count_if(F.col("known").isNull()).alias("dim_country"),
        F.count_if(~F.col("RBS_KEY").eqNullSafe(X.version_key(KEY, "EFF_DT"))).alias("dim_version_key"),
        F.count_if(F.col("END_DT") < F.col("EFF_DT")).alias("dim_dates"),
        F.count_if(active != open_ended).alias("dim_active"),
    )
    repeated = (
        dim.where(F.col("RBS_KEY").isNotNull()).groupBy("RBS_KEY").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").agg(F.sum("n").alias("dim_repeated_key"))
    )
    reported = fact.select(F.col(KEY).alias("station"), F.col("FCT_DT").alias("day")).distinct()
    starts = dim.groupBy(KEY, "EFF_DT").agg(F.count(F.lit(1)).alias("n"))
    unseen = starts.join(
        reported, starts[KEY].eqNullSafe(reported["station"]) & (starts["EFF_DT"] == reported["day"]), "left_anti"
    ).agg(F.sum("n").alias("dim_no_fact"))
    parts = [_as_rules(part, part.columns) for part in (single, repeated, overlapping_versions(dim), unseen)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def release_if_valid(violations: DataFrame, root: str) -> DataFrame:
    """Store the report under ``root``; write the release note there only if no rule is violated.

    Readers take a warehouse as released when ``root/released`` exists.
    """
    io.write_table(violations, f"{root}/violations")
    report = violations.sparkSession.read.parquet(f"{root}/violations")
    if report.where("n_violations > 0").isEmpty():
        io.write_table(report.agg(F.current_timestamp().alias("released_at")), f"{root}/released")
    return report


def validate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of violations of each warehouse rule; any violation withholds the release."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact", S.FACT_SCHEMA)
    dim = io.read_table(spark, tables_dir, "station_dimension_prev")
    countries = io.read_table(spark, tables_dir, "country_reference")
    found = fact_violations(fact, countries).union(dimension_violations(dim, fact, countries))
    return release_if_valid(found, io.new_run_folder(spark, "validate_warehouse"))

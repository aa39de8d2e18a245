"""How long station configurations really last: versions without noise, and their survival."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.operators import history as H
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

KEY = "UNQ_ID_SRC_STM"
#: How far a measured attribute may lie from its value on the version's first day.
TOLERANCES = {"LTT": 0.001, "LGT": 0.001, "MAMSL": 10.0}


def _settled_attributes(fact: DataFrame) -> Column:
    """Digest of the attributes that must stay equal; text without case and outer spaces."""
    parts = []
    for name in S.HASH_COLUMNS:
        if name not in TOLERANCES:
            text = isinstance(fact.schema[name].dataType, T.StringType)
            value = X.normalized(name) if text else X.render_text(name)
            parts.append(F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def station_days(fact: DataFrame) -> DataFrame:
    """One row per station and day: its attributes, and ``agrees``, false if the day's rows differ in them."""
    state = F.struct(_settled_attributes(fact).alias("settled"), *TOLERANCES)
    days = fact.where(F.col(KEY).isNotNull()).select(KEY, "FCT_DT", state.alias("state"))
    days = days.groupBy(KEY, "FCT_DT").agg(F.min("state").alias("state"), F.max("state").alias("greatest"))
    return days.select(KEY, "FCT_DT", "state.*", F.col("state").eqNullSafe(F.col("greatest")).alias("agrees"))


def _near(day: Column, first: Column) -> Column:
    """Whether a day's measurements are within tolerance of the first day's; NULL is near NULL only."""
    near = F.lit(True)
    for name, tolerance in TOLERANCES.items():
        a, b = day[name].cast("double"), first[name].cast("double")
        # Rounded, because single-precision coordinates are exact to about five decimals only.
        near = near & F.coalesce((a == b) | (F.round(F.abs(a - b), 5) <= tolerance), a.isNull() & b.isNull())
    return near


def stable_versions(days: DataFrame) -> DataFrame:
    """Versions (first and last day) from the agreeing ``station_days``.

    Days that follow each other with equal settled attributes form a stretch.
    Only within a stretch are measurements compared, each day with the first
    day of its version, so jitter opens no version but a slow drift does. A
    stretch holds one entry per calendar day at most.
    """
    by_day = Window.partitionBy(KEY).orderBy("FCT_DT")
    follows = (F.lag("settled").over(by_day) == F.col("settled")) & (
        X.days_between("FCT_DT", F.lag("FCT_DT").over(by_day)) == 1
    )
    stretches = (
        days.where("agrees")
        .withColumn("opens", F.when(F.coalesce(follows, F.lit(False)), F.lit(None)).otherwise(F.col("FCT_DT")))
        .withColumn("stretch", F.max("opens").over(by_day))
        .groupBy(KEY, "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("FCT_DT", *TOLERANCES))).alias("days"), F.max("FCT_DT").alias("end"))
    )

    def step(firsts: Column, day: Column) -> Column:
        return F.when(_near(day, F.element_at(firsts, -1)), firsts).otherwise(F.concat(firsts, F.array(day)))

    firsts = F.aggregate("days", F.slice("days", 1, 1), step)
    starts = stretches.select(KEY, "end", F.transform(firsts, lambda day: day["FCT_DT"]).alias("starts"))
    exploded = starts.select(KEY, "end", "starts", F.posexplode("starts").alias("i", "first_dt"))
    following = F.get("starts", F.col("i") + 1)
    return exploded.select(KEY, "first_dt", F.coalesce(F.date_sub(following, 1), "end").alias("last_dt"))


def stable_dimension(fact: DataFrame, days: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Validity and activity of the stable versions, with the number of fingerprints that each one unites."""
    versions = stable_versions(days)
    latest = F.max("last_dt").over(Window.partitionBy(KEY))
    active = (F.col("last_dt") == latest) & (F.col("last_dt") >= F.lit(X.as_date(as_of)))
    covered = versions.select(KEY, "first_dt", F.explode(F.sequence("first_dt", "last_dt")).alias("FCT_DT"))
    hashes = (
        fact.select(KEY, "FCT_DT", "CNTRL_HASH").distinct().join(covered, [KEY, "FCT_DT"])
        .select(KEY, "first_dt", "CNTRL_HASH").distinct()
        .groupBy(KEY, "first_dt").agg(F.count("CNTRL_HASH").alias("n_hashes"))
    )
    return versions.withColumn("active", active).join(hashes, [KEY, "first_dt"]).select(
        X.version_key(KEY, "first_dt").alias("RBS_KEY"),
        KEY,
        F.col("first_dt").alias("EFF_DT"),
        H.open_latest(F.col("active"), F.col("last_dt"), S.OPEN_END).alias("END_DT"),
        H.close_stale(F.col("active")).alias("ACTV_F"),
        "n_hashes",
    )


def stable_station_dimension(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-02") -> DataFrame:
    """Station versions that open on real changes only, not on text glitches or jittering coordinates.

    A day whose rows contradict each other counts as missed. These
    station-days are written to ``unclear_station_days`` in the run's folder.
    """
    folder = io.new_run_folder(spark, "stable_station_dimension")
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    io.write_table(station_days(fact), f"{folder}/station_days")
    days = spark.read.parquet(f"{folder}/station_days")
    io.write_table(days.where("NOT agrees").select(KEY, "FCT_DT"), f"{folder}/unclear_station_days")
    return stable_dimension(fact, days, as_of)


def survival_table(runs: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate per ``by`` from ``length_days`` and ``ended`` (false: still unfinished).

    An unfinished run counts as at risk up to its length and then leaves,
    instead of passing for one that ended there.
    """
    lengths = runs.groupBy(by, "length_days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ended")).alias("n_ended")
    )
    rising = Window.partitionBy(by).orderBy("length_days")
    at_risk = F.sum("n").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(
        rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    table = lengths.withColumn("n_at_risk", at_risk).where("n_ended > 0")
    return table.select(by, "length_days", "n_at_risk", "n_ended", survival.alias("survival"))


def configuration_runs(fact: DataFrame) -> DataFrame:
    """Runs of unchanged configuration with vendor, ``length_days`` and ``ended``.

    Placeholder stations are left out, and so are runs that stand on the
    fact's first day: they began at an unknown time before it.
    """
    named = fact.where(F.col(KEY).isNotNull() & ~X.normalized("RBS_NM").eqNullSafe(F.lit(S.PLACEHOLDER_NAME)))
    item = [KEY, "FCT_DT", "CNTRL_HASH"]
    vendors = named.groupBy(*item).agg(F.min("VNDR_NM").alias("VNDR_NM"))
    runs = (
        H.observation_runs(named, rank=False).join(vendors, item)
        .groupBy(KEY, "CNTRL_HASH", "run_first_dt")
        .agg(F.min("VNDR_NM").alias("VNDR_NM"), F.max("FCT_DT").alias("run_last_dt"))
    )
    span = fact.agg(F.min("FCT_DT").alias("fact_first"), F.max("FCT_DT").alias("fact_last"))
    return runs.join(F.broadcast(span), F.col("run_first_dt") > F.col("fact_first")).select(
        "VNDR_NM",
        (X.days_between("run_last_dt", "run_first_dt") + 1).alias("length_days"),
        (F.col("run_last_dt") < F.col("fact_last")).alias("ended"),
    )


def version_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, the share of configurations that last longer than each length at which some ended."""
    return survival_table(configuration_runs(io.read_table(spark, tables_dir, "station_tracking_fact")), "VNDR_NM")

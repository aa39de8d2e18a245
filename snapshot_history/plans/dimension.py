"""Jobs over the station history: rebuild, inspect and query the dimension.

Each public job takes ``(spark, tables_dir)`` (plus optional parameters),
reads the tables it needs from that folder and returns a DataFrame. Jobs that
publish write into a fresh folder under the session's warehouse location.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.operators import history as H
from snapshot_history.plans.loads import Warehouse
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

KEY = "UNQ_ID_SRC_STM"


def read_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_table(spark, tables_dir, "station_tracking_fact")


def read_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.align_dimension(io.read_table(spark, tables_dir, "station_dimension_prev"))


def publish_dimension(
    spark: SparkSession,
    fact: DataFrame,
    wh: Warehouse,
    as_of: _dt.date | str,
    attempt: str | None = None,
) -> DataFrame:
    """Rebuild from ``fact``, merge with the dimension published at ``wh``, and republish it.

    The result is staged before it replaces the dimension it was merged with,
    and published sorted by station key. The number of fact rows left out for
    a NULL station key is recorded next to the dimension. ``attempt`` names
    the run that publishes; if it was stopped after staging, its complete
    staging copy is published without reading the dimension again.
    """
    as_of = X.as_date(as_of)
    staging = wh.staging(f"dimension_{attempt or f'{as_of:%Y%m%d}'}")
    if attempt and io.is_complete(spark, staging):
        dim = spark.read.parquet(staging)
    else:
        stored = io.path_exists(spark, wh.dimension)
        dim = H.build_scd2(fact, as_of, H.align_dimension(spark.read.parquet(wh.dimension)) if stored else None)
    published = io.staged_write(dim, wh.dimension, staging, order_by=[KEY], resume=attempt is not None)
    excluded = fact.where(F.col(KEY).isNull()).agg(F.count(F.lit(1)).alias("excluded_null_key_rows"))
    io.write_table(excluded.withColumn("as_of", F.lit(as_of)), f"{wh.root}/dimension_audit/{as_of:%Y%m%d}")
    return H.align_dimension(published)


def rebuild_station_dimension(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-02") -> DataFrame:
    """Rebuild the type-2 station dimension from the whole tracking fact.

    Versions split on a fingerprint change or a missed day; a station that
    stopped reporting before ``as_of`` has no active version. NULLs are filled
    from the previously published version with the same key.
    """
    wh = Warehouse(io.new_run_folder(spark, "rebuild_station_dimension"))
    io.write_table(read_dimension(spark, tables_dir), wh.dimension)
    return publish_dimension(spark, read_fact(spark, tables_dir), wh, as_of)


def change_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct station observation, whether it starts a new version."""
    return H.flag_changes(read_fact(spark, tables_dir))


def run_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each station's runs of unchanged, gap-free observations."""
    return H.number_runs(read_fact(spark, tables_dir))


def station_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's runs with first and last day seen, without validity rules."""
    return H.collapse_runs(read_fact(spark, tables_dir)).select(
        KEY, "run", "CNTRL_HASH", "first_dt", "last_dt", "last_fct_dt_key", "n_days"
    )


def expand_versions(dim: DataFrame, upper: F.Column | None = None) -> DataFrame:
    """One row per version and day from ``EFF_DT`` to its last day seen (optionally capped).

    A version whose last day seen is before its start covers no day.
    """
    last = X.key_to_date("LAST_FCT_DT_KEY")
    if upper is not None:
        last = F.least(last, upper)
    days = F.when(last >= F.col("EFF_DT"), F.sequence(F.col("EFF_DT"), last))
    return dim.select("*", F.explode(days).alias("day"))


def expand_versions_to_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published version expanded to one row per day it covers, up to its last day seen."""
    return expand_versions(read_dimension(spark, tables_dir)).select("RBS_KEY", KEY, "day")


def dimension_diff(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-02") -> DataFrame:
    """How a rebuild changes the published dimension: new, dropped and changed version keys.

    A key present on both sides has changed when the rows under it differ in
    any column but the two run stamps, compared as a multiset (NULL equal to
    NULL): equal rows are counted on both sides, never gathered.
    """
    previous = read_dimension(spark, tables_dir)
    rebuilt = H.build_scd2(read_fact(spark, tables_dir), as_of, previous)
    compared = [c for c in S.DIMENSION_COLUMNS if c not in ("PPN_DT", "LAST_UDT_DT", "RBS_KEY")]

    def side(df: DataFrame, old: int, new: int) -> DataFrame:
        return df.select("RBS_KEY", *compared, F.lit(old).alias("old"), F.lit(new).alias("new"))

    equal_rows = (
        side(previous, 1, 0)
        .unionByName(side(rebuilt, 0, 1))
        .groupBy("RBS_KEY", *compared)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    status = (
        F.when(F.col("n_rows_old") == 0, F.lit("new"))
        .when(F.col("n_rows_new") == 0, F.lit("dropped"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return (
        equal_rows.groupBy("RBS_KEY")
        .agg(
            F.sum("old").alias("n_rows_old"),
            F.sum("new").alias("n_rows_new"),
            F.max(F.col("old") != F.col("new")).alias("differs"),
        )
        .select("RBS_KEY", status.alias("status"), "n_rows_old", "n_rows_new")
        .where(F.col("status").isNotNull())
    )


def count_overlaps(dim: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: versions, active versions and pairs of versions sharing a day.

    Pairs are counted with a sweep over start and end events instead of a
    self-join: a version overlaps every earlier-starting version that has not
    ended before it starts. Events are first counted per key and day, so the
    sweep's window holds at most two rows per calendar day of a key, however
    many versions start that day.
    """
    valid = dim.where(F.col(key).isNotNull())
    counts = valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(F.col("ACTV_F") == "Y", 1)).alias("n_active"),
    )
    spans = valid.where(F.col("END_DT") >= F.col("EFF_DT"))
    events = (
        spans.select(key, F.col("EFF_DT").alias("at"), F.lit(1).alias("kind"))
        .unionByName(spans.select(key, F.date_add("END_DT", 1).alias("at"), F.lit(0).alias("kind")))
        .groupBy(key, "at", "kind")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(key).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumns(
        {
            "started_before": F.coalesce(F.sum(F.when(F.col("kind") == 1, F.col("c"))).over(w), F.lit(0)),
            "ended_by": F.coalesce(F.sum(F.when(F.col("kind") == 0, F.col("c"))).over(w), F.lit(0)),
        }
    ).where(F.col("kind") == 1)
    # Starts on one day overlap the versions still open and each other.
    pairs = F.col("c") * (F.col("started_before") - F.col("ended_by")) + F.col("c") * (F.col("c") - 1) / 2
    overlaps = swept.groupBy(key).agg(F.sum(pairs).cast(T.LongType()).alias("n_overlaps"))
    return counts.join(overlaps, key, "left").select(
        key,
        F.col("n_versions").cast(T.LongType()),
        F.col("n_active").cast(T.LongType()),
        F.coalesce("n_overlaps", F.lit(0)).cast(T.LongType()).alias("n_overlaps"),
    )


def version_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with overlapping versions or more than one active version."""
    counts = count_overlaps(read_dimension(spark, tables_dir))
    return counts.where((F.col("n_active") > 1) | (F.col("n_overlaps") > 0))


def chain_versions(dim: DataFrame, key: str = KEY, carry: list[str] | None = None) -> DataFrame:
    """Number each key's versions by (EFF_DT, RBS_KEY, CNTRL_HASH) and link each to its neighbours.

    Two levels, so a key with very many versions is never one window group:
    versions are ranked within their key and start day, and one summary row
    per key and start day (version count, first and last version) is linked
    to the neighbouring start days with a window over days.
    """
    carry = carry or []
    rows = dim.where(F.col(key).isNotNull()).select(key, "EFF_DT", "RBS_KEY", "CNTRL_HASH", "END_DT", *carry)
    order = ["RBS_KEY", "CNTRL_HASH", "END_DT"]
    days = rows.groupBy(key, "EFF_DT").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*order)).alias("first_v"),
        F.max(F.struct(*order)).alias("last_v"),
    )
    by_day = Window.partitionBy(key).orderBy("EFF_DT")
    days = days.withColumns(
        {
            "offset": F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
            "prev_last": F.lag("last_v").over(by_day),
            "next_first": F.lead("first_v").over(by_day),
        }
    )
    segment = F.struct("RBS_KEY", F.substring("CNTRL_HASH", 1, 2))
    linked = H.rank_in_segments(rows, [key, "EFF_DT"], order, segment).join(days, [key, "EFF_DT"])
    first, last = F.col("k") == 0, F.col("k") == F.col("n") - 1
    prev_end = F.when(first, F.col("prev_last.END_DT")).otherwise(F.col("before.END_DT"))
    return linked.select(
        key,
        (F.coalesce(F.col("offset"), F.lit(0)) + F.col("k") + 1).cast(T.IntegerType()).alias("version_no"),
        "RBS_KEY",
        F.when(first, F.col("prev_last.RBS_KEY")).otherwise(F.col("before.RBS_KEY")).alias("prev_rbs_key"),
        F.when(last, F.col("next_first.RBS_KEY")).otherwise(F.col("after.RBS_KEY")).alias("next_rbs_key"),
        X.days_between("EFF_DT", prev_end).cast(T.IntegerType()).alias("days_since_prev"),
        *carry,
    )


def version_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published version linked to the station's previous and next version."""
    return chain_versions(read_dimension(spark, tables_dir))


def dimension_fact_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days that only the published dimension, or only the fact, holds."""
    dim = read_dimension(spark, tables_dir)
    fact = read_fact(spark, tables_dir)
    cutoff = dim.agg(F.max("PPN_DT").alias("cutoff"))
    claimed = expand_versions(dim.where(F.col(KEY).isNotNull())).select(KEY, "day").distinct()
    seen = (
        fact.where(F.col(KEY).isNotNull())
        .crossJoin(F.broadcast(cutoff))
        .where(F.col("FCT_DT") <= F.col("cutoff"))
        .select(KEY, F.col("FCT_DT").alias("day"))
        .distinct()
    )
    both = claimed.withColumn("in_dim", F.lit(True)).join(
        seen.withColumn("in_fact", F.lit(True)), [KEY, "day"], "full"
    )
    issue = (
        F.when(F.col("in_dim").isNull(), F.lit("missing_in_dimension"))
        .when(F.col("in_fact").isNull(), F.lit("extra_in_dimension"))
    )
    return both.select(KEY, "day", issue.alias("issue")).where(F.col("issue").isNotNull())


def state_as_of(dim: DataFrame, on_date: _dt.date | str, columns: list[str]) -> DataFrame:
    """Each key's version valid on ``on_date`` (latest start, then greatest version key)."""
    on = X.as_date(on_date)
    valid = dim.where(
        F.col(KEY).isNotNull() & (F.col("EFF_DT") <= F.lit(on)) & (F.col("END_DT") >= F.lit(on))
    )
    picked = valid.groupBy(KEY).agg(
        F.max(F.struct("EFF_DT", "RBS_KEY", *[c for c in columns if c not in ("EFF_DT", "RBS_KEY")])).alias("v")
    )
    return picked.select(KEY, *[F.col(f"v.{c}").alias(c) for c in columns])


def station_state_as_of(spark: SparkSession, tables_dir: str, on_date: str = "2024-01-15") -> DataFrame:
    """Point-in-time lookup: each station's published version on ``on_date``."""
    cols = ["RBS_KEY", "EFF_DT", "END_DT", "ACTV_F", "TCHNLGY_CD", "FUNC_ST_NM", "CNTLR_KEY"]
    return state_as_of(read_dimension(spark, tables_dir), on_date, cols)


def attach_version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each distinct fact row with the published version covering its day (as-of join).

    Rows are distinct over all fact columns, so two rows of one station and
    day that differ only outside the fingerprint (a late load's PPN_DT) are
    tagged once each.

    Versions are expanded to the days the fact spans, so the join is an
    equi-join on (station, day) rather than a range join that would pair
    every row with every version of its station.
    """
    fact = read_fact(spark, tables_dir)
    dim = read_dimension(spark, tables_dir).where(F.col(KEY).isNotNull())
    rows = fact.where(F.col(KEY).isNotNull()).distinct().select("FCT_DT", KEY, "CNTRL_HASH")
    bounds = fact.agg(F.min("FCT_DT").alias("lo"), F.max("FCT_DT").alias("hi"))
    covered = dim.crossJoin(F.broadcast(bounds)).select(
        KEY, "RBS_KEY", "CNTRL_HASH", "EFF_DT",
        F.greatest("EFF_DT", "lo").alias("from_day"),
        F.least("END_DT", "hi").alias("to_day"),
    )
    days = covered.select(
        KEY, "RBS_KEY", "CNTRL_HASH", "EFF_DT",
        F.explode(F.when(F.col("to_day") >= F.col("from_day"), F.sequence("from_day", "to_day"))).alias("FCT_DT"),
    )
    best = days.groupBy(KEY, "FCT_DT").agg(
        F.max(F.struct("EFF_DT", "RBS_KEY", F.col("CNTRL_HASH").alias("version_hash"))).alias("v")
    )
    tagged = rows.join(best, [KEY, "FCT_DT"], "left")
    return tagged.select(
        "FCT_DT",
        KEY,
        "CNTRL_HASH",
        F.col("v.RBS_KEY").alias("version_key"),
        F.coalesce(F.col("v.version_hash") == F.col("CNTRL_HASH"), F.lit(False)).alias("hash_matches"),
    )


def country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active published versions rolled up by region, country and technology, with subtotals."""
    dim = read_dimension(spark, tables_dir).where(F.col("ACTV_F") == "Y")
    countries = io.read_table(spark, tables_dir, "country_reference").select("CNTRY_KEY", "CNTRY_CD", "RGN_NM")
    from snapshot_history.operators.lookups import bounded_broadcast

    joined = dim.select("CNTRY_KEY", "TCHNLGY_CD").join(bounded_broadcast(countries), "CNTRY_KEY", "left")
    rolled = joined.rollup("RGN_NM", "CNTRY_CD", "TCHNLGY_CD").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_versions"),
        (F.grouping("RGN_NM") + F.grouping("CNTRY_CD") + F.grouping("TCHNLGY_CD")).cast(T.IntegerType()).alias("level"),
    )
    return rolled.select("level", "RGN_NM", "CNTRY_CD", "TCHNLGY_CD", "n_versions")


def incremental_dimension(spark: SparkSession, fact: DataFrame, root: str) -> DataFrame:
    """Build the dimension one fact day at a time, each day with ``as_of`` = that day.

    Each step writes one folder holding the versions that closed that day and
    the versions now active; the next step reads only the active part.
    Closed versions never change again. The list of days is the only thing
    brought to the driver.
    """
    days = [
        r[0]
        for r in fact.select("FCT_DT").where(F.col("FCT_DT").isNotNull()).distinct().orderBy("FCT_DT").collect()
    ]
    active = spark.createDataFrame([], S.DIMENSION_SCHEMA)
    steps = f"{root}/steps"
    for day in days:
        step = H.advance_versions(active, fact.where(F.col("FCT_DT") == F.lit(day)), day)
        io.write_partitioned(
            step.withColumn("step_day", F.lit(f"{day:%Y%m%d}")), steps, ["step_day", "state"], together=True
        )
        active = spark.read.schema(S.DIMENSION_SCHEMA).parquet(f"{steps}/step_day={day:%Y%m%d}/state=active")
    if not days:
        return active
    closed_all = (
        spark.read.parquet(steps).where(F.col("state") == "closed").select(*S.DIMENSION_COLUMNS)
    )
    return H.restamp(H.align_dimension(closed_all.unionByName(active)), days[-1])


def incremental_dimension_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension maintained day by day from the fact's first day to its last."""
    root = io.new_run_folder(spark, "incremental_dimension_update")
    return incremental_dimension(spark, read_fact(spark, tables_dir), root)


def renamed_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published versions chained per physical station, across renames.

    Station keys that share a station code or numeric analytics key within a
    country form one group (as ``station_identity_groups`` finds them); a
    station in no group is its own. Each group's versions are numbered by
    start day and linked to their neighbours, whichever name they carry.
    """
    from snapshot_history.plans.reports import station_identity_groups

    groups = station_identity_groups(spark, tables_dir).select(KEY, "group_key")
    dim = read_dimension(spark, tables_dir).where(F.col(KEY).isNotNull())
    keyed = dim.join(groups, KEY, "left").withColumn("group_key", F.coalesce("group_key", KEY))
    chained = chain_versions(keyed, "group_key", carry=[KEY])
    return chained.select(
        "group_key", "version_no", KEY, "RBS_KEY", "prev_rbs_key", "next_rbs_key", "days_since_prev"
    )

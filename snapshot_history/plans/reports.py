"""Reports over the tracking fact: inventory counts, lifecycles, changes and quality.

Every report ignores rows without a station key and counts repeated rows once.
They are built from aggregations with map-side partial aggregation, and from
windows whose groups are one station's days (bounded by the calendar), so a
station key shared by a large share of rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.operators import history as H
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

KEY = "UNQ_ID_SRC_STM"


def fact_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct fact rows with a station key, over ``columns`` (default: all)."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    rows = fact.where(F.col(KEY).isNotNull())
    if columns:
        rows = rows.select(*columns)
    return rows.distinct()


def _last_day(fact: DataFrame) -> DataFrame:
    """One row, one column ``last_day``: the fact's greatest day."""
    return fact.agg(F.max("FCT_DT").alias("last_day"))


def station_lifecycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station: first and last report, days reported, versions and latest state."""
    rows = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "FCT_DT", "CNTRL_HASH", "TCHNLGY_CD", "FUNC_ST_NM"])
    days = rows.select(KEY, "FCT_DT").distinct().groupBy(KEY).agg(
        F.count(F.lit(1)).alias("days_reported")
    )
    summary = rows.groupBy(KEY).agg(
        F.min("CNTRY_CD").alias("CNTRY_CD"),
        F.min("FCT_DT").alias("first_seen"),
        F.max("FCT_DT").alias("last_seen"),
        F.max(F.struct("FCT_DT", "CNTRL_HASH", "TCHNLGY_CD", "FUNC_ST_NM")).alias("latest"),
    )
    versions = (
        H.collapse_runs(rows).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return summary.join(days, KEY).join(versions, KEY).select(
        KEY,
        "CNTRY_CD",
        "first_seen",
        "last_seen",
        F.col("days_reported").cast(T.LongType()),
        F.col("n_versions").cast(T.LongType()),
        F.col("latest.TCHNLGY_CD").alias("latest_tech"),
        F.col("latest.FUNC_ST_NM").alias("latest_status"),
    )


def decommissioned_still_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reported on the latest day although decommissioned or past retirement."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    last = _last_day(fact)
    on_last = (
        fact.where(F.col(KEY).isNotNull())
        .join(F.broadcast(last), F.col("FCT_DT") == F.col("last_day"))
        .select(KEY, "FUNC_ST_NM", "RBS_RETM_DT", "last_day")
    )
    reasons = F.array(
        F.when(X.normalized("FUNC_ST_NM") == "DECOMMISSIONED", F.lit("decommissioned")),
        F.when(F.col("RBS_RETM_DT") <= F.col("last_day"), F.lit("retired")),
    )
    flagged = on_last.select(KEY, "RBS_RETM_DT", F.explode(reasons).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return flagged.groupBy(KEY, "reason").agg(F.min("RBS_RETM_DT").alias("retirement_date"))


def _value_changes(rows: DataFrame, column: str, from_name: str, to_name: str) -> DataFrame:
    """Days on which a station's single daily value of ``column`` differs from its previous day's.

    Station-days with more than one distinct value are skipped; NULL is a
    value like any other; missed days are stepped over.
    """
    per_day = (
        rows.select(KEY, "FCT_DT", F.struct(F.col(column).alias("v")).alias("sv"))
        .distinct()
        .groupBy(KEY, "FCT_DT")
        .agg(F.count(F.lit(1)).alias("n"), F.min("sv").alias("sv"))
        .where(F.col("n") == 1)
    )
    w = Window.partitionBy(KEY).orderBy("FCT_DT")
    linked = per_day.withColumn("prev", F.lag("sv").over(w))
    return linked.where(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("sv"))).select(
        KEY,
        F.col("FCT_DT").alias("change_dt"),
        F.col("prev.v").alias(from_name),
        F.col("sv.v").alias(to_name),
    )


def controller_rehoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each move of a station to another controller."""
    rows = fact_rows(spark, tables_dir, [KEY, "FCT_DT", "CNTLR_KEY"])
    return _value_changes(rows, "CNTLR_KEY", "from_controller", "to_controller")


def technology_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's technology changes, with the day each was first seen."""
    rows = fact_rows(spark, tables_dir, [KEY, "FCT_DT", "TCHNLGY_CD"])
    return _value_changes(rows, "TCHNLGY_CD", "from_tech", "to_tech")


def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with missing, zero, impossible or moving coordinates."""
    rows = fact_rows(spark, tables_dir)
    ltt, lgt = F.col("LTT"), F.col("LGT")
    per_station = rows.groupBy(KEY).agg(
        F.count(F.when(ltt.isNull() | lgt.isNull(), 1)).alias("missing"),
        F.count(F.when((ltt == 0) & (lgt == 0), 1)).alias("zero"),
        F.count(F.when((F.abs(ltt) > 90) | (F.abs(lgt) > 180), 1)).alias("out_of_range"),
        F.count(F.lit(1)).alias("all_rows"),
    )
    pairs = (
        rows.where(ltt.isNotNull() & lgt.isNotNull())
        .select(KEY, "LTT", "LGT")
        .distinct()
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    joined = per_station.join(pairs, KEY, "left")
    issues = F.array(
        F.when(F.col("missing") > 0, F.struct(F.lit("missing").alias("issue"), F.col("missing").alias("n_rows"))),
        F.when(F.col("zero") > 0, F.struct(F.lit("zero").alias("issue"), F.col("zero").alias("n_rows"))),
        F.when(
            F.col("out_of_range") > 0,
            F.struct(F.lit("out_of_range").alias("issue"), F.col("out_of_range").alias("n_rows")),
        ),
        F.when(F.col("n_pairs") >= 2, F.struct(F.lit("moved").alias("issue"), F.col("all_rows").alias("n_rows"))),
    )
    exploded = joined.select(KEY, F.explode(issues).alias("i")).where(F.col("i").isNotNull())
    return exploded.select(KEY, F.col("i.issue").alias("issue"), F.col("i.n_rows").cast(T.LongType()).alias("n_rows"))


def site_colocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites shared by two or more stations of the same country."""
    rows = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "SITE_ID"]).where(F.col("SITE_ID").isNotNull())
    counts = rows.groupBy("CNTRY_CD", "SITE_ID").agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_stations"))
    return counts.where(F.col("n_stations") >= 2)


def inventory_counts(rows: DataFrame) -> DataFrame:
    """Stations and distinct rows per day, country and technology, from distinct fact rows."""
    per_station = rows.groupBy("FCT_DT", "CNTRY_CD", "TCHNLGY_CD", KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_station.groupBy("FCT_DT", "CNTRY_CD", "TCHNLGY_CD").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_stations"),
        F.sum("n").cast(T.LongType()).alias("n_rows"),
    )


def daily_inventory_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting stations and rows per day, country and technology."""
    return inventory_counts(fact_rows(spark, tables_dir))


def _station_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "FCT_DT"])
    return days.groupBy(KEY).agg(
        F.min("CNTRY_CD").alias("CNTRY_CD"),
        F.min("FCT_DT").alias("first_seen"),
        F.max("FCT_DT").alias("last_seen"),
        F.count_distinct("FCT_DT").alias("days_reported"),
    )


def stale_stations(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-02") -> DataFrame:
    """Stations whose last report is before ``as_of``, with the days since."""
    on = X.as_date(as_of)
    spans = _station_spans(spark, tables_dir)
    return spans.where(F.col("last_seen") < F.lit(on)).select(
        KEY,
        "CNTRY_CD",
        "last_seen",
        X.days_between(F.lit(on), "last_seen").cast(T.IntegerType()).alias("days_silent"),
    )


def new_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations seen for the first time, per day and country."""
    spans = _station_spans(spark, tables_dir)
    return spans.groupBy("first_seen", "CNTRY_CD").agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_new"))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of missed days between two reports of a station."""
    days = fact_rows(spark, tables_dir, [KEY, "FCT_DT"])
    w = Window.partitionBy(KEY).orderBy("FCT_DT")
    linked = days.withColumn("prev", F.lag("FCT_DT").over(w))
    gaps = linked.where(X.days_between("FCT_DT", "prev") > 1)
    return gaps.select(
        KEY,
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("FCT_DT", 1).alias("gap_end"),
        (X.days_between("FCT_DT", "prev") - 1).cast(T.IntegerType()).alias("gap_days"),
    )


def station_uptime_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of days each station reported between its first and last report."""
    spans = _station_spans(spark, tables_dir)
    span_days = (X.days_between("last_seen", "first_seen") + 1).cast(T.IntegerType())
    return spans.select(
        KEY,
        "first_seen",
        "last_seen",
        F.col("days_reported").cast(T.LongType()),
        span_days.alias("span_days"),
        (F.col("days_reported") / span_days).cast(T.DoubleType()).alias("ratio"),
    )


def daily_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day counts of stations added, dropped and changed, per country.

    A station changed when its set of fingerprints differs from the day
    before. Sets are compared by a full outer join of (station, day,
    fingerprint) against the previous day's, never by collecting them.
    """
    items = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "FCT_DT", "CNTRL_HASH"])
    today = items.withColumn("t", F.lit(True))
    before = items.select(
        KEY, "CNTRY_CD", F.date_add("FCT_DT", 1).alias("FCT_DT"), "CNTRL_HASH", F.lit(True).alias("y")
    )
    paired = today.join(before, [KEY, "CNTRY_CD", "FCT_DT", "CNTRL_HASH"], "full")
    per_station = paired.groupBy(KEY, "CNTRY_CD", "FCT_DT").agg(
        F.max(F.col("t").isNotNull()).alias("on_day"),
        F.max(F.col("y").isNotNull()).alias("on_prev"),
        F.max(F.col("t").isNull() | F.col("y").isNull()).alias("differs"),
    )
    days = items.select("FCT_DT").distinct()
    first_day = items.agg(F.min("FCT_DT").alias("first_day"))
    eligible = days.crossJoin(F.broadcast(first_day)).where(F.col("FCT_DT") > F.col("first_day")).select("FCT_DT")
    scoped = per_station.join(eligible, "FCT_DT", "left_semi")
    return scoped.groupBy("FCT_DT", "CNTRY_CD").agg(
        F.count(F.when(F.col("on_day") & ~F.col("on_prev"), 1)).cast(T.LongType()).alias("n_added"),
        F.count(F.when(~F.col("on_day") & F.col("on_prev"), 1)).cast(T.LongType()).alias("n_removed"),
        F.count(F.when(F.col("on_day") & F.col("on_prev") & F.col("differs"), 1)).cast(T.LongType()).alias("n_changed"),
    )


def station_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each station spent in each functional status."""
    rows = fact_rows(spark, tables_dir, [KEY, "FUNC_ST_NM", "FCT_DT"])
    return rows.groupBy(KEY, "FUNC_ST_NM").agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_days"))


def monthly_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting stations and station-days per month, country and vendor."""
    rows = fact_rows(spark, tables_dir, [KEY, "FCT_DT", "CNTRY_CD", "VNDR_NM"])
    keyed = rows.select(
        F.date_format("FCT_DT", "yyyy-MM").alias("month"), "CNTRY_CD", "VNDR_NM", KEY, "FCT_DT"
    ).distinct()
    per_station = keyed.groupBy("month", "CNTRY_CD", "VNDR_NM", KEY).agg(F.count(F.lit(1)).alias("days"))
    return per_station.groupBy("month", "CNTRY_CD", "VNDR_NM").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_stations"),
        F.sum("days").cast(T.LongType()).alias("station_days"),
    )


TECHNOLOGIES = ["2G", "3G", "4G", "5G"]


def vendor_technology_pivot(spark: SparkSession, tables_dir: str, day: str = "2024-01-31") -> DataFrame:
    """Stations per vendor and technology on one day, as one column per technology."""
    rows = fact_rows(spark, tables_dir, [KEY, "FCT_DT", "VNDR_NM", "TCHNLGY_CD"]).where(
        F.col("FCT_DT") == F.lit(X.as_date(day))
    )
    bucket = F.when(F.col("TCHNLGY_CD").isin(TECHNOLOGIES), F.col("TCHNLGY_CD")).otherwise(F.lit("other"))
    buckets = rows.select("VNDR_NM", KEY, bucket.alias("tech")).distinct()
    pivoted = buckets.groupBy("VNDR_NM").pivot("tech", TECHNOLOGIES + ["other"]).count()
    return pivoted.select(
        "VNDR_NM",
        *[
            F.coalesce(F.col(t), F.lit(0)).cast(T.LongType()).alias(f"n_{t.lower()}")
            for t in TECHNOLOGIES + ["other"]
        ],
    )


def version_churn_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stations with the most versions (runs) in the fact."""
    runs = H.collapse_runs(fact_rows(spark, tables_dir, [KEY, "FCT_DT", "CNTRL_HASH"]))
    counts = runs.groupBy(KEY).agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_versions"))
    top = counts.orderBy(F.col("n_versions").desc(), F.col(KEY).asc()).limit(k)
    w = Window.orderBy(F.col("n_versions").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast(T.IntegerType()).alias("rank"), KEY, "n_versions")


def energy_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations by electrical energy source per country on the latest day."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    on_last = (
        fact.where(F.col(KEY).isNotNull())
        .join(F.broadcast(_last_day(fact)), F.col("FCT_DT") == F.col("last_day"))
        .select("CNTRY_CD", X.normalized("ELC_ENG_SRC_NM").alias("energy_source"), KEY)
        .distinct()
    )
    return on_last.groupBy("CNTRY_CD", "energy_source").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_stations")
    )


def approx_distinct_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per day and country (HyperLogLog++, 1% error)."""
    rows = fact_rows(spark, tables_dir, [KEY, "FCT_DT", "CNTRY_CD"])
    return rows.groupBy("FCT_DT", "CNTRY_CD").agg(
        F.approx_count_distinct(KEY, rsd=0.01).cast(T.DoubleType()).alias("n_stations_approx")
    )


def approx_altitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of station altitude per country."""
    rows = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "MAMSL"]).where(F.col("MAMSL").isNotNull())
    q = rows.groupBy("CNTRY_CD").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_values"),
        F.percentile_approx("MAMSL", [0.5, 0.9, 0.99], 10_000).alias("q"),
    )
    return q.select(
        "CNTRY_CD",
        "n_values",
        F.col("q")[0].cast(T.FloatType()).alias("p50"),
        F.col("q")[1].cast(T.FloatType()).alias("p90"),
        F.col("q")[2].cast(T.FloatType()).alias("p99"),
    )


def bernoulli_pick(key: Column, fraction: float, seed: int) -> Column:
    """True with probability ``fraction``, decided by a seeded hash of ``key``.

    The same key and seed always give the same answer, so a rerun draws the
    same sample regardless of partitioning.
    """
    positive = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    unit = positive.cast(T.DoubleType()) / F.lit(float(2**63))
    return unit < F.lit(fraction)


def audit_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A random sample of stations for field audit, with each chosen station's latest row."""
    rows = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "FCT_DT", "CNTRL_HASH", "TCHNLGY_CD", "FUNC_ST_NM"])
    chosen = rows.where(bernoulli_pick(F.col(KEY), fraction, seed))
    latest = chosen.groupBy(KEY).agg(
        F.min("CNTRY_CD").alias("CNTRY_CD"),
        F.max(F.struct("FCT_DT", "CNTRL_HASH", "TCHNLGY_CD", "FUNC_ST_NM")).alias("latest"),
    )
    return latest.select(
        KEY, "CNTRY_CD", F.col("latest.TCHNLGY_CD").alias("TCHNLGY_CD"), F.col("latest.FUNC_ST_NM").alias("FUNC_ST_NM")
    )


#: Runs of a station that are linked in one window group.
LINKED_RUNS = 64


def station_runs_with_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each run's first row with the given attribute columns, plus the previous run's values.

    A station's runs are linked in groups of ``LINKED_RUNS`` rather than with a
    window over its whole history. The last run of a group is also sent to the
    next group, so each run is shuffled about once.
    """
    runs = H.run_starts(rows, columns).select(KEY, "run", F.col("FCT_DT").alias("change_dt"), "attrs")
    own = F.floor(F.col("run") / LINKED_RUNS)
    following = F.floor((F.col("run") + 1) / LINKED_RUNS)
    sent = runs.withColumn("part", F.explode(F.array_distinct(F.array(own, following))))
    by_run = Window.partitionBy(KEY, "part").orderBy("run")
    previous = F.when(F.lag("run").over(by_run) == F.col("run") - 1, F.lag("attrs").over(by_run))
    return sent.withColumn("prev_attrs", previous).where(F.col("part") == own).drop("part")


def attribute_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new version, the attributes that changed against the previous version."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    return attribute_changes(fact).drop("CNTRY_CD")


def attribute_changes(fact: DataFrame) -> DataFrame:
    """Run-to-run attribute differences as (station, run, change_dt, column_name, old_value, new_value)."""
    carry = ["CNTRY_KEY", "BTCH_KEY", "SRC_STM_KEY"] + S.HASH_COLUMNS + ["CNTRY_CD"]
    runs = station_runs_with_values(fact, carry).where(F.col("prev_attrs").isNotNull())
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                X.render_text(F.col(f"prev_attrs.{c}")).alias("old_value"),
                X.render_text(F.col(f"attrs.{c}")).alias("new_value"),
                (~F.col(f"prev_attrs.{c}").eqNullSafe(F.col(f"attrs.{c}"))).alias("differs"),
            )
            for c in S.HASH_COLUMNS
        ]
    )
    exploded = runs.select(KEY, "run", "change_dt", F.col("attrs.CNTRY_CD").alias("CNTRY_CD"), F.explode(pairs).alias("p"))
    return exploded.where(F.col("p.differs")).select(
        KEY, "run", "change_dt", "p.column_name", "p.old_value", "p.new_value", "CNTRY_CD"
    )


def attribute_change_count_table(changes: DataFrame) -> DataFrame:
    """Changes per country, month and attribute, with the stations involved."""
    keyed = changes.select(
        "CNTRY_CD", F.date_format("change_dt", "yyyy-MM").alias("month"), "column_name", KEY
    )
    per_station = keyed.groupBy("CNTRY_CD", "month", "column_name", KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_station.groupBy("CNTRY_CD", "month", "column_name").agg(
        F.sum("n").cast(T.LongType()).alias("n_changes"),
        F.count(F.lit(1)).cast(T.LongType()).alias("n_stations"),
    )


def attribute_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes per country, month and attribute."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    return attribute_change_count_table(attribute_changes(fact))


def station_identity_links(fact: DataFrame) -> DataFrame:
    """(station, token) pairs: stations of one country sharing a station code or a numeric analytics key.

    Rows named with the placeholder (or with no name) are left out. Every station also gets
    a token of its own, so a station without shared codes is a group of one.
    """
    stations = fact.where(F.col(KEY).isNotNull() & (X.normalized("RBS_NM") != F.lit(S.PLACEHOLDER_NAME)))
    by_code = stations.where(F.col("RBS_CD").isNotNull()).select(
        KEY, X.composite_key(F.lit("code"), "CNTRY_CD", "RBS_CD", sep="|").alias("token")
    )
    by_key = stations.where(F.col("RBS_ANL_CD").rlike("^[0-9]+$")).select(
        KEY, X.composite_key(F.lit("analytics"), "CNTRY_CD", "RBS_ANL_CD", sep="|").alias("token")
    )
    own = stations.select(KEY, X.composite_key(F.lit("self"), KEY, sep="|").alias("token"))
    return by_code.unionByName(by_key).unionByName(own).distinct()


def station_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station keys that are probably one physical station renamed, grouped by shared codes."""
    from snapshot_history.operators.components import connected_components

    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    return connected_components(station_identity_links(fact), KEY, "token")


def controller_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per controller and day, with the change against the controller's previous day.

    A controller that gains or loses many stations at once points at a
    rehoming wave or a feed problem. ``change`` is NULL on a controller's
    first day; a missed day compares with the last day it had stations.
    """
    rows = fact_rows(spark, tables_dir, [KEY, "CNTRY_CD", "FCT_DT", "CNTLR_KEY"]).where(
        F.col("CNTLR_KEY").isNotNull()
    )
    per_day = rows.groupBy("CNTRY_CD", "CNTLR_KEY", "FCT_DT").agg(
        F.count_distinct(KEY).cast(T.LongType()).alias("n_stations")
    )
    w = Window.partitionBy("CNTRY_CD", "CNTLR_KEY").orderBy("FCT_DT")
    return per_day.withColumn("change", (F.col("n_stations") - F.lag("n_stations").over(w)).cast(T.LongType()))


def version_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long versions last per country, by what ended them.

    Versions are the runs of the fact (a new one on a fingerprint change or a
    missed day). ``ended_by`` is ``change`` when the next run starts the next
    day with another fingerprint, ``gap`` when the station missed days before
    its next run, and ``last`` for a station's latest run. Lengths count the
    days from the run's first to its last day seen.
    """
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    runs = io.computed_once(
        H.run_starts(fact, ["CNTRY_CD"]).select(
            KEY,
            "run",
            F.col("attrs.CNTRY_CD").alias("CNTRY_CD"),
            F.col("FCT_DT").alias("first_dt"),
            F.col("run_last_dt").alias("last_dt"),
        )
    )
    following = runs.select(KEY, (F.col("run") - 1).alias("run"), F.col("first_dt").alias("next_first"))
    linked = runs.join(following, [KEY, "run"], "left")
    ended_by = (
        F.when(F.col("next_first").isNull(), F.lit("last"))
        .when(X.days_between("next_first", "last_dt") > 1, F.lit("gap"))
        .otherwise(F.lit("change"))
    )
    length = (X.days_between("last_dt", "first_dt") + 1).cast(T.LongType())
    return (
        linked.select("CNTRY_CD", ended_by.alias("ended_by"), length.alias("days"))
        .groupBy("CNTRY_CD", "ended_by")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("n_versions"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.avg("days").cast(T.DoubleType()).alias("avg_days"),
        )
    )


def station_rename_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely renames: within each identity group, each station key followed by the next to appear.

    Members of a group (stations sharing a code) are ordered by first report,
    then key. Each member after the first gives one row: the previous member
    (``old_key``) handing over to it (``new_key``), with the old key's last
    report, the new key's first report and the days between them (negative
    when both keys reported at the same time).
    """
    groups = station_identity_groups(spark, tables_dir).where(F.col("group_size") > 1)
    spans = _station_spans(spark, tables_dir).select(KEY, "first_seen", "last_seen")
    members = groups.join(spans, KEY)
    w = Window.partitionBy("group_key").orderBy("first_seen", KEY)
    linked = members.select(
        "group_key",
        F.lag(KEY).over(w).alias("old_key"),
        F.col(KEY).alias("new_key"),
        F.lag("last_seen").over(w).alias("old_last_seen"),
        F.col("first_seen").alias("new_first_seen"),
    )
    return linked.where(F.col("old_key").isNotNull()).withColumn(
        "gap_days", X.days_between("new_first_seen", "old_last_seen").cast(T.IntegerType())
    )


def station_uptime_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of days each station reported, per calendar month of its reporting span.

    The span runs from the station's first to its last report; each month it
    touches gets a row, also a month with no report at all (a whole-month
    outage), so chronic gaps and one-off outages can be told apart.
    """
    spans = _station_spans(spark, tables_dir)
    month_start = F.explode(
        F.sequence(F.trunc("first_seen", "month"), F.trunc("last_seen", "month"), F.expr("INTERVAL 1 MONTH"))
    )
    months = spans.select(KEY, "CNTRY_CD", "first_seen", "last_seen", month_start.alias("month_start"))
    expected = (
        X.days_between(F.least(F.last_day("month_start"), F.col("last_seen")), F.greatest("month_start", "first_seen"))
        + 1
    )
    reported = (
        fact_rows(spark, tables_dir, [KEY, "FCT_DT"])
        .groupBy(KEY, F.trunc("FCT_DT", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("days_reported"))
    )
    joined = months.join(reported, [KEY, "month_start"], "left")
    days = F.coalesce(F.col("days_reported"), F.lit(0)).cast(T.LongType())
    return joined.select(
        KEY,
        "CNTRY_CD",
        F.date_format("month_start", "yyyy-MM").alias("month"),
        days.alias("days_reported"),
        expected.cast(T.IntegerType()).alias("span_days"),
        (days / expected).cast(T.DoubleType()).alias("ratio"),
    )

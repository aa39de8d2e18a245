"""Which versions earlier rebuilds published, so that version keys in old reports can be traced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_history.functions import expressions as X
from snapshot_history.sources import io

KEY = "UNQ_ID_SRC_STM"
RUN = [KEY, "CNTRL_HASH"]


def _known_items(fact: DataFrame) -> DataFrame:
    """Distinct observations with the load day from which each is known.

    ``lower_known`` and ``higher_known`` are the first load days of the same
    station-day's observations with a smaller and a greater fingerprint. They
    are found among fingerprint prefixes first and then within one, so a busy
    station-day is split over many groups.
    """
    items = (
        fact.where(F.col(KEY).isNotNull()).groupBy(KEY, "FCT_DT", "CNTRL_HASH").agg(F.min("PPN_DT").alias("known"))
        .withColumn("prefix", F.substring("CNTRL_HASH", 1, 2))
    )

    def least(column: str, group: list[str], order: str, start: int, end: int) -> Column:
        return F.min(column).over(Window.partitionBy(*group).orderBy(order).rowsBetween(start, end))

    first, last, day = Window.unboundedPreceding, Window.unboundedFollowing, [KEY, "FCT_DT"]
    prefixes = items.groupBy(*day, "prefix").agg(F.min("known").alias("known")).select(
        *day, "prefix",
        least("known", day, "prefix", first, -1).alias("before"),
        least("known", day, "prefix", 1, last).alias("after"),
    )
    within = [*day, "prefix"]
    return items.join(prefixes, within).select(
        KEY, "FCT_DT", "CNTRL_HASH", "known",
        F.least("before", least("known", within, "CNTRL_HASH", first, -1)).alias("lower_known"),
        F.least("after", least("known", within, "CNTRL_HASH", 1, last)).alias("higher_known"),
    )


def version_history(fact: DataFrame) -> DataFrame:
    """Every version that a rebuild after some load day would hold, and the load days between which it stood.

    An observation starts a version unless it directly follows the same
    fingerprint of the day before. More rows become known with every load:
    from ``joined`` on it has that predecessor, and from ``parted`` on another
    observation stands between the two. So it starts a version before the
    first and after the second, and no state has to be rebuilt.
    """
    items = _known_items(fact)
    previous = items.select(
        KEY, F.date_add("FCT_DT", 1).alias("FCT_DT"), "CNTRL_HASH",
        F.col("known").alias("previous_known"), F.col("higher_known").alias("previous_higher"),
    )
    linked = (
        items.join(previous, [KEY, "FCT_DT", "CNTRL_HASH"], "left")
        .withColumn("joined", F.when(F.col("previous_known").isNotNull(), F.greatest("known", "previous_known")))
        .withColumn("parted", F.least("lower_known", "previous_higher"))
        # Parted before it could join: it always starts a version.
        .withColumn("joined", F.when(F.col("parted").isNull() | (F.col("joined") < F.col("parted")), F.col("joined")))
        .select(*RUN, "FCT_DT", "known", "joined", "parted")
    )
    return _closed_series(fact, linked).unionByName(_open_series(linked)).select(
        KEY, F.col("FCT_DT").alias("EFF_DT"), "CNTRL_HASH", "known_from", "known_to",
        X.version_key(KEY, "FCT_DT").alias("RBS_KEY"), "last_seen",
    )


def _open_series(linked: DataFrame) -> DataFrame:
    """Versions of the whole fact, with the load day since which they stand."""
    starts = F.col("joined").isNull() | F.col("parted").isNotNull()
    since = F.when(F.col("joined").isNull(), F.col("known")).otherwise(F.col("parted"))
    so_far = Window.partitionBy(*RUN).orderBy("FCT_DT").rowsBetween(Window.unboundedPreceding, 0)
    return (
        linked.withColumn("start", F.last(F.when(starts, F.struct("FCT_DT", since.alias("since"))), True).over(so_far))
        .groupBy(*RUN, "start").agg(F.max("FCT_DT").alias("last_seen"))
        .select(*RUN, "start.FCT_DT", F.col("start.since").alias("known_from"),
                F.lit(None).cast("date").alias("known_to"), "last_seen")
    )


def _closed_series(fact: DataFrame, linked: DataFrame) -> DataFrame:
    """Versions that stood until a late row moved their start to an earlier day."""
    by_day = Window.orderBy("PPN_DT")  # one row per load day
    loads = fact.select("PPN_DT").distinct().select(
        F.col("PPN_DT").alias("joined"), F.lag("PPN_DT").over(by_day).alias("known_to")
    )
    closed = linked.where(F.col("known") < F.col("joined")).join(loads, "joined").select(
        *RUN, "FCT_DT", F.col("known").alias("known_from"), "known_to"
    )
    later = linked.where(F.col("joined").isNotNull()).select(*RUN, F.col("FCT_DT").alias("day"), "joined", "parted")
    follows = (
        (F.col("day") > F.col("FCT_DT")) & (F.col("joined") <= F.col("known_to"))
        & (F.col("parted").isNull() | (F.col("parted") > F.col("known_to")))
    )
    version = [*RUN, "FCT_DT"]
    place = F.row_number().over(Window.partitionBy(*version).orderBy("day"))
    followed = (
        closed.join(later, RUN).where(follows).withColumn("place", place)
        .where(X.days_between("day", "FCT_DT") == F.col("place"))
        .groupBy(*version).agg(F.max("day").alias("last_day"))
    )
    return closed.join(followed, version, "left").select(
        *version, "known_from", "known_to", F.coalesce("last_day", "FCT_DT").alias("last_seen")
    )


def version_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that a rebuild after each load day would have published, and how long it stood."""
    return version_history(io.read_table(spark, tables_dir, "station_tracking_fact"))

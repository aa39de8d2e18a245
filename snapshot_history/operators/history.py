"""Version history from daily observations: gaps and islands, then SCD2.

An entity's observations are its distinct (key, date, fingerprint) items,
ordered by date then fingerprint. An item starts a run when its fingerprint
differs from the previous item's, or equals it more than ``max_gap_days``
later. Runs become versions of a type-2 dimension with inclusive
``[EFF_DT, END_DT]`` validity.

Scale: a single window over each entity's whole history would put a hot key
(a placeholder name that many rows share) into one task. Instead the work is
split in two levels:

1. One summary row per entity-day (first and last fingerprint, item count)
   is linked to the entity's neighbouring days with windows: run numbers,
   and the first and last day of the runs that cross day boundaries. These
   groups are bounded by the number of calendar days, not by rows.
2. Items are hash-partitioned by (key, date) and joined to their day's
   summary on that same partitioning, so only the small side moves. When run
   numbers are wanted, items are ranked within their entity-day in segments
   of it (``rank_in_segments``), so a day with very many fingerprints is
   spread over many tasks.

The wide rows of the fact are shuffled once.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.sources import stations as S


@dataclass(frozen=True)
class HistorySpec:
    """Names the entity key, observation date and fingerprint, and the rules."""

    key: str = "UNQ_ID_SRC_STM"
    date: str = "FCT_DT"
    hash: str = "CNTRL_HASH"
    max_gap_days: int = 1
    open_end: _dt.date = S.OPEN_END


STATIONS = HistorySpec()


def day_links(df: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """One row per entity-day with how its first and last items link to neighbouring days.

    Items within a day are ordered by fingerprint, so only a day's first item
    can continue the previous day's last run, and only its last item can be
    continued by the next day. Everything here comes from windows over an
    entity's days (groups bounded by the calendar, never by rows).

    Columns: key, date, ``h_first``, ``h_last``, ``n`` (distinct fingerprints),
    ``prev_date``, ``prev_last``, ``cont`` (first item continues a run),
    ``first_flag`` (0/1 start flag of the first item), ``first_run`` and
    ``last_run`` (run numbers of the first and last item), ``fr_first`` and
    ``fr_last`` (first and last day of the first item's run), ``lr_last``
    (last day of the last item's run), ``entity_first_dt``, ``entity_last_dt``.
    """
    k, d, h = spec.key, spec.date, spec.hash
    gap = F.lit(spec.max_gap_days)
    known = df.where(F.col(k).isNotNull() & F.col(d).isNotNull())
    # Shuffled by day at once: both the repeats and the summaries are found there.
    items = known.select(k, d, h).repartition(k, d).distinct()
    days = items.groupBy(k, d).agg(
        F.min(h).alias("h_first"), F.max(h).alias("h_last"), F.count(F.lit(1)).alias("n")
    )
    by_day = Window.partitionBy(k).orderBy(d)
    whole = Window.partitionBy(k)
    days = days.withColumns(
        {
            "prev_date": F.lag(d).over(by_day),
            "prev_last": F.lag("h_last").over(by_day),
            "next_date": F.lead(d).over(by_day),
            "next_first": F.lead("h_first").over(by_day),
            "entity_first_dt": F.min(d).over(whole),
            "entity_last_dt": F.max(d).over(whole),
        }
    )
    cont = (
        F.col("prev_date").isNotNull()
        & (F.col("h_first") == F.col("prev_last"))
        & (X.days_between(d, "prev_date") <= gap)
    )
    cont_next = (
        F.col("next_date").isNotNull()
        & (F.col("next_first") == F.col("h_last"))
        & (X.days_between("next_date", d) <= gap)
    )
    days = days.withColumns(
        {
            "cont": cont,
            "cont_next": cont_next,
            "first_flag": F.when(F.col("prev_date").isNull() | cont, F.lit(0)).otherwise(F.lit(1)),
        }
    )
    before = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # A day whose last item is not carried over from earlier (several items, or no link back)
    # is where that item's run begins; a day whose first item is not carried on is where it ends.
    resets = (F.col("n") > 1) | ~F.col("cont")
    stops = (F.col("n") > 1) | ~F.col("cont_next")
    days = days.withColumns(
        {
            "last_run": F.sum(F.col("first_flag") + F.col("n") - 1).over(before).cast(T.LongType()),
            "start_of_last": F.max(F.when(resets, F.col(d))).over(before),
            "end_of_first": F.min(F.when(stops, F.col(d))).over(after),
        }
    )
    days = days.withColumns(
        {
            "first_run": F.col("last_run") - F.col("n") + 1,
            "fr_first": F.when(F.col("cont"), F.lag("start_of_last").over(by_day)).otherwise(F.col(d)),
            "fr_last": F.col("end_of_first"),
            "lr_last": F.when(F.col("cont_next"), F.lead("end_of_first").over(by_day)).otherwise(F.col(d)),
        }
    )
    return days.select(
        k, d, "h_first", "h_last", "n", "prev_date", "prev_last", "cont", "first_flag",
        "first_run", "last_run", "fr_first", "fr_last", "lr_last", "entity_first_dt", "entity_last_dt",
    )


def rank_in_segments(rows: DataFrame, group: list[str], order: list[str], segment: Column) -> DataFrame:
    """``rows`` with their rank in ``group`` and their neighbours there, without sorting a whole group in one task.

    ``segment`` cuts a group into parts and must rise with ``order``. Rows are
    ranked within their segment; one summary row per segment tells how many
    rows come before it and which ones stand next to it.

    Adds ``k`` (rank from 0), ``before`` and ``after`` (structs of the
    ``order`` columns of the previous and the next row, NULL at the ends).
    """
    rows = rows.withColumn("__segment", F.struct(segment))
    part = [*group, "__segment"]
    item = F.struct(*order)
    segments = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("__n"), F.min(item).alias("__first"), F.max(item).alias("__last")
    )
    across = Window.partitionBy(*group).orderBy("__segment")
    segments = segments.select(
        *part,
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last").over(across).alias("__before"),
        F.lead("__first").over(across).alias("__after"),
    )
    within = Window.partitionBy(*part).orderBy(*order)
    ranked = rows.withColumns(
        {"k": F.row_number().over(within) - 1, "before": F.lag(item).over(within), "after": F.lead(item).over(within)}
    )
    return ranked.join(segments, part).withColumns(
        {
            "k": F.col("k") + F.col("__offset"),
            "before": F.coalesce("before", "__before"),
            "after": F.coalesce("after", "__after"),
        }
    ).drop("__segment", "__offset", "__before", "__after")


def observation_runs(
    df: DataFrame,
    spec: HistorySpec = STATIONS,
    rank: bool = True,
) -> DataFrame:
    """One row per distinct (key, date, fingerprint) item with its run context.

    Rows with a NULL key are left out. Only these three columns are read, and
    repeated items are reduced before they are shuffled.

    Output columns: key, date, hash, ``is_start``, ``run_first_dt``, ``run_last_dt``,
    ``entity_first_dt``, ``entity_last_dt``; with ``rank`` also ``k`` (rank
    of the fingerprint within its entity-day, from 0), ``prev_hash``,
    ``prev_date``, ``starts_run`` (0/1; 0 on the entity's first item) and
    ``run`` (from 0).
    """
    if not rank:
        return _unranked_runs(df, spec)
    k, d, h = spec.key, spec.date, spec.hash
    items = df.where(F.col(k).isNotNull()).select(k, d, h).distinct()
    items = rank_in_segments(items, [k, d], [h], F.substring(h, 1, 2))
    joined = items.join(day_links(df, spec), [k, d])
    is_first = F.col(h) == F.col("h_first")
    is_last = F.col(h) == F.col("h_last")
    out = joined.withColumns(
        {
            "is_start": ~(is_first & F.col("cont")),
            "run_first_dt": F.when(is_first, F.col("fr_first")).otherwise(F.col(d)),
            "run_last_dt": F.when(is_last, F.col("lr_last")).when(is_first, F.col("fr_last")).otherwise(F.col(d)),
        }
    )
    keep = [k, d, h, "is_start", "run_first_dt", "run_last_dt", "entity_first_dt", "entity_last_dt"]
    first = F.col("k") == 0
    ranked = out.withColumns(
        {
            "prev_hash": F.when(first, F.col("prev_last")).otherwise(F.col(f"before.{h}")),
            "prev_date": F.when(first, F.col("prev_date")).otherwise(F.col(d)),
            "starts_run": F.when(first, F.col("first_flag")).otherwise(F.lit(1)).cast(T.IntegerType()),
            "run": (F.col("first_run") + F.col("k")).cast(T.LongType()),
        }
    )
    return ranked.select(*keep, "k", "prev_hash", "prev_date", "starts_run", "run")


def _unranked_runs(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """``observation_runs`` without ranks.

    The summary of an entity-day already tells all about its first and last
    item. Only days with more items than these are joined to the items.
    """
    k, d, h = spec.key, spec.date, spec.hash
    links = day_links(df, spec)
    several = F.col("h_last") > F.col("h_first")
    ends = F.array_compact(
        F.array(
            F.struct(
                F.col("h_first").alias(h), (~F.col("cont")).alias("is_start"), F.col("fr_first").alias("run_first_dt"),
                F.when(several, F.col("fr_last")).otherwise(F.col("lr_last")).alias("run_last_dt"),
            ),
            F.when(
                several,
                F.struct(
                    F.col("h_last").alias(h), F.lit(True).alias("is_start"), F.col(d).alias("run_first_dt"),
                    F.col("lr_last").alias("run_last_dt"),
                ),
            ),
        )
    )
    entity = ["entity_first_dt", "entity_last_dt"]
    outer = links.select(k, d, *entity, F.explode(ends).alias("item")).select(
        k, d, "item.*", *entity
    )
    items = df.where(F.col(k).isNotNull()).select(k, d, h).distinct()
    between = items.join(links.where("n > 2"), [k, d]).where((F.col(h) > F.col("h_first")) & (F.col(h) < F.col("h_last")))
    inner = between.select(
        k, d, h, F.lit(True).alias("is_start"), F.col(d).alias("run_first_dt"), F.col(d).alias("run_last_dt"), *entity
    )
    return outer.unionByName(inner)


def run_starts(
    df: DataFrame, carry: list[str], spec: HistorySpec = STATIONS, rank: bool = True
) -> DataFrame:
    """The first item of every run (see ``observation_runs``) with ``attrs``, a struct of the ``carry`` columns.

    Further columns: ``run_last_dt``, ``entity_last_dt`` and, with ``rank``, ``run``.
    When several rows share an item, the least of them gives its attributes.
    Runs are found on narrow rows first: from stretches of days where an
    entity never has two fingerprints on one day, else from its items. Wide
    rows are then met on key and fingerprint, so a day on which one key has
    very many rows is spread over all tasks.
    """
    keep = [spec.key, spec.date, spec.hash, "run_last_dt", "entity_last_dt"] + (["run"] if rank else [])
    seen = days_seen(df, spec)
    stretches = link_stretches(seen, spec)
    crowded = stretches.where("crowded").select(spec.key).distinct()
    items = items_by_days(seen.join(crowded, spec.key, "left_semi"), spec)
    starts = stretch_runs(stretches.where("NOT crowded"), spec).select(*keep).unionByName(
        observation_runs(items, spec, rank).where(F.col("is_start")).select(*keep)
    )
    return with_attributes(starts, attributes_by_days(df, carry, spec), spec)


def link_stretches(seen: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """Stretches of successive days with one fingerprint, and whether their entity is ``crowded``.

    ``seen`` is what ``days_seen`` returns. An entity is crowded when it has
    several fingerprints on some day; of its stretches that start on one day
    only one is kept. So an entity has at most one row per calendar day here.

    Columns: key, date (the first day), hash, ``last_dt``, ``crowded``.
    """
    k, d, h = spec.key, spec.date, spec.hash
    bits = f"sequence(0, {DAY_BITS - 1})"
    first = F.expr(f"filter({bits}, b -> getbit(days, b) = 1 AND (b = 0 OR getbit(days, greatest(b - 1, 0)) = 0))")
    last = F.expr(
        f"filter({bits}, b -> getbit(days, b) = 1"
        f" AND (b = {DAY_BITS - 1} OR getbit(days, least(b + 1, {DAY_BITS - 1})) = 0))"
    )
    ends = seen.select(k, h, "block", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("at"))
    by_start = (
        ends.select(k, _day("at.first").alias(d), F.struct(h, _day("at.last").alias("last_dt")).alias("stretch"))
        .groupBy(k, d).agg(F.min("stretch").alias("stretch"), F.count(F.lit(1)).alias("n"))
        .select(k, d, "stretch.*", "n")
    )
    earlier = Window.partitionBy(k).orderBy(d).rowsBetween(Window.unboundedPreceding, -1)
    overlaps = F.coalesce(F.col(d) <= F.max("last_dt").over(earlier), F.lit(False))
    return by_start.withColumn("clash", (F.col("n") > 1) | overlaps).select(
        k, d, h, "last_dt", F.max("clash").over(Window.partitionBy(k)).alias("crowded")
    )


def stretch_runs(stretches: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """The runs of entities that are not crowded: key, date (the first day), hash, ``run`` and last days."""
    k, d, h = spec.key, spec.date, spec.hash
    by_day = Window.partitionBy(k).orderBy(d)
    before = F.lag("last_dt").over(by_day)
    continues = (F.col(h) == F.lag(h).over(by_day)) & (X.days_between(d, before) <= F.lit(spec.max_gap_days))
    numbered = stretches.withColumns(
        {
            "starts": F.when(before.isNull() | continues, 0).otherwise(1),
            "entity_last_dt": F.max("last_dt").over(Window.partitionBy(k)),
        }
    ).withColumn("run", F.sum("starts").over(by_day).cast(T.LongType()))
    return numbered.groupBy(k, "run", "entity_last_dt").agg(
        F.min(d).alias(d), F.min(h).alias(h), F.max("last_dt").alias("run_last_dt")
    )


def with_attributes(items: DataFrame, by_days: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """``items`` with ``attrs``, the least that ``by_days`` has for their key, fingerprint and date."""
    day = F.unix_date(spec.date)
    at = items.withColumns({"block": F.floor(day / DAY_BITS), "bit": F.pmod(day, F.lit(DAY_BITS))})
    wide = by_days.join(at, [spec.key, spec.hash, "block"])
    seen = wide.where(F.expr("getbit(days, bit) = 1"))
    # The block follows from the date; grouped by it too, rows stay where the join has put them.
    return seen.groupBy(*items.columns, "block").agg(F.min("attrs").alias("attrs")).drop("block")


#: Days that one number marks as seen or not.
DAY_BITS = 64


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast(T.LongType()), F.pmod(day, F.lit(DAY_BITS)))


def _day(bit: str) -> Column:
    """The date of a bit in its row's ``block``."""
    return F.date_from_unix_date((F.col("block") * DAY_BITS + F.col(bit)).cast(T.IntegerType()))


def days_seen(df: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """Each key and fingerprint once for up to 64 days: ``days`` has a bit for each day of the ``block`` seen.

    All uses in one plan share a shuffle only if they filter alike, so ``block`` is said not to be NULL here.
    """
    day = F.unix_date(spec.date)
    return (
        df.where(F.col(spec.key).isNotNull() & F.col(spec.date).isNotNull())
        .select(spec.key, spec.hash, F.floor(day / DAY_BITS).alias("block"), _day_bit(day).alias("bit"))
        .where(F.col("block").isNotNull())
        .groupBy(spec.key, spec.hash, "block").agg(F.bit_or("bit").alias("days"))
    )


def attributes_by_days(df: DataFrame, carry: list[str], spec: HistorySpec = STATIONS) -> DataFrame:
    """The ``carry`` columns of each key and fingerprint as ``attrs``, once for up to 64 days.

    ``days`` has a bit for each day of the ``block`` on which they were seen.
    Attributes seldom change, so this is much less to shuffle than every
    day's rows. Decimal numbers are grouped as text, which keeps their sign at zero.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [F.col(c).cast("string").alias(c) if isinstance(types[c], T.FractionalType) else F.col(c) for c in carry]
    day = F.unix_date(spec.date)
    grouped = (
        df.where(F.col(spec.key).isNotNull())
        .select(
            spec.key, spec.hash, F.struct(*text).alias("attrs"), F.floor(day / DAY_BITS).alias("block"),
            _day_bit(day).alias("bit"),
        )
        .groupBy(spec.key, spec.hash, "attrs", "block").agg(F.bit_or("bit").alias("days"))
    )
    attrs = F.struct(*[F.col(f"attrs.{c}").cast(types[c]).alias(c) for c in carry])
    return grouped.select(spec.key, spec.hash, "block", "days", attrs.alias("attrs"))


def items_by_days(by_days: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """The (key, date, fingerprint) items that ``attributes_by_days`` or ``days_seen`` was made from; some may come twice."""
    bits = F.expr(f"filter(sequence(0, {DAY_BITS - 1}), bit -> getbit(days, bit) = 1)")
    seen = by_days.select(spec.key, spec.hash, "block", F.explode(bits).alias("bit"))
    return seen.select(spec.key, _day("bit").alias(spec.date), spec.hash)


def previous_observation(df: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """Each distinct item with the previous item's fingerprint and date."""
    runs = observation_runs(df, spec)
    return runs.select(spec.key, spec.date, spec.hash, "prev_hash", "prev_date")


def flag_changes(df: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """Each distinct item with ``starts_run``: 1 on a fingerprint change or a gap."""
    runs = observation_runs(df, spec)
    return runs.select(
        spec.key, spec.date, spec.hash,
        F.col("prev_hash"), F.col("prev_date").alias("prev_fct_dt"), "starts_run",
    )


def number_runs(df: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """Each distinct item with its run number (running count of run starts)."""
    runs = observation_runs(df, spec)
    return runs.select(spec.key, spec.date, spec.hash, "run")


def collapse_runs(df: DataFrame, spec: HistorySpec = STATIONS) -> DataFrame:
    """One row per entity and run: first and last day, day count, fingerprint.

    Runs never span a missed day, so the day count is the span's length.
    """
    runs = observation_runs(df, spec).where(F.col("is_start"))
    return runs.select(
        spec.key,
        "run",
        spec.hash,
        F.col(spec.date).alias("first_dt"),
        F.col("run_last_dt").alias("last_dt"),
        X.date_key_int("run_last_dt").alias("last_fct_dt_key"),
        (X.days_between("run_last_dt", spec.date) + 1).cast(T.LongType()).alias("n_days"),
    )


def flag_latest(last_seen: Column, entity_last: Column) -> Column:
    """True for versions last seen on the entity's latest day (ties all true)."""
    return last_seen == entity_last


def expire_stale(is_latest: Column, last_seen: Column, as_of: _dt.date) -> Column:
    """A latest version stays active only if seen on or after ``as_of``."""
    return is_latest & (X.days_between(F.lit(as_of), last_seen) <= 0)


def open_latest(active: Column, last_seen: Column, open_end: _dt.date) -> Column:
    """Active versions end at the open date; others at their last day seen."""
    return F.when(active, F.lit(open_end)).otherwise(last_seen)


def close_stale(active: Column) -> Column:
    """The ``Y``/``N`` flag of a version."""
    return F.when(active, F.lit("Y")).otherwise(F.lit("N"))


def build_scd2(
    fact: DataFrame,
    as_of: _dt.date | str,
    previous: DataFrame | None = None,
    spec: HistorySpec = STATIONS,
) -> DataFrame:
    """Rebuild the 47-column station dimension from the whole tracking fact.

    All fact rows count, also those after ``as_of``. A version is active when
    it holds the station's latest day and that day is not before ``as_of``;
    then it ends at the open date, otherwise at its last day seen. With
    ``previous``, NULLs take the previous dimension's value for the same
    version key, and versions only the previous dimension has are dropped.
    """
    as_of = X.as_date(as_of)
    carry = ["CNTRY_KEY", "BTCH_KEY", "SRC_STM_KEY"] + S.HASH_COLUMNS
    runs = run_starts(fact, carry, spec, rank=False)
    last_seen = F.col("run_last_dt")
    active = expire_stale(flag_latest(last_seen, F.col("entity_last_dt")), last_seen, as_of)
    attrs = {c: F.col(f"attrs.{c}") for c in carry}
    cols = {
        "RBS_KEY": X.version_key(spec.key, spec.date),
        "CNTRY_KEY": attrs["CNTRY_KEY"].cast(T.LongType()),
        "BTCH_KEY": attrs["BTCH_KEY"].cast(T.StringType()),
        "PPN_DT": F.lit(as_of),
        "LAST_UDT_DT": F.lit(as_of),
        "SRC_STM_KEY": attrs["SRC_STM_KEY"].cast(T.StringType()),
        "SRC_OBJ_KEY": F.lit(S.DIMENSION_SOURCE_OBJECT_KEY),
        "UNQ_ID_SRC_STM": F.col(spec.key),
        "CNTRL_HASH": F.col(spec.hash),
        "EFF_DT": F.col(spec.date),
        "END_DT": open_latest(active, last_seen, spec.open_end),
        "ACTV_F": close_stale(active),
        "LAST_FCT_DT_KEY": X.date_key_int(last_seen),
    }
    fact_name = {v: k for k, v in S.DIMENSION_RENAMES.items()}
    for name in S.DIMENSION_ATTRIBUTES:
        cols[name] = attrs[fact_name.get(name, name)]
    dim = runs.select(
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in S.DIMENSION_SCHEMA.fields]
    )
    if previous is not None:
        from snapshot_history.operators.merge import merge_prefer_new

        dim = merge_prefer_new(dim, align_dimension(previous), ["RBS_KEY"], S.DIMENSION_SCHEMA)
    return dim


def align_dimension(df: DataFrame) -> DataFrame:
    """Cast a stored dimension to the declared 47-column schema (bad values become NULL)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in S.DIMENSION_SCHEMA.fields])


def sort_by_entity(df: DataFrame, key: str = "UNQ_ID_SRC_STM") -> DataFrame:
    """Global ascending order on the entity key, for the published file layout.

    A range-partitioned sort: each task sorts one key range, so no task holds
    more than its share (adaptive execution splits a range a hot key fills).
    """
    return df.orderBy(F.col(key).asc_nulls_first())


CARRY = ["CNTRY_KEY", "BTCH_KEY", "SRC_STM_KEY"] + S.HASH_COLUMNS


def _version_columns(spec: HistorySpec, first: Column, last: Column, active: Column, as_of) -> dict[str, Column]:
    """Dimension columns of items with ``attrs`` and given first day, last day and activity."""
    attrs = {c: F.col(f"attrs.{c}") for c in CARRY}
    cols = {
        "RBS_KEY": X.version_key(F.col(spec.key), first),
        "CNTRY_KEY": attrs["CNTRY_KEY"],
        "BTCH_KEY": attrs["BTCH_KEY"],
        "PPN_DT": F.lit(as_of),
        "LAST_UDT_DT": F.lit(as_of),
        "SRC_STM_KEY": attrs["SRC_STM_KEY"],
        "SRC_OBJ_KEY": F.lit(S.DIMENSION_SOURCE_OBJECT_KEY),
        "UNQ_ID_SRC_STM": F.col(spec.key),
        "CNTRL_HASH": F.col(spec.hash),
        "EFF_DT": first,
        "END_DT": open_latest(active, last, spec.open_end),
        "ACTV_F": close_stale(active),
        "LAST_FCT_DT_KEY": X.date_key_int(last),
    }
    fact_name = {v: k for k, v in S.DIMENSION_RENAMES.items()}
    for name in S.DIMENSION_ATTRIBUTES:
        cols[name] = attrs[fact_name.get(name, name)]
    return {f.name: cols[f.name].cast(f.dataType) for f in S.DIMENSION_SCHEMA.fields}


def _version_rows(df: DataFrame, spec: HistorySpec, first: Column, last: Column, active: Column, as_of) -> DataFrame:
    """Dimension rows from items with ``attrs`` and given first day, last day and activity."""
    return df.select(*[c.alias(name) for name, c in _version_columns(spec, first, last, active, as_of).items()])


def advance_versions(
    active: DataFrame,
    day_rows: DataFrame,
    day: _dt.date | str,
    spec: HistorySpec = STATIONS,
) -> DataFrame:
    """One incremental step: apply the fact rows of ``day`` to the active versions.

    ``active`` holds the versions active after the previous step (all last
    seen on the previous processed day). A station's version continues when
    it was last seen the day before and its fingerprint is both the last of
    that day and the first of ``day``; every other fingerprint of ``day``
    opens a version. Returns the versions active with ``as_of = day`` and the
    previously active versions that end now, told apart by ``state``
    (``active`` or ``closed``). Only the active versions and the day's rows
    are touched. Both meet on station and fingerprint, so each wide row is
    shuffled once and none is collected for a broadcast.
    """
    day = X.as_date(day)
    yesterday = day - _dt.timedelta(days=1)
    k, h = spec.key, spec.hash
    known = day_rows.where(F.col(k).isNotNull())
    items = known.groupBy(k, h).agg(F.min(F.struct(*[F.col(c) for c in CARRY])).alias("attrs"))
    last_seen = X.key_to_date("LAST_FCT_DT_KEY")
    none = F.lit(None).cast(T.StringType())
    continuing = (
        known.select(k, F.col(h).alias("new"), none.alias("old"))
        .unionByName(active.where(last_seen == F.lit(yesterday)).select(k, none.alias("new"), F.col(h).alias("old")))
        .groupBy(k).agg(F.min("new").alias(h), F.max("old").alias("old"))
        .where(F.col(h) == F.col("old"))
        .select(k, h, F.lit(True).alias("continues"))
    )
    held = active.select(k, h, F.struct(*S.DIMENSION_COLUMNS).alias("held"))
    met = held.join(items, [k, h], "full").join(continuing.hint("merge"), [k, h], "left")
    continues, has_held = F.col("continues").isNotNull(), F.col("held").isNotNull()
    steps = F.array_compact(
        F.array(
            F.when(continues, "extended"),
            F.when(has_held & ~continues, "closed"),
            F.when(F.col("attrs").isNotNull() & ~continues, "opened"),
        )
    )
    stepped = met.withColumn("step", F.explode(steps))
    extended, opened = F.col("step") == "extended", F.col("step") == "opened"
    held_last = X.key_to_date("held.LAST_FCT_DT_KEY")
    kept = {c: F.col(f"held.{c}") for c in S.DIMENSION_COLUMNS} | {
        "LAST_FCT_DT_KEY": F.when(extended, F.lit(int(f"{day:%Y%m%d}"))).otherwise(F.col("held.LAST_FCT_DT_KEY")),
        "END_DT": open_latest(extended, held_last, spec.open_end),
        "ACTV_F": close_stale(extended),
    }
    fresh = _version_columns(spec, F.lit(day), F.lit(day), F.lit(True), day)
    return stepped.select(
        *[F.when(opened, fresh[c]).otherwise(kept[c]).alias(c) for c in S.DIMENSION_COLUMNS],
        F.when(F.col("step") == "closed", "closed").otherwise("active").alias("state"),
    )


def restamp(dim: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Stamp every version with the run's date, as a rebuild does."""
    day = X.as_date(as_of)
    return dim.withColumns({"PPN_DT": F.lit(day), "LAST_UDT_DT": F.lit(day)})

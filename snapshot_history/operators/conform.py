"""Bring differently shaped feeds to one layout, then to tracking-fact rows.

All functions are lazy ``DataFrame -> DataFrame`` steps. A feed is described
by a ``FeedLayout``; conforming it is a single ``select`` of renames and casts,
so Catalyst pushes a later date filter down to the feed's own date column in
the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.sources import stations as S

_TYPES = {"date": T.DateType(), "string": T.StringType(), "float": T.FloatType()}


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give column *i* the name and type of schema field *i* (positional binding)."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


CANONICAL_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in S.CANONICAL_COLUMNS])


def conform(df: DataFrame, layout: S.FeedLayout, tag: bool = True) -> DataFrame:
    """Map one raw feed onto the 36-column canonical snapshot.

    Values are not trimmed or re-cased; NULLs stay NULL. Numeric types become
    float at full precision. With ``tag``, ``source_feed`` names the feed.
    """
    exprs: list[Column] = []
    if layout.by_position:
        bound = bind_schema(df, CANONICAL_SCHEMA)
        exprs = [F.col(n) for n in S.CANONICAL_NAMES]
        out = bound
    else:
        for name, type_name in S.CANONICAL_COLUMNS:
            src = layout.by_name.get(name)
            if name == "DatePartKey" and layout.derive_partition_key:
                date_src = layout.by_name["Date"]
                exprs.append(X.partition_key(F.col(f"`{date_src}`").cast(T.DateType())).alias(name))
            elif src is None:
                exprs.append(F.lit(None).cast(_TYPES[type_name]).alias(name))
            else:
                exprs.append(F.col(f"`{src}`").cast(_TYPES[type_name]).alias(name))
        out = df
    if tag:
        exprs.append(F.lit(layout.feed).alias("source_feed"))
    return out.select(*exprs)


def conform_bo(df: DataFrame) -> DataFrame:
    """The BO feed on the canonical layout (canonical names; site name as controller key)."""
    return conform(df, S.BO_LAYOUT)


def conform_gt(df: DataFrame) -> DataFrame:
    """The GT feed on the canonical layout (35 short names in order; partition key from the date)."""
    return conform(df, S.GT_LAYOUT)


def conform_hn(df: DataFrame) -> DataFrame:
    """The HN feed on the canonical layout (bound by position; decimals to float)."""
    return conform(df, S.HN_LAYOUT)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def project_ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fix column order and drop helper columns."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def stamp_lineage(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Add constant lineage columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def filter_snapshot(df: DataFrame, date_col: str, day: _dt.date | str) -> DataFrame:
    """Keep one business day; NULL dates drop out."""
    return df.where(F.col(date_col) == F.lit(X.as_date(day)))


def filter_days(df: DataFrame, date_col: str, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Keep an inclusive range of days; NULL dates drop out."""
    return df.where(F.col(date_col).between(F.lit(X.as_date(start)), F.lit(X.as_date(end))))


def conditional_update(df: DataFrame, column: str, condition: Column, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` holds; NULL conditions keep the old value."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats over all columns (NULL equal to NULL)."""
    return df.distinct()


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (UNION ALL by name)."""
    return reduce(DataFrame.unionByName, frames)


def to_fact_rows(snapshots: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Canonical snapshots (joined to ``CNTRY_KEY``) to 46-column fact rows.

    ``PPN_DT`` is each row's own date, so a range load equals the union of its
    daily loads. ``FCT_DT_KEY`` and ``DatePartKey`` derive from the date, never
    from the feed's arrival partition, so a late row lands on its own day.
    Columns named in ``carry`` are kept behind the fact's own.
    """
    renamed = {S.FACT_NAMES[c]: F.col(c) for c in S.CANONICAL_NAMES if c != "DatePartKey"}
    cols = {
        "FCT_DT_KEY": X.date_key("Date"),
        "FCT_DT": F.col("Date"),
        "RBS_KEY": X.composite_key("CountryCode", "RBSName"),
        "CNTRY_KEY": F.col("CNTRY_KEY").cast(T.LongType()),
        "CNTRY_CD": F.col("CountryCode"),
        "BTCH_KEY": F.lit(S.FACT_BATCH_KEY),
        "PPN_DT": F.col("Date"),
        "SRC_STM_KEY": F.col("SRC_STM_KEY").cast(T.LongType()),
        "SRC_OBJ_KEY": F.lit(S.FACT_SOURCE_OBJECT_KEY),
        "UNQ_ID_SRC_STM": X.composite_key("CountryCode", "RBSName"),
        "CNTLR_KEY": X.composite_key("CountryCode", "ControllerName"),
        "DatePartKey": X.date_key("Date"),
    }
    for fact_name, c in renamed.items():
        cols.setdefault(fact_name, c)
    staged = snapshots.select(*[cols[n].alias(n) for n in S.FACT_COLUMNS if n != "CNTRL_HASH"], *carry or [])
    with_hash = staged.withColumn("CNTRL_HASH", X.fingerprint(S.HASH_COLUMNS))
    return with_hash.select(*S.FACT_COLUMNS, *carry or [])

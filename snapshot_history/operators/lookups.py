"""Lookup dimensions: seeds, key lookups and new members.

Lookup tables are small and do not grow with the feeds, but a broadcast is
only used after their row count has been checked against a bound, with a
shuffle join beyond it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.sources import stations as S

# Largest lookup (in rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it to a shuffle join.

    The check reads at most ``max_rows + 1`` rows of the (small) lookup.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def seed_dimension(
    spark: SparkSession,
    rows: list[tuple],
    schema: T.StructType,
) -> DataFrame:
    """A dimension made of literal members."""
    return spark.createDataFrame(rows, schema)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Typed table with no rows."""
    return spark.createDataFrame([], schema)


def source_system_seeds(spark: SparkSession, load_date: _dt.date) -> DataFrame:
    """The six source-system members, valid over the whole time range."""
    rows = [
        (key, load_date, uid, "N/A", S.VALID_FROM, S.OPEN_END, code, name, "N/A", "Not Applicable")
        for key, uid, code, name in S.SOURCE_SYSTEM_SEEDS
    ]
    return seed_dimension(spark, rows, S.SOURCE_SYSTEM_SCHEMA)


def source_object_seeds(spark: SparkSession, load_date: _dt.date) -> DataFrame:
    """The three special source-object members."""
    rows = [
        (key, load_date, -2, uid, "N/A", S.VALID_FROM, S.OPEN_END, code, name, name.rstrip(),
         "Not Applicable", 0.0, "N/A", "Not Applicable")
        for key, uid, code, name in S.SOURCE_OBJECT_SEEDS
    ]
    return seed_dimension(spark, rows, S.SOURCE_OBJECT_SCHEMA)


def select_member(dim: DataFrame, name_col: str, name: str, key_col: str) -> DataFrame:
    """Key of the member whose ``name_col`` equals ``name``."""
    return dim.where(F.col(name_col) == F.lit(name)).select(key_col)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    key_col: str,
    how: str = "inner",
    dim_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``df`` to a lookup to add ``key_col``; exact text match.

    ``inner`` drops rows whose code is unknown; ``left`` keeps them with a
    NULL key so they can be counted or quarantined. ``dim_rows``, when the
    caller has already counted the lookup, decides the broadcast without
    counting again.
    """
    right = dim.select(F.col(right_on).alias("__lookup_code"), F.col(key_col))
    if dim_rows is None:
        right = bounded_broadcast(right)
    elif dim_rows <= BROADCAST_ROW_LIMIT:
        right = F.broadcast(right)
    joined = df.join(right, F.col(left_on) == F.col("__lookup_code"), how)
    return joined.drop("__lookup_code")


def attach_member(df: DataFrame, member: DataFrame) -> DataFrame:
    """Add the single member's columns to every row.

    The member must be exactly one row; anything else would empty or
    multiply the load, so it is checked first.
    """
    n = member.limit(2).count()
    if n != 1:
        raise ValueError(f"expected exactly one member, found {n if n < 2 else 'several'}")
    return df.crossJoin(F.broadcast(member))


def next_key(dim: DataFrame, key_col: str) -> DataFrame:
    """One row: the greatest key plus one, or 1 for an empty table."""
    return dim.agg((F.coalesce(F.max(key_col), F.lit(0)) + F.lit(1)).cast(T.LongType()).alias("next_key"))


def register_source_objects(
    registry: DataFrame,
    objects: DataFrame,
    load_date: _dt.date | str,
) -> DataFrame:
    """New source-object members for ``objects`` (``table_name``, ``database_name``, ``kind``).

    Keys continue after the registry's greatest key, in the order of the
    objects' names. There is no duplicate check: registering a name twice gives
    it two keys. Returns only the new rows.
    """
    start = next_key(registry, "SRC_OBJ_KEY").withColumnRenamed("next_key", "__start")
    order = Window.orderBy("table_name", "database_name", "kind")
    numbered = objects.withColumn("__n", F.row_number().over(order) - 1)
    day = X.as_date(load_date)
    rows = numbered.crossJoin(start).select(
        (F.col("__start") + F.col("__n")).cast(T.LongType()).alias("SRC_OBJ_KEY"),
        F.lit(day).alias("PPN_DT"),
        F.lit(S.FACT_SOURCE_SYSTEM_KEY).cast(T.LongType()).alias("SRC_STM_KEY"),
        F.lit("N/A").alias("UNQ_ID_SRC_STM"),
        F.lit("N/A").alias("CNTRL_MD5"),
        F.lit(S.VALID_FROM).alias("EFF_DT"),
        F.lit(S.OPEN_END).alias("END_DT"),
        F.lit("N/A").alias("SRC_OBJ_CD"),
        F.col("table_name").alias("SRC_OBJ_NM"),
        F.col("database_name").alias("SRC_OBJ_LNG_NM"),
        F.lit("Not Applicable").alias("SRC_STREAM_NM"),
        F.lit(0.0).cast(T.FloatType()).alias("NODE_NO"),
        F.lit("N/A").alias("SRC_TP_CD"),
        F.col("kind").alias("SRC_TP_NM"),
    )
    return rows


def require_unique_codes(countries: DataFrame, code_col: str = "CNTRY_CD", key_col: str = "CNTRY_KEY") -> int:
    """Refuse a country list with repeated or missing codes or keys; return its row count.

    A repeated code would double every row of that country in a load. One
    aggregation answers all three questions.
    """
    stats = countries.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(code_col).isNull() | F.col(key_col).isNull(), 1)).alias("missing"),
        F.count_distinct(code_col).alias("codes"),
    ).first()
    if stats["missing"]:
        raise ValueError(f"country list has a NULL {code_col} or {key_col}")
    if stats["codes"] != stats["n"]:
        raise ValueError(f"a {code_col} is held by more than one row of the country list")
    return int(stats["n"])

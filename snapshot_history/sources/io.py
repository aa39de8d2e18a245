"""Reading and writing warehouse tables.

Paths are always arguments. Jobs that write resolve their warehouse folder
from the session (``warehouse_root``), so on a cluster everything lands in the
shared location the cluster names, never on a machine-local disk.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.snapshot_history.warehouse"
#: How many files a task may write at once before it sorts its rows by partition.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``.parquet`` file or folder."""
    root = root.rstrip("/")
    if "://" not in root:
        candidate = os.path.join(root, f"{name}.parquet")
        if os.path.exists(candidate):
            return candidate
        return os.path.join(root, name)
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return scan_parquet(spark, table_path(root, name), schema)


def scan_catalog(spark: SparkSession, table: str) -> DataFrame:
    """Read a whole table registered in the session catalog."""
    return spark.table(table)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory, partitioned or not.

    With a schema, partition columns keep the declared type and position
    (Spark otherwise infers ``DatePartKey`` as a number and moves it last).
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "PERMISSIVE",
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """CSV with a header row and an explicit schema; no inference.

    Columns bind by position; in the default permissive mode values that do
    not fit their type become NULL.
    """
    return spark.read.csv(path, schema=schema, header=True, mode=mode, dateFormat=date_format)


def write_partitioned(
    df: DataFrame, path: str, by: list[str], mode: str = "overwrite", together: bool = False
) -> None:
    """Write ``df`` under one directory per value of ``by``.

    ``overwrite`` replaces only the partitions present in ``df`` (dynamic
    partition overwrite), so a rerun of one day leaves every other day alone.
    Output files are rebalanced per partition value to avoid many tiny files;
    ``together`` saves this shuffle where rows of one partition are in few
    tasks anyway. A task then keeps several files open instead of sorting.
    """
    conf, held = df.sparkSession.conf, None
    if together:
        held = conf.get(OPEN_FILES)
        conf.set(OPEN_FILES, "256")
    try:
        (
            (df if together else df.hint("rebalance", *by))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(path)
        )
    finally:
        if together:
            conf.set(OPEN_FILES, held)


def write_by_column(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """One-column case of ``write_partitioned``."""
    write_partitioned(df, path, [column], mode)


def replace_partitions(df: DataFrame, path: str, by: list[str], scope: Column, together: bool = False) -> None:
    """Make ``df`` the whole content of the partitions in ``scope`` (a condition on ``by``).

    Partitions that ``df`` has are overwritten. Stored partitions in scope that
    it lacks are overwritten with no rows, so nothing of an earlier write
    outlives a corrected one. All other partitions stay as they are. ``df``
    should be stored already, since it is read twice. For ``together`` see
    ``write_partitioned``.
    """
    spark = df.sparkSession
    write_partitioned(df, path, by, together=together)
    stored = spark.read.schema(df.schema).parquet(path).where(scope).select(*by).distinct()
    empty = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name not in by]))
    for row in stored.join(df.select(*by).distinct(), by, "left_anti").collect():
        folder = "/".join(f"{name}={row[name]}" for name in by)
        empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Unpartitioned Parquet write."""
    df.write.mode(mode).parquet(path)


def staged_write(
    df: DataFrame,
    path: str,
    staging: str,
    mode: str = "overwrite",
    by: list[str] | None = None,
    order_by: list[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write a result whose plan reads ``path`` itself, safely.

    The result is first materialised at ``staging``; only after that succeeds
    is it re-read and published to ``path``. Overwriting a path that the plan
    still reads would delete its input half-way. ``order_by`` sorts the
    published files (reading the staging copy back does not keep an order).
    With ``resume``, a complete staging copy is published as it is: the stop
    that left it may have damaged the table that ``df`` reads.
    Returns the published table.
    """
    if not (resume and is_complete(df.sparkSession, staging)):
        write_table(df, staging, "overwrite")
    staged = df.sparkSession.read.parquet(staging)
    if order_by:
        staged = staged.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    if by:
        write_partitioned(staged, path, by, mode)
    else:
        write_table(staged, path, mode)
    return df.sparkSession.read.parquet(path)


_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    by: list[str] | None = None,
) -> DataFrame:
    """Make files at ``path`` queryable as ``table`` with every partition visible.

    Creates the catalog table if missing, discovers partitions added since,
    and refreshes cached file listings.
    """
    if not _TABLE_NAME.match(table):
        raise ValueError(f"table name {table!r} must be letters, digits and underscores")
    by = by or []
    data_cols = [f for f in schema.fields if f.name not in by]
    part_cols = [f for f in schema.fields if f.name in by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet"
    if by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in by) + ")"
    ddl += f" LOCATION '{path}'"
    spark.sql(ddl)
    if by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*schema.fieldNames())


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder that jobs write their tables under.

    ``spark.snapshot_history.warehouse`` when set; otherwise a folder inside
    the checkpoint directory the cluster names (``spark.checkpoint.dir``).
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = checkpoint_root(spark)
    return f"{checkpoint}/snapshot_history"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for this session.

    Read from the session; only when nothing is configured (a local test run)
    is one chosen under the session's warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for results that a plan reads more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, so concurrent or repeated runs never collide."""
    return f"{warehouse_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end; Spark leaves a marker only then."""
    return path_exists(spark, f"{path}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system (works for any scheme)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

"""Keeping the station dimension current while the tracking fact streams in.

Two tables are kept. One has the runs of every station: first and last day of
each stretch of equal days. A micro-batch links only the days around its own
rows again, so it reads no old fact rows, and a row that arrives late joins or
cuts earlier runs. The other has the attributes that each micro-batch brought,
once for all days on which a station had them.

The dimension is made from the runs after the last finished batch, so readers
see whole versions only, and it equals a rebuild from all fact rows seen so
far. The runs are written to two folders in turn: while a batch writes one,
the other has what it starts from. A stopped batch can so be run again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapshot_history.functions import expressions as X
from snapshot_history.operators import history as H
from snapshot_history.operators.merge import merge_dimension
from snapshot_history.sources import io
from snapshot_history.sources import stations as S
from snapshot_history.streaming.replay import replay_by_arrival
from snapshot_history.streaming.station_runs import add_observations

KEY = "UNQ_ID_SRC_STM"
RUNS = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("CNTRL_HASH", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
    ]
)


def _runs_path(root: str, batch_id: int) -> str:
    return f"{root}/runs_{batch_id % 2}"


def start_dimension_stream(spark: SparkSession, landing: str, root: str) -> StreamingQuery:
    """Keep the runs and attributes under ``root`` current with the fact rows landing in ``landing``."""
    rows = (
        spark.readStream.schema(S.FACT_SCHEMA)
        .parquet(landing)
        .where(F.col(KEY).isNotNull() & F.col("FCT_DT").isNotNull())
        .select(KEY, "FCT_DT", "CNTRL_HASH", *H.CARRY)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces what its first attempt wrote.
        arrived = f"{root}/attributes/batch={batch_id}"
        io.write_table(H.attributes_by_days(batch, H.CARRY), arrived)
        runs = spark.createDataFrame([], RUNS)
        if batch_id > 0:
            runs = spark.read.parquet(_runs_path(root, batch_id - 1)).drop("batch")
        runs = add_observations(runs, H.items_by_days(spark.read.parquet(arrived)))
        io.write_table(runs.withColumn("batch", F.lit(batch_id)), _runs_path(root, batch_id))

    return rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoints/dimension").start()


def _finished_runs(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The runs after the last finished batch, and the number of that batch."""
    finished = [spark.read.parquet(p) for p in (_runs_path(root, 0), _runs_path(root, 1)) if io.is_complete(spark, p)]
    batches = [runs.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0] for runs in finished]
    last = max(batches)
    return finished[batches.index(last)].drop("batch"), last


def current_dimension(
    spark: SparkSession, root: str, as_of: _dt.date | str, previous: DataFrame | None = None
) -> DataFrame:
    """The station dimension after all batches so far, as a rebuild with ``as_of`` and ``previous`` gives it."""
    runs, batch = _finished_runs(spark, root)
    attributes = spark.read.parquet(f"{root}/attributes").where(F.col("batch") <= batch).drop("batch")
    versions = H.with_attributes(runs.withColumnRenamed("first_day", "FCT_DT"), attributes)
    latest = runs.groupBy(KEY).agg(F.max("last_day").alias("latest_day"))
    first, last = F.col("FCT_DT"), F.col("last_day")
    active = H.expire_stale(last == F.col("latest_day"), last, X.as_date(as_of))
    dimension = H._version_rows(versions.join(latest, KEY), H.STATIONS, first, last, active, X.as_date(as_of))
    return dimension if previous is None else merge_dimension(
        dimension, H.align_dimension(previous), S.DIMENSION_SCHEMA
    )


def stream_station_dimension(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2024-02-02",
    days_per_batch: int = 14,
    arrival: str = "PPN_DT",
) -> DataFrame:
    """The station dimension kept current while the fact is replayed as a stream in arrival order.

    ``arrival`` names the column that orders the replay: by default the day a
    row was loaded, so that rows of some days arrive after later days.
    """
    root = io.new_run_folder(spark, "stream_station_dimension")
    fact = io.read_table(spark, tables_dir, "station_tracking_fact", S.FACT_SCHEMA)
    landing = f"{root}/landing/fact"
    sources = [(fact, F.col(arrival).cast("string"), landing)]
    replay_by_arrival(sources, lambda: None, days_per_batch, 0, 1)
    query = start_dimension_stream(spark, landing, root)
    try:
        query.processAllAvailable()
        replay_by_arrival(sources, query.processAllAvailable, days_per_batch, 1)
    finally:
        query.stop()
    return current_dimension(spark, root, as_of, io.read_table(spark, tables_dir, "station_dimension_prev"))

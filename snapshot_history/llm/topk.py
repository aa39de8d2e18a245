"""Exact top-k search by inner product, with distributed histogram selection.

Every candidate is scored against every query, block by block. Scores are not
stored. Instead each pass counts them in a histogram per query, over the range
that must hold the query's k-th best score; the histograms of all blocks are
added, and the next pass refines the one bin that holds the k-th score. Once
the k-th score is exact for every query, a last pass keeps the scores that
reach it, and ties are broken by the smaller id.

Of a block's histogram only the bins down to the block's own k-th score are
sent on: the k-th score of all blocks cannot be lower. Likewise the last pass
keeps at most k scores per query and block, so many equal vectors stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_history.sources import io

BINS = 64
#: Vectors per block; a task holds the scores of one query block against one candidate block.
BLOCK = 1024
#: Scores beyond this (in either direction) count as equal to it.
LARGEST_SCORE = 1 << 61
_EXACT = 2.0**53
_OWN = np.iinfo(np.int64).min


def _blocks(vectors: DataFrame, prefix: str) -> DataFrame:
    """Pack (id, vector, low, width) rows into blocks of equally long vectors, each column as bytes."""
    names = ["size", "ids", "matrix", "low", "width"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, low, width = (batch.column(c).to_numpy() for c in ("id", "low", "width"))
            sizes = batch.column("vector").value_lengths().to_numpy()
            values = batch.column("vector").flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), BLOCK):
                    own = rows[at : at + BLOCK]
                    matrix = values[starts[own][:, None] + np.arange(size)]
                    packed = [pa.array([x[own].tobytes()]) for x in (ids, low, width)]
                    packed.insert(1, pa.array([matrix.tobytes()]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)]), *packed], [f"{prefix}_{name}" for name in names]
                    )

    count = vectors.count()
    types = [f"{prefix}_{name} {'long' if name == 'size' else 'binary'}" for name in names]
    return vectors.repartition(max(1, -(-count // (4 * BLOCK)))).mapInArrow(pack, ", ".join(types))


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, candidate ids, scores); a query's own row has the least possible score."""
    queries, candidates = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["c_ids"], np.int64)
    a = np.frombuffer(row["q_matrix"], np.float64).reshape(len(queries), -1)
    b = np.frombuffer(row["c_matrix"], np.float64).reshape(len(candidates), -1)
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if largest < _EXACT:
        scores = (a @ b.T).astype(np.int64)
    else:  # whole numbers of any size, held to the range of long
        whole = np.vectorize(int, otypes=[object])
        scores = np.clip(whole(a) @ whole(b).T, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)
    return queries, candidates, np.where(queries[:, None] == candidates, _OWN, scores)


def _histograms(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Counts of scores per query and bin, from the top down to the block's k-th score."""
    for batch in batches:
        for row in batch.to_pylist():
            queries, _, scores = _scores(row)
            low, width = np.frombuffer(row["q_low"], np.int64), np.frombuffer(row["q_width"], np.int64)
            bins = np.clip((scores - low[:, None]) // width[:, None], -1, BINS)
            bins[scores == _OWN] = -1
            flat = bins + 1 + np.arange(len(queries))[:, None] * (BINS + 2)
            counts = np.bincount(flat.ravel(), minlength=len(queries) * (BINS + 2)).reshape(len(queries), -1)[:, 1:]
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            at, found = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[at]), pa.array(found), pa.array(counts[at, found])], ["id", "bin", "scores"]
            )


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The scores that reach each query's k-th score, at most k per query and block."""
    for batch in batches:
        for row in batch.to_pylist():
            queries, candidates, scores = _scores(row)
            low = np.frombuffer(row["q_low"], np.int64)
            at, found = np.nonzero((scores >= low[:, None]) & (scores > _OWN))
            order = np.lexsort((candidates[found], -scores[at, found], at))
            at, found = at[order], found[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            at, found = at[rank < k], found[rank < k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[at]), pa.array(candidates[found]), pa.array(scores[at, found])],
                ["query_id", "vec_id", "score"],
            )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best candidates.

    Both tables hold (id long, vector array<double>) with whole-number
    components. A candidate with the query's own id is left out, and so are
    vectors of another length. Rows with a null id, a null vector or a
    component that is null or not finite take no part. Repeated candidate rows
    count as often as they occur; repeated query ids are answered once.
    """
    io.checkpoint_root(queries.sparkSession)
    queries, candidates = _usable(queries), _usable(candidates)
    blocks = _blocks(candidates.withColumns({"low": F.lit(0), "width": F.lit(0)}), "c").checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = candidates.agg(F.max(norm)).first()[0] or 0.0
    # No score lies outside the product of the norms.
    bound = F.least(norm * longest + 1, F.lit(float(LARGEST_SCORE))).cast("long")
    state = (
        queries.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("bound", bound)
        .select("id", "vector", (-F.col("bound")).alias("low"), F.expr(f"bound div {BINS // 2} + 1").alias("width"))
        .checkpoint()
    )

    while not (open_queries := state.where("width > 0")).isEmpty():
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = (
            _blocks(open_queries, "q")
            .crossJoin(blocks)
            .where("q_size = c_size")
            .mapInArrow(lambda batches: _histograms(batches, k), "id long, bin long, scores long")
            .groupBy("id", "bin")
            .agg(F.sum("scores").alias("scores"))
            .withColumn("total", F.sum("scores").over(down))
            .where(F.col("total") >= k)
            .groupBy("id")
            .agg(F.max("bin").alias("bin"))
        )
        settled, few = F.col("width") == 0, F.col("bin").isNull()
        state = (
            state.join(reached, "id", "left")
            .select(
                "id",
                "vector",
                # With fewer than k candidates in all, every score counts.
                F.when(settled, F.col("low"))
                .when(few, F.lit(-LARGEST_SCORE))
                .otherwise(F.col("low") + F.col("bin") * F.col("width"))
                .alias("low"),
                F.when(few | (F.col("width") == 1), F.lit(0))
                .otherwise(F.expr(f"(width - 1) div {BINS} + 1"))
                .cast("long")
                .alias("width"),
            )
            .checkpoint()
        )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _blocks(state, "q")
        .crossJoin(blocks)
        .where("q_size = c_size")
        .mapInArrow(lambda batches: _best(batches, k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    """The rows that can be scored, as (id long, vector array<double>)."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("id").isNotNull() & finite
    )

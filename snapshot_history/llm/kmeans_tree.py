"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors: k-means splits it into a
few clusters, each cluster again, until they are small. Every vector of the
table then belongs to one leaf. A query visits leaves best bin first: a
priority queue holds the branches seen so far, and the one whose centre is
nearest to the query is opened next. How many leaves to visit is calibrated:
for some vectors the true neighbours are found by comparing them with all
others, and the number is widened until the wanted share of them lies in the
visited leaves.

Equal vectors are searched once: only the smallest ids among them can be in a
result, so large groups of copies cost no more than single vectors. A leaf
with more rows than others is split among several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.llm import vectors as vc
from snapshot_history.sources import io

#: Queries scored at once against the rows of a cell.
SLICE = 256


@dataclass(frozen=True)
class TreeSettings:
    """How the tree is built and searched."""

    #: Vectors that the tree is fitted on, at most; they are chosen by a hash of their ids.
    sample: int = 50_000
    #: Clusters per split.
    branches: int = 8
    #: A leaf holds at most this many times the square root of the number of rows, so that leaves and the rows in them
    #: grow alike, but it is not split below ``least`` vectors of the sample.
    leaf_factor: float = 8.0
    least: int = 16
    #: Leaves whose rows are all ranked for a query. In later leaves only rows count that are nearer than those found.
    first_visits: int = 4
    #: Vectors whose true neighbours calibrate the search, and the share of neighbours it must reach.
    calibration: int = 256
    recall: float = 0.95
    #: Rows and queries of one leaf that are compared in one go; a leaf with more is split.
    cell_rows: int = 16_384
    cell_queries: int = 4_096


@dataclass
class Tree:
    """Clusters of unit vectors. Node 0 is the root; a node without children is a leaf."""

    centres: np.ndarray
    children: list[np.ndarray] = field(default_factory=list)

    def leaf_of(self, units: np.ndarray) -> np.ndarray:
        """Leaf of each vector: from the root down, always to the nearest centre."""
        leaves = np.zeros(len(units), np.int64)
        todo = [(0, np.arange(len(units)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not len(below):
                leaves[rows] = node
            elif len(rows):
                nearest = _nearest(units[rows], self.centres[below])
                todo += [(int(child), rows[nearest == i]) for i, child in enumerate(below)]
        return leaves

    def visits(self, unit: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not len(below):
                yield node
                continue
            centres = self.centres[below]
            distances = (centres * centres).sum(1) - 2 * centres @ unit
            for distance, child in zip(distances.tolist(), below.tolist()):
                heapq.heappush(queue, (distance, child))


def _nearest(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * units @ centres.T).argmin(1)


def _k_means(units: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Cluster number of each vector."""
    centres = units[rng.choice(len(units), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(units, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        sizes = np.bincount(nearest, minlength=k)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return _nearest(units, centres)


def fit_tree(vectors: np.ndarray, branches: int, leaf_size: int) -> Tree:
    """Split ``vectors`` until no cluster has more than ``leaf_size`` of them."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(0)
    centres, children = [units.mean(0)], [np.zeros(0, np.int64)]
    todo = [(0, np.arange(len(units)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= max(leaf_size, branches):
            continue
        cluster = _k_means(units[rows], branches, rng)
        parts = [rows[cluster == i] for i in range(branches)]
        parts = [part for part in parts if len(part)]
        if len(parts) == 1:  # no split tells these vectors apart
            continue
        children[node] = np.arange(len(centres), len(centres) + len(parts))
        todo += list(zip(children[node].tolist(), parts))
        centres += [units[part].mean(0) for part in parts]
        children += [np.zeros(0, np.int64)] * len(parts)
    return Tree(np.array(centres), children)


def _best(
    query: dict[str, np.ndarray], row: dict[str, np.ndarray], k: int, reach: np.ndarray | float = -2.0
) -> pa.RecordBatch:
    """The ``k`` nearest rows for each query with a cosine of at least ``reach``, nearest first.

    ``query`` and ``row`` hold ids, vectors and their norms. Cosines are exact.
    """
    cosines = (query["vector"] @ row["vector"].T) / query["norm"][:, None] / row["norm"]
    least = np.full(len(cosines), reach)
    if cosines.shape[1] > k:
        least = np.maximum(least, np.partition(cosines, -k, axis=1)[:, -k])
    # The product may round equal cosines apart, so near ties are kept until their sums are exact.
    at, found = np.nonzero(cosines >= least[:, None] - 1e-9)
    score = np.empty(len(at))
    for start in range(0, len(at), 1 << 16):
        part = slice(start, start + (1 << 16))
        q, r = at[part], found[part]
        score[part] = (query["vector"][q] * row["vector"][r]).sum(1) / (query["norm"][q] * row["norm"][r])
    order = np.lexsort((row["id"][found], -score, at))
    at, found, score = at[order], found[order], score[order]
    first = np.arange(len(at)) - np.searchsorted(at, at) < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query["id"][at[first]]), pa.array(row["id"][found[first]]), pa.array(score[first])],
        ["query", "found", "score"],
    )


def _with_norms(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Ids, vectors, their norms, and the vectors brought to length one."""
    norm = np.sqrt((vectors * vectors).sum(1))
    return {"id": ids, "vector": vectors, "norm": norm, "unit": vectors / norm[:, None]}


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``found`` per query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def leaves_to_visit(vectors: DataFrame, tree: Tree, k: int, settings: TreeSettings) -> int:
    """How many leaves hold the wanted share of the ``k`` nearest neighbours.

    The true neighbours of ``settings.calibration`` vectors are found among all
    ``vectors``. The search then widens leaf by leaf until enough are reached.
    """
    chosen = vectors.orderBy(F.xxhash64("id", F.lit("calibration")), "id").limit(settings.calibration).toPandas()
    queries = _with_norms(chosen["id"].to_numpy(np.int64), np.stack(chosen["vector"].to_numpy()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _best(queries, _with_norms(batch.column("id").to_numpy(), vc.matrix(batch, "vector")), k + 1)

    true = _first(vectors.mapInArrow(compare, "query long, found long, score double"), k + 1)
    true = true.where("query != found").join(vectors.select(F.col("id").alias("found"), "leaf"), "found")
    wanted = true.groupBy("query").agg(F.collect_list("leaf").alias("leaves")).collect()
    if not wanted:
        return 1
    units = dict(zip(queries["id"].tolist(), queries["unit"]))
    reached = np.zeros(len(tree.children) + 1, np.int64)
    for query, leaves in wanted:
        missing = len(leaves)
        for visit, leaf in enumerate(tree.visits(units[query]), 1):
            reached[visit] += leaves.count(leaf)
            missing -= leaves.count(leaf)
            if not missing:
                break
    share = np.cumsum(reached) / reached.sum()
    return int(np.argmax(share >= settings.recall))


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest vectors found for each query.

    ``vectors`` holds (id, vector); those that meet the SQL condition
    ``is_query`` on id are searched for among all others. The score is the
    cosine in double precision; ties go to the smaller id. About
    ``settings.recall`` of the true neighbours are found. With ``k`` or fewer
    other vectors in the visited leaves, fewer are returned.

    Null or zero vectors, and those with null or non-finite components, take no
    part. Vectors of unequal length are compared as if the shorter ended in
    zeros. Repeated rows count once; an id with several vectors counts with
    the nearest. Other columns are ignored.
    """
    rows = vc.usable(vectors.select("id", "vector")).where(F.exists("vector", lambda x: x != 0))
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(settings.sample).select("vector").toPandas()["vector"]
    if not total:
        return rows.selectExpr("id query_id", "1 rank", "id vec_id", "0D score")
    leaf_size = max(settings.least, int(len(sample) * settings.leaf_factor / sqrt(total)))
    tree = fit_tree(np.unique(np.stack(sample.to_numpy()), axis=0), settings.branches, leaf_size)

    indexed = io.computed_once(_assign_leaves(_smallest_ids(rows, k + 1), tree))
    distinct = indexed.where("number = 1").select("id", "vector", "leaf")
    visits = leaves_to_visit(distinct, tree, k, settings)
    asked = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    planned = io.computed_once(_plan_visits(asked, tree, visits))
    everything = F.lit(-2.0).alias("least")
    now = planned.select("id", "vector", F.slice("leaves", 1, settings.first_visits).alias("leaves"), everything)
    near = io.computed_once(_first(_search(now, distinct, k + 1, settings), k + 1))
    reached = near.where(F.col("place") == k + 1).select(F.col("query").alias("id"), F.col("score").alias("least"))
    later = planned.join(reached, "id", "left").select(
        "id",
        "vector",
        F.slice("leaves", settings.first_visits + 1, max(visits, 1)).alias("leaves"),
        F.coalesce("least", everything).alias("least"),
    )
    found = _first(near.drop("place").unionByName(_search(later, distinct, k + 1, settings)), k + 1)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    copies = indexed.select(F.col("same").alias("found"), F.col("id").alias("vec_id"))
    return (
        found.join(copies, "found")
        .where("query != vec_id")
        .groupBy(F.col("query").alias("query_id"), "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _smallest_ids(rows: DataFrame, n: int) -> DataFrame:
    """Of equal vectors the rows with the ``n`` smallest ids, numbered, and the smallest id as ``same``."""
    equal = Window.partitionBy("vector").orderBy("id")
    return rows.select(
        "id",
        "vector",
        F.row_number().over(equal).alias("number"),
        F.dense_rank().over(equal).alias("place"),
        F.first("id").over(equal.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("same"),
    ).where(F.col("place") <= n)


def _assign_leaves(rows: DataFrame, tree: Tree) -> DataFrame:
    """``rows`` with the leaf that each vector belongs to."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.leaf_of(_with_norms(batch.column("id").to_numpy(), vc.matrix(batch, "vector"))["unit"])
                yield batch.append_column("leaf", pa.array(leaves))

    return rows.mapInArrow(assign, T.StructType([*rows.schema, T.StructField("leaf", T.LongType())]))


def _plan_visits(asked: DataFrame, tree: Tree, visits: int) -> DataFrame:
    """``asked`` with the ``visits`` leaves that each query opens first."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _with_norms(batch.column("id").to_numpy(), vc.matrix(batch, "vector"))["unit"]
                leaves = [list(islice(tree.visits(unit), visits)) for unit in units]
                yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    return asked.mapInArrow(plan, "id long, vector array<double>, leaves array<long>")


def _search(planned: DataFrame, rows: DataFrame, k: int, settings: TreeSettings) -> DataFrame:
    """(query, found, score): the ``k`` nearest rows in each visited leaf, if they reach the score ``least``.

    Rows and queries meet in cells. A leaf has one cell, or a grid of them if
    many rows belong to it or many queries visit it.
    """
    opened = planned.select("id", "vector", "least", F.explode("leaves").alias("leaf"))
    # One row per leaf, and the sample bounds the number of leaves.
    grid = F.broadcast(
        rows.groupBy("leaf")
        .agg(F.ceil(F.count(F.lit(1)) / settings.cell_rows).alias("row_shares"))
        .join(
            opened.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / settings.cell_queries).alias("query_shares")), "leaf"
        )
    )
    row_shares, query_shares = F.col("row_shares"), F.col("query_shares")
    row_cells = rows.join(grid, "leaf").select(
        "id", "vector", "leaf", vc.share_of("id", row_shares).alias("r"), vc.up_to(query_shares).alias("q")
    )
    query_cells = opened.join(grid, "leaf").select(
        "id", "vector", "least", "leaf", vc.share_of("id", query_shares).alias("q"), vc.up_to(row_shares).alias("r")
    )

    def compare(queries: pa.Table, found: pa.Table) -> pa.Table:
        if not queries.num_rows or not found.num_rows:
            return pa.schema([("query", pa.int64()), ("found", pa.int64()), ("score", pa.float64())]).empty_table()
        near = _with_norms(found.column("id").to_numpy(), vc.matrix(found, "vector"))
        parts = [queries.slice(at, SLICE) for at in range(0, queries.num_rows, SLICE)]
        return pa.Table.from_batches(
            [
                _best(
                    _with_norms(part.column("id").to_numpy(), vc.matrix(part, "vector")), near, k,
                    part.column("least").to_numpy(),
                )
                for part in parts
            ]
        )

    cell = ["leaf", "r", "q"]
    return (
        query_cells.groupBy(*cell)
        .cogroup(row_cells.groupBy(*cell))
        .applyInArrow(compare, "query long, found long, score double")
    )

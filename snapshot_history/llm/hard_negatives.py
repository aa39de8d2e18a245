"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Both positives and negatives come from threshold joins by inner product. A
join finds all rows that reach an anchor's threshold, and the threshold is
lowered until every window of scores that the anchor asks about is full or
wholly covered.

Within a join, anchors and rows meet in cells of bounded size. A cell's rows
form an inverted index: per dimension, the values of the rows listed there. By
the Cauchy-Schwarz inequality the last dimensions of a row can add no more to
a score than the norm of what stands in them. Where that alone cannot reach
any threshold, these dimensions are left out of the index. Scores are
then summed up a few dimensions at a time, and rows are dropped as soon as the
norms of what remains cannot lift them to a threshold. Only for the pairs left
over are the omitted dimensions added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_history.llm import vectors as vc
from snapshot_history.sources import io

#: Larger scores count as this one; below it, sums of whole numbers are exact.
LARGEST = 2**53
#: How much of an anchor's range of scores each join opens. The last one opens all of it.
OPENED = (0.25, 0.375, 0.5, 1.0)
#: Anchors scored at once, and dimensions summed up between two looks at the bounds.
SLICE = 256
STRIDE = 16
_FOUND = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("found", pa.int64()), ("score", pa.int64())])


@dataclass(frozen=True)
class MiningRules:
    """What counts as a positive and as a hard negative."""

    positives: int = 5
    negatives: int = 5
    #: A negative scores at least this percentage of the positive's score, and at most the positive's score.
    least_percent: int = 80


def _norms_from(matrix: np.ndarray) -> np.ndarray:
    """Norm of what stands in dimension j and after it, for each row and each j up to the length."""
    squares = np.zeros((len(matrix), matrix.shape[1] + 1))
    squares[:, :-1] = np.cumsum((matrix * matrix)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(squares)


class SuffixIndex:
    """Inverted index of vectors without the dimensions that cannot decide a join."""

    def __init__(self, matrix: np.ndarray, reach: float) -> None:
        """``reach``: the least score, divided by the norm of its anchor, that is asked for."""
        norms = _norms_from(matrix)
        listed = (norms[:, :-1] >= reach).sum(1)
        #: Row numbers, those with the longest listed part first; a dimension's list is then a prefix of them.
        self.rows = np.argsort(-listed, kind="stable")
        self.listed, self.norms = listed[self.rows], norms[self.rows]
        inside = np.arange(matrix.shape[1]) < self.listed[:, None]
        self.lists = np.where(inside, matrix[self.rows], 0.0).T.copy()
        self.omitted = np.where(inside, 0.0, matrix[self.rows])

    def join(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row numbers, their scores for each anchor); every row that reaches a threshold is among them."""
        norms = _norms_from(anchors)
        left = np.arange(np.count_nonzero(self.listed))
        scores = np.zeros((len(anchors), len(left)))
        # Rounded norms must not rule out a score that just reaches its threshold.
        least = (thresholds - 1 - 1e-9 * np.abs(thresholds))[:, None]
        for start in range(0, len(self.lists), STRIDE):
            end = min(start + STRIDE, len(self.lists))
            n = np.count_nonzero(self.listed[left] > start)
            scores[:, :n] += anchors[:, start:end] @ self.lists[start:end, left[:n]]
            # What can still be added: the rest of a long list, or what a finished list omits.
            n = np.count_nonzero(self.listed[left] > end)
            rest = np.empty_like(scores)
            np.outer(norms[:, end], self.norms[left[:n], end], out=rest[:, :n])
            np.outer(norms[:, 0], self.norms[left[n:], self.listed[left[n:]]], out=rest[:, n:])
            rest += scores
            alive = (rest >= least).any(0)
            left, scores = left[alive], scores[:, alive]
        scores += anchors @ self.omitted[left].T
        return self.rows[left], np.clip(scores, -LARGEST, LARGEST).astype(np.int64)


def _fill(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the smaller id first among equals."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _join_cell(asked: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """(anchor, key, found, score): the best ``k`` rows of a cell for each window."""
    if not asked.num_rows or not rows.num_rows:
        return _FOUND.empty_table()
    ids, labels = (rows.column(name).to_numpy() for name in ("id", "label"))
    thresholds = asked.column("threshold").to_numpy()
    anchors = vc.matrix(asked, "vector")
    norms = np.maximum(np.sqrt((anchors * anchors).sum(1)), 1e-300)
    index = SuffixIndex(vc.matrix(rows, "vector"), ((thresholds - 1) / norms).min())
    names, own_labels = asked.column("id").to_pylist(), asked.column("label").to_pylist()
    windows = asked.column("windows").to_pylist()

    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for at in range(0, len(anchors), SLICE):
            part = slice(at, at + SLICE)
            places, scores = index.join(anchors[part], thresholds[part])
            near, near_labels = ids[places], labels[places]
            for name, label, threshold, asks, own in zip(
                names[part], own_labels[part], thresholds[part], windows[part], scores
            ):
                fits = ((near_labels == label) == same_label) & (near != name) & (own >= threshold)
                candidates, own = near[fits], own[fits]
                for window in asks:
                    inside = (own >= window["low"]) & (own <= window["high"])
                    best = _fill(own[inside], candidates[inside], k)
                    same = np.full(len(best), name), np.full(len(best), window["key"])
                    yield *same, candidates[inside][best], own[inside][best]

    columns = [np.concatenate(values) for values in zip(*found())]
    return pa.Table.from_arrays([pa.array(values, pa.int64()) for values in columns], schema=_FOUND)


def fill_windows(anchors: DataFrame, windows: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor, key, rank, found and score of the best ``k`` rows in each window of scores.

    ``anchors`` and ``rows`` hold (id, vector, label), with whole numbers as
    components. ``windows`` holds (anchor, key, low, high), both ends included;
    an anchor needs few enough windows to fit into one row. Only rows with
    the anchor's label are searched, or only those without it.
    """
    total = rows.count()
    # Fewer cells copy the anchors less often, more cells keep each task small.
    cells = F.lit(max(1, ceil(total / 65_536), ceil(sqrt(total) / 10)))
    dealt = rows.select("id", "vector", "label", vc.share_of("id", cells).alias("cell"))
    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "found")
    filled, still_open = [], windows
    for opened in OPENED:
        top, bottom = F.min("high"), F.min("low")
        threshold = F.floor(top - opened * (top - bottom)) if opened < 1 else bottom
        asked = still_open.groupBy(F.col("anchor").alias("id")).agg(
            threshold.cast("long").alias("threshold"), F.collect_list(F.struct("key", "low", "high")).alias("windows")
        )
        groups = F.ceil(F.lit(asked.count() / 4096))
        copies = asked.join(anchors, "id").select(
            *[F.col(name).alias(name) for name in ("id", "vector", "label", "threshold", "windows")],
            vc.share_of("id", groups).alias("part"),
            vc.up_to(cells).alias("cell"),
        )
        parts = dealt.select("*", vc.up_to(groups).alias("part"))
        found = io.computed_once(
            copies.groupBy("cell", "part")
            .cogroup(parts.groupBy("cell", "part"))
            .applyInArrow(
                lambda a, b: _join_cell(a, b, k, same_label), "anchor long, key long, found long, score long"
            )
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
        )
        # A window is settled once it is full or no score in it lies below the threshold.
        full = found.where(F.col("rank") == k).select("anchor", "key", F.lit(True).alias("full"))
        state = io.computed_once(
            still_open.join(asked.select(F.col("id").alias("anchor"), "threshold"), "anchor")
            .join(full, ["anchor", "key"], "left")
            .withColumn("settled", F.coalesce("full", F.lit(False)) | (F.col("threshold") <= F.col("low")))
        )
        filled.append(found.join(state.where("settled").select("anchor", "key"), ["anchor", "key"]))
        still_open = state.where("not settled").select("anchor", "key", "low", "high")
        if still_open.isEmpty():
            break
    result = filled[0]
    for more in filled[1:]:
        result = result.unionByName(more)
    return result.select("anchor", "key", "rank", "found", "score")


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, rules: MiningRules = MiningRules()) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` holds (id, vector, label), with whole numbers as components;
    rows that meet the SQL condition ``is_anchor`` on id are the anchors. An
    anchor's positives are its best other rows of the same label by inner
    product. For each positive follow the best rows of other labels that score
    between ``rules.least_percent`` percent of the positive's score and that
    score, ranked from 1. Ties go to the smaller id.

    Rows without a label or vector, or with null or non-finite components,
    take no part. Vectors of unequal length are compared as if the shorter
    ended in zeros. Of rows that share an id the least counts. A positive
    with a negative score, or without a row in its window, has no negatives.
    """
    usable = vc.usable(vectors.select("id", "vector", F.col("label").cast("long")).where("label is not null"))
    rows = io.computed_once(
        usable.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")
    )
    anchors = rows.where(is_anchor)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    bound = F.least(F.ceil(norm * longest) + 1, F.lit(LARGEST)).cast("long")
    everything = anchors.select(
        F.col("id").alias("anchor"), F.col("id").alias("key"), (-bound).alias("low"), bound.alias("high")
    )
    positives = fill_windows(anchors, everything, rows, rules.positives, same_label=True)

    windows = positives.where("score >= 0").select(
        "anchor",
        F.col("found").alias("key"),
        F.expr(f"({rules.least_percent} * score + 99) div 100").alias("low"),
        F.col("score").alias("high"),
    )
    negatives = fill_windows(anchors, io.computed_once(windows), rows, rules.negatives, same_label=False)
    return negatives.join(
        windows.select("anchor", "key", F.col("high").alias("positive_score")), ["anchor", "key"]
    ).select(
        F.col("anchor").alias("anchor_id"),
        F.col("key").alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )

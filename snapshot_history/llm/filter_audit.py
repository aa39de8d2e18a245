"""How much each of several text filters removes, in every order they could run in.

A document's failures form a mask with one bit per filter. Spark counts the
masks of each part of a corpus; from then on only these counts matter, and no
text is read twice, however many orders there are.

The counts of a part become a decision diagram: one level per filter, one
branch for passing and one for failing, counts at the ends, equal branches
shared. Along the branch that passes everything, each level's failing side
holds what its filter removes in that order. Swapping two neighbouring levels
changes only the nodes in between, and a sequence of such swaps runs through
all orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.llm import text_arrays as ta

#: The filters of ``document_failures`` in the order of their bits.
FILTERS = "ABCDE"
_SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of ``batches`` with a digest and the mask of filters A to D in place of the text."""
    for batch in batches:
        for rows in ta.slices(batch):
            data, offsets = ta.text_bytes(rows.column("text"))
            starts, ends = ta.spans(~ta.SPACE[data], offsets)
            words = ta.counts(starts, offsets)
            owner = np.repeat(np.arange(rows.num_rows), words)
            # Words of different texts get different keys, so one pass finds the distinct words of each text.
            keys = ta.SpanHasher.of_bytes(data)(starts, ends) + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
            distinct = np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=rows.num_rows)
            capitals = ta.sums((data >= ord("A")) & (data <= ord("Z")), offsets)
            characters = ta.sums((data & 0xC0) != 0x80, offsets)
            failed = (
                words < 100,
                100 * distinct < 80 * words,
                100 * capitals > 10 * characters,
                ta.sums(_SIGNS[data], offsets) > 0,
            )
            mask = sum(fails.astype(np.int32) << bit for bit, fails in enumerate(failed))
            view = memoryview(data)
            digests = [hashlib.sha256(view[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield (
                rows.drop_columns("text")
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("mask", pa.array(mask, pa.int32()))
            )


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents of each part by the filters they fail.

    ``documents`` holds doc_id, text and lang, ``labels`` doc_id, quality and
    toxic; other columns are ignored. Words are runs of characters other than
    ASCII white space. A document fails

    * A with fewer than 100 words,
    * B if fewer than 80% of its words are distinct,
    * C if more than 10% of its characters are the letters A to Z,
    * D if it holds any of ``#$%&*|``,
    * E if a document with a smaller id has the same text.

    A null text counts as empty, a null language as the empty string. A
    document without an id never fails E. Rows that repeat an id and its text
    are counted one by one and share their verdict. A document is good (toxic)
    if any of its labels says so.
    """
    others = [documents.schema["doc_id"], T.StructField("part", T.StringType())]
    schema = T.StructType([*others, T.StructField("digest", T.BinaryType()), T.StructField("mask", T.IntegerType())])
    failures = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text"
    ).mapInArrow(_text_failures, schema)
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )

    # All copies of a text have the same mask, so what is left per text are a few sums and its least id.
    group = ["digest", "part", "mask", "good", "toxic"]
    with_id = F.col("doc_id").isNotNull()
    texts = (
        failures.join(marks, "doc_id", "left")
        .groupBy(*group, "doc_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*group)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(~with_id, F.col("n")).otherwise(0)).alias("without_id"),
            F.min(F.when(with_id, F.struct("doc_id", "n"))).alias("least"),
        )
        .withColumn("first_id", F.min("least.doc_id").over(Window.partitionBy("digest")))
    )
    is_first = F.col("least.doc_id") == F.col("first_id")
    original = F.col("without_id") + F.when(is_first, F.col("least.n")).otherwise(0)
    repeated = F.lit(1 << FILTERS.index("E"))
    by_verdict = F.array(
        F.struct(F.col("mask"), original.alias("n")),
        F.struct(F.col("mask").bitwiseOR(repeated).alias("mask"), (F.col("n") - original).alias("n")),
    )
    return (
        texts.select("part", "good", "toxic", F.inline(by_verdict))
        .where("n > 0")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("documents"),
            F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
            F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
        )
    )


class _Node:
    """A branching on one filter; ``weight`` sums the counts at all ends below it."""

    __slots__ = ("passed", "failed", "weight")

    def __init__(self, passed: _Node | None, failed: _Node | None, weight: np.ndarray) -> None:
        self.passed, self.failed, self.weight = passed, failed, weight


class Diagram:
    """Decision diagram over failure masks, with a vector of counts at each end."""

    def __init__(self, filters: str, counts: dict[int, np.ndarray]) -> None:
        """``counts`` gives the weights per mask; masks that do not occur may be left out."""
        self.order = list(filters)
        nothing = np.zeros_like(next(iter(counts.values())))
        ends: dict[bytes, _Node] = {}
        level = []
        for mask in range(1 << len(filters)):
            weight = counts.get(mask, nothing)
            level.append(ends.setdefault(weight.tobytes(), _Node(None, None, weight)))
        # The ends are numbered by mask, whose highest bit belongs to the last filter: fold that one first.
        while len(level) > 1:
            half, shared = len(level) // 2, {}
            level = [self._branch(shared, level[i], level[half + i]) for i in range(half)]
        self.root = level[0]

    @staticmethod
    def _branch(shared: dict[tuple[int, int], _Node], passed: _Node, failed: _Node) -> _Node:
        """The node with these branches; ``shared`` holds those that its level has already."""
        key = (id(passed), id(failed))
        if key not in shared:
            shared[key] = _Node(passed, failed, passed.weight + failed.weight)
        return shared[key]

    def _level(self, depth: int) -> list[_Node]:
        nodes = [self.root]
        for _ in range(depth):
            nodes = list({id(child): child for node in nodes for child in (node.passed, node.failed)}.values())
        return nodes

    def swap(self, depth: int) -> None:
        """Exchange the filters at ``depth`` and below it. Nodes above and further down stay as they are."""
        shared: dict[tuple[int, int], _Node] = {}
        for node in self._level(depth):
            passed, failed = node.passed, node.failed
            node.passed = self._branch(shared, passed.passed, failed.passed)
            node.failed = self._branch(shared, passed.failed, failed.failed)
        self.order[depth : depth + 2] = self.order[depth + 1], self.order[depth]

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """(filter, weight kept, weight removed) for each filter in the present order."""
        node = self.root
        for name in self.order:
            yield name, node.passed.weight, node.failed.weight
            node = node.passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with their successor so that n things run through all their orders, each once."""
    if n < 2:
        return
    inner = neighbour_swaps(n - 1)
    downwards = True
    for _ in range(factorial(n - 1)):
        # The last thing walks through all the others; in between, those take their next order.
        yield from range(n - 2, -1, -1) if downwards else range(n - 1)
        at = next(inner, None)
        if at is not None:
            yield at + 1 if downwards else at
        downwards = not downwards


def _audit_part(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """All orders and steps for the mask counts of one part."""
    weights = counts[["documents", "good", "toxic"]].to_numpy(np.int64)
    diagram = Diagram(filters, dict(zip(counts["mask"].tolist(), weights)))
    rows = [("".join(diagram.order), at, *step) for at, step in enumerate(diagram.steps(), 1)]
    for depth in neighbour_swaps(len(filters)):
        diagram.swap(depth)
        rows += [("".join(diagram.order), at, *step) for at, step in enumerate(diagram.steps(), 1)]
    # First in line a filter removes all it fails; last in line, only what no other filter fails.
    failing = {name: removed[0] for _, at, name, _, removed in rows if at == 1}
    alone = {name: removed[0] for _, at, name, _, removed in rows if at == len(filters)}
    total = dict.fromkeys(filters, 0)
    for _, _, name, _, removed in rows:
        total[name] += removed[0]
    return pd.DataFrame(
        [
            (
                counts["part"].iloc[0], order, at, kept[0], removed[0], failing[name] - removed[0],
                alone[name], removed[1], removed[2], total[name],
            )
            for order, at, name, kept, removed in rows
        ],
        columns=[field.split()[0] for field in _AUDIT.split(", ")],
    )


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``failures`` is a result of ``document_failures`` or a table like it: bit i
    of ``mask`` stands for letter i of ``filters``, and a part has each mask
    once. ``removed`` and ``kept`` count documents after the step,
    ``redundant`` those that fail its filter but were removed earlier,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the removed ones with these labels, and ``shapley`` sums
    the filter's ``removed`` over all orders. The orders number
    ``len(filters)`` factorial, so use eight filters at most.
    """
    return failures.groupBy("part").applyInPandas(lambda counts: _audit_part(counts, filters), _AUDIT)

"""Quality rules: a language-model style score for every document, plus plain text rules.

The score asks whether a text looks more like trusted documents than like the
raw corpus. Both are described by multinomials over hashed byte n-grams; the
score is the log-likelihood ratio of the text's n-grams, divided by their
number. The raw multinomial counts every n-gram of every document. The trusted
one is fitted on a bounded sample of trusted documents.

Log ratios are rounded to integers before they are summed, so a document's
score does not depend on how the table is partitioned, and the same document
always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_history.llm import text_arrays as ta

_SCALE = 1 << 16
_MIX = np.uint32(0x9E3779B1)
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class QualityRules:
    """Parameters of the score and of the plain rules."""

    hash_bits: int = 15  #: n-grams are hashed into 2**hash_bits counters
    max_trusted: int = 20_000  #: bound on the trusted documents the target is fitted on
    threshold: float = -0.4  #: least mean log ratio of a document that is kept
    min_words: int = 20  #: shorter documents are rejected
    window: int = 8  #: length in words of the windows that count as repeats
    max_repeat_percent: int = 30  #: share of words in repeated windows above which a document is rejected


def trusted_ids(labels: DataFrame, trusted: Column, limit: int) -> DataFrame:
    """At most ``limit`` distinct ids of trusted rows, picked by the hash of the id."""
    ids = labels.where(trusted & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _ngrams(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 4 bytes that start at each position, and whether they lie in one text."""
    whole = np.ones(len(data), bool)
    for back in (1, 2, 3):
        ends = offsets[1:] - back
        whole[ends[ends >= offsets[:-1]]] = False
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    n = len(data)
    gram = padded[:n] | padded[1 : n + 1] << 8 | padded[2 : n + 2] << 16 | padded[3 : n + 3] << 24
    return (gram * _MIX) >> np.uint32(32 - bits), whole


def fit_log_ratios(documents: DataFrame, trusted: DataFrame, rules: QualityRules) -> np.ndarray:
    """Log ratio of trusted to raw frequency per n-gram bucket, as scaled integers.

    Every document is counted. ``trusted`` (at most ``max_trusted`` ids) is
    broadcast. Each task sends one row per bucket, so what reaches the driver
    is the sum per bucket: a table whose size is fixed by ``hash_bits``.
    """
    size = 1 << rules.hash_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size), np.int64)
        for batch in batches:
            for part in ta.slices(batch):
                data, offsets = ta.text_bytes(part.column("text"))
                buckets, whole = _ngrams(data, offsets, rules.hash_bits)
                good = part.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
                of_trusted = np.repeat(good, np.diff(offsets))
                seen[0] += np.bincount(buckets[whole], minlength=size)
                seen[1] += np.bincount(buckets[whole & of_trusted], minlength=size)
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], ["bucket", "raw", "target"]
        )

    flagged = documents.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left"
    )
    found = (
        flagged.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros(size), np.zeros(size)
    raw[found["bucket"]], target[found["bucket"]] = found["raw"], found["target"]
    if not target.sum():
        return np.zeros(size, np.int64)
    background = (raw + 1) / (raw.sum() + size)
    # The corpus itself is the prior of the target, worth one count per bucket.
    likely = (target + size * background) / (target.sum() + size)
    return np.rint(np.log(likely / background) * _SCALE).astype(np.int64)


def _measures(part: pa.RecordBatch, ratios: np.ndarray, rules: QualityRules) -> list[np.ndarray]:
    data, offsets = ta.text_bytes(part.column("text"))
    in_word = ~ta.SPACE[data]
    starts, ends = ta.spans(in_word, offsets)
    n_words = ta.counts(starts, offsets)
    letters = ta.sums(in_word & (data & 0xC0 != 0x80), offsets)
    symbols = ta.counts(np.flatnonzero(_SYMBOLS[data]), offsets)
    hasher = ta.SpanHasher.of_bytes(data)
    document = np.arange(len(n_words), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    line_starts, line_ends = ta.spans(data != 0x0A, offsets)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    of_line = np.searchsorted(offsets, line_starts, "right") - 1
    _, first = np.unique(hasher(line_starts, line_ends) + document[of_line], return_index=True)
    repeated = np.ones(len(line_starts), bool)
    repeated[first] = False
    dup_lines = np.bincount(of_line[repeated], minlength=len(n_words))

    word_offsets = np.concatenate([[0], np.cumsum(n_words)])
    of_word = np.repeat(np.arange(len(n_words)), n_words)
    first_words = np.flatnonzero(np.arange(len(starts)) + rules.window <= word_offsets[1:][of_word])
    windows = ta.SpanHasher(hasher(starts, ends))(first_words, first_words + rules.window)
    windows += document[of_word[first_words]]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[first_words[twice]] += 1
    cover[first_words[twice] + rules.window] -= 1
    repeat_words = ta.sums(np.cumsum(cover[:-1]) > 0, word_offsets)

    buckets, whole = _ngrams(data, offsets, rules.hash_bits)
    score = ta.sums(ratios[buckets] * whole, offsets) / np.maximum(ta.sums(whole, offsets), 1) / _SCALE
    return [n_words, letters, symbols, dup_lines, repeat_words, score]


def _failed(n_words, repeat_words, rules: QualityRules):
    """Whether the plain rules reject a text; works on columns and on arrays."""
    return (n_words < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * n_words)


def judge_documents(documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, score (mean log ratio), base_failed (one of the plain
    rules rejects the text) and kept. A null text counts as empty and is
    rejected as too short. Repeated rows are judged alike. Without any trusted
    document every score is 0 and only the plain rules decide.
    """
    ratios = fit_log_ratios(documents, trusted, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                columns = [pa.array(x) for x in _measures(part, ratios, rules)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    source = documents.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    measured = source.mapInArrow(
        measure, f"doc_id {id_type}, {', '.join(f'{x} long' for x in names[:-1])}, score double"
    )
    failed = _failed(F.col("n_words"), F.col("n_repeat_words"), rules)
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= rules.threshold)
    )


def keep_good_documents(documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, with all their columns."""
    ratios = fit_log_ratios(documents, trusted, rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                n_words, *_, repeat_words, score = _measures(part, ratios, rules)
                yield part.filter(pa.array(~_failed(n_words, repeat_words, rules) & (score >= rules.threshold)))

    return documents.mapInArrow(keep, documents.schema)

"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are turned into token ids, closed with a separator and cut only
where they are longer than a sequence. The pieces are then packed best-fit, in
bulk: pieces and the gaps of open sequences are sorted by size, and sweeps from
the longest pieces down match all pieces of one size with the smallest gaps
that hold them. If there are more pieces than such gaps, pieces go by rank and
the rest moves on to the next larger gap; filled gaps shrink, and the next
sweep sees them at their new size.

Pieces of one length are interchangeable, so a sweep needs only how many there
are of each length, at most one count per token of a sequence. What it decides
("these ranks of this length go to these sequences at this offset") is joined
back to the pieces, which never leave the executors. Ranks are counted within
hashed buckets first, so one very common length is shared out over many tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_history.llm import text_arrays as ta
from snapshot_history.llm.tokens import cached_tokenizer
from snapshot_history.sources import io

SEPARATOR = 0
#: Pieces of one length are ranked in at least this many buckets, and in more where these would grow too large.
RANK_BUCKETS = 256
PIECES_PER_BUCKET = 1_000_000

_PIECE = "piece int, start long, length long, ids_crc32 long"
_PLACES = "length long, first_rank long, pieces long, first_sequence long, offset long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of ``documents`` (doc_id, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached_tokenizer(tokenizer)
        for batch in batches:
            for part in ta.slices(batch):
                rows = []
                for at, ids in enumerate(encoder.encode([x or "" for x in part.column("text").to_pylist()])):
                    ids = np.append(ids, SEPARATOR).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        rows.append((at, piece, start, len(own), zlib.crc32(own)))
                at, piece, *rest = map(pa.array, np.array(rows, np.int64).T)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(at), piece.cast(pa.int32()), *rest],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    source = documents.select("doc_id", "text")
    return source.mapInArrow(cut, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {_PIECE}")


def best_fit(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``lengths`` (number of pieces by length) into sequences of ``capacity`` tokens.

    Returns (length, first rank, pieces, first sequence, offset): so many
    pieces of that length, from that rank on, go to consecutive sequences, one
    each, at that offset.
    """
    places = []
    gaps: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted
    sequences = 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(gaps, (length, -1, 0))
            if at < len(gaps):
                free, first, count = gaps.pop(at)
            else:
                each = capacity // length
                free, first, count = capacity, sequences, -(-left // each)
                sequences += count
            taken = min(left, count)
            places.append((length, rank, taken, first, capacity - free))
            rank, left = rank + taken, left - taken
            if free > length:
                insort(gaps, (free - length, first, taken))
            if taken < count:
                insort(gaps, (free, first + taken, count - taken))
    return places


def _ranked(pieces: DataFrame, buckets: int) -> DataFrame:
    """Add ``rank``: a number from 0 without gaps among the pieces of each length."""
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = (
        bucketed.groupBy("length", "bucket")
        .agg(F.count(F.lit(1)).alias("own"))
        .withColumn("before", F.sum("own").over(Window.partitionBy("length").orderBy("bucket")) - F.col("own"))
        .select("length", "bucket", "before")
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (
        bucketed.withColumn("within", F.row_number().over(within) - 1)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .drop("bucket", "before", "within")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack every row of ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), sequence_id and offset. A null or empty text is one piece that
    holds only the separator. Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    io.checkpoint_root(spark)
    pieces = token_pieces(documents, tokenizer, capacity).checkpoint()
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Bounded by the capacity, not by the number of pieces.
    places = F.broadcast(spark.createDataFrame(best_fit(lengths, capacity), _PLACES))
    ranked = _ranked(pieces, max(RANK_BUCKETS, max(lengths.values(), default=0) // PIECES_PER_BUCKET))
    step = ranked["rank"] - places["first_rank"]
    return ranked.join(
        places, (ranked["length"] == places["length"]) & (step >= 0) & (step < places["pieces"])
    ).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (places["first_sequence"] + step).alias("sequence_id"), "offset",
    )

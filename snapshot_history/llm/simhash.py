"""Near-duplicate documents by SimHash, with Golay-code keys for the search.

Each document gets a 64-bit fingerprint: a bit is set if it is set in more than
half of the hashes of the document's word shingles. Fingerprints that differ in
at most ``max_distance`` bits are linked, and linked documents form groups.

To find links without comparing everything, a fingerprint is cut into three
segments. With at most three differing bits, two of the segments differ in at
most one bit each. A segment is decoded to the nearest codewords of the binary
Golay code (23 bits, 12 of them free, every word within three bits of exactly
one codeword). Decoding a segment and each of its one-bit neighbours gives up
to six codeword indices, and one of them is the index of any segment that
differs in at most one bit. So two linked fingerprints share a key made of the
indices of two segments. Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_history.llm import text_arrays as ta
from snapshot_history.operators.components import component_labels
from snapshot_history.sources import io

SEED = 42
LARGEST_DISTANCE = 3
#: Low bit and length of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints that one task compares with each other under one key.
BLOCK = 20_000

_GENERATOR = 0b110001110101  #: of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= _GENERATOR << shift
    return word


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a word, and the error that each remainder stands for."""
    low = np.array([_remainder(w) for w in range(1 << 12)], np.int32)
    high = np.array([_remainder(w << 12) for w in range(1 << 11)], np.int32)
    errors = np.zeros(1 << 11, np.int32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors[low[word & 0xFFF] ^ high[word >> 12]] = word
    return low, high, errors


_LOW, _HIGH, _ERRORS = _golay_tables()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]) >> 11


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the fingerprint, key) pairs; linked fingerprints share a key."""
    own, near = [], []
    for low, length in SEGMENTS:
        word = (fingerprints >> np.uint64(low) & np.uint64((1 << length) - 1)).astype(np.int32)
        flips = np.array([0, *(1 << b for b in range(length))], np.int32)
        found = np.sort(codeword_index(word[:, None] ^ flips), axis=1).astype(np.int64)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        own.append(codeword_index(word).astype(np.int64))
        near.append(found)
    positions, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for first, second, fresh in (
            (near[i], own[j][:, None], near[i] >= 0),
            (own[i][:, None], near[j], (near[j] >= 0) & (near[j] != own[j][:, None])),
        ):
            at, _ = np.nonzero(fresh)
            positions.append(at)
            keys.append((pair << 24 | first << 12 | second)[fresh])
    return np.concatenate(positions), np.concatenate(keys)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        grams = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, SEED) for gram in grams], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int32) > len(hashes)).view(np.int64)[0])


def fingerprint_documents(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits) per row of ``documents``, from the whole text in lower case (A-Z only)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                bits = [fingerprint(text or b"", shingle) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"]
                )

    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(read, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits long")


def _trees(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """(root, member) positions that join every group of linked fingerprints, without listing all links.

    Each fingerprint reached is compared only with those not reached yet, so a
    dense group takes about one pass per member that still finds new ones.
    """
    rest = np.arange(len(bits))
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ends = [root]
        while open_ends and len(rest):
            near = np.bitwise_count(bits[rest] ^ bits[open_ends.pop()]) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                open_ends.extend(found)
                yield from ((root, member) for member in found)


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (key, part); batches come sorted by both."""

    def links(group: np.ndarray, bits: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        sizes = np.diff(cuts)
        two = cuts[:-1][sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= distance]
        pairs = [np.stack([two, two + 1], axis=1)]
        for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
            if found := list(_trees(bits[start : start + size], distance)):
                pairs.append(np.array(found) + start)
        left, right = np.concatenate(pairs).T
        return pa.RecordBatch.from_arrays([pa.array(owner[left]), pa.array(owner[right])], ["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        new = [batch.column(c).to_numpy() for c in ("group", "bits", "owner")]
        held = [np.concatenate(x) for x in zip(held, new)] if held else new
        whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if whole:
            yield links(held[0][:whole], held[1][:whole].view(np.uint64), held[2][:whole])
            held = [x[whole:] for x in held]
    if held and len(held[0]):
        yield links(held[0], held[1].view(np.uint64), held[2])


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(a, b): owners of linked fingerprints, enough of them to connect every group.

    ``fingerprints`` holds distinct bits with an owner each. A key that more
    than ``BLOCK`` fingerprints share is split into blocks, and every pair of
    blocks is compared by a task of its own.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, owner = batch.column("bits").to_numpy(), batch.column("owner").to_numpy()
            at, keys = search_keys(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[at]), pa.array(owner[at])],
                                             ["key", "bits", "owner"])

    keys = fingerprints.select("bits", "owner").mapInArrow(keys_of, "key long, bits long, owner long")
    blocks = (
        keys.groupBy("key")
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    own = F.pmod(F.xxhash64("bits"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    grouped = (
        keys.join(blocks, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("key", "bits", "owner", own.alias("own"), "blocks", other)
        .withColumn("group", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
        .select("group", "bits", "owner")
    )
    return (
        grouped.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(lambda batches: _compare(batches, distance), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of ``documents`` (doc_id, text).

    ``fingerprint`` is 16 hex digits. ``component_id`` is the least doc_id that
    can be reached over links, the row's own included. Ids must be integers.
    A null, empty or blank text has fingerprint zero and is linked like any
    other; a text shorter than ``shingle`` words is one shingle. Rows without
    an id get the group of their fingerprint, or null if no row with an id has
    it. ``max_distance`` may be 0 to 3.

    Equal fingerprints are reduced to one owner before the search, so copies
    cost no comparisons.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {LARGEST_DISTANCE}, not {max_distance}")
    io.checkpoint_root(documents.sparkSession)
    marked = fingerprint_documents(documents, shingle).withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("owner")).where("owner IS NOT NULL")
    labels = component_labels(linked_fingerprints(distinct, max_distance), "a", "b")
    groups = distinct.join(labels, distinct["owner"] == labels["node"], "left").select(
        "bits", F.coalesce("label", "owner").alias("component_id")
    )
    return marked.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """``documents`` with one row for each group of near duplicates: the one with the least doc_id.

    All columns stay. Groups go by the texts alone, so different texts under
    one id are no duplicates. Of equal texts with one id one row is kept. Rows
    without an id cannot be told apart and are all kept.
    """
    io.checkpoint_root(documents.sparkSession)
    row_id = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))
    with_id = documents.where("doc_id IS NOT NULL")
    marked = (
        fingerprint_documents(with_id.select(row_id.alias("doc_id"), "text"), shingle)
        .select("doc_id.*", "bits")
        .checkpoint()
    )
    distinct = marked.select("bits", F.col("bits").alias("owner")).distinct()
    labels = component_labels(linked_fingerprints(distinct, max_distance), "a", "b")
    kept = (
        marked.join(labels, marked["bits"] == labels["node"], "left")
        .groupBy(F.coalesce("label", "bits"))
        .agg(F.min(F.struct("id", "text_hash")).alias("kept"))
        .select("kept.*")
    )
    first = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("text_hash"))
    return (
        with_id.select(row_id.alias("row_id"), F.struct("*").alias("row"))
        .select("row_id.*", "row")
        .join(kept, ["id", "text_hash"], "left_semi")
        .withColumn("first", first)
        .where("first = 1")
        .select("row.*")
        .unionByName(documents.where("doc_id IS NULL"))
    )

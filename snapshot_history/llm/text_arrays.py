"""Whole columns of text as numpy arrays inside Arrow tasks.

A column becomes one byte array plus the offset of each text, so that words,
lines and n-grams of many texts are found with a few vector operations
instead of a Python step per word. Arrow batches are cut into slices of about
``SLICE_BYTES`` to bound memory; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``size`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text); a null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; no run crosses into the next text."""
    bounds = offsets[(offsets > 0) & (offsets < len(inside))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[bounds] = inside[bounds]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[bounds - 1] = inside[bounds - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def counts(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted ``positions`` fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of integer ``values`` per text."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class SpanHasher:
    """64-bit hashes of any spans of an array, from prefix sums of a polynomial.

    Hashes compare equal for equal contents wherever they stand. Two different
    spans collide with a chance of about one in 2**64.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray) -> None:
        """``codes``: one 64-bit value per element (see ``of_bytes``)."""
        n = len(codes)
        if len(SpanHasher._powers) <= n:
            SpanHasher._powers = self._geometric(_BASE, n)
            SpanHasher._inverses = self._geometric(pow(_BASE, -1, 1 << 64), n)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * SpanHasher._powers[:n], out=self.prefix[1:])

    @staticmethod
    def _geometric(base: int, n: int) -> np.ndarray:
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHasher:
        """Hasher over the bytes of texts."""
        return cls(_BYTE_CODES[data])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span [start, end)."""
        return (self.prefix[ends] - self.prefix[starts]) * SpanHasher._inverses[starts]

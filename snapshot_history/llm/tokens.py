"""Token ids of many texts with a public tokenizer file.

Encoding is dear and words repeat, so each distinct word is encoded once per
Python worker and remembered. This is exact for tokenizers that drop white
space and never join characters across it, such as a byte-pair encoding with
word ends; ``CachedTokenizer`` is meant for those only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from snapshot_history.llm import text_arrays as ta

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words remembered per worker; beyond that the memory starts anew.
REMEMBERED = 800_000
#: New words encoded as one text.
TOGETHER = 2_000
#: Characters at which str.split() splits, but which are no white space to a tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words(text: str) -> list[str]:
    """The parts of a text between white space."""
    return _WORD.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


class WordEncoder:
    """Encodes many words at once, with the vocabulary of a byte-pair tokenizer that marks word ends.

    It takes a quarter of the tokenizer's own time. Words are parted as the
    tokenizer does it, and each part is closed with a zero byte, which stands
    for the word end in the vocabulary given to the encoder.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str, pattern: str) -> None:
        # Byte-level vocabularies write a byte as the character of that code or, where that is no printable one, as one
        # of the characters from 256 on.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks, self.closes = {}, np.zeros(tokenizer.get_vocab_size(), bool)
        for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
            whole = token.removesuffix(suffix)
            self.closes[rank] = whole != token
            ranks[bytes(byte_of[c] for c in whole) + b"\0" * (whole != token)] = rank
        self.normalizer = tokenizer.normalizer
        self.parts = regex.compile(pattern).findall
        self.pairs = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> WordEncoder | None:
        """The encoder for ``tokenizer``, or None if that is of another kind."""
        described = json.loads(tokenizer.to_str())
        suffix = described["model"].get("end_of_word_suffix")
        steps = (described["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not suffix or [step["type"] for step in steps] != ["Split", "ByteLevel"]:
            return None
        return cls(tokenizer, suffix, steps[0]["pattern"]["Regex"])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """(ids of all words in a row, ids per word), or None if a word may hold a special token or a zero byte."""
        text = " ".join(words)
        if "<|" in text or "\0" in text:
            return None
        normal = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        parts = [self.parts(word) for word in normal.split(" ")]
        if len(parts) != len(words):
            return None
        ids = np.array(self.pairs.encode_ordinary("\0".join(chain(*parts, [""]))), np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1])
        return ids, np.diff(ends[np.cumsum([len(part) for part in parts])], prepend=0)


class CachedTokenizer:
    """Encodes texts word by word, each distinct word once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordEncoder.of(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(REMEMBERED + 1, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids per word)."""
        if self.words and (encoded := self.words.encode(words)):
            return encoded
        lists = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in lists for i in ids], np.uint32), np.array([len(ids) for ids in lists])

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, none of which is known yet."""
        runs = [self._encoded(words[at : at + TOGETHER]) for at in range(0, len(words), TOGETHER)]
        ids, sizes = (np.concatenate(values) for values in zip(*runs))
        known = len(self.codes)
        if known + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(len(words) + len(self.ends), np.int64)])
        ends = self.ends[known] + np.cumsum(sizes)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[known] : ends[-1]] = ids
        self.ends[known + 1 : known + 1 + len(words)] = ends
        self.codes.update(zip(words, range(known, known + len(words))))

    def _codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(codes of all words, number of words per text)."""
        if len(self.codes) > REMEMBERED:
            self._forget()
        # Lower case first where it cannot change the ids: more words are then alike.
        split = [_words(t.lower() if t.isascii() and "<|" not in t else t) for t in texts]
        words = [word for part in split for word in part]
        if new := [word for word in dict.fromkeys(words) if word not in self.codes]:
            self._learn(new)
        return (
            np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)),
            np.fromiter(map(len, split), np.int64, len(split)),
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens per text."""
        codes, n_words = self._codes(texts)
        total = np.concatenate([[0], np.cumsum(self.ends[codes + 1] - self.ends[codes])])
        bounds = np.concatenate([[0], np.cumsum(n_words)])
        return total[bounds[1:]] - total[bounds[:-1]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids per text."""
        codes, n_words = self._codes(texts)
        starts = self.ends[codes]
        sizes = self.ends[codes + 1] - starts
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        bounds = total[np.concatenate([[0], np.cumsum(n_words)])]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """The worker's tokenizer for ``path``; it lives as long as the Python worker."""
    return CachedTokenizer(path)


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` (with a column text) with ``tokens`` in place of the text; a null text has none."""
    others = [field for field in documents.schema if field.name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(path)
        for batch in batches:
            for part in ta.slices(batch):
                tokens = tokenizer.count([text or "" for text in part.column("text").to_pylist()])
                yield part.drop_columns("text").append_column("tokens", pa.array(tokens, pa.int64()))

    schema = T.StructType([*others, T.StructField("tokens", T.LongType())])
    return documents.select(*[f.name for f in others], "text").mapInArrow(count, schema)

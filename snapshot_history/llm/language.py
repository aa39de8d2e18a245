"""Language identification by cross-parsing.

For each language a suffix automaton is built from a bounded sample of
labelled text. A text is cut greedily into the longest phrases that occur in
the sample; text of the same language needs few, long phrases. The language
with the fewest phrases per character wins.

Texts are reduced to lower-case letters with single spaces between words.
They are parsed in independent stretches of ``stretch`` characters, so that
many stretches of many texts advance together through one transition table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_history.llm import text_arrays as ta

UNDETERMINED = "und"
#: Text parsed at once: more stretches advance per step than in other operators' slices.
PARSED_BYTES = 1 << 20
_FAILED = np.uint32(1 << 31)
_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class LanguageSample:
    """Bounds of the labelled sample that the automata are built from."""

    texts: int = 64  #: labelled texts per language, one for each hash bucket of the text
    characters: int = 600  #: length of the excerpt taken from each of them
    letters: int = 63  #: most frequent letters told apart per language; the others match nothing
    stretch: int = 256  #: characters parsed without a restart


def _letters_only(text: str) -> str:
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_transitions(symbols: list[int], width: int) -> np.ndarray:
    """Transition table of the suffix automaton of ``symbols``; 0 is the start and also "none"."""
    table = np.zeros((2 * len(symbols) + 2, width), np.uint32)
    length, link = [0], [-1]
    step: list[dict[int, int]] = [{}]
    last = 0
    for symbol in symbols:
        new = len(step)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        at = last
        while at != -1 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at != -1:
            target = step[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(step)
                length.append(length[at] + 1)
                link.append(link[target])
                step.append(dict(step[target]))
                while at != -1 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    for state, out in enumerate(step):
        for symbol, target in out.items():
            table[state, symbol] = target
    return table[: len(step)]


class LanguageModel:
    """Automata of several languages, each over its own alphabet."""

    def __init__(self, samples: dict[str, list[str]], sample: LanguageSample = LanguageSample()) -> None:
        """``samples``: labelled texts by language."""
        self.stretch = sample.stretch
        texts = {lang: " ".join(map(_letters_only, samples[lang])) for lang in sorted(samples)}
        self.languages = [lang for lang, text in texts.items() if text.strip()]
        alphabets = []
        for lang in self.languages:
            found, times = np.unique(list(texts[lang].replace(" ", "")), return_counts=True)
            alphabets.append([str(c) for _, c in sorted(zip(-times, found))[: sample.letters]])
        letters = sorted({c for alphabet in alphabets for c in alphabet})
        #: Number per code point: 0 is the space, the last one stands for letters in no alphabet.
        unknown = len(letters) + 1
        self.symbol = np.zeros(_CODE_POINTS, np.min_scalar_type(unknown))
        for i, c in enumerate(letters, 1):
            self.symbol[ord(c)] = i
        self.tables = []
        #: Symbol of each automaton per number; its last symbol stands for letters that its alphabet lacks.
        self.own = []
        for lang, alphabet in zip(self.languages, alphabets):
            width = len(alphabet) + 2
            places = {" ": 0} | {c: i for i, c in enumerate(alphabet, 1)}
            table = suffix_transitions([places.get(c, width - 1) for c in texts[lang]], width)
            table[:, width - 1] = 0
            # A failed step ends the phrase and starts the next one with the same character.
            restart = table[0] * np.uint32(width) | _FAILED
            self.tables.append(np.where(table, table * np.uint32(width), restart).ravel())
            self.own.append(np.array([0, *[places.get(c, width - 1) for c in letters], width - 1], np.min_scalar_type(width)))
        self.is_letter = np.zeros(_CODE_POINTS, bool)
        for c in range(_CODE_POINTS):
            self.is_letter[c] = chr(c).isalpha()
        self.symbol[self.is_letter & (self.symbol == 0)] = unknown

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(characters parsed per text, phrases per language and text)."""
        lowered = [text.lower() for text in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.cumsum([0, *map(len, lowered)])
        letter = self.is_letter[points]
        # One space stays before each word; other characters between words go.
        starts, _ = ta.spans(letter, offsets)
        keep = letter.copy()
        gap = starts[~np.isin(starts, offsets)] - 1
        keep[gap] = True
        symbols = self.symbol[points[keep]]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        sizes = np.diff(offsets)
        lanes = -(-sizes // self.stretch)
        of_lane = np.repeat(np.arange(len(texts)), lanes)
        within = np.arange(len(of_lane)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = offsets[:-1][of_lane] + within * self.stretch
        length = np.minimum(offsets[1:][of_lane] - begin, self.stretch)
        order = np.argsort(-length, kind="stable")
        begin, length, of_lane = begin[order], length[order], of_lane[order]
        found = np.zeros((len(self.languages), len(texts)), np.int64)
        active = np.searchsorted(-length, -np.arange(self.stretch), "left")
        state = np.zeros((len(self.languages), len(begin)), np.uint32)
        ended = np.zeros((len(self.languages), len(begin)), np.uint32)
        for i in range(self.stretch):
            n = active[i]
            if not n:
                break
            symbol = symbols[begin[:n] + i]
            for k, table in enumerate(self.tables):
                step = table[state[k, :n] + self.own[k][symbol]]
                ended[k, :n] += step >> np.uint32(31)
                state[k, :n] = step & ~_FAILED
        for k in range(len(self.languages)):
            found[k] = np.bincount(of_lane, ended[k] + 1, minlength=len(texts))
        return sizes, found

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """(language, confidence from 0 to 1) per text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        sizes, found = self.phrases(texts)
        best = found.argmin(0)
        ranked = np.sort(found, 0)
        rival = ranked[1] if len(ranked) > 1 else np.maximum(sizes, ranked[0])
        score = np.where(sizes > 0, 1 - ranked[0] / np.maximum(rival, 1), 0.0)
        return [self.languages[i] if n else UNDETERMINED for i, n in zip(best, sizes)], score


def fit_languages(labelled: DataFrame, sample: LanguageSample = LanguageSample()) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without text or language are ignored.

    Each language gives at most ``sample.texts`` excerpts: texts are hashed into
    that many buckets and each bucket gives its least hash, so copies count once.
    The pick is a plain aggregation, so a language that holds most rows is
    reduced before the shuffle.
    """
    key = F.xxhash64("text")
    excerpt = F.struct(key.alias("key"), F.substring("text", 1, sample.characters).alias("text"))
    picked = (
        labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
        .groupBy("lang", F.pmod(key, F.lit(sample.texts)).alias("bucket"))
        .agg(F.min(excerpt).alias("least"))
        .select("lang", "least.key", "least.text")
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(picked.collect()):
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples, sample)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``documents`` (doc_id, text).

    The whole text is parsed. A text that is null or has no letter gets
    ``und`` with score 0. The score is how many fewer phrases the winner needs
    than the runner-up, as a share; ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, size=PARSED_BYTES):
                texts = [text or "" for text in part.column("text").to_pylist()]
                languages, scores = shared.value.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    source = documents.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")

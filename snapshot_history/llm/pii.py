"""Personal data in text, also where it is disguised.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
as they stand. Disguised ones are found after the text has been normalised by
small transducers: look-alike letters become Latin ones, spelled digits become
digits ("five five five"), and "(at)" or " dot " become "@" and ".". Each
transducer keeps, for every character it puts out, where that character came
from, so a find is mapped back to the characters of the original text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from snapshot_history.llm import text_arrays as ta
from snapshot_history.llm.top_level import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")

#: (start, kind as a position in KINDS, end), in code points, end exclusive.
Span = tuple[int, int, int]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts, and whole runs are taken at once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: A card number in one piece or in four groups of four, amid other numbers but not in a row of such groups.
_CARD_FORM = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|(?<![0-9]{4}[\x20-])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![\x20-][0-9]{4}(?![0-9])))(?![0-9])"
)


def _emails(text: str) -> Iterator[Span]:
    """Matches of local part, "@" and domain, found from each "@" outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        free = at + 1
        if local and (match := _DOMAIN.match(text, at)):
            free = match.end()
            yield at - local, 0, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """The check that the last digit of a card number makes possible."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _cards_beside_numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Card numbers in a run of digits that is none as a whole."""
    for match in _CARD_FORM.finditer(text, start, end):
        if passes_luhn(_NOT_DIGIT.sub("", match[0])):
            yield match.start(), 2, match.end()


def _phone_before_numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """The phone number that a run with too many digits starts with: it ends at the first space after ten digits."""
    digits = 0
    for at in range(start, end):
        if text[at] == " " and digits >= 10:
            if digits <= 15:
                yield start, 3, start + len(text[start:at].rstrip(" ().-"))
            return
        digits += text[at].isdigit()


def identifier_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(identifiers as they stand, those run together with other numbers), each sorted.

    Plain identifiers of one kind do not overlap. A number right behind a phone
    or card number makes the whole run too long for either; the second list
    holds what such a run hides.
    """
    spans = list(_emails(text)) if "@" in text else []
    beside: list[Span] = []
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
            elif len(digits) > 14:
                beside += _cards_beside_numbers(text, *match.span())
    if "." in text:
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                spans.append((match.start(), 1, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            digits = len(_NOT_DIGIT.sub("", match[0]))
            if 10 <= digits <= 15:
                spans.append((match.start(), 3, match.end()))
            elif digits > 15:
                beside += _phone_before_numbers(text, *match.span())
    return sorted(spans), sorted(beside)


#: Letters of other scripts that look like Latin ones, and their Latin forms.
_LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo",
) | {0xFF01 + i: 0x21 + i for i in range(94)}  # full-width forms of "!" to "~"
_LOOK_ALIKE = re.compile("[Α-ωЀ-ӿ！-～]")

#: Spelled digits.
_DIGITS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
}
_DIGIT = "|".join(_DIGITS)
#: A run of at least three spelled digits, perhaps after "plus".
_SPELLED = re.compile(rf"(?i)\b(?:(plus)\s+|\+\s*)?((?:{_DIGIT})(?:[\s,.-]+(?:{_DIGIT}|[0-9]+)){{2,}})\b")
_SPELLED_PART = re.compile(rf"(?i){_DIGIT}|[0-9]")
_AT = r"\s*[\[({<]\s*at\s*[\])}>]\s*"
_DOT = r"\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+"
#: A run of characters before "@", from its start and in one go, so that long runs are read once.
_LOCAL_RUN = r"[a-z0-9_%+-]++"
#: An address with "at" in brackets or, if a disguised dot follows, between spaces. It starts with a run that no other
#: run and dot precede, and has up to ten dots before the "at".
_SPOKEN_ADDRESS = re.compile(
    rf"(?i)(?<![a-z0-9_%+-])(?<![a-z0-9_%+-]\.){_LOCAL_RUN}(?:(?:\.|{_DOT}){_LOCAL_RUN}){{0,10}}"
    rf"(?:(?:{_AT})[a-z0-9-]++(?:(?:\.|{_DOT})[a-z0-9-]++)+|(?:\s+at\s+|@)"
    rf"[a-z0-9-]++(?:(?:\.|{_DOT})[a-z0-9-]++)*(?:{_DOT})(?:{'|'.join(TOP_LEVEL)})\b)"
)
_BRACKETED_AT = re.compile(_AT.removeprefix(r"\s*"))
_SPOKEN_MARK = re.compile(rf"(?i)(?P<at>{_AT}|\s+at\s+)|(?P<dot>{_DOT})")


class Normalised:
    """A rewritten text that knows which source characters each of its characters stands for."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.ends: list[int] | range = range(1, len(text) + 1)

    def rewrite(self, pieces: list[tuple[int, int, str]]) -> None:
        """Replace each (start, end, new text); the new characters stand for the whole replaced stretch."""
        if not pieces:
            return
        text, starts, ends, done = [], [], [], 0
        for start, end, new in [*pieces, (len(self.text), len(self.text), "")]:
            text += [self.text[done:start], new]
            starts += [*self.starts[done:start], *[self.starts[start]] * len(new)] if new else self.starts[done:start]
            ends += [*self.ends[done:start], *[self.ends[end - 1]] * len(new)] if new else self.ends[done:start]
            done = end
        self.text, self.starts, self.ends = "".join(text), starts, ends

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the source that [start, end) stands for."""
        return self.starts[start], self.ends[end - 1]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Replacements that turn runs of spelled digits into digits, each for its own word."""
    pieces = []
    for run in _SPELLED.finditer(text):
        if run[1]:
            pieces.append((run.start(1), run.start(2), "+"))
        done = run.start(2)
        for part in _SPELLED_PART.finditer(text, run.start(2), run.end(2)):
            if part.start() > done:
                pieces.append((done, part.start(), ""))
            pieces.append((*part.span(), _DIGITS.get(part[0].lower(), part[0])))
            done = part.end()
    return pieces


def _spoken_addresses(text: str) -> list[tuple[int, int, str]]:
    """Replacements that turn disguised "@" and "." of addresses into the characters."""
    return [
        (*mark.span(), "@" if mark["at"] else ".")
        for address in _SPOKEN_ADDRESS.finditer(text)
        for mark in _SPOKEN_MARK.finditer(text, *address.span())
    ]


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only after normalising; one may contain a known find, but not lie within it."""
    changed = not text.isascii() and _LOOK_ALIKE.search(text) is not None
    normal = Normalised(text.translate(_LOOK_ALIKES) if changed else text)
    lowered = normal.text.lower()
    if "dot" in lowered or _BRACKETED_AT.search(lowered):
        if pieces := _spoken_addresses(normal.text):
            changed = True
            normal.rewrite(pieces)
    if any(word in lowered for word in _DIGITS):
        if pieces := _spelled_digits(normal.text):
            changed = True
            normal.rewrite(pieces)
    if not changed:
        return []
    # Sorted by start, so the furthest end so far tells whether a known find covers a new one.
    first = [start for start, _, _ in known]
    reach = [0, *accumulate((end for *_, end in known), max)]
    found = []
    plain, beside = identifier_spans(normal.text)
    for start, kind, end in plain + beside:
        start, end = normal.source(start, end)
        if end > reach[bisect_right(first, start)]:
            found.append((start, kind, end))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain spans, all spans) of a text, each sorted by start and kind."""
    plain, beside = identifier_spans(text)
    known = sorted(plain + beside)
    return plain, sorted(known + disguised_spans(text, known))


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text); the whole text is searched.

    Returns doc_id, n_email, n_ip, n_card, n_phone (plain ones), base_sha256
    (of the plain spans as text) and spans (all of them as kind:start:end in
    code points, end exclusive). A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                rows = []
                for text in part.column("text").to_pylist():
                    plain, spans = find_spans(text or "")
                    kinds = [kind for _, kind, _ in plain]
                    digest = hashlib.sha256(_joined(plain).encode()).hexdigest()
                    rows.append((*map(kinds.count, range(len(KINDS))), digest, _joined(spans)))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
    source = documents.select("doc_id", "text")
    columns = ", ".join(f"{name} {'string' if t == pa.string() else 'long'}" for name, t in zip(names, types))
    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {columns}")


def masked(text: str) -> str:
    """The text with every find replaced by its kind in square brackets; overlapping finds give one mark."""
    _, spans = find_spans(text)
    if not spans:
        return text
    reach = [0, *accumulate((end for *_, end in spans), max)]
    pieces, done = [], 0
    for (start, kind, _), before, after in zip(spans, reach, reach[1:]):
        if start >= before:
            pieces += [text[done:start], f"[{KINDS[kind]}]"]
        done = after
    return "".join([*pieces, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` masked; every other column and null texts stay as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                texts = [None if text is None else masked(text) for text in part.column("text").to_pylist()]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return documents.mapInArrow(mask, documents.schema)

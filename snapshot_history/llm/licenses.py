"""License notices by exact set-similarity join.

A text block matches a license template if it contains at least ``threshold``
of the template's distinct words, close together. Blocks are overlapping
stretches of words that cross line breaks, as notices are often wrapped. Every
matching pair is found, and few blocks are compared:

* a text without any of a template's longest words lacks too many of its words,
  so texts that have none for any template are not cut into blocks;
* words are ordered by how many blocks of the corpus hold them, rarest first.
  A matching block must hold one of a template's first few words in that order
  (prefix filter), so only blocks with such a word are joined;
* a block with too few template words cannot match (length filter);
* neither can a pair whose shared word stands so late in both orders that too
  few words are left behind it (positional filter).

Words that no template has never count, so they are dropped from the blocks at
once. Exact phrases are found beside this, anywhere in the text.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}



class Notice(NamedTuple):
    """Words by which a license is granted."""

    label: str
    text: str
    #: Words that make it another license if they stand between the others.
    without: str = ""


_OTHER_CC = "noncommercial sharealike noderivatives nc sa nd"
_OTHER_GPL = "lesser affero library"
TEMPLATES = [
    Notice("agpl-3.0", "gnu affero general public license version 3"),
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by-4.0", "creative commons attribution 4 0", _OTHER_CC),
    Notice("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0", "sharealike noderivatives"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "sa nd"),
    Notice("cc-by-sa-4.0", "creative commons attribution sharealike 4 0", "noncommercial"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "nc"),
    Notice("cc0-1.0", "to the extent possible under law the author has waived all copyright and related rights"),
    Notice("epl-2.0", "eclipse public license 2 0"),
    Notice("gpl-2.0", "gnu general public license version 2", _OTHER_GPL),
    Notice("gpl-3.0", "gnu general public license version 3", _OTHER_GPL),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Notice("lgpl-2.1", "gnu lesser general public license version 2 1"),
    Notice("lgpl-3.0", "gnu lesser general public license version 3"),
    Notice("mit", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Licenses that are also found by their identifier in the first lines of source files.
IDENTIFIERS = [
    "0bsd", "agpl-3.0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc-by-sa-4.0", "cc0-1.0", "epl-2.0",
    "gpl-2.0", "gpl-3.0", "isc", "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense",
]
TEMPLATES += [
    Notice(name, "spdx license identifier " + " ".join(re.split("[-.]", name))) for name in IDENTIFIERS
]
#: A notice may be spread over this many times its words, for comment signs and insertions.
SPREAD = 1.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of a-z, digits and characters beyond ASCII, once A-Z is in lower case.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _places_of(phrase: str, label: str) -> Column:
    """Array of (place, label) where ``phrase`` stands in the column ``words``; places count from 0."""
    parts = phrase.split()

    def at_phrase(word: Column, place: Column) -> Column:
        rest = F.slice("words", place + 1, len(parts))
        return F.when((word == parts[0]) & (rest == _strings(parts)), place.cast("long"))

    def marked(place: Column) -> Column:
        return F.struct(place.alias("place"), F.lit(label).alias("label"))

    return F.transform(F.array_compact(F.transform("words", at_phrase)), marked)


def matching_blocks(
    blocks: DataFrame, templates: list[Notice], threshold: float, spread: float | None = None
) -> DataFrame:
    """(row, label, containment) for every block of ``blocks`` (row, block) that contains a template.

    ``containment`` is the share of the template's distinct words that the
    block holds. With ``spread``, enough of them must stand within ``spread``
    times as many words as the template has, without any word it excludes.
    """
    notices = [Notice(*template) for template in templates]
    wanted = [(notice, sorted(set(notice.text.split()))) for notice in notices]
    vocabulary = sorted({word for _, words in wanted for word in words})
    split = F.split(F.lower("block"), _BETWEEN)
    counted = (
        blocks.select(F.explode(F.array_intersect(_strings(vocabulary), split)).alias("word")).groupBy("word").count()
    )
    blocks_with = dict(counted.collect())  # at most one row per template word
    order = sorted(vocabulary, key=lambda word: (blocks_with.get(word, 0), word))

    index = []
    for notice, words in wanted:
        needed = ceil(threshold * len(words))
        reach = ceil((spread or 1) * len(notice.text.split()))
        ranked = sorted(words, key=order.index)
        for place, word in enumerate(ranked[: len(words) - needed + 1]):
            index.append((word, notice.label, ranked, needed, place, reach, notice.without.split()))
    prefixes = blocks.sparkSession.createDataFrame(
        index,
        "word string, label string, template array<string>, needed int, place int, reach int, without array<string>",
    )

    least = min(ceil(threshold * len(words)) for _, words in wanted)
    text = split if spread else _strings([])
    ordered = blocks.select("row", F.array_intersect(_strings(order), split).alias("words"), text.alias("text")).where(
        F.size("words") >= least
    )
    behind = F.least(F.size("template") - F.col("place"), F.size("words") - F.col("at"))
    shared = F.size(F.array_intersect("template", "words"))

    def holds_template(start: Column) -> Column:
        near = F.slice("text", start, F.col("reach"))
        enough = F.size(F.array_intersect("template", near)) >= F.col("needed")
        return enough & ~F.arrays_overlap(near, "without")

    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("text") - F.col("reach") + 1))
    return (
        ordered.select("row", "words", "text", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(prefixes), "word")
        .where((F.size("words") >= F.col("needed")) & (behind >= F.col("needed")))
        .where(shared >= F.col("needed"))
        .where(F.exists(starts, holds_template) if spread else F.lit(True))
        .select("row", "label", (shared / F.size("template")).alias("containment"))
    )


def text_blocks(text: Column, words: int) -> Column:
    """Array of stretches of ``text``; any ``words`` words in a row lie within one of them."""
    stretch = F.lit(rf"(?:\S++\s*+){{1,{2 * words}}}")
    # The second row of stretches starts half a stretch later.
    later = F.regexp_replace(text, rf"\A\s*+(?:\S++\s*+){{{words}}}", "")
    return F.concat(*[F.regexp_extract_all(part, stretch, F.lit(0)) for part in (text, later)])


def may_match(text: Column, templates: list[Notice], threshold: float) -> Column:
    """Whether ``text`` has one of the words of which a matching text cannot lack all, for any template."""
    marks = set()
    for notice in templates:
        words = sorted(set(notice.text.split()), key=lambda word: (-len(word), word))
        marks.update(words[: len(words) - ceil(threshold * len(words)) + 1])
    return reduce(Column.__or__, [F.contains(F.lower(text), F.lit(word)) for word in sorted(marks)])


def scan_licenses(
    documents: DataFrame, templates: list[Notice] = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (the first and last such place, or null), base_labels, labels
    (with those of matching templates; both sorted and comma-joined) and score
    (best containment of a matching template; 1 for an exact phrase, else 0).
    A null text counts as empty. Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    # Ids may repeat or be null, so results find their way back by id and text.
    rows = documents.select("doc_id", text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    longest = ceil(SPREAD * max(len(notice.text.split()) for notice in templates))
    blocks = rows.where(may_match(F.col("text"), templates, threshold)).select(
        "row", F.explode(text_blocks(F.col("text"), longest)).alias("block")
    )
    matched = (
        matching_blocks(blocks, templates, threshold, SPREAD)
        .groupBy("row")
        .agg(F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    )
    may_hold = reduce(
        Column.__or__, [F.contains(F.lower("text"), F.lit(max(phrase.split(), key=len))) for phrase in PHRASES]
    )
    words = F.filter(F.split(F.translate("text", _UPPER, _LOWER), _BETWEEN), lambda word: word != "")
    based = rows.select(
        "doc_id",
        "row",
        F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(may_hold, words).otherwise(_strings([])).alias("words"),
    ).select("doc_id", "row", "n_words", F.concat(*[_places_of(*x) for x in PHRASES.items()]).alias("places"))
    own = F.array_distinct(F.col("places.label"))
    every = F.array_union(own, F.coalesce("matched", F.array().cast("array<string>")))
    return based.join(matched, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"),
        F.array_max("places.place").alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )

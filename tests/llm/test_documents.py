"""Operators over documents: built rows with nulls, blanks, repeats and clashing columns."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapshot_history.llm import language, licenses, mixing, packing, pii, quality, simhash
from snapshot_history.llm.token_rollup import TokenRollup, deletes, inserts, revisions
from snapshot_history.llm.tokens import CachedTokenizer, tokenizer_file
from snapshot_history.sources import io
from tests.helpers import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, bits string, row int"
PLAIN = "the quick brown fox jumps over the lazy dog while seven old men watch from the far side of a river"
#: Made up for the tests: nulls in every column, blanks, a repeated row and a repeated id.
ODD = [
    (1, PLAIN, "en", "a", 9, 1.0, "x", 1),
    (1, PLAIN, "en", "a", 9, 1.0, "x", 1),
    (2, None, None, None, None, None, None, None),
    (3, "", "en", "a", 0, 1.0, "x", 1),
    (4, " \t\n ", "en", "b", 4, 1.0, "x", 1),
    (5, "12 34 !?", None, "b", 8, 1.0, "x", 1),
    (None, PLAIN.upper(), "en", None, 9, 1.0, "x", 1),
    (6, "word " * 30_000, "en", "b", 150_000, 1.0, "x", 1),
    (7, "one\ntwo\n one\ntwo\n\n" + PLAIN, "en", "a", 9, 1.0, "x", 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def measures(text):
    """The text measures, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_a_plain_count(spark, odd):
    stored = io.read_table(spark, data_dir("sf0.001"), "documents")
    for documents in (odd, stored):
        rows = documents.select("doc_id", "text").collect()
        trusted = documents.select("doc_id").limit(3)
        found = Counter(tuple(r)[:6] for r in quality.judge_documents(documents, trusted).collect())
        assert found == Counter((r.doc_id, *measures(r.text or "")) for r in rows)


def test_quality_keeps_trusted_looking_text_and_rejects_junk(spark):
    tables = data_dir("sf0.1")
    labels = io.read_table(spark, tables, "labels")
    half = F.col("doc_id") % 2 == 0
    trusted = quality.trusted_ids(labels, half & (F.col("quality") == 1), 20_000)
    judged = quality.judge_documents(io.read_table(spark, tables, "documents"), trusted)
    shares = dict(judged.where("NOT base_failed").join(labels.where(~half), "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] > 0.995 and shares[0] < 0.05


def test_kept_documents_keep_their_columns(odd, none):
    nobody = none.select("doc_id")
    kept = quality.keep_good_documents(odd, nobody)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 2, None: 1, 7: 1}
    assert quality.keep_good_documents(none, nobody).count() == quality.judge_documents(none, nobody).count() == 0


def test_language_of_held_out_documents(spark, odd, none):
    documents = io.read_table(spark, data_dir("sf0.1"), "documents").where("n_chars > 40")
    held_out = F.col("doc_id") % 4 == 1
    model = language.fit_languages(documents.where(~held_out))
    right = language.identify_languages(documents.where(held_out), model).join(documents, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99
    found = [(r.doc_id, r.lang_pred) for r in language.identify_languages(odd, model).collect()]
    assert {i for i, lang in found if lang == language.UNDETERMINED} == {2, 3, 4, 5} and len(found) == len(ODD)
    unlearned = language.fit_languages(none)
    assert {r.lang_pred for r in language.identify_languages(odd, unlearned).collect()} == {language.UNDETERMINED}


def test_a_small_language_keeps_its_own_letters():
    """Made-up samples: two scripts with many letters and texts, and one with few."""
    def text(first, n, seed):
        picks = np.random.default_rng(seed).integers(0, n, 400)
        return "".join(chr(first + int(i)) for i in picks)

    large = {"ka": [text(0x10D0, 33, i) for i in range(40)], "hy": [text(0x561, 38, i) for i in range(40)]}
    model = language.LanguageModel(large | {"th": [text(0xE01, 40, 1)]})
    found, scores = model.predict([text(0xE01, 40, 2), text(0x10D0, 33, 99), text(0x561, 38, 99)])
    assert found == ["th", "ka", "hy"] and scores.min() > 0


def test_automaton_knows_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    table = language.suffix_transitions(text, 4)
    for length in range(1, 5):
        for word in np.ndindex(*[4] * length):
            state = 0
            for symbol in word:
                state = table[state, symbol]
                if not state:
                    break
            assert bool(state) == any(tuple(text[i : i + length]) == word for i in range(len(text)))


def test_near_duplicate_groups_match_all_pairs(spark, odd, none):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.array([[1 << int(b) for b in rng.choice(64, 5, replace=False)] for _ in range(1500)], np.uint64)
    near = centres[rng.integers(0, 60, 1500)]
    for i in range(5):
        near = near ^ np.where(rng.random(1500) < 0.4, flips[:, i], np.uint64(0))
    bits = np.unique(near)
    table = spark.createDataFrame([(int(b), i) for i, b in enumerate(bits.view(np.int64))], "bits long, owner long")
    labels = {r.node: r.label for r in simhash.component_labels(simhash.linked_fingerprints(table, 3), "a", "b").collect()}
    group = list(range(len(bits)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 3):
            a, b = sorted((root(i), root(int(j))))
            group[b] = a
    assert [labels.get(i, i) for i in range(len(bits))] == [root(i) for i in range(len(bits))]

    found = {(r.doc_id, r.fingerprint == "0" * 16, r.component_id) for r in
             simhash.near_duplicate_groups(odd, 3, 3).where("doc_id IS NULL OR doc_id < 6").collect()}
    assert found == {(1, False, 1), (None, False, 1), (2, True, 2), (3, True, 2), (4, True, 2), (5, False, 5)}
    kept = simhash.drop_near_duplicates(odd, 3, 3)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 5, 6, 7]
    assert simhash.drop_near_duplicates(none, 3, 3).count() == 0


def test_different_texts_under_one_id_are_all_kept(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (5, a), (5, b), (5, b), (1, c), (None, c), (None, b)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (5, b), (1, c), (None, c), (None, b)])


def test_blocks_of_a_crowded_key_lose_no_link(spark, monkeypatch):
    bits = [1 << i for i in range(40)]
    table = spark.createDataFrame([(b, i) for i, b in enumerate(bits)], "bits long, owner long")
    monkeypatch.setattr(simhash, "BLOCK", 4)
    labels = simhash.component_labels(simhash.linked_fingerprints(table, 3), "a", "b").collect()
    assert {(r.node, r.label) for r in labels} == {(i, 0) for i in range(1, 40)}


@pytest.mark.parametrize("text, spans", [
    ("mail a.b@c-d.org, x@y", ["email:5:16"]),
    ("1.2.3.4.5 and 300.1.1.1", ["ip:0:7"]),
    ("4111 1111 1111 1111 or 4111 1111 1111 1112", ["card:0:19"]),
    ("+1 (212) 555-0123.", ["phone:0:17"]),
    ("+1 (212) 555-0123 10.20.30.40", ["phone:0:17", "ip:18:29"]),
    ("no 77 4111111111111111 9", ["card:6:22"]),
    ("1999 2000 2001 2002 2003 2004 2005 2006 2007", []),
    ("write to john (at) example (dot) com now", ["email:9:36"]),
    ("mail jоhn@example.com", ["email:5:21", "email:7:21"]),  # the second letter of the name is Cyrillic
    ("call plus one two one two five five five oh one two three", ["phone:5:57"]),
    ("look at the dot on the map at ten", []),
    # Made-up addresses.
    ("jane at firm dot pl", ["email:0:19"]),
    ("ask jane at firm dot co dot jp now", ["email:4:30"]),
    ("jane { at } firm.com", ["email:0:20"]),
    ("jane < at > firm.com", ["email:0:20"]),
    ("jane (\tAT ) firm.com", ["email:0:20"]),
])
def test_personal_data_is_found_where_it_stands(text, spans):
    assert pii._joined(pii.find_spans(text)[1]).split(",") == (spans or [""])


def test_masking_keeps_rows_and_columns(spark, odd, none):
    masked = pii.mask_personal_data(odd.withColumn("text", F.concat("text", F.lit(" a@b.cd"))))
    assert masked.columns == odd.columns
    texts = [r.text for r in masked.collect()]
    assert texts.count(None) == 1 and sum(t.endswith(" [email]") for t in texts if t) == len(ODD) - 1
    assert pii.scan_personal_data(odd).count() == len(ODD) and pii.scan_personal_data(none).count() == 0


def test_cached_tokens_equal_whole_texts(spark):
    path = tokenizer_file()
    plain, cached = Tokenizer.from_file(path), CachedTokenizer(path)
    rng, alphabet = np.random.default_rng(1), list("aaeehinorstz'sA.,-7 éßÉ\n")
    texts = [r[0] or "" for r in io.read_table(spark, data_dir("sf0.001"), "documents").select("text").collect()]
    texts += ["", "Ǆ J̌ ΣΑΣ İstanbul", "a<|endoftext|>b <|ENDOFTEXT|>", "é x y don't 12.5%"]
    want = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in cached.encode(texts)] == want
    assert cached.count(texts).tolist() == [len(x) for x in want]


def test_packing_places_every_token_once(odd, none):
    rows = packing.pack_documents(odd, tokenizer_file(), capacity=64).toPandas()
    assert rows[rows.doc_id != 6].groupby("doc_id", dropna=False).piece.count().sum() == len(ODD) - 1
    assert rows[rows.doc_id == 6].length.sum() == 30_001
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(none, tokenizer_file()).count() == 0


def test_best_fit_comes_close_to_the_bound():
    rng = np.random.default_rng(1)
    lengths = Counter(np.minimum(rng.geometric(0.004, 20_000), 1000).tolist())
    used = {s + i for _, _, n, s, _ in packing.best_fit(lengths, 1000) for i in range(n)}
    assert len(used) <= 1.01 * sum(k * v for k, v in lengths.items()) / 1000 + 1


@pytest.mark.parametrize("text", [
    "a" * 1_000_000 + " dot", "a." * 500_000 + " dot", "a dot " * 150_000, "x at " + "a." * 500_000 + " dot", "one " * 100_000,
])
def test_long_texts_are_searched_in_one_pass(text):
    start = time.process_time()
    pii.find_spans(text)
    assert time.process_time() - start < 20  # a search from every character would take days


def test_license_phrases_and_notices(spark, none):
    rows = [
        (1, "Some text. CC-BY!\nAll rights\nreserved"),
        (2, "Code under the GNU General  Public License."),
        (2, "x\nLicensed under the Apache License, Version 2.0. y"),
        (None, "apache license"),
        (4, None),
    ]
    found = [tuple(r) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert Counter(found) == Counter([
        (1, 7, 2, 2, 4, "cc-by,reserved", "cc-by,reserved", 1.0),
        (2, 7, 1, 4, 4, "gpl", "gpl", 1.0),
        (2, 10, 0, None, None, "", "apache-2.0", 1.0),
        (None, 2, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ])
    assert licenses.scan_licenses(none).count() == 0


WRAPPED_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
}


@pytest.mark.parametrize("before", [0, 1, 20, 40, 333])
def test_notices_wrapped_over_lines_are_found(spark, before):
    rows = [(label, "word " * before + "\n" + sign + notice.replace("\n", "\n" + sign) + "\nmore words" * 30)
            for label, notice in WRAPPED_NOTICES.items() for sign in ("", " * ")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 4 and all(r.labels == r.doc_id for r in found)


FILM = "The film was released in May under a new name. She went to MIT and later lost her driving license."


@pytest.mark.parametrize("text, labels", [
    (FILM, ""),
    ("word " * 5_000 + FILM + " word" * 5_000, ""),
    ("word " * 5_000 + "Released under the MIT license." + " word" * 5_000, "mit"),
    ("This work is licensed under the Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("Licensed under a Creative Commons\nAttribution-ShareAlike 4.0 License", "cc-by-sa-4.0"),
    ("under the terms of the Eclipse Public License v. 2.0 which is available at", "epl-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is", "isc"),
    ("the GNU Lesser General Public License, version 2.1", "gpl,lgpl-2.1"),
    ("the GNU Affero General Public License,\n# version 3", "agpl-3.0,gpl"),
    ("// SPDX-License-Identifier: Apache-2.0\nint main() {}", "apache-2.0"),
    ("The public was in the general mood for a version of the play by 3 authors; a gnu has a license.", ""),
])
def test_only_notices_get_labels(spark, text, labels):
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == labels and found.score == (1.0 if labels else 0.0)


def test_filters_lose_no_matching_block(spark):
    templates = [("a", "p q r s t u v w x y"), ("b", "p q r"), ("c", "m n o p q")]
    rng = np.random.default_rng(3)
    blocks = [(i, " ".join(rng.choice(list("klmnopqrstuvwxyz"), rng.integers(1, 25)))) for i in range(400)]
    found = {(r.row, r.label) for r in licenses.matching_blocks(
        spark.createDataFrame(blocks, "row long, block string"), templates, 0.7).collect()}
    want = {(i, label) for i, block in blocks for label, text in templates
            if len(set(text.split()) & set(block.split())) >= 0.7 * len(text.split())}
    assert found == want and want


def test_masking_addresses_keeps_the_topic(spark):
    rows = [(1, "Write to jane@firm.example today."), (2, "No address here."), (3, "under a license of jane@firm.example")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    topics = [
        [r.topic for r in table.orderBy("doc_id").select(mixing.text_topic(F.col("text")).alias("topic")).collect()]
        for table in (documents, pii.mask_personal_data(documents))
    ]
    assert topics[0] == topics[1] == ["contact", "prose", "legal"]


def test_mixture_meets_all_targets(spark, odd, none):
    documents = io.read_table(spark, data_dir("sf0.01"), "documents").select(
        "doc_id", "source", "lang", mixing.text_topic(F.col("text")).alias("topic"),
        mixing.word_count(F.col("text")).alias("tokens"))
    rows = mixing.sampling_probabilities(documents, power=0.5).toPandas()
    assert rows.probability.between(0, 1).all()
    for dimension in mixing.DIMENSIONS:
        before = rows.groupby(dimension).tokens.sum() ** 0.5
        after = (rows.tokens * rows.probability).groupby(rows[dimension]).sum()
        np.testing.assert_allclose(after / after.sum(), before / before.sum(), rtol=2e-3)
    sampled = mixing.sample_mixture(odd)
    assert sampled.columns == odd.columns
    assert {r.doc_id for r in sampled.collect()} <= {1, 5, 6, 7, None}
    assert mixing.sample_mixture(none).count() == 0


def mostly_one_language(spark, share):
    """Eight sources with a million tokens each, ``share`` of them in one language: four in English, four in others."""
    home = ["en"] * 4 + ["de", "de", "fr", "es"]
    rows = [(f"{i}{lang}", f"s{i}", lang, "prose", 1e6 * (share if lang == own else (1 - share) / 3))
            for i, own in enumerate(home) for lang in ("en", "de", "fr", "es")]
    return spark.createDataFrame(rows, "doc_id string, source string, lang string, topic string, tokens double")


def test_small_cells_do_not_thin_out_the_corpus(spark):
    rows = mixing.sampling_probabilities(mostly_one_language(spark, 0.99)).toPandas()
    assert (rows.tokens * rows.probability).sum() > 0.9 * rows.tokens.sum()
    for dimension in mixing.DIMENSIONS:
        before = rows.groupby(dimension).tokens.sum() ** 0.9
        after = (rows.tokens * rows.probability).groupby(rows[dimension]).sum()
        np.testing.assert_allclose(after / after.sum(), before / before.sum(), rtol=0.05)


def test_raked_weights_equal_plain_proportional_fitting(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{i}", lang, topic, float(rng.integers(10, 10_000))) for i in range(5) for lang in ("en", "de", None)
            for topic in ("prose", "table") if (i, lang) != (0, "de")]
    cells = mixing.tempered_targets(
        spark.createDataFrame(rows, "source string, lang string, topic string, tokens double"), 0.5)
    found = mixing.rake(cells).toPandas().fillna({"lang": "none"})
    weights = found.tokens / found.tokens.sum()
    for _ in range(500):
        for dimension in mixing.DIMENSIONS:
            weights *= found[f"target_{dimension}"] / weights.groupby(found[dimension]).transform("sum")
    np.testing.assert_allclose(found.weight / found.tokens.sum(), weights, rtol=5e-3)


def test_raking_meets_targets_that_only_small_cells_can_meet(spark):
    cells = mixing.rake(mixing.tempered_targets(mostly_one_language(spark, 0.999), 0.9)).toPandas()
    for dimension in mixing.DIMENSIONS:
        found = cells.groupby(dimension).weight.sum() / cells.tokens.sum()
        np.testing.assert_allclose(found, cells.groupby(dimension)[f"target_{dimension}"].first(), rtol=1e-3)


def test_rollup_follows_signed_changes_and_repeated_commits(spark):
    rollup = TokenRollup(spark, io.new_run_folder(spark, "rollup_test"))
    assert rollup.totals().count() == 0
    schema = "source string, lang string, tokenizer string, tokens long, old_tokens long"
    rows = lambda *x: spark.createDataFrame(list(x), schema)
    for _ in range(2):
        rollup.commit("1", inserts(rows(("a", "en", "v1", 10, None), ("a", "en", "v1", 5, None), (None, None, "v1", 3, None))))
    rollup.commit("2", deletes(rows(("a", "en", "v1", 5, None))).union(revisions(rows((None, None, "v1", 7, 3)))))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v1", 1, 10), (None, None, "v1", 1, 7)}
    rollup.commit("2", deletes(rows()))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v1", 2, 15), (None, None, "v1", 1, 3)}


@pytest.mark.parametrize("stored", [True, False])
def test_pipeline_stages_keep_the_document_columns(spark, odd, none, stored):
    """Stored and odd documents together, with columns named like those the stages make; and no document at all."""
    import corpus_pipeline

    tables = data_dir("sf0.001")
    docs = io.read_table(spark, tables, "documents").unionByName(odd, allowMissingColumns=True) if stored else none
    docs = docs.withColumns({"row": F.lit("r"), "component_id": F.lit(1), "topic": F.lit("t"), "rank": F.lit(None)})
    schema = docs.schema.simpleString()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.schema.simpleString() == schema
    # An id may stay on several documents, but only if their texts differ.
    kept = [tuple(r) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    ids = [doc_id for doc_id, _ in kept]
    assert len(kept) == len(set(kept)) and bool(ids) == stored
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.collect()} >= set(ids)

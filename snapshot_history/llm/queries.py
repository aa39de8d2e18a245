"""The operators with production parameters, each over a folder of tables.

Every function takes (spark, tables_dir) and returns one row per document,
vector or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_history.llm import (
    filter_audit, hard_negatives, html_text, kmeans_tree, language, licenses, mixing, packing, pii, quality, simhash,
    topk,
)
from snapshot_history.llm.token_rollup import TokenRollup, deletes, inserts
from snapshot_history.llm.tokens import WORD_TOKENIZER, count_tokens, tokenizer_file
from snapshot_history.sources import io


def scaled(vector: str) -> Column:
    """Components as whole numbers, so that inner products are exact; a non-finite one stays as it is."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")).otherwise(x)
    )


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector.

    Components are scaled to whole numbers first, so scores are exact. Vectors
    with null or non-finite components take no part.
    """
    # NaN counts as larger than infinity. Rounding would turn both into ordinary numbers.
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = io.read_table(spark, tables_dir, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"),
    )
    found = topk.top_k(vectors.where("id % 50 = 0"), vectors, 5)
    return found.withColumn("rank", F.col("rank").cast("int"))


def trusted_documents(spark: SparkSession, tables_dir: str, rules: quality.QualityRules) -> DataFrame:
    """Ids of documents labelled good and not toxic, at most as many as ``rules`` allow."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return quality.trusted_ids(io.read_table(spark, tables_dir, "labels"), good, rules.max_trusted)


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures, score against trusted text and the verdict for every document."""
    rules = quality.QualityRules()
    documents = io.read_table(spark, tables_dir, "documents")
    return quality.judge_documents(documents, trusted_documents(spark, tables_dir, rules), rules)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no language model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents that are not held out."""
    documents = io.read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    # A null id is not held out either.
    learned = documents.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    model = language.fit_languages(learned.select("text", "lang"))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash over three-word shingles; documents within three bits of each other form groups."""
    return simhash.near_duplicate_groups(io.read_table(spark, tables_dir, "documents"), shingle=3, max_distance=3)


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece: where each document's tokens lie in sequences of 2048 tokens."""
    documents = io.read_table(spark, tables_dir, "documents")
    return packing.pack_documents(documents, tokenizer_file(), capacity=2048)


def sample_balanced_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its chance of being sampled into a balanced mixture, and whether it is."""
    documents = io.read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        mixing.text_topic(F.col("text")).alias("topic"),
        mixing.word_count(F.col("text")).alias("tokens"),
    )
    return mixing.sampling_probabilities(documents)


def roll_up_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer, after a change of tokenizer.

    Documents are first counted by words, which is quick. A second batch takes
    those counts away and adds the counts of the real tokenizer.
    """
    documents = io.read_table(spark, tables_dir, "documents").select("source", "lang", "text")
    by_words = documents.select(
        "source", "lang", F.lit("words").alias("tokenizer"), mixing.word_count(F.col("text")).alias("tokens")
    )
    tokenized = count_tokens(documents, tokenizer_file()).withColumn("tokenizer", F.lit(WORD_TOKENIZER))
    rollup = TokenRollup(spark, io.new_run_folder(spark, "token_rollup"))
    rollup.commit("first-count", inserts(by_words))
    rollup.commit("new-tokenizer", deletes(by_words).unionByName(inserts(tokenized)))
    return rollup.totals()


def scan_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(io.read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.scan_personal_data(io.read_table(spark, tables_dir, "documents"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(io.read_table(spark, tables_dir, "pages"))


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector, as a tree search finds them."""
    vectors = io.read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return kmeans_tree.nearest_neighbours(vectors, "id % 50 = 0", 5)


def mine_training_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five positives.

    Every seventh vector gets the next label, so that some labels are wrong as
    in real training data. Components are scaled to whole numbers.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = io.read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled("embedding").alias("vector"), label.alias("label")
    )
    return hard_negatives.mine_hard_negatives(vectors, "id % 100 = 0")


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per language, in each order they could run in."""
    documents, labels = (io.read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_orders(filter_audit.document_failures(documents, labels))

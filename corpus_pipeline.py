"""From raw documents to packed training sequences.

Each stage works on everything that the stage before it kept. Results are
written as Parquet between the stages, so a lost executor or a stopped run
never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_history.llm import mixing, packing, pii, quality, queries, simhash
from snapshot_history.llm.tokens import tokenizer_file
from snapshot_history.sources import io


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look unlike trusted text."""
    rules = quality.QualityRules()
    return quality.keep_good_documents(docs, queries.trusted_documents(spark, sf_dir, rules), rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks and bring the length column up to date."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048; one row per piece."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages; returns what the last one does."""
    folder = io.new_run_folder(spark, "corpus_pipeline")
    docs = io.read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

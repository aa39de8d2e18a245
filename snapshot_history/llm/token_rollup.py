"""Token totals by source, language and tokenizer version, kept current by deltas.

Totals are never recounted. Every batch of changes is reduced to signed sums
and stored under the batch's id: an insert adds a document's tokens, a delete
takes them away, a revision adds the difference between the new count and the
old one. The totals are the sums over all batches.

A batch is written to a folder of its own, as a whole. Committing it again,
after a failure or by mistake, replaces that folder and changes no total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_history.sources import io

KEYS = ("source", "lang", "tokenizer")
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts`` (source, lang, tokenizer, tokens)."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), F.coalesce("tokens", F.lit(0)).alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take away documents counted before."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.coalesce("tokens", F.lit(0))).alias("tokens"))


def revisions(counts: DataFrame) -> DataFrame:
    """Changes from ``old_tokens`` to ``tokens`` of documents that stay."""
    grown = F.coalesce("tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    return counts.select(*KEYS, F.lit(0).alias("documents"), grown.alias("tokens"))


class TokenRollup:
    """Totals kept in the folder ``root``, which all executors must share."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store ``changes`` (see ``inserts``, ``deletes``, ``revisions``) as ``batch``.

        Rows are summed before the shuffle. Keys may be null and form a total
        of their own. An empty batch is stored as well, so it can replace an
        earlier one of the same id.
        """
        summed = changes.groupBy(*KEYS).agg(
            F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens")
        )
        summed.write.mode("overwrite").parquet(f"{self.root}/batch={batch}")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens over all batches; keys without documents are left out."""
        if not io.path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], _DELTAS).drop("batch")
        return (
            self.spark.read.schema(_DELTAS)
            .parquet(self.root)
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0))
        )

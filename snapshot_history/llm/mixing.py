"""Mixing sources to target weights by raking with bounds.

Documents fall into cells by source, language and topic. The token weights of
the cells are raked: scaled by one factor per source, language and topic, so
that the totals by each of the three meet their targets. A document is then
sampled with the ratio of its cell's raked weight to its cell's tokens, so the
expected sample meets every target at once.

The highest ratio sets how much of the corpus can be kept. Where targets
disagree, only small cells could settle it, at very high ratios, so the ratios
are bounded and such targets are met as nearly as the bounds allow.

Documents are reduced to cells by built-in functions before anything is
shuffled, and a document's text never is. Only the cells reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_history.operators.lookups import bounded_broadcast
from snapshot_history.sources import io

DIMENSIONS = ("source", "lang", "topic")
#: Ratios that no fit goes beyond.
WIDEST = (1e-9, 1e9)
#: How readily targets that cannot all be met give way, so that no factor grows without end.
SOFTNESS = 3e-4
#: Weights have settled once a sweep changes none of them by more than this share of the largest.
SETTLED = 1e-6
#: Share of the target weights whose needs do not widen the bounds, so that a few rare values cannot.
RARE = 0.01
#: Bounds are widened by this factor as long as that takes away at least this share of what the targets miss.
WIDEN, WORTHWHILE = 1.1, 0.2


def tempered_targets(cells: DataFrame, power: float) -> DataFrame:
    """Add ``target_<dimension>``: each value's share of all tokens, raised to ``power`` and scaled to sum to 1.

    A power of 1 keeps the shares of the corpus; smaller powers give rare
    values more weight.
    """
    for dimension in DIMENSIONS:
        totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
        shares = totals.crossJoin(F.broadcast(totals.agg(F.sum("raised").alias("all")))).select(
            F.col(dimension).alias("value"), (F.col("raised") / F.col("all")).alias(f"target_{dimension}")
        )
        cells = cells.join(shares, cells[dimension].eqNullSafe(shares["value"])).drop("value")
    return cells


class Raking:
    """Cells with their targets, ready to be fitted within any bounds."""

    def __init__(self, cells: pa.Table) -> None:
        """``cells``: the dimensions, tokens and ``target_<dimension>``; a null is a value like others."""
        tokens = cells["tokens"].to_numpy()
        self.share = tokens / tokens.sum()
        self.values, self.targets = [], []
        for dimension in DIMENSIONS:
            codes = cells[dimension].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            target = np.zeros(codes.max() + 1)
            target[codes] = cells[f"target_{dimension}"].to_numpy()
            self.values.append(codes)
            self.targets.append(target)
        self.target = np.concatenate(self.targets)
        #: Logarithms of the factors by which the tokens of each value are scaled.
        self.factors = [np.zeros_like(target) for target in self.targets]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the cells' weights for every value of every dimension."""
        return np.concatenate([np.bincount(v, weights, len(t)) for v, t in zip(self.values, self.targets)])

    def ratios(self, low: float, high: float) -> np.ndarray:
        """Raked weight over tokens for every cell, from ``low`` to ``high``.

        Each sweep scales the weights to the targets of one dimension after the
        other, and sweeps go on until the weights no longer change. The factors
        found are where the next call starts.
        """
        bounds = np.log(low), np.log(high)
        found = np.exp(np.clip(self._logs(), *bounds))
        while True:
            before = found
            for values, target, factors in zip(self.values, self.targets, self.factors):
                total = np.bincount(values, self.share * found, len(target))
                factors += np.log(target / total) - SOFTNESS * factors
                found = np.exp(np.clip(self._logs(), *bounds))
            if np.abs(found - before).max() <= SETTLED * found.max():
                return found

    def _logs(self) -> np.ndarray:
        """Logarithm of the product of each cell's factors."""
        return sum(factors[values] for values, factors in zip(self.values, self.factors))

    def missed(self, ratios: np.ndarray) -> float:
        """Share of the weight that is not where the targets want it, over all dimensions."""
        return float(np.abs(self.totals(self.share * ratios) - self.target).sum() / 2)

    def bounded_ratios(self, tolerance: float = 1e-3) -> np.ndarray:
        """Ratios within the tightest bounds worth having.

        The first bounds are what the values need on their own: target over
        tokens. They are widened while that brings the totals clearly closer.
        """
        needed = self.target / self.totals(self.share)
        order = np.argsort(-needed)
        common = np.cumsum(self.target[order]) > RARE
        low, high = needed.min(), needed[order][common][0]
        found = self.ratios(low, high)
        while (missed := self.missed(found)) > tolerance:
            low, high = low / WIDEN, high * WIDEN
            wider = self.ratios(low, high)
            if self.missed(wider) > (1 - WORTHWHILE) * missed:
                break
            found = wider
        return found


def rake(cells: DataFrame, bounded: bool = False) -> DataFrame:
    """Add ``weight`` to ``cells``: token weights whose totals meet every ``target_<dimension>``.

    The weights sum to the tokens of all cells. Targets that no weights can
    meet (a value whose only cells another target empties) are met as nearly as
    possible. With ``bounded``, so are those that only small cells could meet.
    """
    table = cells.toArrow()
    weights = np.zeros(0)
    if table.num_rows:
        raking = Raking(table)
        weights = table["tokens"].to_numpy() * (raking.bounded_ratios() if bounded else raking.ratios(*WIDEST))
    return cells.sparkSession.createDataFrame(table.append_column("weight", pa.array(weights, pa.float64())))


def sampling_probabilities(documents: DataFrame, power: float = 0.9) -> DataFrame:
    """Add ``probability`` and ``sampled`` to ``documents`` (doc_id, source, lang, topic, tokens).

    The probabilities are the largest at which no cell would need more than
    its own tokens, so none is cut off at 1 and the raked weights hold exactly
    in expectation. They are bounded, so no small cell lowers those of all
    others. Columns of those two names are replaced, all others stay.
    Whether a document is sampled depends on its id alone:
    repeated rows fare alike, and so does a second run. Nulls form a value of
    their own in each dimension. Documents without tokens carry no weight and
    are not sampled.
    """
    io.checkpoint_root(documents.sparkSession)
    cells = (
        documents.where("tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("tokens").cast("double").alias("tokens"))
    ).checkpoint()
    fitted = rake(tempered_targets(cells, power), bounded=True)
    ratio = F.col("weight") / F.col("tokens")
    largest = fitted.agg(F.max(ratio)).first()[0] or 1.0
    rates = fitted.select(*[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], (ratio / largest).alias("cell_rate"))
    same = [documents[d].eqNullSafe(rates[f"cell_{d}"]) for d in DIMENSIONS]
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("mixture")), F.lit(1 << 53)) / float(1 << 53)
    return (
        documents.join(bounded_broadcast(rates), same, "left")
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("cell_rate")).otherwise(0.0))
        .withColumn("sampled", chance < F.col("probability"))
        .drop(*rates.columns)
    )


def text_topic(text: Column) -> Column:
    """A coarse topic from what a text carries: legal notices, contact data (masked or not), tables or plain prose."""
    return (
        F.when(F.contains(F.lower(text), F.lit("license")), "legal")
        .when(F.contains(text, F.lit("@")) | F.contains(text, F.lit("[email]")), "contact")
        .when(F.contains(text, F.lit(" | ")), "table")
        .otherwise("prose")
    )


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def sample_mixture(documents: DataFrame, power: float = 0.9) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, source, lang) that are sampled, with all their columns."""
    text = F.col("text")
    narrow = documents.select(
        "doc_id", "source", "lang", text_topic(text).alias("topic"), word_count(text).alias("tokens"),
        F.struct("*").alias("row"),
    )
    return sampling_probabilities(narrow, power).where("sampled").select("row.*")

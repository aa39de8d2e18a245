"""Match stations between two inventories that share no names or codes.

Record linkage after Fellegi and Sunter: each attribute speaks for a match as
far as true pairs agree in it more often than other pairs do. Both rates are
learned from the two inventories themselves by expectation-maximisation, so no
known pairs are needed.
"""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_history.functions import expressions as X
from snapshot_history.sources import io
from snapshot_history.sources import stations as S

KEY = "UNQ_ID_SRC_STM"
#: Names and codes that a replaced inventory assigns anew.
REASSIGNED = {"RBS_NM", "RBS_CD", "RBS_ANL_CD", "SITE_ID", "ELC_AC_CD"}
ATTRIBUTES = [c for c in S.HASH_COLUMNS if c not in REASSIGNED]
#: Pairs are compared if they agree in all attributes of at least one of these groups.
BLOCKS = [
    ["LTT", "LGT"],
    ["RBS_CNSTR_DT", "RBS_EFF_DT"],
    ["SITE_NM", "TCHNLGY_CD"],
    ["MNCP_NM", "MAMSL", "VNDR_NM"],
]
#: Blocks with more stations on a side are divided by further attributes, one after the other.
LARGEST_BLOCK = 50
DIVIDE_BY = ["RBS_CNSTR_DT", "MAMSL", "SITE_NM", "LTT", "LGT", "CNTLR_KEY", "VNDR_NM", "TCHNLGY_CD"]
#: Learning stops when no rate moves by more than this, or after so many rounds.
SETTLED, MOST_ROUNDS = 0.001, 30
#: Rates stay this far from 0 and 1, so no single attribute decides alone.
LEAST_RATE = 0.001


def inventory(fact: DataFrame, day: _dt.date | str) -> DataFrame:
    """One row per named station of ``day``: ``station`` and ``a``, the texts of its comparable attributes."""
    named = fact.where(
        (F.col("FCT_DT") == F.lit(X.as_date(day)))
        & F.col(KEY).isNotNull()
        & ~X.normalized("RBS_NM").eqNullSafe(F.lit(S.PLACEHOLDER_NAME))
    )
    values = [
        X.normalized(F.round(F.col(c).cast("double"), 2).cast("string") if c in ("LTT", "LGT") else X.render_text(c))
        .alias(c)
        for c in ATTRIBUTES
    ]
    return named.groupBy(F.col(KEY).alias("station")).agg(F.min(F.struct(*values)).alias("a"))


def _blocked(stations: DataFrame, block: list[str], extra: int) -> DataFrame:
    parts = [F.col(f"a.{c}") for c in [*block, *DIVIDE_BY[:extra]]]
    known = reduce(lambda x, y: x & y, [F.col(f"a.{c}").isNotNull() for c in block])
    return stations.where(known).select("station", "a", F.struct(*parts).alias("block"))


def candidate_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct pairs (``old_key``, ``new_key``) that share a block, with ``agree``: 1, 0 or NULL per attribute.

    A block that is too large is divided by one more attribute at a time, so
    an attribute value that very many stations share makes no flood of pairs.
    """
    found = []
    for block in BLOCKS:
        left, right = old, new
        for extra in range(len(DIVIDE_BY) + 1):
            a, b = _blocked(left, block, extra), _blocked(right, block, extra)
            sizes = a.select("block", F.lit(1).alias("l"), F.lit(0).alias("r")).unionAll(
                b.select("block", F.lit(0).alias("l"), F.lit(1).alias("r"))
            ).groupBy("block").agg(F.sum("l").alias("l"), F.sum("r").alias("r")).where("l > 0 AND r > 0")
            small = sizes.where(F.greatest("l", "r") <= LARGEST_BLOCK).select("block")
            found.append(
                a.join(small, "block").select("block", F.col("station").alias("old_key"), F.col("a").alias("o"))
                .join(b.select("block", F.col("station").alias("new_key"), F.col("a").alias("n")), "block")
                .drop("block")
            )
            large = io.computed_once(sizes.where(F.greatest("l", "r") > LARGEST_BLOCK).select("block"))
            if large.isEmpty():
                break
            left = a.join(large, "block", "left_semi").select("station", "a")
            right = b.join(large, "block", "left_semi").select("station", "a")
    agree = F.array(*[(F.col(f"o.{c}") == F.col(f"n.{c}")).cast("int") for c in ATTRIBUTES])
    pairs = reduce(DataFrame.unionAll, found).select("old_key", "new_key", agree.alias("agree"))
    return pairs.groupBy("old_key", "new_key").agg(F.first("agree").alias("agree"))


def match_weight(share: float, matched: list[float], others: list[float]) -> Column:
    """Logarithm of the odds that a pair with these agreements is a match."""
    agreeing = F.array(*[F.lit(math.log(m / u)) for m, u in zip(matched, others)])
    differing = F.array(*[F.lit(math.log((1 - m) / (1 - u))) for m, u in zip(matched, others)])

    def speaks(agrees: Column, i: Column) -> Column:
        return F.when(agrees == 1, F.get(agreeing, i)).when(agrees == 0, F.get(differing, i)).otherwise(0.0)

    return F.aggregate(F.transform("agree", speaks), F.lit(math.log(share / (1 - share))), lambda total, x: total + x)


def probability(weight: Column) -> Column:
    return 1 / (1 + F.exp(-weight))


def learn_rates(pairs: DataFrame) -> tuple[float, list[float], list[float]]:
    """Share of matches among the pairs, and how often matches and other pairs agree in each attribute.

    Expectation-maximisation: every round is one aggregation over all pairs,
    of which one row per attribute reaches the driver.
    """
    n = len(ATTRIBUTES)
    share, matched, others = 0.2, [0.9] * n, [0.3] * n
    for _ in range(MOST_ROUNDS):
        p = probability(match_weight(share, matched, others)).alias("p")
        # A last entry that always agrees counts all pairs, for the share.
        entries = pairs.select(p, F.concat("agree", F.array(F.lit(1))).alias("agree")).select(
            "p", F.posexplode("agree").alias("i", "agrees")
        )
        sums = entries.where("agrees IS NOT NULL").groupBy("i").agg(
            F.sum("p"), F.sum(1 - F.col("p")), F.sum(F.col("p") * F.col("agrees")), F.sum((1 - F.col("p")) * F.col("agrees"))
        )
        before = [share, *matched, *others]
        for i, match, other, match_agrees, other_agrees in sums.collect():
            if i == n:
                share = _bounded(match, match + other)
            else:
                matched[i], others[i] = _bounded(match_agrees, match), _bounded(other_agrees, other)
        if max(abs(a - b) for a, b in zip(before, [share, *matched, *others])) < SETTLED:
            break
    return share, matched, others


def _bounded(part: float, whole: float) -> float:
    return min(max(part / whole if whole else 0.5, LEAST_RATE), 1 - LEAST_RATE)


def best_one_to_one(pairs: DataFrame) -> DataFrame:
    """Greedy matching: pairs that are the best of both their stations are taken, until none is left.

    Equal weights are ordered by hashes of the keys, so the keys' own order has no say.
    """
    # Every round takes at least the best pair of all, so the loop ends.
    chosen = None
    order = [F.desc("weight"), F.xxhash64("old_key", "new_key"), "old_key", "new_key"]
    while True:
        ranked = pairs.withColumns(
            {
                "of_old": F.row_number().over(Window.partitionBy("old_key").orderBy(*order)),
                "of_new": F.row_number().over(Window.partitionBy("new_key").orderBy(*order)),
            }
        )
        best = io.computed_once(ranked.where("of_old = 1 AND of_new = 1").select(*pairs.columns))
        chosen = best if chosen is None else chosen.unionAll(best)
        pairs = io.computed_once(
            pairs.join(best.select("old_key"), "old_key", "left_anti")
            .join(best.select("new_key"), "new_key", "left_anti")
            .select(*pairs.columns)
        )
        if pairs.isEmpty():
            return chosen


def match_stations(old: DataFrame, new: DataFrame) -> DataFrame:
    """One-to-one matches between two ``inventory`` tables with their probability (at least one half)."""
    pairs = io.computed_once(candidate_pairs(old, new))
    weighted = pairs.select("old_key", "new_key", match_weight(*learn_rates(pairs)).alias("weight")).where("weight >= 0")
    return best_one_to_one(weighted).select("old_key", "new_key", probability(F.col("weight")).alias("probability"))


def match_replaced_inventory(
    spark: SparkSession, tables_dir: str, old_day: str = "2024-01-10", new_day: str = "2024-02-02"
) -> DataFrame:
    """Match the stations of two days by everything but their names and codes.

    Carries station history over when an inventory is replaced. Stations
    without a counterpart are absent.
    """
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    return match_stations(io.computed_once(inventory(fact, old_day)), io.computed_once(inventory(fact, new_day)))

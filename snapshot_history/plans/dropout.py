"""Scoring stations for the chance that they stop reporting within a week.

Every day a station reported becomes one example, with features known on that
day: age, reports in the last week, the gap before the report, fingerprint
changes in the last week, and its functional status and retirement date. The
label is whether that day's report was among the station's last seven days
before it went silent for good. Days whose outcome cannot be known yet (too
close to the end of the history) are not trained on. A logistic regression
learned from the history then scores each station reporting on the latest day.

Features come from windows over each station's days (bounded by the calendar)
and from aggregations, so the training set is built in parallel; the model is
Spark ML's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.sources import io

KEY = "UNQ_ID_SRC_STM"
HORIZON_DAYS = 7
FEATURES = [
    "age_days", "reports_last_week", "gap_before", "changes_last_week",
    "n_fingerprints", "is_decommissioned", "is_planned", "is_maintenance", "past_retirement",
]


def _any(condition) -> F.Column:
    """1 when the condition holds on any row of the group, else 0 (NULL counts as false)."""
    return F.max(F.coalesce(condition, F.lit(False)).cast("int"))


def station_days(fact: DataFrame) -> DataFrame:
    """One row per station and reporting day with the day's features and the outcome columns."""
    rows = fact.where(F.col(KEY).isNotNull())
    status = X.normalized("FUNC_ST_NM")
    per_day = rows.groupBy(KEY, "FCT_DT").agg(
        F.min("CNTRY_CD").alias("CNTRY_CD"),
        F.count_distinct("CNTRL_HASH").alias("n_fingerprints"),
        F.min("CNTRL_HASH").alias("first_hash"),
        _any(status.contains("DECOMMISSION")).alias("is_decommissioned"),
        _any(status.contains("PLANNED")).alias("is_planned"),
        _any(status.contains("MAINTENANCE")).alias("is_maintenance"),
        _any(F.col("RBS_RETM_DT") <= F.col("FCT_DT")).alias("past_retirement"),
    )
    day_no = F.datediff("FCT_DT", F.lit("1970-01-01"))
    by_day = Window.partitionBy(KEY).orderBy("day_no")
    week = by_day.rangeBetween(-(HORIZON_DAYS - 1), 0)
    whole = Window.partitionBy(KEY)
    featured = per_day.withColumn("day_no", day_no).withColumns(
        {
            "first_seen": F.min("FCT_DT").over(whole),
            "last_seen": F.max("FCT_DT").over(whole),
            "prev_day": F.lag("day_no").over(by_day),
            "prev_hash": F.lag("first_hash").over(by_day),
        }
    )
    featured = featured.withColumns(
        {
            "changed": (F.col("prev_hash").isNotNull() & (F.col("prev_hash") != F.col("first_hash"))).cast("int"),
        }
    ).withColumns(
        {
            "age_days": X.days_between("FCT_DT", "first_seen").cast(T.DoubleType()),
            "reports_last_week": F.count(F.lit(1)).over(week).cast(T.DoubleType()),
            "gap_before": F.coalesce(F.col("day_no") - F.col("prev_day"), F.lit(1)).cast(T.DoubleType()),
            "changes_last_week": F.sum("changed").over(week).cast(T.DoubleType()),
        }
    )
    return featured.select(
        KEY, "CNTRY_CD", "FCT_DT", "last_seen",
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in FEATURES],
    )


def labelled(days: DataFrame, history_end) -> DataFrame:
    """Examples whose outcome is known: the label is 1 when the station went silent within a week."""
    end = F.lit(history_end)
    known = days.where(F.datediff(end, "FCT_DT") >= 2 * HORIZON_DAYS)
    stopped = (F.datediff("last_seen", "FCT_DT") < HORIZON_DAYS) & (F.datediff(end, "last_seen") >= HORIZON_DAYS)
    return known.withColumn("label", stopped.cast(T.DoubleType()))


def dropout_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def score_dropout(fact: DataFrame) -> DataFrame:
    """Probability that each station reporting on the fact's latest day stops within a week.

    Stops are rare. The examples are not reweighted, so the scores average to
    the rate at which stations really stop.
    """
    history_end = fact.agg(F.max("FCT_DT")).first()[0]
    days = station_days(fact).cache()
    train = labelled(days, history_end)
    current = days.where(F.col("FCT_DT") == F.lit(history_end))
    known, stops = train.agg(F.count("label"), F.sum("label")).first()
    if not 0 < (stops or 0) < known:
        # One outcome only: every station gets the observed rate, as if one more of each had been seen.
        scored = current.withColumn("p_dropout_7d", F.lit(((stops or 0) + 1) / (known + 2)))
    else:
        model = dropout_pipeline().fit(train)
        scored = model.transform(current).withColumn("p_dropout_7d", F.get(_to_array("probability"), 1))
    return scored.select(
        KEY, "CNTRY_CD", F.col("FCT_DT").alias("scored_day"), "p_dropout_7d", *FEATURES
    )


def _to_array(name: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(name))


def holdout_auc(fact: DataFrame, holdout_share: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve on stations held out from training."""
    history_end = fact.agg(F.max("FCT_DT")).first()[0]
    examples = labelled(station_days(fact), history_end)
    pick = (F.xxhash64(F.lit(seed), F.col(KEY)).bitwiseAND(F.lit(0xFFFF)) / F.lit(65536.0)) < F.lit(holdout_share)
    train, test = examples.where(~pick), examples.where(pick)
    classes = train.select("label").distinct().count()
    if classes < 2:
        raise ValueError("the training stations hold only one outcome; the history is too short to learn from")
    model = dropout_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def predict_station_dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active station's chance of stopping within seven days, learned from past stops."""
    return score_dropout(io.read_table(spark, tables_dir, "station_tracking_fact"))

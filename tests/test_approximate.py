"""Approximate, sampled and learned jobs checked against exact or held-out results."""

import math

import pytest
from pyspark.sql import functions as F

from snapshot_history.plans import dropout, reports
from snapshot_history.sources import io
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    approx = {(r.FCT_DT, r.CNTRY_CD): r.n_stations_approx
              for r in reports.approx_distinct_stations_daily(spark, data_dir(scale)).collect()}
    fact = io.read_table(spark, data_dir(scale), "station_tracking_fact").where(F.col("UNQ_ID_SRC_STM").isNotNull())
    exact = {(r.FCT_DT, r.CNTRY_CD): r.n for r in fact.groupBy("FCT_DT", "CNTRY_CD")
             .agg(F.count_distinct("UNQ_ID_SRC_STM").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_altitude_quantiles_rank_error(spark, scale):
    got = {r.CNTRY_CD: r for r in reports.approx_altitude_quantiles(spark, data_dir(scale)).collect()}
    fact = io.read_table(spark, data_dir(scale), "station_tracking_fact")
    values = {}
    for r in fact.where("UNQ_ID_SRC_STM IS NOT NULL AND MAMSL IS NOT NULL").select(
            "CNTRY_CD", "UNQ_ID_SRC_STM", "MAMSL").distinct().collect():
        values.setdefault(r.CNTRY_CD, []).append(r.MAMSL)
    assert got.keys() == values.keys()
    for cc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cc].n_values == n
        for q, v in ((0.5, got[cc].p50), (0.9, got[cc].p90), (0.99, got[cc].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (cc, q)


def test_audit_sample_is_stable_and_binomial(spark):
    tables = data_dir("sf0.1")
    first = {r.UNQ_ID_SRC_STM for r in reports.audit_sample(spark, tables).collect()}
    again = {r.UNQ_ID_SRC_STM for r in reports.audit_sample(spark, tables).collect()}
    assert first == again
    fact = io.read_table(spark, tables, "station_tracking_fact").where(F.col("UNQ_ID_SRC_STM").isNotNull())
    per_country = {r.CNTRY_CD: r.n for r in fact.groupBy("CNTRY_CD")
                   .agg(F.count_distinct("UNQ_ID_SRC_STM").alias("n")).collect()}
    sample = reports.audit_sample(spark, tables).groupBy("CNTRY_CD").count().collect()
    got = {r.CNTRY_CD: r["count"] for r in sample}
    for cc, n in per_country.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(cc, 0) - mean) <= 4 * sd


def test_audit_sample_reports_latest_row(spark):
    tables = data_dir("sf0.1")
    sample = reports.audit_sample(spark, tables, fraction=0.05).collect()
    fact = io.read_table(spark, tables, "station_tracking_fact")
    for r in sample[:5]:
        latest = (fact.where(F.col("UNQ_ID_SRC_STM") == r.UNQ_ID_SRC_STM)
                  .orderBy(F.col("FCT_DT").desc(), F.col("CNTRL_HASH").desc()).first())
        assert (latest.TCHNLGY_CD, latest.FUNC_ST_NM) == (r.TCHNLGY_CD, r.FUNC_ST_NM)


def test_dropout_model_beats_chance_on_held_out_stations(spark):
    fact = io.read_table(spark, data_dir("sf0.1"), "station_tracking_fact")
    assert dropout.holdout_auc(fact) > 0.55


def test_dropout_scores_every_station_on_the_latest_day(spark):
    tables = data_dir("sf0.01")
    scores = dropout.predict_station_dropout(spark, tables)
    fact = io.read_table(spark, tables, "station_tracking_fact").where(F.col("UNQ_ID_SRC_STM").isNotNull())
    last = fact.agg(F.max("FCT_DT")).first()[0]
    expected = {r[0] for r in fact.where(F.col("FCT_DT") == last).select("UNQ_ID_SRC_STM").distinct().collect()}
    rows = scores.collect()
    assert {r.UNQ_ID_SRC_STM for r in rows} == expected
    assert all(0.0 <= r.p_dropout_7d <= 1.0 for r in rows)


def test_dropout_scores_average_to_the_observed_rate(spark):
    fact = io.read_table(spark, data_dir("sf0.1"), "station_tracking_fact")
    end = fact.agg(F.max("FCT_DT")).first()[0]
    rate = dropout.labelled(dropout.station_days(fact), end).agg(F.avg("label")).first()[0]
    mean = dropout.score_dropout(fact).agg(F.avg("p_dropout_7d")).first()[0]
    assert rate / 5 < mean < 5 * rate


def test_dropout_without_any_stop_gives_a_small_chance(spark):
    fact = io.read_table(spark, data_dir("sf0.001"), "station_tracking_fact")
    last = fact.agg(F.max("FCT_DT")).first()[0]
    lasting = fact.where(F.col("FCT_DT") == F.lit(last)).select("UNQ_ID_SRC_STM").distinct()
    scores = {r[0] for r in dropout.score_dropout(fact.join(lasting, "UNQ_ID_SRC_STM", "left_semi"))
              .select("p_dropout_7d").distinct().collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.05

"""Conforming the three feed layouts and building fact rows, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from snapshot_history.operators import conform as C
from snapshot_history.plans import loads
from snapshot_history.sources import stations as S

DAY = dt.date(2024, 2, 29)


def canonical_values(name="SITE-1", country="BO", controller="RNC1", site="PANA ", part_key="20240229"):
    values = {n: f"{n}-v" for n, t in S.CANONICAL_COLUMNS if t == "string"}
    values.update({n: DAY for n, t in S.CANONICAL_COLUMNS if t == "date"})
    values.update(Date=DAY, CountryCode=country, RBSName=name, ControllerName=controller, SiteName=site,
                  Latitude=15.744139, Longitude=-86.51425, MetersAboveSeaLevel=1234.0, DatePartKey=part_key)
    return values


def bo_frame(spark, rows):
    schema = T.StructType(
        [T.StructField(n, T.IntegerType() if n == "MetersAboveSeaLevel" else C.CANONICAL_SCHEMA[n].dataType)
         for n in S.CANONICAL_NAMES]
    )
    data = [tuple(int(r[n]) if n == "MetersAboveSeaLevel" else r[n] for n in S.CANONICAL_NAMES) for r in rows]
    return spark.createDataFrame(data, schema)


def test_bo_takes_site_name_as_controller_key_and_keeps_text_as_is(spark):
    out = C.conform_bo(bo_frame(spark, [canonical_values()])).first()
    assert out.AnalyticsControllerKey == "PANA "  # trailing space kept
    assert out.MetersAboveSeaLevel == 1234.0 and out.source_feed == "BO"
    assert out.DatePartKey == "20240229"


def test_gt_maps_short_names_and_derives_the_partition_key(spark):
    values = canonical_values()
    types = [C.CANONICAL_SCHEMA[n].dataType for n in S.CANONICAL_NAMES[:35]]
    schema = T.StructType(
        [T.StructField(n, t) for n, t in zip(S.GT_SOURCE_NAMES, types)]
        + [T.StructField("extract_ts", T.TimestampNTZType()), T.StructField("src_file", T.StringType())]
    )
    rows = [tuple(values[n] for n in S.CANONICAL_NAMES[:35]) + (dt.datetime(2024, 3, d), f"f{d}") for d in (1, 2)]
    out = C.conform_gt(spark.createDataFrame(rows, schema))
    assert out.distinct().count() == 1  # copies that differ only in extraction columns are one row
    first = out.first()
    assert first.DatePartKey == "20240229" and first.AnalyticsControllerKey == values["AnalyticsControllerKey"]


def test_hn_binds_by_position_and_keeps_decimal_precision(spark):
    values = canonical_values()
    names = [f"col{i}" for i in range(36)]
    types = [C.CANONICAL_SCHEMA[n].dataType for n in S.CANONICAL_NAMES]
    types[24:27] = [T.DecimalType(12, 7), T.DecimalType(12, 7), T.DecimalType(8, 2)]
    row = [values[n] for n in S.CANONICAL_NAMES]
    row[24:27] = [Decimal("15.7441390"), Decimal("-86.5142500"), Decimal("1234.50")]
    df = spark.createDataFrame([tuple(row)], T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))
    out = C.conform_hn(df).first()
    assert abs(out.Latitude - 15.744139) < 1e-6 and out.MetersAboveSeaLevel == 1234.5
    assert out.RBSName == "SITE-1" and out.source_feed == "HN"


def test_fact_rows_keys_dedupe_and_quarantine(spark):
    countries = spark.createDataFrame([(0, "BO")], "CNTRY_KEY bigint, CNTRY_CD string")
    rows = [
        canonical_values(),                                  # a normal row
        canonical_values(),                                  # its exact repeat
        canonical_values(part_key="20240302"),               # the same row arriving late
        canonical_values(name="SITE-2"),                     # a station with two different rows
        canonical_values(name="SITE-2", controller="RNC9"),
        canonical_values(name=None),                         # no name: no station key
        canonical_values(country="bo"),                      # lower-case code matches no country
    ]
    result = loads.load_snapshot(C.conform_bo(bo_frame(spark, rows)), countries, DAY)
    kept = result.rows.collect()
    assert sorted((r.RBS_KEY or "") for r in kept) == ["", "BO-SITE-1"]
    site1 = next(r for r in kept if r.RBS_KEY == "BO-SITE-1")
    assert site1.CNTLR_KEY == "BO-RNC1" and site1.DatePartKey == "20240229" and site1.PPN_DT == DAY
    assert site1.CNTRY_KEY == 0 and site1.SRC_STM_KEY == 3 and site1.BTCH_KEY == "empty"
    assert {r.RBS_KEY for r in result.quarantine.collect()} == {"BO-SITE-2"}
    rejected = {(r.reason, r.n_rows) for r in result.rejected.collect()}
    assert rejected == {("unknown_country", 1)}

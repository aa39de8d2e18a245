"""Warehouse lifecycle: bootstrap, lookups, registration, staging and layout checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshot_history.functions import expressions as X
from snapshot_history.operators import conform as C
from snapshot_history.operators import lookups as L
from snapshot_history.operators.layout_check import require_layout
from snapshot_history.plans import loads
from snapshot_history.sources import io
from snapshot_history.sources import stations as S
from tests.helpers import data_dir

TABLES_SCALE = "sf0.001"


def test_country_list_with_a_repeated_code_is_refused(spark):
    countries = io.read_table(spark, data_dir(TABLES_SCALE), "country_reference")
    doubled = countries.unionByName(countries.where(F.col("CNTRY_CD") == "BO").withColumn("CNTRY_KEY", F.lit(99)))
    with pytest.raises(ValueError):
        L.require_unique_codes(doubled)
    with pytest.raises(ValueError):
        L.require_unique_codes(countries.withColumn("CNTRY_KEY", F.lit(None).cast("bigint")))
    assert L.require_unique_codes(countries) == countries.count()


def test_registering_a_name_twice_gives_two_keys(spark):
    registry = io.read_table(spark, data_dir(TABLES_SCALE), "source_object_registry")
    objects = spark.createDataFrame(
        [("bo_station_feed", "bo_network_lake", "Catalog Table"), ("x_feed", "x_lake", "Catalog Table")],
        "table_name string, database_name string, kind string",
    )
    new = L.register_source_objects(registry, objects, "2024-02-02").collect()
    top = registry.agg(F.max("SRC_OBJ_KEY")).first()[0]
    assert sorted(r.SRC_OBJ_KEY for r in new) == [top + 1, top + 2]
    assert L.next_key(spark.createDataFrame([], S.SOURCE_OBJECT_SCHEMA), "SRC_OBJ_KEY").first()[0] == 1


def test_attach_member_requires_exactly_one(spark):
    df = spark.createDataFrame([(1,)], "a int")
    seeds = L.source_system_seeds(spark, dt.date(2024, 1, 1))
    one = L.select_member(seeds, "SRC_STM_NM", "AWS", "SRC_STM_KEY")
    assert L.attach_member(df, one).first().SRC_STM_KEY == 3
    with pytest.raises(ValueError):
        L.attach_member(df, L.select_member(seeds, "SRC_STM_NM", "nothing", "SRC_STM_KEY"))
    with pytest.raises(ValueError):
        L.attach_member(df, one.unionByName(one))


def test_staged_write_replaces_what_it_reads(spark):
    root = io.new_run_folder(spark, "staged_test")
    target = f"{root}/t"
    io.write_table(spark.createDataFrame([(1,), (2,)], "x int"), target)
    current = spark.read.parquet(target)
    out = io.staged_write(current.withColumn("x", F.col("x") * 10), target, f"{root}/stage")
    assert sorted(r.x for r in out.collect()) == [10, 20]


def test_layout_check_stops_a_feed_with_a_missing_column(spark):
    bo = io.read_table(spark, data_dir(TABLES_SCALE), "bo_station_feed")
    require_layout(bo, S.BO_LAYOUT)
    with pytest.raises(ValueError):
        require_layout(bo.drop("SiteName"), S.BO_LAYOUT)
    with pytest.raises(ValueError):
        require_layout(bo.withColumn("Date", F.col("Date").cast("string")), S.BO_LAYOUT)


def test_fingerprint_text_rendering(spark):
    """Dates render yyyy-MM-dd, whole floats keep '.0', NULLs are skipped."""
    import hashlib

    df = spark.createDataFrame(
        [("a", dt.date(2024, 2, 29), 15.744139, 2843.0, None)], "s string, d date, f float, g float, n string"
    )
    got = df.select(X.fingerprint(["s", "d", "f", "g", "n"]).alias("h")).first().h
    assert got == hashlib.sha256(b"a2024-02-2915.7441392843.0").hexdigest()
    strict = df.select(X.strict_fingerprint(["s", "n"]).alias("h"), X.strict_fingerprint(["n", "s"]).alias("g")).first()
    assert strict.h != strict.g


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("BO", None), ("BO", "X")], "c string, n string")
    assert [r.k for r in df.select(X.composite_key("c", "n").alias("k")).collect()] == [None, "BO-X"]


def test_hn_decimals_keep_full_precision(spark):
    hn = io.read_table(spark, data_dir(TABLES_SCALE), "hn_station_feed")
    conformed = C.conform_hn(hn).select("Latitude").where(F.col("Latitude").isNotNull()).first()
    raw = hn.select(hn.columns[24]).where(F.col(hn.columns[24]).isNotNull()).first()[0]
    assert abs(conformed.Latitude - float(raw)) < 1e-5


def test_published_dimension_is_sorted_by_station(spark):
    from snapshot_history.plans import dimension

    published = dimension.rebuild_station_dimension(spark, data_dir("sf0.01"))
    keys = [r.UNQ_ID_SRC_STM for r in published.select("UNQ_ID_SRC_STM").collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))


def landed_countries(spark, root, date_format):
    countries = io.read_table(spark, data_dir(TABLES_SCALE), "country_reference")
    countries.coalesce(1).write.csv(f"{root}/landing/countries", header=True, dateFormat=date_format)
    return f"{root}/landing/countries"

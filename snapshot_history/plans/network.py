"""Jobs for the people who run and plan the radio network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.functions import expressions as X
from snapshot_history.sources import io

KEY = "UNQ_ID_SRC_STM"
EARTH_RADIUS_KM = 6371.0


def controller_gaps(fact: DataFrame) -> DataFrame:
    """Each station's stretches of missed days, with its controller on the last day before."""
    days = fact.where(F.col(KEY).isNotNull()).groupBy(KEY, "FCT_DT").agg(F.min("CNTLR_KEY").alias("CNTLR_KEY"))
    by_day = Window.partitionBy(KEY).orderBy("FCT_DT")
    linked = days.select(
        KEY, "CNTLR_KEY", F.date_add("FCT_DT", 1).alias("gap_start"), F.lead("FCT_DT").over(by_day).alias("back")
    )
    return linked.where(F.col("back") > F.col("gap_start")).select(
        KEY, "CNTLR_KEY", "gap_start", F.date_sub("back", 1).alias("gap_end")
    )


def merge_incidents(gaps: DataFrame) -> DataFrame:
    """Gaps of one controller that share days, also through other gaps, as one row per incident.

    Starts and ends are first counted per controller and day, so the sweep
    that finds where incidents begin holds one row per calendar day, however
    many stations a controller has.
    """
    named = gaps.where(F.col("CNTLR_KEY").isNotNull())
    events = (
        named.select("CNTLR_KEY", F.col("gap_start").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
        .unionByName(
            named.select(
                "CNTLR_KEY", F.date_add("gap_end", 1).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")
            )
        )
        .groupBy("CNTLR_KEY", "day")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    so_far = Window.partitionBy("CNTLR_KEY").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    missing = events.withColumn("missing", F.sum(F.col("started") - F.col("ended")).over(so_far))
    # An incident begins on a day on which every missing station went missing.
    begins = F.when((F.col("started") > 0) & (F.col("missing") == F.col("started")), F.col("day"))
    starts = missing.withColumn("start_dt", F.max(begins).over(so_far)).where("started > 0")
    return (
        named.join(starts.select("CNTLR_KEY", F.col("day").alias("gap_start"), "start_dt", "missing"),
                   ["CNTLR_KEY", "gap_start"])
        .groupBy("CNTLR_KEY", "start_dt", KEY)
        .agg(
            F.max("gap_end").alias("end_dt"),
            F.sum(X.days_between("gap_end", "gap_start") + 1).alias("station_days"),
            F.max("missing").alias("peak_stations"),
        )
        .groupBy("CNTLR_KEY", "start_dt")
        .agg(
            F.max("end_dt").alias("end_dt"),
            F.count(F.lit(1)).alias("n_stations"),
            F.sum("station_days").cast(T.LongType()).alias("station_days"),
            F.max("peak_stations").cast(T.LongType()).alias("peak_stations"),
        )
    )


def outage_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages by controller: many stations missing at once point to the controller, one to the station."""
    fact = io.read_table(spark, tables_dir, "station_tracking_fact")
    return merge_incidents(controller_gaps(fact))


def station_positions(fact: DataFrame) -> DataFrame:
    """Stations with exactly one usable position on the fact's latest day.

    A position is usable if both coordinates are numbers in range and not both are 0.
    """
    last = fact.agg(F.max("FCT_DT").alias("last_day"))
    latitude, longitude = F.col("LTT"), F.col("LGT")
    usable = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ((latitude != 0) | (longitude != 0))
    return (
        fact.where(F.col(KEY).isNotNull() & usable)
        .join(F.broadcast(last), F.col("FCT_DT") == F.col("last_day"))
        .select(KEY, latitude.cast("double").alias("lat"), longitude.cast("double").alias("lng"))
        .distinct()
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.first("lat").alias("lat"), F.first("lng").alias("lng"))
        .where("n = 1")
        .drop("n")
    )


def _on_unit_sphere() -> list[Column]:
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]


def _first(rows: DataFrame, by: list[str], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank``; groups are cut before they are shuffled."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def nearest_neighbours(stations: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other stations of each station (KEY, lat, lng), ties by station key.

    Positions are points on a sphere that is cut into cubes. A position is
    compared only with those in its own and the adjoining cubes. Whatever lies
    within one edge length is certain to be there, so a position with enough
    neighbours that near is done; the others go on with cubes four times as
    large, up to cubes that hold everything. Stations at one position are
    searched for once, and count with as many keys as a result can use.
    """
    spark = stations.sparkSession
    io.checkpoint_root(spark)
    stations = stations.checkpoint()
    # One more than asked for, since a station finds itself as well.
    index = _first(stations, ["lat", "lng"], [KEY], k + 1).select(F.col(KEY).alias("neighbour"), "lat", "lng")
    index = index.withColumn("point", F.array(*_on_unit_sphere())).checkpoint()
    waiting = index.select("lat", "lng", "point").dropDuplicates(["lat", "lng"])
    found, edge = [], 2.0**-14
    while not waiting.isEmpty():
        cell = F.transform("point", lambda x: F.floor(x / edge))
        steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
        around = waiting.withColumn("cell", cell)
        for axis in range(3):
            around = around.withColumn(f"c{axis}", F.explode(F.transform(steps, lambda s: F.col("cell")[axis] + s)))
        held = index.select(
            "neighbour", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"),
            *[cell[axis].alias(f"c{axis}") for axis in range(3)],
        )
        lat, to_lat = F.radians("lat"), F.radians("to_lat")
        turned = F.radians(F.col("to_lng") - F.col("lng"))
        haversine = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin(turned / 2), 2)
        near = (
            around.join(held, ["c0", "c1", "c2"])
            .withColumn("half_chord", F.least(F.sqrt(haversine), F.lit(1.0)))
            .withColumn("distance_km", 2 * EARTH_RADIUS_KM * F.asin("half_chord"))
        )
        best = _first(near, ["lat", "lng"], ["distance_km", "neighbour"], k + 1).select(
            "lat", "lng", "neighbour", "distance_km", "half_chord"
        ).checkpoint()
        if edge > 2:  # wider than the sphere, so nothing was left out
            found.append(best)
            break
        # Slightly less than the edge, so that rounding cannot hide a neighbour.
        done = (
            best.where(2 * F.col("half_chord") <= 0.999 * edge)
            .groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == k + 1)
        )
        found.append(best.join(done, ["lat", "lng"], "left_semi"))
        waiting = waiting.join(done, ["lat", "lng"], "left_anti").checkpoint()
        edge *= 4
    if not found:
        return stations.select(
            KEY, F.lit(1).alias("rank"), F.col(KEY).alias("neighbour"), F.lit(0.0).alias("distance_km")
        )
    nearest = found[0]
    for part in found[1:]:
        nearest = nearest.unionByName(part)
    others = stations.join(nearest, ["lat", "lng"]).where(F.col(KEY) != F.col("neighbour"))
    return _first(others, [KEY], ["distance_km", "neighbour"], k).select(KEY, "rank", "neighbour", "distance_km")


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour list for radio planning: the five nearest other stations of each station on the latest day."""
    return nearest_neighbours(station_positions(io.read_table(spark, tables_dir, "station_tracking_fact")), 5)

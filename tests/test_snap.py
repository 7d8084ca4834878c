"""Snapping to long routes, and joins with model tables past the broadcast bound."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions import geo
from fleetlens.operators import routes as R
from fleetlens.operators import snap, speed
from fleetlens.session import broadcast_if_small


@pytest.fixture(scope="module")
def route(spark):
    """A made-up bus that drives up and down the same 6 km all day, and dwells at one end."""
    k = np.arange(3000)
    lat = np.where(k < 2700, -22.9 + np.abs((k * 0.0007) % 0.108 - 0.054), -22.9)
    return spark.createDataFrame(
        [("483", 1, int(i), round(float(v), 4), -43.2 + 0.0001 * int(i % 3), float(i)) for i, v in zip(k, lat)],
        "line_id string, direction int, seq int, lat double, lon double, dist_m double")


def test_nearest_waypoint_equals_a_comparison_with_all(spark, route):
    rng = np.random.default_rng(5)
    rows = [(i, "483", float(-22.9 + a), float(-43.2 + b)) for i, (a, b) in enumerate(rng.uniform(-0.001, 0.06, (400, 2)))]
    rows += [(400, "483", -22.9, -43.2), (401, "483", 12.0, 80.0), (402, "483", None, -43.2), (403, "9", -22.9, -43.2), (404, None, -22.9, -43.2)]
    points = spark.createDataFrame(rows, "id int, line_id string, lat double, lon double")
    got = {r["id"]: r["s1"] and r["s1"]["seq"] for r in snap.with_snaps(points, route).select("id", "s1").collect()}
    w = R.with_xy(route).orderBy("seq").toPandas()
    for r in R.with_xy(points).collect():
        known = r["line_id"] == "483" and r["x"] is not None
        assert got[r["id"]] == (int(np.argmin((w.x - r["x"]) ** 2 + (w.y - r["y"]) ** 2)) if known else None)


def test_points_are_compared_only_with_waypoints_around_them(route):
    index = snap._route_index(route)
    assert np.diff(index["starts"]).mean() < route.count() / 20


def test_speed_pairs_read_the_snapped_pings_once(spark):
    snapped = spark.createDataFrame(
        [("a", "m", 0, "V1", "483", dt.datetime(2031, 3, 4, 13), 1, 0.0, 0.0)],
        "archive string, member string, pos int, vehicle_id string, line_id string, ts timestamp, "
        "direction int, dist_m double, offset_m double")
    plan = speed.speed_observations(snapped)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_long_lookup_is_never_broadcast(spark):
    lookup = broadcast_if_small(spark.range(10).withColumn("v", F.lit(20.0)), max_rows=5)
    joined = spark.range(10).join(lookup.select("id", "v"), "id", "left")
    assert joined.count() == 10
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_geodesic_distance_is_compiled(spark, capsys):
    # The JVM interprets methods over 8,000 bytes, row by row.
    points = spark.range(3).selectExpr("id - 23D as a", "-43D as b", "id - 22D as c", "-43.5D as d")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        geo.with_geodesic(points, "a", "b", "c", "d", "m").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_early_speed_pairs_are_among_all_pairs(spark):
    # Made-up pings of one bus, every 40 s, on both sides of the cut-off.
    start = dt.datetime(2031, 3, 6, 2, 50, tzinfo=dt.timezone.utc)
    cutoff = F.lit(start + dt.timedelta(minutes=10))
    pings = spark.createDataFrame(
        [("483", 1, "A1", start + dt.timedelta(seconds=40 * i), "a", "m", i, 300.0 * i + i % 7, 1.0) for i in range(30)],
        "line_id string, direction int, vehicle_id string, ts timestamp, archive string, member string, pos int, dist_m double, offset_m double")
    early = speed.speed_observations(pings.where(F.col("ts") < cutoff)).collect()
    shared = speed.speed_observations(pings, keep=("ts",)).where(F.col("ts") < cutoff).drop("ts").collect()
    assert early and sorted(early) == sorted(shared)


def test_long_tables_are_not_broadcast_to_joins(spark):
    segments = broadcast_if_small(spark.range(150_000))
    plan = spark.range(10).join(segments, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan and "strategy=broadcast" not in plan

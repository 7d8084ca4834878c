"""Laws the jobs must keep on real tables, checked against brute-force or exact restatements."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import quality
from fleetlens.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_on_route_filter_equals_snaps_within_radius(spark, folder):
    a = {tuple(r) for r in jobs.on_route_filter(spark, folder).collect()}
    s = jobs.snap_to_route(spark, folder).where(F.col("offset_m") <= 30.0)
    b = {tuple(r) for r in s.select("archive", "member", "pos", "line_id", "direction").collect()}
    assert a == b


def test_distance_never_decreases_along_a_route(spark, folder):
    rows = jobs.cumulative_distance(spark, folder).orderBy("line_id", "direction", "seq").collect()
    for (_, _), grp in itertools.groupby(rows, key=lambda r: (r.line_id, r.direction)):
        g = list(grp)
        assert g[0].seq == 0 and g[0].dist_m == 0.0
        assert all(x.dist_m <= y.dist_m for x, y in zip(g, g[1:]))


def test_interpolation_hits_the_ends(spark, folder):
    pts = {(r.line_id, r.direction, r.d): (r.lat, r.lon) for r in jobs.route_interpolate(spark, folder).collect()}
    routes = jobs.cumulative_distance(spark, folder).collect()
    for r in routes:
        if r.seq == 0:
            assert pts[(r.line_id, r.direction, 0.0)] == pytest.approx((r.lat, r.lon))
            assert pts[(r.line_id, r.direction, -100.0)] == pytest.approx((r.lat, r.lon))


def test_reasons_cover_every_record(spark, folder):
    reasons = jobs.classify_discards(spark, folder)
    raw = spark.read.parquet(f"{folder}/gps_raw.parquet")
    assert reasons.count() == raw.count()
    assert reasons.select("archive", "member", "pos").distinct().count() == raw.count()


def test_sample_keeps_min_of_count_and_cap_deterministically(spark, folder):
    clean = jobs.build_clean_pings(spark, folder)
    a = quality.sample_per_line(clean, cap=40)
    b = quality.sample_per_line(clean.repartition(7), cap=40)
    per_line = {r.line_id: r["count"] for r in clean.groupBy("line_id").count().collect()}
    got = {r.line_id: r["count"] for r in a.groupBy("line_id").count().collect()}
    assert got == {k: min(v, 40) for k, v in per_line.items()}
    key = ["archive", "member", "pos"]
    assert {tuple(r) for r in a.select(*key).collect()} == {tuple(r) for r in b.select(*key).collect()}


def test_approximate_quantiles_stay_within_rank_bounds(spark, folder):
    est = {(r.line_id, r.hour): r for r in jobs.line_speed_quantiles_approx(spark, folder).collect()}
    clean = jobs.build_clean_pings(spark, folder).where(F.col("speed_kmh") > 0)
    hour = F.pmod(F.floor((F.unix_seconds("ts") - 3 * 3600) / 3600), 24).cast("int")
    vals = clean.select("line_id", hour.alias("hour"), "speed_kmh").collect()
    groups: dict = {}
    for r in vals:
        groups.setdefault((r.line_id, r.hour), []).append(float(r.speed_kmh))
    assert set(groups) == set(est)
    for k, v in groups.items():
        n = len(v)
        assert est[k].n == n
        for q, e in ((0.5, est[k].p50_est), (0.85, est[k].p85_est)):
            assert e in v
            assert sum(x <= e for x in v) / n >= q - 0.01
            assert sum(x < e for x in v) / n <= q + 0.01


def test_fleet_size_estimate_within_five_percent(spark, folder):
    est = jobs.fleet_size_approx(spark, folder).collect()
    clean = jobs.build_clean_pings(spark, folder).where(F.col("vehicle_id") != "")
    day = F.to_date(F.col("ts") - F.expr("INTERVAL 3 HOURS"))
    exact = {(r.line_id, r.day): r.n for r in clean.groupBy("line_id", day.alias("day")).agg(
        F.count_distinct("vehicle_id").alias("n")).collect()}
    assert {(r.line_id, r.day) for r in est} == set(exact)
    for r in est:
        assert abs(r.n_vehicles_est - exact[(r.line_id, r.day)]) <= 0.05 * exact[(r.line_id, r.day)]


def test_farthest_pair_is_the_brute_force_maximum(spark, folder):
    summary = jobs.cluster_summary(spark, folder).collect()
    pairs = {r.line_id: r for r in jobs.farthest_cluster_pair(spark, folder).collect()}
    by_line: dict = {}
    for r in summary:
        by_line.setdefault(r.line_id, []).append(r)
    for line, cl in by_line.items():
        if len(cl) < 2:
            assert line not in pairs
            continue
        best = max(((math.hypot(a.cx - b.cx, a.cy - b.cy), -a.cluster_id, -b.cluster_id)
                    for a, b in itertools.combinations(sorted(cl, key=lambda c: c.cluster_id), 2)))
        assert pairs[line].sep_m == pytest.approx(best[0])
        assert (pairs[line].cluster_a, pairs[line].cluster_b) == (-best[1], -best[2])


def test_walk_visits_every_cell_once(spark, folder):
    walk = jobs.order_waypoints(spark, folder).collect()
    cells = jobs.principal_axis(spark, folder).collect()
    assert sorted((r.line_id, r.direction, r.xi, r.yi) for r in walk) == sorted(
        (r.line_id, r.direction, r.xi, r.yi) for r in cells)
    for (_, _), grp in itertools.groupby(sorted(walk, key=lambda r: (r.line_id, r.direction, r.seq)),
                                         key=lambda r: (r.line_id, r.direction)):
        g = list(grp)
        assert [r.seq for r in g] == list(range(len(g)))

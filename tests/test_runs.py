"""Runs between terminals and headways, on small worked cases with made-up vehicles."""

from __future__ import annotations

import datetime as dt
import math
import random

from fleetlens.operators import routes as R
from fleetlens.operators import snap

NOON = dt.datetime(2031, 3, 4, 15, 0)  # 12:00 local time
TRIPS = "archive string, member string, pos int, line_id string, vehicle_id string, ts timestamp, trip_id string, lat double, lon double"
LAT, STEP = -22.9, 0.001  # one step is about 102 m of longitude


def pings(visits: list[tuple]) -> list[tuple]:
    """(vehicle, trip, seconds after noon, steps east of the first terminal) as rows."""
    return [("a", "m", i, "1", v, NOON + dt.timedelta(seconds=s), f"{v}_{trip}", LAT, -43.2 + STEP * east) for i, (v, trip, s, east) in enumerate(visits)]


def test_deviation_equals_a_search_over_all_lines(spark):
    rng = random.Random(4)
    form = "line_id string, direction int, seq int, lat double, lon double"
    one, two = ([(line, 1, i, LAT + rng.random() / 50, -43.2 + rng.random() / 50) for line, n in sizes for i in range(n)] for sizes in ((("1", 9), ("2", 4)), (("1", 7), ("2", 1))))
    points, paths = spark.createDataFrame(one, form), spark.createDataFrame(two, form)
    flat = {(r.line_id, r.seq): (r.x, r.y) for r in R.with_xy(paths).collect()}

    def to_line(p, a, b):
        best = min(((a[0] + t / 5000 * (b[0] - a[0]) - p[0]) ** 2 + (a[1] + t / 5000 * (b[1] - a[1]) - p[1]) ** 2 for t in range(5001)))
        return math.sqrt(best)

    for r in R.with_xy(R.path_deviation(points, paths)).collect():
        path = [flat[k] for k in sorted(flat) if k[0] == r.line_id]
        expected = min(to_line((r.x, r.y), a, b) for a, b in zip(path, path[1:] or path, strict=False))
        assert abs(r.off_m - expected) < 0.5


def test_snapping_keeps_far_future_times_and_odd_points(spark):
    routes = spark.createDataFrame([("1", 1, i, LAT, -43.2 + STEP * i, 102.0 * i) for i in range(5)], "line_id string, direction int, seq int, lat double, lon double, dist_m double")
    rows = [(1, "1", LAT, -43.1975, dt.datetime(2500, 1, 1)), (2, "1", None, None, None), (3, "9", LAT, -43.2, None), (4, None, LAT, -43.2, None)]
    found = {r.i: (r.seq, r.best_direction, r.ts) for r in snap.snap_best_direction(spark.createDataFrame(rows, "i int, line_id string, lat double, lon double, ts timestamp"), routes).collect()}
    assert found[1][0] in (2, 3) and found[1][1:] == (1, dt.datetime(2500, 1, 1))
    assert [found[i][0] for i in (2, 3, 4)] == [None] * 3

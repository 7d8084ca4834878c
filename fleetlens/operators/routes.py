"""Routes: polylines per line and direction, their geometry and lookups along them.

A route is a table ``(line_id, direction, seq, lat, lon, dist_m)``: ordered
waypoints with the cumulative geodesic length.  Routes are model tables: their
size is bounded by lines x directions x waypoints, not by the ping volume, so
they are materialised once and shipped to executors behind a size check.

Two ways of getting routes live here:

* ``stand_in_routes``: the longest observed trip of each line and direction,
  used as a simple, fully determined route.
* the learned canonical routes (``fleetlens.plans.models``), built from
  grid cells of all clean pings: see ``grid_cells``, ``principal_axis`` and
  ``order_waypoints`` below.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT
from fleetlens.functions import geo

ROUTE_COLUMNS = ["line_id", "direction", "seq", "lat", "lon", "dist_m"]
_ROUTE_KEY = ["line_id", "direction"]


def stand_in_trips(directions: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The trip behind the stand-in route of each allowed line and direction: the one with the most pings (at least 2), then the smallest id."""
    return (
        directions.where(F.col("n_pings") >= 2)
        .groupBy("line_id", "direction")
        .agg(F.min_by("trip_id", F.struct((-F.col("n_pings")).alias("k"), F.col("trip_id"))).alias("trip_id"))
        .join(allowlist.select("line_id").distinct(), "line_id", "left_semi")
    )


def path_deviation(points: DataFrame, paths: DataFrame) -> DataFrame:
    """``points`` with ``off_m``, the planar distance to the nearest point of the path of the same line and direction.

    A path is the straight lines that join the waypoints of ``paths`` in order,
    or its only waypoint.  Points without a path are left out.  Each path's
    lines are packed into one row, so no pairs of points and lines are made.
    """
    order = Window.partitionBy(*_ROUTE_KEY).orderBy("seq")
    lines = with_xy(paths).select(*_ROUTE_KEY, "x", "y", F.lead("x").over(order).alias("x2"), F.lead("y").over(order).alias("y2"),
                                  F.row_number().over(order).alias("no"))
    lines = lines.where(F.col("x2").isNotNull() | (F.col("no") == 1)).select(
        *_ROUTE_KEY, F.struct("x", "y", (F.coalesce("x2", "x") - F.col("x")).alias("dx"), (F.coalesce("y2", "y") - F.col("y")).alias("dy")).alias("line"))
    packed = lines.groupBy(*_ROUTE_KEY).agg(F.collect_list("line").alias("lines"))

    def off(line: Column) -> Column:
        length = line["dx"] * line["dx"] + line["dy"] * line["dy"]
        along = (F.col("x") - line["x"]) * line["dx"] + (F.col("y") - line["y"]) * line["dy"]
        share = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), along / length))).otherwise(0.0)
        return F.hypot(F.col("x") - line["x"] - share * line["dx"], F.col("y") - line["y"] - share * line["dy"])

    return with_xy(points).join(packed, _ROUTE_KEY).withColumn("off_m", F.array_min(F.transform("lines", off))).select(*points.columns, "off_m")


def route_deviation(learned: DataFrame, observed: DataFrame) -> DataFrame:
    """Per line and direction with both routes: how far the learned one strays from the observed one, and what it misses of it."""
    strays = path_deviation(learned, observed).groupBy(*_ROUTE_KEY).agg(
        F.count("*").cast("int").alias("n_waypoints"), F.avg("off_m").alias("mean_dev_m"), F.max("off_m").alias("max_dev_m"))
    misses = path_deviation(observed, learned).groupBy(*_ROUTE_KEY).agg(F.avg("off_m").alias("mean_gap_m"), F.max("off_m").alias("max_gap_m"))
    return strays.join(misses, _ROUTE_KEY)


def stand_in_waypoints(clean: DataFrame, ends: DataFrame, directions: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Waypoints of the longest trip per allowed line and direction (no distances yet).

    ``ends`` are the ``trip_ends`` of the ``clean`` pings.  A vehicle's trips on
    a line never overlap, so the pings of a trip are those between its first
    and last time.  Pings of equal (ts, lat, lon) are kept once.
    """
    best = stand_in_trips(directions, allowlist).join(
        ends.select("line_id", "trip_id", "vehicle_id", "start_ts", "end_ts"), ["line_id", "trip_id"])
    pts = clean.join(F.broadcast(best), ["line_id", "vehicle_id"]).where(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
    first = Window.partitionBy("line_id", "direction", "ts", "lat", "lon").orderBy("archive", "member", "pos")
    pts = pts.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1)
    w = Window.partitionBy("line_id", "direction").orderBy("ts", "archive", "member", "pos")
    return pts.select(
        "line_id", "direction", (F.row_number().over(w) - 1).cast("int").alias("seq"), "lat", "lon"
    )


def cumulative_distance(waypoints: DataFrame) -> DataFrame:
    """Add ``dist_m``: running WGS84 geodesic length along each route from seq 0."""
    w = Window.partitionBy(*_ROUTE_KEY).orderBy("seq")
    df = waypoints.withColumns({"_plat": F.lag("lat").over(w), "_plon": F.lag("lon").over(w)})
    df = geo.with_geodesic(df, "_plat", "_plon", "lat", "lon", "_step")
    df = df.withColumn("_step", F.coalesce(F.col("_step"), F.lit(0.0)))
    return df.withColumn(
        "dist_m", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_step", "_plat", "_plon")


def smooth_route(routes: DataFrame, window: int = DEFAULT.smoothing_window) -> DataFrame:
    """Centred moving average of lat and lon over ``window`` waypoints; it shrinks at the ends."""
    half = window // 2
    w = Window.partitionBy(*_ROUTE_KEY).orderBy("seq").rowsBetween(-half, half)
    return routes.select(
        "line_id", "direction", "seq", F.avg("lat").over(w).alias("lat_s"), F.avg("lon").over(w).alias("lon_s")
    )


def route_endpoints(routes: DataFrame, radius_m: float = DEFAULT.terminal_min_radius_m) -> DataFrame:
    """Fallback terminals: first (seq 0) and last (seq 1) waypoint of every route."""
    ends = routes.groupBy(*_ROUTE_KEY).agg(
        F.min_by(F.struct("lat", "lon"), "seq").alias("a"),
        F.max_by(F.struct("lat", "lon"), "seq").alias("b"),
    )
    two = ends.select(
        *_ROUTE_KEY,
        F.explode(F.array(
            F.struct(F.lit(0).alias("seq"), F.col("a.lat").alias("lat"), F.col("a.lon").alias("lon")),
            F.struct(F.lit(1).alias("seq"), F.col("b.lat").alias("lat"), F.col("b.lon").alias("lon")),
        )).alias("t"),
    )
    return two.select(*_ROUTE_KEY, "t.seq", "t.lat", "t.lon", F.lit(float(radius_m)).alias("radius_m"))


def arrival_terminals(terminals: DataFrame) -> DataFrame:
    """The arrival terminal of each route: seq 1, or the highest seq when there is none."""
    t = terminals.groupBy(*_ROUTE_KEY).agg(
        F.max_by(F.struct("lat", "lon", "radius_m"), F.struct(F.col("seq") == 1, F.col("seq"))).alias("t")
    )
    return t.select(
        *_ROUTE_KEY,
        F.col("t.lat").alias("term_lat"), F.col("t.lon").alias("term_lon"), F.col("t.radius_m").alias("term_radius_m"),
    )


def route_geometry(routes: DataFrame) -> DataFrame:
    """One row per route: ordered polyline, its ends and length, plus the line's mean centre."""
    per = routes.groupBy(*_ROUTE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("seq", "lat", "lon"))).alias("_wps"),
        F.max("dist_m").alias("length_m"),
    )
    centre = routes.groupBy("line_id").agg(F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"))
    path = F.transform("_wps", lambda w: F.struct(w["lat"].alias("lat"), w["lon"].alias("lon")))
    g = per.join(centre, "line_id").withColumn("path", path)
    return g.select(
        *_ROUTE_KEY,
        F.size("path").cast("int").alias("n_points"),
        "path",
        F.col("path")[0]["lat"].alias("start_lat"),
        F.col("path")[0]["lon"].alias("start_lon"),
        F.element_at("path", -1)["lat"].alias("end_lat"),
        F.element_at("path", -1)["lon"].alias("end_lon"),
        "length_m", "centre_lat", "centre_lon",
    )


# ---------------------------------------------------------------------------
# Points along a route (interval join)

INTERP_BUCKET_M = 500.0


def _segments(routes: DataFrame) -> DataFrame:
    """Consecutive waypoint pairs ``[d0, d1)``, each copied to the distance buckets it spans."""
    w = Window.partitionBy(*_ROUTE_KEY).orderBy("seq")
    seg = routes.select(
        *_ROUTE_KEY, "seq",
        F.col("dist_m").alias("d0"), F.col("lat").alias("lat0"), F.col("lon").alias("lon0"),
        F.lead("dist_m").over(w).alias("d1"), F.lead("lat").over(w).alias("lat1"), F.lead("lon").over(w).alias("lon1"),
    ).where(F.col("d1").isNotNull() & (F.col("d1") > F.col("d0")))
    b0 = F.floor(F.col("d0") / INTERP_BUCKET_M).cast("bigint")
    b1 = F.floor(F.col("d1") / INTERP_BUCKET_M).cast("bigint")
    return seg.withColumn("bucket", F.explode(F.sequence(b0, b1)))


def route_ends(routes: DataFrame) -> DataFrame:
    """Length and last waypoint of every route."""
    e = routes.groupBy(*_ROUTE_KEY).agg(
        F.max("dist_m").alias("length_m"),
        F.max_by(F.struct("lat", "lon"), "seq").alias("_last"),
        F.min_by(F.struct("lat", "lon"), "seq").alias("_first"),
    )
    return e.select(
        *_ROUTE_KEY, "length_m",
        F.col("_last.lat").alias("last_lat"), F.col("_last.lon").alias("last_lon"),
        F.col("_first.lat").alias("first_lat"), F.col("_first.lon").alias("first_lon"),
    )


def point_at(probes: DataFrame, routes: DataFrame, d: str = "d", out: tuple[str, str] = ("lat", "lon"),
             segments: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """The point of route ``(line_id, direction)`` at distance ``d`` along it.

    ``d`` is clamped to ``[0, length]``.  At the length itself the last
    waypoint is returned; otherwise the pair ``d0 <= d < d1`` is found by an
    equi-join on a 500 m distance bucket and the point is interpolated
    linearly in degrees.  Probes whose route is missing get nulls.
    """
    from fleetlens.session import broadcast_if_small

    segs = segments if segments is not None else broadcast_if_small(_segments(routes))
    ends = ends if ends is not None else broadcast_if_small(route_ends(routes))
    lat_o, lon_o = out
    e = ends.select(*_ROUTE_KEY, F.col("length_m").alias("_len"), F.col("last_lat").alias("_end_lat"),
                    F.col("last_lon").alias("_end_lon"))
    pr = probes.join(e, _ROUTE_KEY, "left")
    dc = F.least(F.greatest(F.col(d), F.lit(0.0)), F.col("_len"))
    pr = pr.withColumn("_dc", dc).withColumn("_bucket", F.floor(F.col("_dc") / INTERP_BUCKET_M).cast("bigint"))
    s = segs.select(
        *[F.col(c).alias("_s_" + c) for c in _ROUTE_KEY],
        F.col("bucket").alias("_s_bucket"), F.col("d0").alias("_s_d0"), F.col("d1").alias("_s_d1"),
        F.col("lat0").alias("_s_lat0"), F.col("lon0").alias("_s_lon0"),
        F.col("lat1").alias("_s_lat1"), F.col("lon1").alias("_s_lon1"),
    )
    cond = (
        (pr["line_id"] == s["_s_line_id"]) & (pr["direction"] == s["_s_direction"])
        & (pr["_bucket"] == s["_s_bucket"]) & (pr["_dc"] >= s["_s_d0"]) & (pr["_dc"] < s["_s_d1"])
        & (pr["_dc"] != pr["_len"])
    )
    j = pr.join(s, cond, "left")
    frac = (F.col("_dc") - F.col("_s_d0")) / (F.col("_s_d1") - F.col("_s_d0"))
    at_end = F.col("_dc") == F.col("_len")
    lat = F.when(at_end, F.col("_end_lat")).otherwise(F.col("_s_lat0") + frac * (F.col("_s_lat1") - F.col("_s_lat0")))
    lon = F.when(at_end, F.col("_end_lon")).otherwise(F.col("_s_lon0") + frac * (F.col("_s_lon1") - F.col("_s_lon0")))
    drop = list(s.columns) + ["_dc", "_bucket", "_len", "_end_lat", "_end_lon"]
    return j.withColumn(lat_o, lat).withColumn(lon_o, lon).drop(*drop)


def interpolation_probes(routes: DataFrame, step_m: float = 100.0) -> DataFrame:
    """Probe distances ``step * k`` for k = -1 .. ceil(length / step) + 1 on every route."""
    e = route_ends(routes)
    k = F.explode(F.sequence(F.lit(-1), (F.ceil(F.col("length_m") / step_m) + 1).cast("int")))
    return e.select(*_ROUTE_KEY, k.alias("k")).select(*_ROUTE_KEY, (F.col("k") * F.lit(step_m)).alias("d"))


# ---------------------------------------------------------------------------
# Grid cells, principal axis and greedy ordering (learning routes from pings)


def grid_cells(points: DataFrame, cell_m: float = DEFAULT.grid_cell_m, min_points: int = DEFAULT.min_cell_points) -> DataFrame:
    """Cells of side ``cell_m`` per (line, direction) holding at least ``min_points`` points.

    ``points`` carries line_id, direction, x, y (metres) and ts.  Each cell
    reports its point count, centre and median time.  The median is an exact
    ``percentile`` whose partial aggregates keep one entry per distinct time,
    so no cell is gathered into one task.
    """
    xi = F.floor(F.col("x") / cell_m).cast("bigint")
    yi = F.floor(F.col("y") / cell_m).cast("bigint")
    c = points.select("line_id", "direction", xi.alias("xi"), yi.alias("yi"), F.unix_micros("ts").alias("_us"))
    g = c.groupBy("line_id", "direction", "xi", "yi").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("_us", 0.5).alias("_med_us")
    ).where(F.col("n") >= min_points)
    half = cell_m / 2
    return g.select(
        "line_id", "direction", "xi", "yi", "n",
        (F.col("xi") * cell_m + half).cast("double").alias("cx"),
        (F.col("yi") * cell_m + half).cast("double").alias("cy"),
        F.timestamp_micros(F.floor(F.col("_med_us")).cast("bigint")).alias("median_ts"),
    )


def principal_axis(cells: DataFrame) -> DataFrame:
    """Angle of the first principal axis of each route's cell centres and every cell's projection.

    The angle is ``0.5 * atan2(2 cov, var_x - var_y)``, which fixes the
    axis to point east (or north when vertical).  Routes with one cell are
    absent.
    """
    stats = cells.groupBy("line_id", "direction").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("cx").alias("_mx"), F.avg("cy").alias("_my"),
        F.var_samp("cx").alias("_vx"), F.var_samp("cy").alias("_vy"), F.covar_samp("cx", "cy").alias("_cxy"),
    ).where(F.col("_n") >= 2)
    ang = F.lit(0.5) * F.atan2(F.lit(2.0) * F.col("_cxy"), F.col("_vx") - F.col("_vy"))
    j = cells.join(stats.withColumn("angle", ang), ["line_id", "direction"])
    proj = (F.col("cx") - F.col("_mx")) * F.cos("angle") + (F.col("cy") - F.col("_my")) * F.sin("angle")
    return j.select("line_id", "direction", "xi", "yi", "angle", proj.alias("proj"))


ORDER_SCHEMA = "line_id string, direction int, seq int, xi bigint, yi bigint, cx double, cy double"


def _greedy_walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Nearest-unvisited walk over one route's cells (integer cell distances, ties to lowest (xi, yi))."""
    pdf = pdf.sort_values(["xi", "yi"], kind="mergesort").reset_index(drop=True)
    xi = pdf["xi"].to_numpy(dtype=np.int64)
    yi = pdf["yi"].to_numpy(dtype=np.int64)
    proj = pdf["proj"].to_numpy(dtype=np.float64)
    direction = int(pdf["direction"].iloc[0])
    n = len(pdf)
    # Rows are sorted by (xi, yi), so argmin/argmax return the lowest (xi, yi) on ties.
    cur = int(np.argmin(proj)) if direction == 1 else int(np.argmax(proj))
    visited = np.zeros(n, dtype=bool)
    order = np.empty(n, dtype=np.int64)
    for k in range(n):
        order[k] = cur
        visited[cur] = True
        if k == n - 1:
            break
        d2 = (xi - xi[cur]) ** 2 + (yi - yi[cur]) ** 2
        d2 = np.where(visited, np.iinfo(np.int64).max, d2)
        cur = int(np.argmin(d2))
    out = pdf.iloc[order].reset_index(drop=True)
    return pd.DataFrame({
        "line_id": out["line_id"], "direction": out["direction"].astype("int32"),
        "seq": np.arange(n, dtype=np.int32), "xi": out["xi"].astype("int64"), "yi": out["yi"].astype("int64"),
        "cx": out["cx"].astype("float64"), "cy": out["cy"].astype("float64"),
    })


def order_waypoints(cells: DataFrame, axis: DataFrame) -> DataFrame:
    """Greedy walk through each route's cells from the extreme cell on the principal axis.

    Runs per (line, direction) on the cell table, whose size per route is
    bounded by the route's length in cells, never on pings.
    """
    c = cells.join(axis, ["line_id", "direction", "xi", "yi"]).select(
        "line_id", "direction", "xi", "yi", "cx", "cy", "proj"
    )
    return c.groupBy("line_id", "direction").applyInPandas(_greedy_walk, ORDER_SCHEMA)


def with_xy(df: DataFrame, lat: str = "lat", lon: str = "lon", x: str = "x", y: str = "y") -> DataFrame:
    """Add UTM metres (EPSG:31983) of a point table."""
    return geo.with_utm(df, lat, lon, x, y)


def clamp(c: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(c, lo), hi)

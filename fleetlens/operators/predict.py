"""Arrival-time (T1) and position (T2) answers for whole query tables.

Each predictor is one plan: the queries are joined to their last ping (an
as-of join), snapped to the routes (shipped once to the executors), joined to the hourly
speed lookup (broadcast) and answered by a single ``when`` chain whose branch
name is kept in ``method``.  Every query row gets exactly one answer; all
joins are left joins from the queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock
from fleetlens.operators import routes as R
from fleetlens.operators import snap

FALLBACK_METHODS_EXCLUDED = ("model", "at_target")


def _allowed(q: DataFrame, allowlist: DataFrame) -> DataFrame:
    a = F.broadcast(allowlist.select(F.col("line_id").alias("_al")).distinct())
    return q.join(a, q["line_id"] == a["_al"], "left").withColumn("_allowed", F.col("_al").isNotNull()).drop("_al")


def _hourly_join(df: DataFrame, hourly: DataFrame, direction: Column, dist: Column, ts: Column,
                 p: Params, out: str) -> DataFrame:
    """Join the hourly lookup speed at (line, direction, floor(dist / segment), local hour of ts)."""
    h = hourly.select(
        F.col("line_id").alias("_h_line"), F.col("direction").alias("_h_dir"),
        F.col("segment").alias("_h_seg"), F.col("hour").alias("_h_hour"), F.col("speed_kmh").alias(out),
    )
    d = df.withColumns({
        "_k_dir": direction,
        "_k_seg": F.floor(dist / p.segment_m).cast("int"),
        "_k_hour": clock.local_hour(ts, p.utc_offset_s),
    })
    cond = ((d["line_id"] == h["_h_line"]) & (d["_k_dir"] == h["_h_dir"])
            & (d["_k_seg"] == h["_h_seg"]) & (d["_k_hour"] == h["_h_hour"]))
    j = d.join(h, cond, "left").drop("_h_line", "_h_dir", "_h_seg", "_h_hour", "_k_dir", "_k_seg", "_k_hour")
    return j.withColumn(out, F.coalesce(F.col(out), F.lit(p.default_speed_kmh)))


def predict_arrival(queries: DataFrame, last: DataFrame, allowlist: DataFrame, routes: DataFrame,
                    hourly: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """T1 answer per query row: ``pred_ms`` (truncated epoch ms) and the ``method`` taken.

    ``last`` is the per-probe last ping (``last_ping_per_probe``); ``routes``
    the route table; ``hourly`` the hourly speed lookup.
    """
    return arrival_details(queries, last, allowlist, routes, hourly, p).select("batch_id", "id", "pred_ms", "method")


def arrival_details(queries: DataFrame, last: DataFrame, allowlist: DataFrame, routes: DataFrame,
                    hourly: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """``predict_arrival`` with what it rests on: line, ``query_ts``, ``last_ts``, and ``d_last`` and ``d_target`` on the route ``direction``."""
    q = _allowed(queries, allowlist)
    q = q.join(last, ["vehicle_id", "line_id", "query_ts"], "left")
    q = snap.with_snaps(q, routes, "lat", "lon", prefix="t")
    tdir, tsnap = snap.best_of(F.col("ts1"), F.col("ts2"), p.snap_digits)
    q = q.withColumns({"_tdir": tdir, "_tsnap": tsnap})
    q = snap.with_snaps(q, routes, "last_lat", "last_lon", prefix="l")
    lsnap = F.when(F.col("_tdir") == 1, F.col("ls1")).when(F.col("_tdir") == 2, F.col("ls2"))
    q = q.withColumns({"_d_t": F.col("_tsnap.dist_m"), "_d_l": lsnap["dist_m"]})
    mid = (F.col("_d_t") + F.col("_d_l")) / 2
    q = _hourly_join(q, hourly, F.col("_tdir"), mid, F.col("last_ts"), p, "_v")

    q_us = F.unix_micros("query_ts").cast("double")
    l_us = F.unix_micros("last_ts").cast("double")
    gap = F.abs(F.col("_d_t") - F.col("_d_l"))
    travel_us = gap / F.greatest(F.col("_v") / F.lit(3.6), F.lit(p.min_speed_ms)) * F.lit(1e6)
    model_us = F.least(F.greatest(l_us + travel_us, l_us + F.lit(1e6)), q_us + F.lit(p.horizon_s * 1e6))

    bad = ~F.col("_allowed") | F.col("lat").isNull() | F.col("lon").isNull()
    no_route = F.col("_tdir").isNull() | (F.col("_tsnap.off") > p.predict_geofence_m)
    no_last = F.col("last_ts").isNull()
    at_target = gap < p.at_target_m
    delay = F.lit(p.no_route_delay_s * 1e6)
    pred_us = (
        F.when(bad, q_us).when(no_route, q_us + delay).when(no_last, q_us + delay)
        .when(at_target, l_us).otherwise(model_us)
    )
    method = (
        F.when(bad, F.lit("bad_record")).when(no_route, F.lit("no_route")).when(no_last, F.lit("no_last_ping"))
        .when(at_target, F.lit("at_target")).otherwise(F.lit("model"))
    )
    return q.select("batch_id", "id", F.floor(pred_us / 1000).cast("bigint").alias("pred_ms"), method.alias("method"), "line_id", "query_ts",
                    "last_ts", F.col("_tdir").alias("direction"), F.col("_d_l").alias("d_last"), F.col("_d_t").alias("d_target"))


def predict_position(queries: DataFrame, last: DataFrame, allowlist: DataFrame, routes: DataFrame,
                     hourly: DataFrame, p: Params = DEFAULT,
                     segments: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """T2 answer per query row: ``pred_lat``, ``pred_lon`` by dead reckoning, and the ``method``."""
    from fleetlens.session import broadcast_if_small

    ends = ends if ends is not None else broadcast_if_small(R.route_ends(routes))
    q = _allowed(queries, allowlist)
    q = q.join(last, ["vehicle_id", "line_id", "query_ts"], "left")
    q = snap.with_snaps(q, routes, "last_lat", "last_lon", prefix="l")
    ldir, lsnap = snap.best_of(F.col("ls1"), F.col("ls2"), p.snap_digits)
    q = q.withColumns({"_ldir": ldir, "_d": lsnap["dist_m"], "_off": lsnap["off"]})
    q = _hourly_join(q, hourly, F.col("_ldir"), F.col("_d"), F.col("last_ts"), p, "_v")
    dt = F.greatest(clock.seconds_between(F.col("target_ts"), F.col("last_ts")), F.lit(0.0))
    q = q.withColumn("_target_d", F.col("_d") + F.greatest(F.col("_v") / F.lit(3.6), F.lit(p.min_speed_ms)) * dt)
    first1 = ends.where(F.col("direction") == 1).select(
        F.col("line_id").alias("_f_line"), F.col("first_lat").alias("_f_lat"), F.col("first_lon").alias("_f_lon"))
    q = q.join(first1, q["line_id"] == first1["_f_line"], "left").drop("_f_line")
    probes = q.withColumn("direction", F.col("_ldir"))
    q = R.point_at(probes, routes, d="_target_d", out=("_m_lat", "_m_lon"), segments=segments, ends=ends)

    bad = ~F.col("_allowed") | F.col("target_ts").isNull()
    no_last = F.col("last_ts").isNull()
    off_route = F.col("_ldir").isNull() | (F.col("_off") > p.predict_geofence_m)
    fb_lat, fb_lon = F.lit(p.fallback_lat), F.lit(p.fallback_lon)
    lat = (
        F.when(bad, fb_lat).when(no_last, F.coalesce(F.col("_f_lat"), fb_lat))
        .when(off_route, F.col("last_lat")).otherwise(F.col("_m_lat"))
    )
    lon = (
        F.when(bad, fb_lon).when(no_last, F.when(F.col("_f_lat").isNotNull(), F.col("_f_lon")).otherwise(fb_lon))
        .when(off_route, F.col("last_lon")).otherwise(F.col("_m_lon"))
    )
    method = (
        F.when(bad, F.lit("bad_record")).when(no_last, F.lit("no_last_ping"))
        .when(off_route, F.lit("off_route")).otherwise(F.lit("model"))
    )
    return q.select("batch_id", "id", lat.alias("pred_lat"), lon.alias("pred_lon"), method.alias("method"))

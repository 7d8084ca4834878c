"""Terminals of a route: the line's two farthest stop clusters, or the route's ends.

Stop clusters come from long zero-speed stops clustered by density per line
(``density.density_clusters``).  All tables here are per line and cluster,
so their size is bounded by the number of stop areas, not by the pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.operators import routes as R
from fleetlens.operators import snap


def cluster_summary(clustered: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per (line, cluster): size, mean position in degrees and metres, and radius.

    The radius is the 95th percentile of the points' planar distance to the
    centre (linear interpolation between closest ranks), at least the
    minimum terminal radius.
    """
    c = clustered.where(F.col("cluster_id") >= 0)
    centre = c.groupBy("line_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    d = c.join(centre.select("line_id", "cluster_id", F.col("cx").alias("_cx"), F.col("cy").alias("_cy")),
               ["line_id", "cluster_id"])
    spread = d.groupBy("line_id", "cluster_id").agg(
        F.percentile(F.hypot(F.col("x") - F.col("_cx"), F.col("y") - F.col("_cy")),
                     F.lit(p.terminal_radius_quantile)).alias("_p95"))
    return centre.join(spread, ["line_id", "cluster_id"]).select(
        "line_id", F.col("cluster_id").cast("int").alias("cluster_id"), F.col("n").cast("bigint").alias("n"),
        "lat", "lon", "cx", "cy",
        F.greatest(F.col("_p95"), F.lit(float(p.terminal_min_radius_m))).alias("radius_m"))


def farthest_cluster_pair(summary: DataFrame) -> DataFrame:
    """Per line with two or more clusters, the pair whose centres lie farthest apart.

    A self-join of the line's clusters (a < b); the number of stop areas of
    a line is small, so the pairs stay few.  Ties go to the smallest pair.
    """
    a = summary.select("line_id", F.col("cluster_id").alias("cluster_a"), F.col("cx").alias("ax"),
                       F.col("cy").alias("ay"))
    b = summary.select("line_id", F.col("cluster_id").alias("cluster_b"), F.col("cx").alias("bx"),
                       F.col("cy").alias("by"))
    pairs = a.join(b, "line_id").where(F.col("cluster_a") < F.col("cluster_b")).withColumn(
        "sep_m", F.hypot(F.col("ax") - F.col("bx"), F.col("ay") - F.col("by")))
    best = pairs.groupBy("line_id").agg(F.min_by(
        F.struct("cluster_a", "cluster_b", "sep_m"),
        F.struct((-F.col("sep_m")).alias("k"), "cluster_a", "cluster_b")).alias("b"))
    return best.select("line_id", "b.cluster_a", "b.cluster_b", "b.sep_m")


def order_terminals(pair: DataFrame, summary: DataFrame, routes: DataFrame) -> DataFrame:
    """Number the two farthest clusters 0 and 1 along each direction of the line's route.

    Each cluster centre snaps to the route's nearest waypoint; seq 0 goes to
    the smaller snapped distance, ties to the smaller cluster id.
    """
    two = pair.select("line_id", F.explode(F.array("cluster_a", "cluster_b")).alias("cluster_id"))
    cl = two.join(summary.select("line_id", "cluster_id", "lat", "lon", "radius_m"), ["line_id", "cluster_id"])
    snapped = snap.snap_to_route(cl.select("line_id", "cluster_id", "lat", "lon", "radius_m"), routes)
    w = Window.partitionBy("line_id", "direction").orderBy("dist_m", "cluster_id")
    return snapped.select(
        "line_id", F.col("direction").cast("int").alias("direction"),
        (F.row_number().over(w) - 1).cast("int").alias("seq"),
        "cluster_id", "lat", "lon", "radius_m")


def terminals_with_fallback(routes: DataFrame, ordered: DataFrame, stops: DataFrame, pair: DataFrame,
                            p: Params = DEFAULT) -> DataFrame:
    """Two terminals per route: ordered stop clusters where stops support them, else the route ends.

    A line uses its clusters when it has at least ``min_stop_pings`` long-stop
    rows and a farthest cluster pair; its routes without ordered clusters,
    and all routes of other lines, take their first and last waypoints.
    """
    supported = stops.groupBy("line_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= p.min_stop_pings).select("line_id").join(pair.select("line_id"), "line_id", "left_semi")
    from_clusters = ordered.join(supported, "line_id", "left_semi").select(
        "line_id", "direction", "seq", "lat", "lon", "radius_m", F.lit("clusters").alias("source"))
    ends = R.route_endpoints(routes, p.terminal_min_radius_m)
    covered = from_clusters.select("line_id", "direction").distinct()
    fallback = ends.join(covered, ["line_id", "direction"], "left_anti").select(
        "line_id", "direction", "seq", "lat", "lon", "radius_m", F.lit("route_ends").alias("source"))
    return from_clusters.unionByName(fallback)

"""Ready-to-run jobs: each takes ``(spark, folder)`` and returns the result DataFrame.

``folder`` holds the feed tables (``gps_raw``, ``gps_members``,
``line_allowlist``, ``query_records``, ``answer_records``) as Parquet.  Every
job reads them whole and composes the operators of ``fleetlens.operators``
into one plan; no ping is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT
from fleetlens.functions import clock, geo
from fleetlens.operators import asof, copies, density, evaluate, predict, quality, runs, snap, speed, state, trips
from fleetlens.operators import routes as R
from fleetlens.plans.fleet import Fleet
from fleetlens.session import broadcast_if_small
from fleetlens.sources import feed

# Fleet snapshot instant of ``latest_ping``: 2031-03-06 12:00 local time.
SNAPSHOT_LOCAL = "2031-03-06_12"
# Local day whose whole hours 08:00 to 22:00 probe ``integrated_eta``.
ETA_DAY_LOCAL = "2031-03-06"
ETA_FIRST_HOUR = 8
ETA_LAST_HOUR = 22


# -- ingest and quality ---------------------------------------------------------------------

def normalize_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw feed record typed into a ping row: ids trimmed, coordinates, times and speed parsed."""
    return Fleet(spark, folder).typed


def classify_discards(spark: SparkSession, folder: str) -> DataFrame:
    """The first failing validity reason of every raw record (null when accepted)."""
    f = Fleet(spark, folder)
    return quality.classify_discards(f.tables.raw, f.allowlist)


def member_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status and record count of every archive member."""
    f = Fleet(spark, folder)
    return feed.member_audit(f.tables.members, f.tables.raw)


def ingest_feed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pings a first load of all archives inserts: valid records of readable members."""
    return Fleet(spark, folder).pings


def merge_resent_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted pings with the copies that the feed repeats or sends again merged into one."""
    f = Fleet(spark, folder)
    return copies.merge_resent_pings(feed.feed_records(f.tables.raw, f.tables.members), f.allowlist, f.p)


def discard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: inserted pings, rejected records by reason and bad members by kind."""
    f = Fleet(spark, folder)
    return quality.discard_report(f.tables.raw, f.tables.members, f.allowlist)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows per archive plus a total row."""
    return quality.load_summary(Fleet(spark, folder).pings)


def build_clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded pings in service hours, with plausible speed, inside the city box."""
    return Fleet(spark, folder).clean


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean counts with the percentage kept and dropped."""
    return quality.retention_report(Fleet(spark, folder).pings)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data quality summary of the loaded pings."""
    return quality.quality_report(Fleet(spark, folder).pings)


def line_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed lines with and without clean pings, and observed lines outside the allowlist."""
    f = Fleet(spark, folder)
    return quality.line_coverage(f.typed, f.clean, f.allowlist)


def support_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with enough clean pings to learn a route."""
    return quality.support_filter(Fleet(spark, folder).clean)


def sample_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """A deterministic capped sample of each line's clean pings."""
    return quality.sample_per_line(Fleet(spark, folder).clean)


def line_speed_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 85th percentile of moving device speed per line and local hour."""
    return speed.line_speed_quantiles_approx(Fleet(spark, folder).clean)


def fleet_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vehicles per line and local day."""
    return speed.fleet_size_approx(Fleet(spark, folder).clean)


# -- queries and truth ----------------------------------------------------------------------

def parse_query_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed queries with batch id, task, query time and target."""
    return Fleet(spark, folder).queries


def pair_truth_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed true answers attached to their query files."""
    return Fleet(spark, folder).truth


# -- trips and stops ------------------------------------------------------------------------

def segment_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of each vehicle on a line, split at gaps over five minutes."""
    t = Fleet(spark, folder).trips
    return t.select("archive", "member", "pos", "line_id", "vehicle_id", "ts", "trip_no", "trip_id")


def trip_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Direction 1 or 2 of each trip from its net displacement along the line's dominant axis."""
    return Fleet(spark, folder).directions


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip: vehicle, direction, start, end, duration and ping count."""
    f = Fleet(spark, folder)
    return trips.trip_summary(f.trips, f.directions)


def long_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every ping of zero-speed episodes lasting at least ten minutes."""
    return trips.long_stops(Fleet(spark, folder).clean).select(
        "archive", "member", "pos", "line_id", "vehicle_id", "lat", "lon", "ts", "episode_no", "duration_s"
    )


def stop_episode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per long stop episode: place, start, end, duration and ping count."""
    return trips.stop_episode_summary(trips.long_stops(Fleet(spark, folder).clean))


# -- time-window lookups --------------------------------------------------------------------

def latest_ping(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet snapshot at 2031-03-06 12:00 local: newest loaded ping of each vehicle on each line."""
    f = Fleet(spark, folder)
    at = clock.local_stamp_to_utc(F.lit(SNAPSHOT_LOCAL), f.p.utc_offset_s)
    return asof.latest_ping(f.pings, at, f.p)


def last_ping_asof(spark: SparkSession, folder: str) -> DataFrame:
    """For every query, the vehicle's newest loaded ping on its line in the four hours before."""
    f = Fleet(spark, folder)
    return asof.last_ping_asof(f.queries, f.pings, f.p)


def recent_line_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean device speed of each query line's clean pings in the two hours before."""
    f = Fleet(spark, folder)
    return asof.recent_line_speed(f.queries, f.clean, f.p)


# -- geometry and routes --------------------------------------------------------------------

def project_points(spark: SparkSession, folder: str) -> DataFrame:
    """UTM metres of every clean ping and the inverse projection back to degrees."""
    c = Fleet(spark, folder).clean.select("archive", "member", "pos", "lat", "lon")
    x, y = geo.utm_xy(F.col("lat"), F.col("lon"))
    c = c.withColumns({"x": x, "y": y})
    lat_b, lon_b = geo.utm_latlon(F.col("x"), F.col("y"))
    return c.withColumns({"lat_back": lat_b, "lon_back": lon_b})


def cumulative_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in routes (longest trip per line and direction) with running geodesic length."""
    return Fleet(spark, folder).routes


def smooth_route(spark: SparkSession, folder: str) -> DataFrame:
    """Five-point centred moving average of every stand-in route."""
    return R.smooth_route(Fleet(spark, folder).routes)


def route_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last waypoint of every stand-in route as fallback terminals."""
    return Fleet(spark, folder).endpoints


def route_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Every stand-in route as a polyline with its ends, length and the line's centre."""
    return R.route_geometry(Fleet(spark, folder).routes)


def route_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Points every 100 m along every stand-in route, clamped to its ends."""
    f = Fleet(spark, folder)
    probes = R.interpolation_probes(f.routes)
    return R.point_at(probes, f.routes, segments=f.segments, ends=f.ends).select(
        "line_id", "direction", "d", "lat", "lon")


def snap_to_route(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest waypoint of each route direction for every clean ping."""
    s = Fleet(spark, folder).snapped
    return s.select("archive", "member", "pos", "line_id", "direction", "seq", "dist_m", "offset_m")


def snap_best_direction(spark: SparkSession, folder: str) -> DataFrame:
    """The nearer route direction of every clean ping, with its along-route distance."""
    f = Fleet(spark, folder)
    pts = f.clean.join(F.broadcast(f.allowlist.select("line_id").distinct()), "line_id", "left_semi").select(
        "archive", "member", "pos", "line_id", "lat", "lon")
    return snap.snap_best_direction(pts, f.routes).select(
        "archive", "member", "pos", "line_id", "best_direction", "seq", "dist_m", "offset_m")


def on_route_filter(spark: SparkSession, folder: str, radius_m: float = DEFAULT.speed_geofence_m) -> DataFrame:
    """Clean pings within 30 m of a waypoint of a route of their line, per direction."""
    f = Fleet(spark, folder)
    pts = f.clean.select("archive", "member", "pos", "line_id", "lat", "lon")
    return snap.on_route_filter(pts, f.routes, radius_m).select("archive", "member", "pos", "line_id", "direction")


def terminal_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each clean ping lies inside the arrival terminal of its nearest route direction."""
    f = Fleet(spark, folder)
    pts = f.clean.select("archive", "member", "pos", "line_id", "lat", "lon")
    best = snap.snap_best_direction(pts, f.routes)
    return snap.terminal_proximity(best, f.endpoints)


# -- speeds ---------------------------------------------------------------------------------

def speed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Along-route speeds between consecutive on-route pings of each vehicle."""
    return Fleet(spark, folder).observations


def speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Speed percentiles per line, direction, 500 m segment and local hour."""
    return Fleet(spark, folder).profile


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cells and observations per route in the speed profile, with a total row."""
    return speed.profile_coverage(Fleet(spark, folder).profile)


def speed_lookup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Median segment speed per route, segment and hour with next/previous-hour fallback."""
    return Fleet(spark, folder).hourly


def speed_lookup_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Median segment speed per route, segment and hour with a neighbourhood-mean fallback."""
    return Fleet(spark, folder).neighbourhood


def profile_for_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Speed profile rows of the lines named in each query batch."""
    f = Fleet(spark, folder)
    lines = f.queries.where(F.col("line_id").isNotNull()).select("batch_id", "line_id").distinct()
    return lines.join(f.profile, "line_id").select(
        "batch_id", "line_id", "direction", "segment", "hour", "p50", "n")


def traffic_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Recent over historical speed at every query whose last ping snaps to a route."""
    f = Fleet(spark, folder)
    q = f.queries.join(f.last, ["vehicle_id", "line_id", "query_ts"])
    q = snap.with_snaps(q, f.routes, "last_lat", "last_lon", prefix="l")
    d, s = snap.best_of(F.col("ls1"), F.col("ls2"))
    q = q.withColumns({"direction": d, "_d": s["dist_m"]}).where(F.col("direction").isNotNull())
    q = q.withColumns({
        "segment": F.floor(F.col("_d") / f.p.segment_m).cast("int"),
        "hour": clock.local_hour(F.col("query_ts"), f.p.utc_offset_s),
    })
    q = q.join(f.neighbourhood.select(*speed.PROFILE_KEY, F.col("speed_kmh").alias("hist_kmh")),
               speed.PROFILE_KEY, "left")
    recent = asof.recent_line_speed(f.queries, f.clean, f.p)
    q = q.join(recent, ["line_id", "query_ts"], "left")
    n = F.coalesce(F.col("n_recent"), F.lit(0)).cast("bigint")
    return q.select(
        "batch_id", "id", "line_id", "direction", "hist_kmh", n.alias("n_recent"),
        speed.traffic_factor(n, F.col("mean_speed_kmh"), F.col("hist_kmh"), f.p).alias("factor"),
    )


def integrated_eta(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-route travel time at each local hour 08:00 to 22:00 of 2031-03-06, traffic-adjusted."""
    f = Fleet(spark, folder)
    p = f.p
    t0s = [clock.local_stamp_to_utc(F.lit(f"{ETA_DAY_LOCAL}_{h:02d}"), p.utc_offset_s)
           for h in range(ETA_FIRST_HOUR, ETA_LAST_HOUR + 1)]
    probes = f.ends.select("line_id", "direction", "length_m").withColumn("t0", F.explode(F.array(*t0s)))
    probes = probes.withColumn("hour", clock.local_hour(F.col("t0"), p.utc_offset_s))
    recent = asof.recent_line_speed(probes.select("line_id", F.col("t0").alias("query_ts")), f.clean, p)
    probes = probes.join(recent.withColumnRenamed("query_ts", "t0"), ["line_id", "t0"], "left")
    hist = f.neighbourhood.where(F.col("segment") == 0).select(
        "line_id", "direction", "hour", F.col("speed_kmh").alias("_hist"))
    probes = probes.join(hist, ["line_id", "direction", "hour"], "left")
    n = F.coalesce(F.col("n_recent"), F.lit(0))
    probes = probes.withColumn("factor", speed.traffic_factor(n, F.col("mean_speed_kmh"), F.col("_hist"), p))
    arrays = speed.speed_arrays(f.neighbourhood)
    probes = probes.join(broadcast_if_small(arrays), ["line_id", "direction"], "left")
    eta = speed.integrated_eta(F.lit(0.0), F.col("length_m"), F.col("hour"), F.col("factor"), F.col("speeds"), p)
    return probes.select("line_id", "direction", "t0", "factor", eta.alias("eta_s"))


# -- prediction and scoring -----------------------------------------------------------------

def _arrival(f: Fleet) -> DataFrame:
    q = f.queries.where(F.col("task") == "T1")
    return predict.predict_arrival(q, f.last, f.allowlist, f.routes, f.hourly, f.p)


def _position(f: Fleet) -> DataFrame:
    q = f.queries.where(F.col("task") == "T2")
    return predict.predict_position(q, f.last, f.allowlist, f.routes, f.hourly, f.p,
                                    segments=f.segments, ends=f.ends)


def predict_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-time answer for every T1 query from its last ping, route and segment speed."""
    return _arrival(Fleet(spark, folder))


def predict_position(spark: SparkSession, folder: str) -> DataFrame:
    """Position answer for every T2 query by dead reckoning along its route."""
    return _position(Fleet(spark, folder))


def _errors(f: Fleet) -> DataFrame:
    preds = evaluate.all_predictions(_arrival(f), _position(f))
    return evaluate.prediction_errors(preds, f.truth)


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error of every prediction that has a truth row: seconds (T1) or metres (T2)."""
    return _errors(Fleet(spark, folder)).select("batch_id", "id", "task", "error")


def error_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored file: n, mean and median error."""
    return evaluate.error_by_batch(_errors(Fleet(spark, folder)))


def error_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: row-weighted mean error over all scored files."""
    return evaluate.error_overall(evaluate.error_by_batch(_errors(Fleet(spark, folder))))


def rmse_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE per scored file and pooled per task."""
    return evaluate.rmse_scoreboard(_errors(Fleet(spark, folder)))


def fallback_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per query file: predictions, fallbacks and counts by method."""
    f = Fleet(spark, folder)
    return evaluate.fallback_report(evaluate.all_predictions(_arrival(f), _position(f)))


# -- grid, density and terminals ------------------------------------------------------------

def grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """150 m grid cells of each line and direction's clean pings holding at least two pings."""
    f = Fleet(spark, folder)
    pts = f.directed.withColumns({"x": F.round("x", 3), "y": F.round("y", 3)})
    return R.grid_cells(pts, f.p.grid_cell_m, f.p.min_cell_points)


def principal_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Principal axis angle of each route's grid cells and each cell's projection on it."""
    return R.principal_axis(grid_cells(spark, folder))


def order_waypoints(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy nearest-unvisited walk through each route's grid cells from its extreme cell."""
    cells = grid_cells(spark, folder)
    return R.order_waypoints(cells, R.principal_axis(cells))


def density_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Core, border or noise label of every clean ping per line and direction (30 m, 5 samples)."""
    f = Fleet(spark, folder)
    lab = density.density_labels(f.directed, ["line_id", "direction"], f.p.route_eps_m, f.p.route_min_samples)
    return lab.select("archive", "member", "pos", "line_id", "direction", "label")


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Density clusters of each line's long-stop pings (150 m, 5 samples); noise is -1."""
    return Fleet(spark, folder).clustered.select("archive", "member", "pos", "line_id", "cluster_id", "is_core")


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Centre, size and radius of every stop cluster of a line."""
    return Fleet(spark, folder).cluster_summary


def farthest_cluster_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The two stop clusters of each line whose centres lie farthest apart."""
    return Fleet(spark, folder).cluster_pair


def order_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """The two farthest stop clusters of a line numbered 0 and 1 along each route direction."""
    return Fleet(spark, folder).ordered_terminals


def terminals_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Two terminals per route: stop clusters where supported, else the route's ends."""
    return Fleet(spark, folder).terminals


# -- vehicle state --------------------------------------------------------------------------

def initial_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    """Starting state of every vehicle on its line from its first clean ping."""
    f = Fleet(spark, folder)
    return state.initial_vehicle_state(f.state_inputs, f.p)


def vehicle_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """State of every vehicle after each of its clean pings."""
    f = Fleet(spark, folder)
    return state.vehicle_state_history(f.state_inputs, f.p)


def terminal_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Running time of every bus run from one end of its line to the other."""
    f = Fleet(spark, folder)
    return runs.terminal_run_times(runs.terminal_pings(f.trips, f.cluster_pair, f.cluster_summary), f.p)


def departure_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Time between departures from each end of a line, and riders' mean wait, by local hour."""
    f = Fleet(spark, folder)
    return runs.departure_headways(f.trips, runs.terminal_pings(f.trips, f.cluster_pair, f.cluster_summary), f.p)

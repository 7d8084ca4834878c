"""The derived tables of one data set, built lazily and shared by the jobs.

``Fleet(spark, folder)`` reads the raw feed tables of ``folder`` and exposes
each derived table (typed pings, clean pings, trips, stand-in routes, speed
profile, lookups, queries, last pings) as a property computed on first use.
Model tables that many later stages read (routes, lookups)
are materialised once under the session's checkpoint folder, which cuts
their lineage and gives a cheap, exact size for the broadcast check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.operators import asof, density, quality, snap, speed, state, terminals, trips
from fleetlens.operators import routes as R
from fleetlens.session import broadcast_if_small, materialize
from fleetlens.sources import feed, queries
from fleetlens.sources.tables import FeedTables


class Fleet:
    """Lazily derived tables over the feed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, p: Params = DEFAULT, pings: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.p = p
        self._pings = pings

    @cached_property
    def tables(self) -> FeedTables:
        return FeedTables.load(self.spark, self.folder)

    @cached_property
    def allowlist(self) -> DataFrame:
        return self.tables.allowlist

    @cached_property
    def typed(self) -> DataFrame:
        """Every gps_raw row typed (nothing dropped)."""
        return feed.normalize(self.tables.raw)

    @cached_property
    def judged(self) -> DataFrame:
        """Every record of readable members, typed, with its rejection reason: the load table.

        It is written once per run.  Later filters (accepted rows, service
        hours, the city box) then run against typed Parquet columns and reach
        the scan, instead of being pushed below the typing and repeating it
        once per predicate.
        """
        judged = feed.judged_records(self.tables.raw, self.tables.members, self.allowlist, self.p)
        # A feed stored as a few large files scans as a few tasks; the table is spread over the
        # session's parallelism before it is written, so the narrow stages that read it are too.
        want = self.spark.sparkContext.defaultParallelism
        if judged.rdd.getNumPartitions() < want:
            judged = judged.repartition(want)
        return materialize(judged, "loaded_records")

    @cached_property
    def pings(self) -> DataFrame:
        """The loaded pings (accepted records of readable members)."""
        if self._pings is not None:
            return self._pings
        return self.judged.where(F.col("reason").isNull()).select(*feed.PING_COLUMNS)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean pings: a filter on the written load table, pushed into its scan."""
        return quality.clean_pings(self.pings, self.p)

    @cached_property
    def trips(self) -> DataFrame:
        """Clean pings of non-empty vehicles with trip number and id, carrying lat and lon."""
        return materialize(trips.segment_trips(self.clean, self.p, keep=["lat", "lon"]), "trips")

    @cached_property
    def trip_ends(self) -> DataFrame:
        """One row per trip, made from the clean pings without the table of all pings with their trips."""
        return materialize(trips.trip_ends(self.clean, self.p), "trip_ends")

    @cached_property
    def directions(self) -> DataFrame:
        return trips.directions_of(self.trip_ends)

    # -- stand-in routes and what hangs off them -------------------------------------------

    @cached_property
    def routes(self) -> DataFrame:
        wps = R.stand_in_waypoints(self.clean, self.trip_ends, self.directions, self.allowlist)
        return materialize(R.cumulative_distance(wps).select(*R.ROUTE_COLUMNS))


    @cached_property
    def segments(self) -> DataFrame:
        return broadcast_if_small(materialize(R._segments(self.routes)))

    @cached_property
    def ends(self) -> DataFrame:
        return broadcast_if_small(materialize(R.route_ends(self.routes)))

    @cached_property
    def endpoints(self) -> DataFrame:
        return R.route_endpoints(self.routes, self.p.terminal_min_radius_m)

    @cached_property
    def snapped(self) -> DataFrame:
        """Clean pings snapped to each direction's route (``snap_to_route``), with vehicle and time."""
        pts = self.clean.select("archive", "member", "pos", "vehicle_id", "line_id", "lat", "lon", "ts")
        return snap.snap_to_route(pts, self.routes)

    @cached_property
    def observations(self) -> DataFrame:
        return speed.speed_observations(self.snapped, self.p)

    @cached_property
    def profile(self) -> DataFrame:
        return materialize(speed.speed_profile(self.observations, self.p))

    @cached_property
    def lookup_probes(self) -> DataFrame:
        return speed.lookup_probes(self.routes, self.p)

    @cached_property
    def hourly(self) -> DataFrame:
        return broadcast_if_small(materialize(speed.speed_lookup_hourly(self.lookup_probes, self.profile, self.p)))

    @cached_property
    def neighbourhood(self) -> DataFrame:
        return broadcast_if_small(
            materialize(speed.speed_lookup_neighbourhood(self.lookup_probes, self.profile, self.p)))

    # -- queries ---------------------------------------------------------------------------

    @cached_property
    def queries(self) -> DataFrame:
        return queries.parse_query_files(self.tables.queries, self.p)

    @cached_property
    def truth(self) -> DataFrame:
        return queries.pair_truth_files(self.tables.queries, self.tables.answers)

    @cached_property
    def last(self) -> DataFrame:
        """Newest ping per distinct query probe (vehicle, line, query time)."""
        return asof.last_ping_per_probe(self.queries, self.pings, self.p)

    # -- points with direction, stop clusters and terminals --------------------------------

    @cached_property
    def directed(self) -> DataFrame:
        """Clean pings of non-empty vehicles with their trip's direction and UTM metres."""
        d = self.trips.join(self.directions.select("line_id", "trip_id", "direction"), ["line_id", "trip_id"])
        return materialize(R.with_xy(d.select("archive", "member", "pos", "line_id", "direction", "vehicle_id",
                                              "ts", "lat", "lon")), "directed")

    @cached_property
    def stops(self) -> DataFrame:
        return materialize(trips.long_stops(self.clean, self.p), "long_stops")

    @cached_property
    def clustered(self) -> DataFrame:
        """Long-stop pings clustered by density per line (cluster_id -1 for noise)."""
        pts = R.with_xy(self.stops.select("archive", "member", "pos", "line_id", "lat", "lon"))
        return materialize(density.density_clusters(
            pts, ["line_id"], ["archive", "member", "pos"], self.p.stop_eps_m, self.p.stop_min_samples))

    @cached_property
    def cluster_summary(self) -> DataFrame:
        return terminals.cluster_summary(self.clustered, self.p)

    @cached_property
    def cluster_pair(self) -> DataFrame:
        return terminals.farthest_cluster_pair(self.cluster_summary)

    @cached_property
    def ordered_terminals(self) -> DataFrame:
        return terminals.order_terminals(self.cluster_pair, self.cluster_summary, self.routes)

    @cached_property
    def terminals(self) -> DataFrame:
        return materialize(terminals.terminals_with_fallback(
            self.routes, self.ordered_terminals, self.stops, self.cluster_pair, self.p))

    @cached_property
    def state_inputs(self) -> DataFrame:
        """Clean pings of allowed lines and non-empty vehicles, with the geometry the state fold needs."""
        pts = self.clean.where(F.col("vehicle_id") != "").join(
            F.broadcast(self.allowlist.select("line_id").distinct()), "line_id", "left_semi").select(
            "archive", "member", "pos", "vehicle_id", "line_id", "lat", "lon", "ts")
        return state.state_inputs(pts, self.routes, self.endpoints)

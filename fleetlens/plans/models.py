"""Model building, storage and prediction jobs over learned routes.

These jobs write tables: the clean pings, the loaded pings, and the route,
terminal and speed-profile model tables, stored as Parquet partitioned by
``line_id`` and ``direction`` so that a rebuild replaces exactly the
partitions it produced (dynamic partition overwrite) and keeps the others.
Tables are written under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh folder per run.

Learned routes follow the model build: trips and their directions, a
density filter that drops stray points, 150 m grid cells, a greedy walk
through the cells from the extreme cell of the principal axis, a 5-point
moving average and the running geodesic length.  Every gate (pings per line
and direction, dense points, cells, waypoints) is checked per route with
grouped counts, and its outcome is kept for ``build_status``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock, geo
from fleetlens.operators import asof, density, evaluate, predict, snap, speed, terminals, travel_time, trips
from fleetlens.operators import routes as R
from fleetlens.plans.fleet import Fleet
from fleetlens.plans.loading import append_new_archives, exists
from fleetlens.schemas import PROFILE_DDL, ROUTES_DDL
from fleetlens.session import broadcast_if_small, materialize, scratch_path

ROUTE_KEY = ["line_id", "direction"]

# Status values of model builds.
OK = "ok"
NO_DATA = "no_data"
TOO_FEW = "too_few_points"
EMPTY = "empty"
NO_ROUTE = "no_route"


# -- table storage --------------------------------------------------------------------------

def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` (its success marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of the complete versions of a table stored under ``base``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())
    return [f"{base}/{n}" for n in names if n.startswith("v") and table_exists(spark, f"{base}/{n}")]


def write_if_absent(df: DataFrame, base: str, force: bool = False) -> DataFrame:
    """The table stored under ``base``: created when absent, rebuilt when ``force``.

    Each build is a new version folder; the newest complete version is the
    table.  A rebuild never deletes the versions before it, and a build that
    stops half-way is never read, since only versions with a success marker
    count.
    """
    import time
    import uuid

    spark = df.sparkSession
    versions = _complete_versions(spark, base)
    if versions and not force:
        return spark.read.parquet(versions[-1])
    path = f"{base}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replace_partitions(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by line and direction, replacing only the partitions it holds.

    A (line, direction) with no rows in ``df`` keeps whatever it stored
    before.  Returns the whole stored table.
    """
    spark = df.sparkSession
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*ROUTE_KEY).parquet(path))
    return read_partitioned(spark, path, df.schema)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table partitioned by line and direction; ``schema`` keeps line ids as text and allows an empty table."""
    reader = spark.read.option("basePath", path)
    t = (reader.schema(schema) if schema else reader).parquet(path)
    return t.withColumns({"line_id": F.col("line_id").cast("string"), "direction": F.col("direction").cast("int")})


# -- learned models -------------------------------------------------------------------------

class Models:
    """Learned routes, terminals and speed profile over the clean pings of a ``Fleet``."""

    def __init__(self, fleet: Fleet, clean: DataFrame | None = None, tag: str = "models"):
        self.f = fleet
        self.p: Params = fleet.p
        self.spark = fleet.spark
        self._clean = clean
        self.tag = tag

    @classmethod
    def stored(cls, fleet: Fleet, folder: str) -> Models:
        """The models that ``store`` wrote; nothing is learned."""
        models = cls(fleet)
        models.routes = read_partitioned(fleet.spark, f"{folder}/routes", StructType.fromDDL(ROUTES_DDL))
        models.profile = read_partitioned(fleet.spark, f"{folder}/speed_profile", StructType.fromDDL(PROFILE_DDL))
        return models

    def store(self, folder: str) -> None:
        """Write the routes and the speed profile, replacing those of the same lines and directions."""
        replace_partitions(self.routes, f"{folder}/routes")
        replace_partitions(self.profile, f"{folder}/speed_profile")

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean if self._clean is not None else self.f.clean

    @cached_property
    def trips(self) -> DataFrame:
        """Clean pings of non-empty vehicles with their trip, written once."""
        return materialize(trips.segment_trips(self.clean, self.p, keep=["lat", "lon"]), "trips")

    @cached_property
    def directed(self) -> DataFrame:
        """Clean pings of non-empty vehicles with trip direction and UTM metres."""
        t = self.trips
        d = trips.trip_directions(t)
        j = t.join(d.select("line_id", "trip_id", "direction"), ["line_id", "trip_id"])
        return materialize(R.with_xy(j.select("archive", "member", "pos", "line_id", "direction", "vehicle_id",
                                              "ts", "lat", "lon")), "directed")

    @cached_property
    def gates(self) -> DataFrame:
        """Per allowed (line, direction): pings of the line and of the direction."""
        p = self.p
        lines = self.clean.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_line"))
        dirs = self.directed.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_dir"))
        allowed = self.f.allowlist.select("line_id").distinct().select(
            "line_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("direction"))
        g = allowed.join(lines, "line_id", "left").join(dirs, ROUTE_KEY, "left")
        return g.select(*ROUTE_KEY, F.coalesce("n_line", F.lit(0)).alias("n_line"),
                        F.coalesce("n_dir", F.lit(0)).alias("n_dir"),
                        ((F.col("n_line") >= p.min_line_points) & (F.col("n_dir") >= p.min_line_points))
                        .alias("enough"))

    @cached_property
    def dense_points(self) -> DataFrame:
        """Non-noise points of the routes that pass the ping gates, written once, as they are counted and then gridded."""
        ok = self.gates.where(F.col("enough")).select(*ROUTE_KEY)
        pts = self.directed.join(F.broadcast(ok), ROUTE_KEY, "left_semi")
        lab = density.density_labels(pts, ROUTE_KEY, self.p.route_eps_m, self.p.route_min_samples)
        return materialize(lab.where(F.col("label") != density.NOISE), "dense_points")

    @cached_property
    def cells(self) -> DataFrame:
        """Grid cells of the routes with enough dense points."""
        p = self.p
        counts = self.dense_points.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_dense"))
        ok = counts.where(F.col("n_dense") >= p.route_min_dense_points).select(*ROUTE_KEY)
        pts = self.dense_points.join(ok, ROUTE_KEY, "left_semi")
        cells = R.grid_cells(pts, p.grid_cell_m, p.min_cell_points)
        n_cells = cells.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("_nc")).where(
            F.col("_nc") >= p.min_route_cells).select(*ROUTE_KEY)
        return materialize(cells.join(n_cells, ROUTE_KEY, "left_semi"))

    @cached_property
    def routes(self) -> DataFrame:
        """Learned routes: walked cells in degrees, smoothed, with cumulative distance."""
        p = self.p
        walk = R.order_waypoints(self.cells, R.principal_axis(self.cells))
        lat, lon = geo.utm_latlon(F.col("cx"), F.col("cy"))
        wp = walk.select(*ROUTE_KEY, "seq", lat.alias("lat"), lon.alias("lon"))
        n_wp = wp.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("_nw")).where(
            F.col("_nw") >= p.min_route_waypoints).select(*ROUTE_KEY)
        wp = wp.join(n_wp, ROUTE_KEY, "left_semi")
        sm = R.smooth_route(wp, p.smoothing_window).select(
            *ROUTE_KEY, "seq", F.col("lat_s").alias("lat"), F.col("lon_s").alias("lon"))
        return materialize(R.cumulative_distance(sm).select(*R.ROUTE_COLUMNS))


    @cached_property
    def route_status(self) -> DataFrame:
        """Outcome of the route build per allowed (line, direction)."""
        dense = self.dense_points.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_dense"))
        cells = self.cells.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_cells"))
        built = self.routes.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        g = self.gates.join(dense, ROUTE_KEY, "left").join(cells, ROUTE_KEY, "left").join(built, ROUTE_KEY, "left")
        status = (
            F.when(F.col("n_line") == 0, F.lit(NO_DATA))
            .when(F.col("n_rows").isNotNull(), F.lit(OK))
            .otherwise(F.lit(TOO_FEW))
        )
        stage = (
            F.when(F.col("n_line") == 0, F.lit("clean_pings"))
            .when(~F.col("enough"), F.lit("pings"))
            .when(F.coalesce(F.col("n_dense"), F.lit(0)) < self.p.route_min_dense_points, F.lit("dense_points"))
            .when(F.col("n_cells").isNull(), F.lit("grid_cells"))
            .when(F.col("n_rows").isNull(), F.lit("waypoints"))
        )
        return g.select(F.lit("routes").alias("model"), *ROUTE_KEY, status.alias("status"),
                        stage.alias("failed_at"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))

    # -- terminals

    @cached_property
    def stops(self) -> DataFrame:
        return materialize(trips.long_stops(self.clean, self.p), "long_stops")

    @cached_property
    def terminals(self) -> DataFrame:
        p = self.p
        pts = R.with_xy(self.stops.select("archive", "member", "pos", "line_id", "lat", "lon"))
        clustered = materialize(density.density_clusters(
            pts, ["line_id"], ["archive", "member", "pos"], p.stop_eps_m, p.stop_min_samples))
        summary = terminals.cluster_summary(clustered, p)
        pair = terminals.farthest_cluster_pair(summary)
        ordered = terminals.order_terminals(pair, summary, self.routes)
        return materialize(terminals.terminals_with_fallback(self.routes, ordered, self.stops, pair, p))

    @cached_property
    def terminal_status(self) -> DataFrame:
        t = self.terminals.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        g = self.gates.select(*ROUTE_KEY).join(t, ROUTE_KEY, "left")
        status = F.when(F.col("n_rows").isNull(), F.lit(NO_ROUTE)).otherwise(F.lit(OK))
        return g.select(F.lit("terminals").alias("model"), *ROUTE_KEY, status.alias("status"),
                        F.when(F.col("n_rows").isNull(), F.lit("routes")).alias("failed_at"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))

    # -- speed profile

    @cached_property
    def profile(self) -> DataFrame:
        pts = self.clean.select("archive", "member", "pos", "vehicle_id", "line_id", "lat", "lon", "ts")
        obs = speed.speed_observations(snap.snap_to_route(pts, self.routes), self.p)
        return materialize(speed.speed_profile(obs, self.p))

    @cached_property
    def profile_status(self) -> DataFrame:
        prof = self.profile.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        has_route = self.routes.select(*ROUTE_KEY).distinct().withColumn("_r", F.lit(True))
        g = self.gates.select(*ROUTE_KEY).join(has_route, ROUTE_KEY, "left").join(prof, ROUTE_KEY, "left")
        status = (F.when(F.col("_r").isNull(), F.lit(NO_ROUTE)).when(F.col("n_rows").isNull(), F.lit(EMPTY))
                  .otherwise(F.lit(OK)))
        return g.select(F.lit("speed_profile").alias("model"), *ROUTE_KEY, status.alias("status"),
                        F.lit(None).cast("string").alias("failed_at"),
                        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))

    @cached_property
    def hourly(self) -> DataFrame:
        probes = speed.lookup_probes(self.routes, self.p)
        return broadcast_if_small(materialize(speed.speed_lookup_hourly(probes, self.profile, self.p)))

    @cached_property
    def segments(self) -> DataFrame:
        return broadcast_if_small(materialize(R._segments(self.routes)))

    @cached_property
    def ends(self) -> DataFrame:
        return broadcast_if_small(materialize(R.route_ends(self.routes)))

    def predictions(self, queries: DataFrame, last: DataFrame) -> DataFrame:
        """Answers to every query row from these models: both tasks in one table."""
        t1 = queries.where(F.col("task") == "T1")
        t2 = queries.where(F.col("task") == "T2")
        a = predict.predict_arrival(t1, last, self.f.allowlist, self.routes, self.hourly, self.p)
        b = predict.predict_position(t2, last, self.f.allowlist, self.routes, self.hourly, self.p,
                                     segments=self.segments, ends=self.ends)
        return evaluate.all_predictions(a, b)


# -- jobs -----------------------------------------------------------------------------------

def build_clean_pings(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Materialise the clean pings table (create when absent, replace on ``force``) and return it."""
    f = Fleet(spark, folder)
    return write_if_absent(f.clean, scratch_path(spark, "clean_pings"), force=force)


def incremental_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Three loads into one pings table: the first half of the archives, then all, then all again.

    One row per archive and run with the rows that run appended (0 for an
    archive already present).  The archive split is computed by Spark from
    the member list; each run is one append.
    """
    f = Fleet(spark, folder)
    from pyspark.sql import Window

    archives = f.tables.members.select("archive").union(f.tables.raw.select("archive")).distinct()
    ranked = archives.select(
        "archive",
        F.row_number().over(Window.orderBy("archive")).alias("_rk"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    first_half = ranked.where(F.col("_rk") <= F.greatest(F.floor(F.col("_n") / 2), F.lit(1))).select("archive")
    pings = materialize(f.pings)
    path = scratch_path(spark, "pings")
    reports = []
    for run, chosen in ((1, first_half), (2, archives), (3, archives)):
        cand = pings.join(broadcast_if_small(chosen), "archive", "left_semi")
        rep = append_new_archives(cand, path)
        rep = chosen.join(rep, "archive", "left").select(
            "archive", F.lit(run).alias("run"), F.coalesce("n_appended", F.lit(0)).cast("bigint").alias("n_appended"))
        reports.append(materialize(rep))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def learn_canonical_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Learn every route from the clean pings and store it, replacing that route's partition."""
    m = Models(Fleet(spark, folder))
    return replace_partitions(m.routes, scratch_path(spark, "routes")).select(*R.ROUTE_COLUMNS)


def detect_route_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Find two terminals per learned route (stop clusters, else route ends) and store them."""
    m = Models(Fleet(spark, folder))
    t = replace_partitions(m.terminals, scratch_path(spark, "terminals"))
    return t.select("line_id", "direction", "seq", "lat", "lon", "radius_m", "source")


def build_speed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Speed percentiles per segment and hour for every learned route, stored per route."""
    m = Models(Fleet(spark, folder))
    t = replace_partitions(m.profile, scratch_path(spark, "speed_profile"))
    return t.select(*speed.PROFILE_KEY, "p25", "p50", "p75", "p85", "n")


def build_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the route, terminal and profile builds per allowed line and direction."""
    m = Models(Fleet(spark, folder))
    return m.route_status.unionByName(m.terminal_status).unionByName(m.profile_status)


def learn_models(fleet: Fleet, target: str) -> None:
    """Learn routes and speed profiles from the clean pings before the first query, and store them at ``target``."""
    first = fleet.queries.agg(F.min("query_ts").alias("first"))
    past = fleet.clean.join(first, F.col("ts") < F.col("first")).drop("first")
    Models(fleet, clean=materialize(past, "past_pings")).store(target)


def _learned(spark: SparkSession, folder: str, target: str | None) -> Models:
    """The models stored at ``target`` (a new folder by default), learned first if none are there."""
    fleet = Fleet(spark, folder, replace(DEFAULT, snap_digits=3))
    target = target or scratch_path(spark, "models")
    if not exists(spark, f"{target}/speed_profile"):  # it is written last
        learn_models(fleet, target)
    return Models.stored(fleet, target)


def predict_with_learned_models(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Answer every query from the models stored at ``target``; they are learned first only if none are stored there.

    Without a ``target``, the models go to a new folder.
    """
    models = _learned(spark, folder, target)
    return models.predictions(models.f.queries, models.f.last)


def compare_travel_time_models(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Errors of single-speed and of segment-by-segment arrival times on answered queries, to choose which to submit.

    Only queries that the learned models answer count.  ``target`` as in ``predict_with_learned_models``.
    """
    models = _learned(spark, folder, target)
    f = models.f
    queries = f.queries.where("task = 'T1'").join(f.truth.select("batch_id", "id").distinct(), ["batch_id", "id"], "left_semi")
    answers = predict.arrival_details(queries, f.last, f.allowlist, models.routes, models.hourly, f.p).where("method = 'model'")
    lookup = materialize(speed.speed_lookup_neighbourhood(speed.lookup_probes(models.routes, f.p), models.profile, f.p), "segment_speeds")
    timed = travel_time.with_segment_arrival(materialize(answers, "answers"), f.clean, lookup, f.p)
    return travel_time.travel_time_errors(timed, f.truth)


def learned_route_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """How far each learned route lies from the longest observed trip, which is kept out of the learning."""
    f = Fleet(spark, folder)
    models = Models(f)
    chosen = R.stand_in_trips(f.directions, f.allowlist).select("line_id", "trip_id")
    others = f.trips.join(chosen, ["line_id", "trip_id"], "left_anti").join(f.directions.select("line_id", "trip_id", "direction"), ["line_id", "trip_id"])
    models.directed = materialize(R.with_xy(others), "held_out")
    return R.route_deviation(models.routes, f.routes)


def predict_query_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every query file from learned routes and profiles; write and return the combined predictions."""
    f = Fleet(spark, folder)
    m = Models(f)
    preds = m.predictions(f.queries, f.last)
    path = scratch_path(spark, "predictions")
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _dated(line: Column | str, cut: Column | str) -> Column:
    """The name that a line has in the models learned from the pings before ``cut``."""
    return F.concat_ws("|", F.unix_micros(cut).cast("string"), line)


def models_before(f: Fleet, cuts: DataFrame) -> Models:
    """Models of the clean pings before each ``query_ts`` of ``cuts``, all learned in one build.

    Models are learned line by line.  So every line is listed once for each
    cut, under a name of its own (``_dated``), with the pings before that cut.
    Trips are split only once, because later pings do not change earlier trips.
    """
    cuts = F.broadcast(cuts)

    def before(pings: DataFrame) -> DataFrame:
        past = pings.join(cuts, F.col("ts") < F.col("query_ts"))
        return past.withColumn("line_id", _dated("line_id", "query_ts")).drop("query_ts")

    dated = Fleet(f.spark, f.folder, f.p)
    dated.allowlist = f.allowlist.crossJoin(cuts).select(_dated("line_id", "query_ts").alias("line_id"))
    models = Models(dated, clean=before(f.clean))
    models.trips = before(f.trips)
    return models


def evaluate_training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per training file: build models on the clean pings before its hour, answer it and score it.

    Training files are the query files that have an answer file.  The models
    of all hours are learned together (``models_before``).
    """
    f = Fleet(spark, folder)
    scored = materialize(f.queries.join(f.truth.select("batch_id").distinct(), "batch_id", "left_semi").where(
        F.col("query_ts").isNotNull()), "scored_queries")
    models = models_before(f, materialize(scored.select("query_ts").distinct(), "query_hours"))
    dated = F.when(F.col("line_id").isNotNull(), _dated("line_id", "query_ts"))
    last = asof.last_ping_per_probe(scored, f.pings, f.p)
    preds = materialize(models.predictions(scored.withColumn("line_id", dated), last.withColumn("line_id", dated)), "predictions")
    errs = materialize(evaluate.prediction_errors(preds, f.truth), "errors")
    rmse = evaluate.rmse_scoreboard(errs).where(F.col("batch_id").isNotNull()).select("batch_id", "rmse")
    fb = evaluate.fallback_report(preds).select("batch_id", "n_predictions", "n_fallback")
    hours = scored.select("batch_id", "query_ts").distinct()
    return evaluate.error_by_batch(errs).join(hours, "batch_id").join(rmse, "batch_id", "left").join(fb, "batch_id", "left").select(
        "batch_id", "query_ts", "task", "n", "mean_error", "median_error", "rmse", "n_predictions", "n_fallback")


def prediction_documents(preds: DataFrame, queries: DataFrame, version: str) -> DataFrame:
    """One answer document per query file: id with epoch ms (T1) or lat and lon (T2), ordered by id."""
    info = queries.groupBy("batch_id").agg(F.first("task").alias("task"), F.first("query_ts").alias("query_ts"))
    rec = preds.select(
        "batch_id", "id",
        F.when(F.col("task") == "T1", F.array(F.col("id").cast("double"), F.col("pred_ms").cast("double")))
        .otherwise(F.array(F.col("id").cast("double"), F.col("pred_lat"), F.col("pred_lon"))).alias("r"))
    docs = rec.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("id", "r"))).alias("_recs"))
    docs = docs.join(info, "batch_id")
    return docs.select(
        F.lit(version).alias("version"), "batch_id", "task",
        F.date_format(F.from_utc_timestamp("query_ts", "GMT-3"), "yyyy-MM-dd HH:mm:ss").alias("query_time_local"),
        F.size("_recs").cast("bigint").alias("n_records"),
        F.transform("_recs", lambda e: e["r"]).alias("predictions"),
    )


def export_prediction_files(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """Write predictions as versioned JSON: one document per query file, plus one combined file.

    The per-file documents are written under ``version=<v>/batch=<file>``
    and the combined predictions (one record per query row, with its file)
    under ``version=<v>/combined``.  Returns the per-file documents read
    back from the JSON.
    """
    f = Fleet(spark, folder)
    m = Models(f)
    preds = materialize(m.predictions(f.queries, f.last))
    base = scratch_path(spark, "exports")
    docs = prediction_documents(preds, f.queries, version)
    docs.withColumn("batch", F.regexp_replace("batch_id", "[^A-Za-z0-9._-]", "_")).write.mode("overwrite") \
        .partitionBy("version", "batch").json(base + "/files")
    preds.select(F.lit(version).alias("version"), "batch_id", "id", "task", "pred_ms", "pred_lat", "pred_lon") \
        .write.mode("overwrite").partitionBy("version").json(base + "/combined")
    schema = ("batch_id string, task string, query_time_local string, n_records bigint, "
              "predictions array<array<double>>, version string, batch string")
    return spark.read.schema(schema).json(base + "/files").select(
        "version", "batch_id", "task", "query_time_local", "n_records", "predictions")


# Instant before which the first stored profile is built in ``replace_model_partitions``.
PROFILE_CUTOFF_LOCAL = "2031-03-06_00"


def replace_model_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store a profile from pings before a cut-off, then rebuild from all pings, replacing per route.

    Routes with rebuilt rows get exactly the rebuilt rows; routes whose
    rebuild is empty keep their stored rows.
    """
    f = Fleet(spark, folder)
    cutoff = clock.local_stamp_to_utc(F.lit(PROFILE_CUTOFF_LOCAL), f.p.utc_offset_s)
    # A pair belongs to the time of its later ping, so the pairs before the cut-off are among all pairs.
    pairs = materialize(speed.speed_observations(f.snapped, f.p, keep=("ts",)).select(*speed.PROFILE_KEY, "speed_kmh", "ts"), "speed_pairs")
    early = speed.speed_profile(pairs.where(F.col("ts") < cutoff), f.p)
    full = speed.speed_profile(pairs, f.p)
    cols = [*speed.PROFILE_KEY, "p50", "n"]
    path = scratch_path(spark, "speed_profile")
    replace_partitions(early.select(*cols, F.lit("initial").alias("built_by")), path)
    stored = replace_partitions(full.select(*cols, F.lit("rebuild").alias("built_by")), path)
    return stored.select(
        *speed.PROFILE_KEY, "p50", F.col("n").cast("bigint").alias("n"),
        F.when(F.col("built_by") == "rebuild", F.lit("rebuilt")).otherwise(F.lit("kept")).alias("source"))

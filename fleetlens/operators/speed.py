"""Speeds along routes: observations, percentile profiles, lookups, traffic and travel time.

Observations pair consecutive on-route pings of a vehicle (a window per
vehicle, sorted by time).  Profiles are exact percentiles per (line,
direction, 500 m segment, local hour); Spark's ``percentile`` aggregates
partially, keeping one counter per distinct speed, so a busy cell never has
to be gathered into one task.  Lookups are model-sized tables (routes x
segments x 24 hours) built once and broadcast to the probes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock
from fleetlens.operators import routes as R

PROFILE_KEY = ["line_id", "direction", "segment", "hour"]


def speed_observations(snapped: DataFrame, p: Params = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Speeds between consecutive on-route pings of each vehicle, per route direction.

    ``snapped`` is ``snap_to_route`` output carrying vehicle_id and ts.  Pings
    beyond the speed geofence are dropped before pairing.  Pairs are formed
    within each vehicle-day by ``lag``.  Pings late enough in a day to pair
    with one of the next day are listed under that day too, so one pass finds
    every pair and no window partition holds much more than one vehicle-day.
    ``keep`` names further columns of the pair's later ping, such as ``ts``.
    """
    key = ["line_id", "direction", "vehicle_id"]
    order = ["ts", "archive", "member", "pos"]
    day = F.floor(F.col("_secs") / F.lit(86400)).cast("bigint")
    late = F.pmod(F.col("_secs"), F.lit(86400)) >= 86400 - p.obs_dt_max_s
    s = snapped.where(F.col("offset_m") <= p.speed_geofence_m).select(
        *key, *order, "dist_m", clock.epoch_seconds(F.col("ts")).alias("_secs"))
    s = s.withColumn("_day", F.explode(F.when(late, F.array(day, day + 1)).otherwise(F.array(day))))
    w = Window.partitionBy(*key, "_day").orderBy(*order)
    pairs = s.withColumns({
        "_prev_secs": F.lag("_secs").over(w), "_prev_d": F.lag("dist_m").over(w),
    }).where(F.col("_prev_secs").isNotNull() & (F.col("_day") == day))
    dt = F.col("_secs") - F.col("_prev_secs")
    speed = F.abs(F.col("dist_m") - F.col("_prev_d")) / dt * F.lit(3.6)
    o = pairs.withColumn("_dt", dt).where(F.col("_dt").between(p.obs_dt_min_s, p.obs_dt_max_s)).withColumn(
        "speed_kmh", speed).where(F.col("speed_kmh").between(p.obs_speed_min_kmh, p.obs_speed_max_kmh))
    hour = F.pmod(F.floor((F.col("_prev_secs") + F.lit(p.utc_offset_s)) / 3600), F.lit(24)).cast("int")
    return o.select(
        "line_id", "direction", "archive", "member", "pos",
        F.floor(F.col("_prev_d") / p.segment_m).cast("int").alias("segment"),
        hour.alias("hour"), F.col("speed_kmh").cast("double").alias("speed_kmh"), *keep,
    )


def speed_profile(obs: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """p25, p50, p75, p85 (linear interpolation between closest ranks) per cell with n >= min."""
    g = obs.groupBy(*PROFILE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("speed_kmh", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.85)])).alias("_q"),
    ).where(F.col("n") >= p.min_cell_obs)
    return g.select(
        *PROFILE_KEY,
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p85"), F.col("n").cast("bigint").alias("n"),
    )


def profile_coverage(profile: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Cells and observations per route, with low support flagged, plus one total row."""
    per = profile.groupBy("line_id", "direction").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_obs")
    ).select(
        "line_id", "direction", "n_cells", "n_obs", F.lit(None).cast("bigint").alias("n_lines"),
        (F.col("n_obs") < p.low_support_obs).alias("low_support"),
    )
    tot = profile.agg(
        F.count(F.lit(1)).alias("n_cells"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_obs"),
        F.count_distinct("line_id").alias("n_lines"),
    ).select(
        F.lit(None).cast("string").alias("line_id"), F.lit(None).cast("int").alias("direction"),
        "n_cells", "n_obs", "n_lines", F.lit(None).cast("boolean").alias("low_support"),
    )
    return per.unionByName(tot)


def lookup_probes(routes: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every (route, segment 0..floor(length / segment), hour 0..23)."""
    e = R.route_ends(routes)
    return e.select(
        "line_id", "direction",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("length_m") / p.segment_m).cast("int"))).alias("segment"),
    ).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def speed_lookup_hourly(probes: DataFrame, profile: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """p50 of the same hour, else the next, else the previous hour (wrapping), else the default.

    Each profile cell is offered to the three probe hours it can serve with
    a priority; the probe keeps the best offer (``min_by``).
    """
    offers = profile.select(
        "line_id", "direction", "segment", "p50",
        F.explode(F.array(
            F.struct(F.col("hour").alias("hour"), F.lit(0).alias("prio"), F.lit("same").alias("source")),
            F.struct(F.pmod(F.col("hour") - 1, F.lit(24)).alias("hour"), F.lit(1).alias("prio"), F.lit("next").alias("source")),
            F.struct(F.pmod(F.col("hour") + 1, F.lit(24)).alias("hour"), F.lit(2).alias("prio"), F.lit("previous").alias("source")),
        )).alias("o"),
    ).select("line_id", "direction", "segment", F.col("o.hour").alias("hour"), F.col("o.prio").alias("prio"),
             F.col("o.source").alias("source"), "p50")
    best = offers.groupBy(*PROFILE_KEY).agg(F.min_by(F.struct("p50", "source"), "prio").alias("b"))
    j = probes.join(best, PROFILE_KEY, "left")
    return j.select(
        *PROFILE_KEY,
        F.coalesce(F.col("b.p50"), F.lit(p.default_speed_kmh)).alias("speed_kmh"),
        F.coalesce(F.col("b.source"), F.lit("default")).alias("source"),
    )


def speed_lookup_neighbourhood(probes: DataFrame, profile: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """p50 of the exact cell, else the mean p50 of cells within +-2 segments and +-1 hour (no wrap), else default.

    A band join written as an equi-join: each profile cell is copied to the
    (segment, hour) probes within its band, then averaged per probe.
    """
    ds = F.explode(F.sequence(F.lit(-p.near_segments), F.lit(p.near_segments)))
    dh = F.explode(F.sequence(F.lit(-p.near_hours), F.lit(p.near_hours)))
    offers = (
        profile.select("line_id", "direction", "segment", "hour", "p50")
        .withColumn("_ds", ds).withColumn("_dh", dh)
        .select(
            "line_id", "direction",
            (F.col("segment") + F.col("_ds")).alias("segment"), (F.col("hour") + F.col("_dh")).alias("hour"),
            ((F.col("_ds") == 0) & (F.col("_dh") == 0)).alias("_exact"), "p50",
        )
        .where(F.col("hour").between(0, 23) & (F.col("segment") >= 0))
    )
    agg = offers.groupBy(*PROFILE_KEY).agg(
        F.max(F.when(F.col("_exact"), F.col("p50"))).alias("_ex"), F.avg("p50").alias("_near")
    )
    j = probes.join(agg, PROFILE_KEY, "left")
    return j.select(
        *PROFILE_KEY,
        F.coalesce(F.col("_ex"), F.col("_near"), F.lit(p.default_speed_kmh)).alias("speed_kmh"),
        F.when(F.col("_ex").isNotNull(), F.lit("exact"))
        .when(F.col("_near").isNotNull(), F.lit("near"))
        .otherwise(F.lit("default")).alias("source"),
    )


def traffic_factor(recent_n: Column, recent_mean: Column, hist: Column, p: Params = DEFAULT) -> Column:
    """Recent over historical speed, clamped; 1.0 with too few recent pings or no historical speed."""
    ratio = F.least(F.greatest(recent_mean / hist, F.lit(p.traffic_min)), F.lit(p.traffic_max))
    return F.when((recent_n < p.traffic_min_obs) | hist.isNull() | (hist <= 0), F.lit(1.0)).otherwise(ratio)


def speed_arrays(lookup: DataFrame) -> DataFrame:
    """Pack a route lookup into one array per route, indexed ``segment * 24 + hour``."""
    return lookup.groupBy("line_id", "direction").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                (F.col("segment") * 24 + F.col("hour")).alias("i"), F.col("speed_kmh").alias("v")))),
            lambda e: e["v"],
        ).alias("speeds")
    )


def integrated_eta(d_from: Column, d_to: Column, h0: Column, factor: Column, speeds: Column,
                   p: Params = DEFAULT) -> Column:
    """Seconds to travel from ``d_from`` to ``d_to``, piece by piece at 500 m boundaries.

    A piece starting at ``d`` of length ``len`` adds
    ``len / (max(v * factor, 1) / 3.6)``, ``v`` read from ``speeds`` (see
    ``speed_arrays``) at segment ``floor(d / 500)`` and hour
    ``(h0 + floor(elapsed / 3600)) mod 24``.  The fold runs inside the JVM as
    ``aggregate`` over the piece indices.
    """
    seg = p.segment_m
    first = F.floor(d_from / seg)
    n_pieces = (F.floor(d_to / seg) - first + 1).cast("int")
    init = F.struct(d_from.cast("double").alias("d"), F.lit(0.0).alias("t"))

    def step(acc: Column, _k: Column) -> Column:
        d = acc["d"]
        end = F.least((F.floor(d / seg) + 1) * F.lit(seg), d_to)
        length = F.greatest(end - d, F.lit(0.0))
        hour = F.pmod(h0 + F.floor(acc["t"] / 3600), F.lit(24))
        idx = (F.floor(d / seg) * 24 + hour + 1).cast("int")
        v = F.coalesce(F.try_element_at(speeds, idx), F.lit(p.default_speed_kmh))
        dt = length / (F.greatest(v * factor, F.lit(1.0)) / F.lit(3.6))
        return F.struct(end.alias("d"), (acc["t"] + dt).alias("t"))

    total = F.aggregate(F.sequence(F.lit(1), n_pieces), init, step, lambda acc: acc["t"])
    return F.when(d_to <= d_from, F.lit(0.0)).otherwise(total)


def line_speed_quantiles_approx(clean: DataFrame, p: Params = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p85 of moving device speed per line and local hour (rank error 1 / accuracy)."""
    c = clean.where(F.col("speed_kmh") > 0).withColumn("hour", clock.local_hour(F.col("ts"), p.utc_offset_s))
    g = c.groupBy("line_id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("speed_kmh").cast("double"), [0.5, 0.85], accuracy).alias("_q"),
    )
    return g.select("line_id", "hour", "n", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p85_est"))


def fleet_size_approx(clean: DataFrame, p: Params = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per line and local day (HyperLogLog++), with exact ping counts."""
    c = clean.where(F.col("vehicle_id") != "").withColumn("day", clock.local_date(F.col("ts"), p.utc_offset_s))
    return c.groupBy("line_id", "day").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("n_vehicles_est"),
    )

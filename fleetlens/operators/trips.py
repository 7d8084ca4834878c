"""Trips, trip directions and long stops: sessions over each vehicle's pings.

A session ends where the next ping comes more than a given gap later.  Pings
of one time slot no longer than that gap are never parted, so each slot is
first reduced to one row.  Sessions are found with ``lag`` and a running sum
over these few rows, and the pings themselves are never sorted.  The repeated
pings of the feed share their copy's session, since their gap is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock
from fleetlens.session import materialize

ORDER = ["ts", "archive", "member", "pos"]
_SLOT_KEY = ["line_id", "vehicle_id", "_slot"]


def _slot(gap_s: int) -> Column:
    """Number of the time slot of a ping: two pings of one slot lie at most ``gap_s`` whole seconds apart."""
    return F.floor(clock.epoch_seconds(F.col("ts")) / F.lit(gap_s + 1)).cast("bigint")


def _session_slots(df: DataFrame, gap_s: int, out: str, *aggs: Column) -> DataFrame:
    """The time slots of each (line, vehicle) with their session number ``out`` and ``aggs`` of their pings.

    A gap over ``gap_s`` whole seconds starts a session.  A window partition
    holds one row per slot, so its size is bounded by the time that a vehicle
    was on the line, not by its pings.
    """
    secs = clock.epoch_seconds(F.col("ts"))
    slots = df.withColumn("_slot", _slot(gap_s)).groupBy(*_SLOT_KEY).agg(
        F.min(secs).alias("_first"), F.max(secs).alias("_last"), *aggs)
    w = Window.partitionBy("line_id", "vehicle_id").orderBy("_slot")
    slots = slots.withColumn("_start", F.when(F.col("_first") - F.lag("_last").over(w) > gap_s, 1).otherwise(0))
    number = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    return slots.withColumn(out, number).drop("_first", "_last", "_start")


def _of_slots(df: DataFrame, slots: DataFrame, gap_s: int) -> DataFrame:
    """The pings of ``df`` that lie in ``slots``, with the other columns of their slot."""
    return df.withColumn("_slot", _slot(gap_s)).join(slots.hint("shuffle_hash"), _SLOT_KEY).drop("_slot")


def _trip_id() -> Column:
    return F.concat_ws("_", F.col("vehicle_id"), F.col("trip_no").cast("string"))


def segment_trips(clean: DataFrame, p: Params = DEFAULT, keep: list[str] | None = None) -> DataFrame:
    """Split each vehicle's clean pings on a line into trips at gaps over ``trip_gap_s``."""
    cols = ["archive", "member", "pos", "line_id", "vehicle_id", "ts"] + list(keep or [])
    df = clean.where(F.col("vehicle_id") != "").select(*cols)
    df = _of_slots(df, _session_slots(df, p.trip_gap_s, "trip_no"), p.trip_gap_s)
    return df.select(*cols, "trip_no", _trip_id().alias("trip_id"))


def trip_ends(clean: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One row per trip of ``segment_trips``: its vehicle, first and last time, ping count, and last minus first position.

    The pings are reduced slot by slot, so no table of all pings with their
    trips is needed.
    """
    df = clean.where(F.col("vehicle_id") != "")
    place = F.struct(*ORDER, "lat", "lon")
    slots = _session_slots(df, p.trip_gap_s, "trip_no", F.count(F.lit(1)).alias("n"), F.min(place).alias("a"), F.max(place).alias("b"))
    ends = slots.groupBy("line_id", "vehicle_id", "trip_no").agg(
        F.sum("n").alias("n_pings"), F.min("a").alias("a"), F.max("b").alias("b"))
    return ends.select(
        "line_id", _trip_id().alias("trip_id"), "n_pings", (F.col("b.lat") - F.col("a.lat")).alias("dlat"),
        (F.col("b.lon") - F.col("a.lon")).alias("dlon"), "vehicle_id", F.col("a.ts").alias("start_ts"), F.col("b.ts").alias("end_ts"))


def trip_directions(trips: DataFrame) -> DataFrame:
    """Direction 1 or 2 of each trip from its net displacement along the line's dominant axis.

    ``trips`` must carry lat and lon.  Per trip the displacement is last minus
    first ping; per line the axis with the larger median absolute displacement
    is used, and direction 1 is the sign of that axis's median displacement.
    The table of trips is written once, as it is read both for the medians and
    for the trips themselves.
    """
    key = F.struct(*ORDER)
    per_trip = materialize(trips.groupBy("line_id", "trip_id").agg(
        F.count(F.lit(1)).alias("n_pings"),
        (F.max_by("lat", key) - F.min_by("lat", key)).alias("dlat"),
        (F.max_by("lon", key) - F.min_by("lon", key)).alias("dlon"),
    ), "trip_ends")
    return directions_of(per_trip)


def directions_of(per_trip: DataFrame) -> DataFrame:
    """``trip_directions`` from a written table with the ping count and displacement of each trip."""
    per_line = per_trip.groupBy("line_id").agg(
        F.median(F.abs("dlat")).alias("_mabs_lat"),
        F.median(F.abs("dlon")).alias("_mabs_lon"),
        F.median("dlat").alias("_med_lat"),
        F.median("dlon").alias("_med_lon"),
    )
    j = per_trip.join(per_line, "line_id")
    use_lat = F.col("_mabs_lat") >= F.col("_mabs_lon")
    delta = F.when(use_lat, F.col("dlat")).otherwise(F.col("dlon"))
    med = F.when(use_lat, F.col("_med_lat")).otherwise(F.col("_med_lon"))
    sign = F.when(med >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    direction = F.when(delta * sign >= 0, F.lit(1)).otherwise(F.lit(2))
    return j.select("line_id", "trip_id", "n_pings", "dlat", "dlon", direction.alias("direction"))


def pings_with_direction(clean: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Clean pings of non-empty vehicles with trip id and trip direction."""
    trips = segment_trips(clean, p, keep=["lat", "lon", "speed_kmh"])
    dirs = trip_directions(trips).select("line_id", "trip_id", "direction")
    return trips.join(dirs, ["line_id", "trip_id"])


def trip_summary(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """One row per trip: vehicle, direction, start, end, duration and ping count."""
    per = trips.groupBy("line_id", "trip_id").agg(
        F.first("vehicle_id").alias("vehicle_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_pings"),
    )
    j = per.join(directions.select("line_id", "trip_id", "direction"), ["line_id", "trip_id"], "left")
    return j.select(
        "line_id", "trip_id", "vehicle_id", "direction", "start_ts", "end_ts",
        clock.seconds_between(F.col("end_ts"), F.col("start_ts")).alias("duration_s"), "n_pings",
    )


def long_stops(clean: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every ping of zero-speed episodes lasting at least ``dwell_s``.

    Episodes break where the gap to the previous zero-speed ping of the
    vehicle exceeds ``stop_gap_s``; moving pings in between do not break one.
    """
    z = clean.where((F.col("speed_kmh") == 0) & (F.col("vehicle_id") != "")).select(
        "archive", "member", "pos", "line_id", "vehicle_id", "lat", "lon", "ts"
    )
    slots = _session_slots(z, p.stop_gap_s, "episode_no", F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    episode = Window.partitionBy("line_id", "vehicle_id", "episode_no")
    slots = slots.withColumn("duration_s", clock.seconds_between(F.max("_to").over(episode), F.min("_from").over(episode)))
    long_ep = slots.where(F.col("duration_s") >= p.dwell_s).drop("_from", "_to")
    return _of_slots(z, long_ep, p.stop_gap_s)


def stop_episode_summary(stops: DataFrame) -> DataFrame:
    """One row per long stop episode with place, start, duration and ping count."""
    return stops.groupBy("line_id", "vehicle_id", "episode_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.first("duration_s").alias("duration_s"),
        F.count(F.lit(1)).alias("n_pings"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
    )

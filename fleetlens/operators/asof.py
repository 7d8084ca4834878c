"""Time-window lookups over pings: fleet snapshot, as-of join and trailing line speed.

All three are range conditions on time.  Spark plans a bare range condition
as a nested loop, so each probe is given the hour buckets its window covers
and joined to pings on an equality key plus the bucket; the exact range is a
filter after the join.  A ping therefore meets only the probes of its own key
and hour, and the result is reduced with partial aggregation (``min_by``),
never by sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock
from fleetlens.session import broadcast_if_small

BUCKET_S = 3600


def _bucket(ts: Column) -> Column:
    return F.floor(clock.epoch_seconds(ts) / F.lit(BUCKET_S)).cast("bigint")


def _newest_key() -> Column:
    """Order of preference among candidate pings: newest, then smallest (lat, lon), then row key."""
    return F.struct(
        (-F.unix_micros("ts")).alias("neg_ts"), "lat", "lon", "archive", "member", "pos"
    )


def latest_ping(pings: DataFrame, at: Column, p: Params = DEFAULT) -> DataFrame:
    """Newest ping of each (vehicle, line) with ``at - lookback < ts < at``."""
    lo = at - F.make_dt_interval(secs=F.lit(p.lookback_s))
    w = pings.where((F.col("ts") > lo) & (F.col("ts") < at))
    best = w.groupBy("vehicle_id", "line_id").agg(
        F.min_by(F.struct("ts", "lat", "lon", "speed_kmh"), _newest_key()).alias("b")
    )
    return best.select("vehicle_id", "line_id", "b.ts", "b.lat", "b.lon", "b.speed_kmh")


def last_ping_per_probe(queries: DataFrame, pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Newest ping per distinct probe ``(vehicle_id, line_id, query_ts)`` of the queries.

    Only pings with ``query_ts - lookback < ts < query_ts`` qualify, so no
    ping at or after the query time is ever used.  Probes without a ping are
    absent.
    """
    probes = (
        queries.where(F.col("vehicle_id").isNotNull() & F.col("line_id").isNotNull() & F.col("query_ts").isNotNull())
        .select("vehicle_id", "line_id", "query_ts").distinct()
    )
    lo_s = clock.epoch_seconds(F.col("query_ts")) - F.lit(p.lookback_s)
    hi_s = clock.epoch_seconds(F.col("query_ts"))
    probes = probes.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(lo_s / BUCKET_S).cast("bigint"), F.floor(hi_s / BUCKET_S).cast("bigint"))),
    )
    # Only pings in the hours some probe looks at can match; the hour set is tiny (five per query
    # hour), so it is shipped to the scan side and the pings are cut down before the shuffle.
    hours = broadcast_if_small(probes.select("bucket").distinct())
    pk = pings.select("vehicle_id", "line_id", "ts", "lat", "lon", "archive", "member", "pos").withColumn(
        "bucket", _bucket(F.col("ts"))
    ).join(hours, "bucket", "left_semi")
    lo = F.col("query_ts") - F.make_dt_interval(secs=F.lit(p.lookback_s))
    m = probes.join(pk, ["vehicle_id", "line_id", "bucket"]).where(
        (F.col("ts") > lo) & (F.col("ts") < F.col("query_ts"))
    )
    best = m.groupBy("vehicle_id", "line_id", "query_ts").agg(
        F.min_by(F.struct("ts", "lat", "lon"), _newest_key()).alias("b")
    )
    return best.select(
        "vehicle_id", "line_id", "query_ts",
        F.col("b.ts").alias("last_ts"), F.col("b.lat").alias("last_lat"), F.col("b.lon").alias("last_lon"),
    )


def last_ping_asof(queries: DataFrame, pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """For every query row, the vehicle's newest ping on the query's line before ``query_ts``.

    Distinct probes are resolved once (``last_ping_per_probe``) and joined
    back to every query row; rows without a match keep nulls.
    """
    best = last_ping_per_probe(queries, pings, p)
    out = queries.join(best, ["vehicle_id", "line_id", "query_ts"], "left")
    return out.select("batch_id", "id", "vehicle_id", "line_id", "query_ts", "last_ts", "last_lat", "last_lon")


def recent_line_speed(probes: DataFrame, clean: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Count and mean device speed of a line's clean pings in ``[t - window, t]``.

    ``probes`` holds ``line_id`` and ``query_ts``.  Only speeds 1 to the
    cleaning maximum count.  Probes without pings get 0 and a null mean.
    """
    pr = probes.where(F.col("line_id").isNotNull() & F.col("query_ts").isNotNull()).select(
        "line_id", "query_ts").distinct()
    lo_s = clock.epoch_seconds(F.col("query_ts")) - F.lit(p.traffic_window_s)
    hi_s = clock.epoch_seconds(F.col("query_ts"))
    prb = pr.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(lo_s / BUCKET_S).cast("bigint"), F.floor(hi_s / BUCKET_S).cast("bigint"))),
    )
    # Collapse the line's pings per instant first: the join then carries one
    # row per (line, ts) instead of one per ping.
    hours = broadcast_if_small(prb.select("bucket").distinct())
    pk = (
        clean.where(F.col("speed_kmh").between(1, p.speed_max_kmh))
        .withColumn("bucket", _bucket(F.col("ts")))
        .join(hours, "bucket", "left_semi")
        .groupBy("line_id", "ts")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("speed_kmh").alias("s"))
        .withColumn("bucket", _bucket(F.col("ts")))
    )
    lo = F.col("query_ts") - F.make_dt_interval(secs=F.lit(p.traffic_window_s))
    m = prb.join(pk, ["line_id", "bucket"]).where((F.col("ts") >= lo) & (F.col("ts") <= F.col("query_ts")))
    agg = m.groupBy("line_id", "query_ts").agg(F.sum("c").alias("n"), F.sum("s").alias("s"))
    out = pr.join(agg, ["line_id", "query_ts"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "line_id", "query_ts", n.alias("n_recent"),
        F.when(n > 0, F.col("s") / n).cast("double").alias("mean_speed_kmh"),
    )

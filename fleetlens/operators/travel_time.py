"""Two ways to time a bus to its stop, compared: one speed for the whole way, or a speed for each segment and hour, adjusted by traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock
from fleetlens.operators import asof, speed


def with_segment_arrival(answers: DataFrame, clean: DataFrame, lookup: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """``answers`` (see ``predict.arrival_details``) with ``segment_s``, the arrival in epoch seconds by segment speeds.

    Traffic is the line's speed in the two hours up to the last ping, over the
    ``lookup`` speed at the bus's segment.  An answer lies at least a second
    after the last ping and at most the horizon after the query.
    """
    route = ["line_id", "direction"]
    recent = asof.recent_line_speed(answers.select("line_id", F.col("last_ts").alias("query_ts")), clean, p)
    usual = lookup.select(*speed.PROFILE_KEY, F.col("speed_kmh").alias("usual_kmh"))
    rows = answers.withColumns({
        "segment": F.floor(F.col("d_last") / p.segment_m).cast("int"), "hour": clock.local_hour(F.col("last_ts"), p.utc_offset_s)})
    rows = (rows.join(usual, speed.PROFILE_KEY, "left").join(recent.withColumnRenamed("query_ts", "last_ts"), ["line_id", "last_ts"], "left")
            .join(speed.speed_arrays(lookup), route, "left"))
    factor = speed.traffic_factor(F.coalesce("n_recent", F.lit(0)), F.col("mean_speed_kmh"), F.col("usual_kmh"), p)
    rows = rows.withColumns({"factor": factor, "near": F.least("d_last", "d_target"), "far": F.greatest("d_last", "d_target")})
    eta = speed.integrated_eta(F.col("near"), F.col("far"), F.col("hour"), F.col("factor"), F.col("speeds"), p)
    last, asked = (F.unix_micros(c) / 1e6 for c in ("last_ts", "query_ts"))
    return rows.select(*answers.columns, F.least(last + F.greatest(eta, F.lit(1.0)), asked + p.horizon_s).alias("segment_s"))


def travel_time_errors(answers: DataFrame, truth: DataFrame) -> DataFrame:
    """Root mean square error of both answers in seconds, for each batch and, with a null batch_id, for all together."""
    true_s = F.col("true_ms") / 1000
    pairs = answers.join(truth.where("true_ms is not null").select("batch_id", "id", "true_ms"), ["batch_id", "id"]).select(
        F.explode(F.array("batch_id", F.lit(None))).alias("batch_id"),
        (F.col("pred_ms") / 1000 - true_s).alias("single"), (F.col("segment_s") - true_s).alias("segment"))
    return pairs.groupBy("batch_id").agg(F.count("*").alias("n"), *[
        F.sqrt(F.avg(F.col(c) * F.col(c))).alias(f"rmse_{c}_s") for c in ("single", "segment")])

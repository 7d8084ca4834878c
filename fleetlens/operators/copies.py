"""Pings that the feed repeats or sends again, merged into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import text
from fleetlens.schemas import PING_COLUMNS
from fleetlens.sources import feed


def merge_resent_pings(records: DataFrame, allowlist: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One accepted ping for all records of the same vehicle and device time, and how many there were.

    ``records`` are raw feed records with ``is_object``.  The copy that arrived
    first gives the ping its place and time.  Line, position and speed each come
    from the first copy that holds a valid one, so a copy with a gap is filled
    from the others; a speed that is missing or unreadable is the last choice.
    Records without a vehicle or a device time are pings of their own.  Copies
    are merged where they are read before they are shuffled.
    """
    typed = feed.normalize(records.where("is_object"), keep=["velocidade"])
    allowed = allowlist.where("line_id <> ''").select(F.col("line_id").alias("listed")).distinct()
    typed = typed.join(allowed, typed["line_id"] == allowed["listed"], "left")
    same = (F.col("vehicle_id") != "") & F.coalesce(F.col("device_ts") > F.timestamp_millis(F.lit(0)), F.lit(False))
    typed = typed.withColumns({"own": F.when(~same, F.monotonically_increasing_id()), "readable": text.parse_whole("velocidade").isNotNull()})
    arrival = [F.col("ts").isNull(), F.col("ts"), F.col("archive"), F.col("member"), F.col("pos")]

    def first(value: Column, choice: Column) -> Column:
        return F.min_by(value, F.struct(choice, *arrival))

    valid_speed = F.col("speed_kmh").between(p.speed_min_kmh, p.speed_max_kmh)
    speed_choice = F.when(~F.col("readable"), 1).when(valid_speed, 0).otherwise(2)
    merged = typed.groupBy("vehicle_id", "device_ts", "own").agg(
        first(F.struct("archive", "member", "pos", "ts"), F.lit(0)).alias("first"),
        first(F.col("line_id"), F.col("listed").isNull()).alias("line_id"),
        first(F.struct("lat", "lon"), ~feed.in_box(F.col("lat"), F.col("lon"), p)).alias("place"),
        first(F.col("speed_kmh"), speed_choice).alias("speed_kmh"), F.count("*").alias("n_copies"))
    pings = merged.select("first.*", "vehicle_id", "line_id", "place.*", "device_ts", "speed_kmh", "n_copies")
    return feed.with_reason(pings, allowlist, p).where("reason is null").select(*PING_COLUMNS, "n_copies")

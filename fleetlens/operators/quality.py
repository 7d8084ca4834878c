"""Load reports, cleaning and data-quality summaries over ping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock
from fleetlens.sources import feed
from fleetlens.sources.feed import in_box
from fleetlens.schemas import PING_COLUMNS


def classify_discards(raw: DataFrame, allowlist: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """First failing validity reason of every raw record (null: accepted)."""
    typed = feed.normalize(raw)
    return feed.with_reason(typed, allowlist, p).select("archive", "member", "pos", "reason")


def discard_counts(records: DataFrame, audit: DataFrame) -> DataFrame:
    """Per archive: inserted pings, rejected records by reason, bad members by kind.

    ``records`` has archive and reason, ``audit`` archive and status.
    """
    by_record = records.groupBy("archive", F.coalesce("reason", F.lit("inserted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_member = (
        audit.where(F.col("status").isin(feed.BAD_MEMBER_STATUSES))
        .groupBy("archive", F.col("status").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return by_record.unionByName(by_member).where(F.col("n") > 0)


def discard_report(raw: DataFrame, members: DataFrame, allowlist: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """``discard_counts`` of all records and members of the feed."""
    return discard_counts(feed.judged_records(raw, members, allowlist, p), feed.member_audit(members, raw))


def load_summary(pings: DataFrame) -> DataFrame:
    """Rows per archive plus a total row (archive null)."""
    per = pings.groupBy("archive").agg(F.count(F.lit(1)).alias("n"))
    total = pings.agg(F.count(F.lit(1)).alias("n")).select(F.lit(None).cast("string").alias("archive"), "n")
    return per.unionByName(total)


def is_clean(p: Params = DEFAULT):
    hour = clock.local_hour(F.col("ts"), p.utc_offset_s)
    return (
        hour.between(p.service_hour_min, p.service_hour_max)
        & (F.col("speed_kmh") <= p.speed_max_kmh)
        & in_box(F.col("lat"), F.col("lon"), p)
    )


def clean_pings(pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Pings in service hours (local), with plausible speed, inside the city box."""
    return pings.where(is_clean(p)).select(*PING_COLUMNS)


def retention_report(pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Raw and clean counts with the percentage kept and dropped."""
    agg = pings.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(is_clean(p)).alias("n_clean"),
    )

    def pct(c):
        return F.when(F.col("n_raw") > 0, F.lit(100.0) * c / F.col("n_raw"))

    return agg.select(
        "n_raw",
        "n_clean",
        (F.col("n_raw") - F.col("n_clean")).alias("n_dropped"),
        pct(F.col("n_clean")).alias("pct_kept"),
        pct(F.col("n_raw") - F.col("n_clean")).alias("pct_dropped"),
    )


def quality_report(pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One-row quality summary: totals, stopped, over-speed, out of hours, missing device time, lag."""
    hour = clock.local_hour(F.col("ts"), p.utc_offset_s)
    lag = clock.seconds_between(F.col("ts"), F.col("device_ts"))
    lag_ok = F.col("device_ts").isNotNull() & lag.between(0, 3600)
    return pings.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("speed_kmh") == 0).alias("n_stopped"),
        F.count_if(F.col("speed_kmh") > p.speed_max_kmh).alias("n_over_speed"),
        F.count_if(~hour.between(p.service_hour_min, p.service_hour_max)).alias("n_out_of_hours"),
        F.count_if(F.col("device_ts").isNull()).alias("n_no_device_ts"),
        F.round(F.avg(F.when(lag_ok, lag)), 1).alias("mean_lag_s"),
    )


def line_coverage(typed: DataFrame, clean: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Allowed lines with and without clean pings, and observed lines outside the allowlist."""
    allowed = allowlist.select("line_id").distinct().withColumn("allowed", F.lit(True))
    observed = clean.select("line_id").distinct().withColumn("observed", F.lit(True))
    seen = typed.where(F.col("line_id") != "").select("line_id").distinct()
    keys = allowed.select("line_id").union(seen).distinct()
    j = keys.join(allowed, "line_id", "left").join(observed, "line_id", "left")
    status = (
        F.when(F.col("allowed") & F.coalesce(F.col("observed"), F.lit(False)), F.lit("with_data"))
        .when(F.col("allowed"), F.lit("no_data"))
        .otherwise(F.lit("not_allowed"))
    )
    return j.select("line_id", status.alias("status"))


def support_filter(clean: DataFrame, min_points: int = DEFAULT.min_line_points) -> DataFrame:
    """Lines with at least ``min_points`` clean pings, with their count."""
    return clean.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points)


def sample_per_line(clean: DataFrame, cap: int = DEFAULT.route_sample_cap) -> DataFrame:
    """Deterministic cap of rows per line: the ``cap`` rows of smallest key hash.

    The rank uses a hash of the ping key with the key itself as tie-break, so
    the choice depends neither on partitioning nor on row order.  The
    ``row_number <= cap`` filter lets Spark keep a per-task top-``cap`` before
    the shuffle, so a hot line ships at most ``cap`` rows per map task.
    """
    from pyspark.sql import Window

    h = F.xxhash64("archive", "member", "pos")
    w = Window.partitionBy("line_id").orderBy(h, "archive", "member", "pos")
    return (
        clean.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") <= cap)
        .drop("_rk")
    )

"""The ping feed: member audit, record extraction, typing and validation.

A feed archive holds JSON members, each an array of ping records.  Records of
readable members are already flattened into ``gps_raw``; ``gps_members``
lists every member and carries the text of the members whose records are not
flattened (bad files, or files read here from their body).  Everything below
is narrow or a small aggregate, so ingest never shuffles the pings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import text
from fleetlens.schemas import FEED_FIELDS, PING_COLUMNS
from fleetlens.sources.members import (
    RECORDS_DDL,
    STATUS_EMPTY,
    STATUS_INVALID,
    STATUS_NOT_ARRAY,
    STATUS_OK,
    STATUS_SKIPPED,
    read_member,
    record_frames,
)

# Record rejection reasons, as reported to operators.
BAD_MEMBER_STATUSES = [STATUS_EMPTY, STATUS_INVALID, STATUS_NOT_ARRAY]

REASON_PARSE = "parse_error"
REASON_BBOX = "fora_bbox"
REASON_LINE = "linha_nao_alvo"
REASON_SPEED = "velocidade_invalida"
REASONS = [REASON_PARSE, REASON_BBOX, REASON_LINE, REASON_SPEED]

# Paths of members that are not ping files: query, training and answer files, and resource forks.
NOT_FEED_STARTS = ["treino-", "teste-", "resposta-", "._"]
NOT_FEED = rf"__MACOSX|(^|/)({'|'.join(map(re.escape, NOT_FEED_STARTS))})[^/]*$"


def skipped_by_name(member: Column) -> Column:
    """True for members that are not ping files, judged by their path alone.

    The rule is that of ``NOT_FEED``.  It is judged for every record, so it is
    made of plain comparisons, which cost far less than the pattern.
    """
    name = F.substring_index(member, "/", -1)
    return reduce(or_, [name.startswith(s) for s in NOT_FEED_STARTS], ~member.endswith(".json") | member.contains("__MACOSX"))


def _judged(bodies: pd.Series) -> pd.DataFrame:
    """Status and counts of each member text; a null text stays null."""
    rows = []
    for body in bodies:
        status, records = (None, []) if body is None else read_member(body)
        rows.append((status, len(records), sum(r is None for r in records)))
    return pd.DataFrame(rows, columns=["status", "n_records", "n_non_object"])


def member_audit(members: DataFrame, raw: DataFrame) -> DataFrame:
    """Status and record counts of every archive member.

    A member without a body stands for a well-formed array of its flattened
    records, so it is 'ok' unless skipped by name.  A body is judged as JSON
    text: blank, invalid, not an array, or an array (whose non-object
    elements are counted).
    """
    counts = raw.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("n_flat"))
    m = members.join(counts, ["archive", "member"], "left")
    judged = m.select("archive", "member", F.coalesce("n_flat", F.lit(0)).alias("n_flat"), skipped_by_name(F.col("member")).alias("skipped"),
                      F.col("body").isNull().alias("flat"), F.pandas_udf(_judged, "status string, n_records long, n_non_object long")("body").alias("judged"))
    status = (F.when(F.col("skipped"), STATUS_SKIPPED).when(F.col("flat"), STATUS_OK).otherwise(F.col("judged.status")))
    none = F.lit(0).cast("bigint")
    return judged.select("archive", "member", status.alias("status"),
                         F.when(F.col("skipped"), none).when(F.col("flat"), F.col("n_flat")).otherwise(F.col("judged.n_records")).alias("n_records"),
                         F.when(F.col("skipped") | F.col("flat"), none).otherwise(F.col("judged.n_non_object")).alias("n_non_object"))


def body_records(members: DataFrame) -> DataFrame:
    """Records held in the body text of readable members, one row per array element.

    Object fields are read as text.  ``is_object`` is false for an element
    that is not a JSON object; such a record is rejected as a parse error.
    """
    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, member, body in frame.itertuples(index=False):
                yield from record_frames(archive, member, read_member(body)[1])

    texts = members.where(F.col("body").isNotNull() & ~skipped_by_name(F.col("member"))).select("archive", "member", "body")
    return texts.mapInPandas(read, RECORDS_DDL)


def feed_records(raw: DataFrame, members: DataFrame) -> DataFrame:
    """All records of readable members: flattened rows plus body elements."""
    flat = raw.where(~skipped_by_name(F.col("member"))).withColumn("is_object", F.lit(True))
    return flat.unionByName(body_records(members))


def normalize(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type raw feed records into ping rows (one row per record, nothing dropped).

    The text of every field is stripped in a first projection and parsed in
    a second one, so each field is trimmed once per row.
    """
    extra = list(keep or [])
    stripped = records.select(
        "archive", "member", "pos",
        *[text.strip_text(f).alias("_t_" + f) for f in FEED_FIELDS],
        *extra,
    )
    wholes = stripped.select(
        "archive", "member", "pos", "_t_ordem", "_t_linha", "_t_latitude", "_t_longitude",
        *[text.parse_whole_stripped("_t_" + f).alias("_w_" + f) for f in ("datahoraservidor", "datahora", "velocidade")],
        *extra,
    )
    return wholes.select(
        "archive",
        "member",
        "pos",
        F.coalesce(F.col("_t_ordem"), F.lit("")).alias("vehicle_id"),
        F.coalesce(F.col("_t_linha"), F.lit("")).alias("line_id"),
        text.parse_decimal_stripped("_t_latitude").alias("lat"),
        text.parse_decimal_stripped("_t_longitude").alias("lon"),
        text.epoch_ms_to_ts(F.col("_w_datahoraservidor"), positive_only=True).alias("ts"),
        text.epoch_ms_to_ts(F.col("_w_datahora"), positive_only=False).alias("device_ts"),
        text.int_or_zero(F.col("_w_velocidade")).alias("speed_kmh"),
        *extra,
    )


def in_box(lat: Column, lon: Column, p: Params = DEFAULT) -> Column:
    """Inclusive city bounding box test; NaN and nulls fail."""
    return F.coalesce(
        lat.between(p.lat_min, p.lat_max) & lon.between(p.lon_min, p.lon_max)
        & ~F.isnan(lat) & ~F.isnan(lon),
        F.lit(False),
    )


def with_reason(pings: DataFrame, allowlist: DataFrame, p: Params = DEFAULT,
                is_object: Column | None = None) -> DataFrame:
    """Add the first failing validity reason of each typed record, or null.

    An empty line id is never on the allowlist.
    """
    allowed = allowlist.where("line_id <> ''").select(F.col("line_id").alias("_allowed")).distinct()
    j = pings.join(allowed, pings["line_id"] == allowed["_allowed"], "left")
    parse_bad = F.col("lat").isNull() | F.col("lon").isNull() | F.col("ts").isNull()
    if is_object is not None:
        parse_bad = parse_bad | ~is_object
    reason = (
        F.when(parse_bad, F.lit(REASON_PARSE))
        .when(~in_box(F.col("lat"), F.col("lon"), p), F.lit(REASON_BBOX))
        .when(F.col("_allowed").isNull(), F.lit(REASON_LINE))
        .when(~F.col("speed_kmh").between(p.speed_min_kmh, p.speed_max_kmh), F.lit(REASON_SPEED))
    )
    return j.withColumn("reason", reason).drop("_allowed")


def judged_records(raw: DataFrame, members: DataFrame, allowlist: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every record of readable members, typed, with its rejection reason (null if accepted)."""
    typed = normalize(feed_records(raw, members), keep=["is_object"])
    return with_reason(typed, allowlist, p, is_object=F.col("is_object")).drop("is_object")


def accepted_pings(raw: DataFrame, members: DataFrame, allowlist: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The pings a load over these archives inserts: accepted records, copies kept."""
    return judged_records(raw, members, allowlist, p).where(F.col("reason").isNull()).select(*PING_COLUMNS)

"""Query and answer files: typed queries with batch id, task and query time, and their truth.

A query file is a member named ``[folder/]treino-YYYY-MM-DD_HH.json``
(training, answered) or ``...teste-...`` (test).  Its stamp is the local
query hour.  An answer file ``resposta-<stamp>.json`` in the same folder of the
same archive holds the true values of a training file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import clock, text

QUERY_PREFIXES = ["treino-", "teste-"]
ANSWER_PREFIX = "resposta-"


def _folder(member: Column) -> Column:
    """Folder part of a member path, with its trailing '/', or ''."""
    return F.regexp_extract(member, r"^(.*/)?[^/]*$", 1)


def _basename(member: Column) -> Column:
    return F.substring_index(member, "/", -1)


def query_stem(member: Column) -> Column:
    """'DATE_HH' of a query or answer member name."""
    base = F.regexp_replace(_basename(member), r"\.json$", "")
    return F.regexp_replace(base, r"^(treino-|teste-|resposta-)", "")


def batch_id(archive: Column, member: Column) -> Column:
    return F.concat(archive, F.lit("/"), member)


def parse_query_files(records: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One typed query per query record, repeated rows kept.

    The task of a file is 'T2' when any of its records carries a target
    time, else 'T1'.  It is decided by a per-file aggregate (one row per
    file) joined back, so no file's records are gathered in one task.
    """
    bid = batch_id(F.col("archive"), F.col("member"))
    q = records.withColumn("batch_id", bid)
    tasks = q.groupBy("batch_id").agg(
        F.max(F.col("datahora").isNotNull()).alias("_has_target")
    )
    j = q.join(tasks, "batch_id")
    return j.select(
        "batch_id",
        F.col("id").cast("bigint").alias("id"),
        F.when(F.col("_has_target"), F.lit("T2")).otherwise(F.lit("T1")).alias("task"),
        clock.local_stamp_to_utc(query_stem(F.col("member")), p.utc_offset_s).alias("query_ts"),
        text.clean_id("ordem", null_as_empty=False).alias("vehicle_id"),
        text.clean_id("linha", null_as_empty=False).alias("line_id"),
        text.parse_decimal("latitude").alias("lat"),
        text.parse_decimal("longitude").alias("lon"),
        text.parse_epoch_ms("datahora").alias("target_ts"),
    )


def pair_truth_files(queries_raw: DataFrame, answers: DataFrame) -> DataFrame:
    """Typed truth rows of every answer record whose query file exists.

    ``resposta-STEM.json`` pairs with ``treino-STEM.json`` or
    ``teste-STEM.json`` in the same folder of the same archive.  The query
    file list is one row per file.
    """
    files = (
        queries_raw.select("archive", "member").distinct()
        .where(_basename(F.col("member")).startswith(QUERY_PREFIXES[0])
               | _basename(F.col("member")).startswith(QUERY_PREFIXES[1]))
        .select(
            "archive",
            _folder(F.col("member")).alias("_folder"),
            query_stem(F.col("member")).alias("_stem"),
            batch_id(F.col("archive"), F.col("member")).alias("batch_id"),
        )
    )
    a = answers.where(_basename(F.col("member")).startswith(ANSWER_PREFIX)).select(
        "archive",
        _folder(F.col("member")).alias("_folder"),
        query_stem(F.col("member")).alias("_stem"),
        F.col("id").cast("bigint").alias("id"),
        text.parse_whole("datahora").alias("true_ms"),
        text.parse_decimal("latitude").alias("true_lat"),
        text.parse_decimal("longitude").alias("true_lon"),
    )
    return a.join(files, ["archive", "_folder", "_stem"]).select(
        "batch_id", "id", "true_ms", "true_lat", "true_lon"
    )

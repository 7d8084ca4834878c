"""A training corpus from raw documents: toxic texts and copies go, secrets are masked, the rest is packed.

Each stage takes (spark, docs, folder) and returns the rows that the next one
reads; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.exact_duplicates import exact_duplicates
from fleetlens.llm.jobs import vocabulary
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.secrets import redact_secrets
from fleetlens.llm.toxicity import drop_toxic
from fleetlens.session import materialize, numbered


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only_kept(docs, exact_duplicates)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _only_kept(docs, near_duplicates)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with its secrets masked."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


def _only_kept(docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    rows = numbered(docs)
    dropped = materialize(group(rows).where("not kept").select("row_id"), "dropped")
    return rows.join(dropped.hint("shuffle_hash"), "row_id", "left_anti").select(docs.columns)


STAGES = [("toxicity", toxicity), ("exact copies", exact_copies), ("near copies", near_copies), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The operators as jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import bpe, chat, exact_duplicates, licenses, main_text, near_duplicates, nearest, packing, secrets, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every text, and back."""
    return bpe.round_trip(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that are equal without their white space."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every text."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with legal turns, rendered."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4)


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))

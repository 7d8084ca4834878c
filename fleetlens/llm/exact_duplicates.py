"""Exact duplicates: a partitioned cuckoo filter finds digests met before, exact keys verify them.

Most documents are unique.  Only 64-bit keys are shuffled to the filters, which
hold 16 bits a key; documents whose key was met before are then grouped by
their full digest.  A filter miss is certain, so no duplicate is lost.  Null
texts count as empty, and empty texts equal each other.  Rows are told apart by
a row_id, so one row of each group is kept even if doc_ids repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

SLOTS, MAX_KICKS = 4, 200


class CuckooFilter:
    """Approximate membership of live 64-bit keys with deletion; never a false negative."""

    def __init__(self, capacity: int = 1024) -> None:
        self.keys: dict[int, int] = {}  # live keys and their counts, from which an overfull filter is rebuilt
        self._reset(max(2, 1 << (capacity // SLOTS).bit_length()))

    def _reset(self, buckets: int) -> None:
        self.buckets, self.table = buckets, [[] for _ in range(buckets)]

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48 & 0xFFFF) or 1
        first = key & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def __contains__(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return mark in self.table[a] or mark in self.table[b]

    def _place(self, key: int) -> bool:
        mark, a, b = self._places(key)
        for bucket in (a, b):
            if len(self.table[bucket]) < SLOTS:
                self.table[bucket].append(mark)
                return True
        for kick in range(MAX_KICKS):
            self.table[b].append(mark)
            mark = self.table[b].pop(kick % SLOTS)
            b = self._other(b, mark)
            if len(self.table[b]) < SLOTS:
                self.table[b].append(mark)
                return True
        return False

    def insert(self, key: int) -> None:
        self.keys[key] = self.keys.get(key, 0) + 1
        if self.keys[key] > 1 or self._place(key):
            return
        size = self.buckets
        while True:
            size *= 2
            self._reset(size)
            if all(map(self._place, self.keys)):
                return

    def delete(self, key: int) -> None:
        """Remove one live occurrence; a key that was never inserted is a KeyError."""
        self.keys[key] -= 1
        if not self.keys[key]:
            del self.keys[key]
            mark, a, b = self._places(key)
            self.table[a if mark in self.table[a] else b].remove(mark)


def _met_before(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = CuckooFilter()
    for frame in frames:
        hits = []
        for key, n in zip(frame["key"].to_numpy().view(np.uint64).tolist(), frame["n"], strict=True):
            if n > 1 or key in index:
                hits.append(key)
            if key not in index.keys:
                index.insert(key)
        yield pd.DataFrame({"key": np.array(hits, dtype=np.uint64).view(np.int64)})


def _combined(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby("key", as_index=False).size().rename(columns={"size": "n"})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, and row_id if ``docs`` has it."""
    if "row_id" not in docs.columns:
        return exact_duplicates(docs.withColumn("row_id", F.monotonically_increasing_id())).drop("row_id")
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.translate(text, " \t\n\x0b\f\r", ""), 256)
    prints = materialize(docs.select("row_id", "doc_id", F.length(text).alias("size"), digest.alias("text_sha256"))
                         .withColumn("key", F.xxhash64("text_sha256")), "digests")
    keys = prints.select("key").mapInPandas(_combined, "key long, n long").repartition("key")
    repeated = keys.mapInPandas(_met_before, "key long").distinct()
    best = F.max_by(F.struct("doc_id", "row_id"), F.struct("size", -F.col("doc_id"), -F.col("row_id")))
    groups = prints.join(repeated, "key", "left_semi").groupBy("text_sha256").agg(
        best.alias("keep"), F.count("*").alias("n"))
    single = F.col("n").isNull()
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        (single | (F.col("keep.row_id") == F.col("row_id"))).alias("kept"), "text_sha256", "row_id")

"""Near-duplicate groups: SuperMinHash bands, exact verification, union-find by label passing.

Texts with the same shingle set form one class, and only one row per class is
compared.  Candidates share at least one of 26 bands of 5 slots, which misses a
pair at similarity 0.8 with a probability of 5e-5.  Members of a bucket are
first compared with one leader, so a large group of copies costs a comparison
per copy.  Those outside a leader's component then meet up to 16 leaders of the
bucket.  Members that are still in different components are compared where they
share a rare shingle, which every similar pair does.  Null, empty and blank
texts have no shingles and are linked with nothing.  Rows are told apart by a
row_id, so one row of each group is kept even if doc_ids repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.shingles import blocks, shingle_sets
from fleetlens.llm.superminhash import band_keys, signatures
from fleetlens.session import materialize, numbered

BANDS, BAND_SLOTS = 26, 5
LEADERS = (1, 16)  # of each bucket, turn by turn


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1).to_pylist()):
                grams, bounds = shingle_sets(texts, words)
                keys = band_keys(signatures(grams, bounds, BANDS * BAND_SLOTS), BANDS)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams * grams | np.uint64(1), dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(start, len(texts)) for k in (0, 2)), pa.array(np.diff(bounds), pa.int64()),
                    pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    _lists(keys.reshape(-1), np.arange(len(texts) + 1) * BANDS)], ["row_id", "doc_id", "n_shingles", "set_hash", "bands"])

    return docs.select("row_id", "text", "doc_id").mapInArrow(run, "row_id long, doc_id long, n_shingles long, set_hash long, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), _lists(*shingle_sets(texts, words))], ["id", "grams"])

    return docs.select("row_id", "text").mapInArrow(run, "id long, grams array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, ...) whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y"))))
    return both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select(pairs.columns)


def _rare_partners(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that can still reach the similarity.

    Two such sets share one of their rarest shingles: with n shingles, one of
    the first n - ceil(n * percent / 100) + 1 by frequency.  Copies with many
    changes of their own begin with those, so they don't meet each other.
    """
    words = materialize(apart.join(sets, "id").select("id", "n_shingles", "label", F.explode("grams").alias("gram")), "apart")
    often = words.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    # A shingle of one set alone takes up a place in its prefix and finds no partner.
    common = words.join(often, "gram")
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "gram"))
    total = F.count("*").over(Window.partitionBy("id"))
    reach = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    first = materialize(common.withColumn("place", place + F.col("n_shingles") - total).where(F.col("place") <= reach)
                        .withColumn("rest", F.col("n_shingles") - F.col("place") + 1).select("gram", "id", "n_shingles", "label", "rest"), "rare")
    other = first.select("gram", F.col("id").alias("a"), F.col("n_shingles").alias("m"), F.col("label").alias("other"), F.col("rest").alias("left"))
    # At their first common shingle, what is left of both sets must still hold the needed overlap.
    enough = (100 + percent) * F.least("rest", "left") >= percent * (F.col("n_shingles") + F.col("m"))
    return first.join(other, "gram").where((F.col("a") < F.col("id")) & (F.col("label") != F.col("other")) & enough)


def connected(edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id that each endpoint of ``edges`` (a, b) can reach."""
    both = materialize(edges.union(edges.select("b", "a")), "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        step = labels.join(near, "id").select("id", F.least("label", "near").alias("to"), F.col("label").alias("old"))
        jump = labels.select(F.col("id").alias("to"), F.col("label").alias("far"))
        following = materialize(step.join(jump, "to").select("id", F.least("to", "far").alias("label"), "old"), "labels")
        labels = following.select("id", "label")
        if following.where("label <> old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id), kept, and row_id if ``docs`` has it."""
    if "row_id" not in docs.columns:
        return near_duplicates(numbered(docs.select("doc_id", "text")), words, percent).drop("row_id")
    sketch = materialize(_sketch(docs, words), "sketch")
    classes = sketch.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(
        F.min("row_id").alias("id"), F.first("bands").alias("bands"),
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_id")).alias("first"))
    slots = classes.select("id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = slots.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(slots.join(shared, ["band", "key"]), "buckets")
    wanted = members.select(F.col("id").alias("row_id")).distinct()
    sets = materialize(_sets(docs.join(wanted, "row_id", "left_semi"), words), "sets")

    labels = members.select("id", F.col("id").alias("label")).distinct()
    close = 100 * F.least("n_shingles", "m") >= percent * F.greatest("n_shingles", "m")
    for leaders in (*LEADERS, None):
        now = members.join(labels, "id")
        if leaders:
            lead = now.groupBy("band", "key", F.pmod(F.hash("id"), F.lit(leaders)).alias("part")).agg(
                F.min_by(F.struct("id", "n_shingles", "label"), F.xxhash64("id")).alias("l"))
            other = lead.select("band", "key", F.col("l.id").alias("a"), F.col("l.n_shingles").alias("m"), F.col("l.label").alias("other"))
            pairs = now.join(other, ["band", "key"]).where((F.col("label") != F.col("other")) & close)
        else:  # whatever is still apart
            mixed = now.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            apart = now.join(mixed.select("band", "key"), ["band", "key"]).select("id", "n_shingles", "label").distinct()
            pairs = _rare_partners(apart, sets, percent).where(close)
        distinct = pairs.select("a", F.col("id").alias("b"), "other", "label").distinct()
        # Components met so far are the nodes of the next graph, which shrinks with every turn.
        edges = materialize(_verified(distinct, sets, percent).select(F.col("other").alias("a"), F.col("label").alias("b")), "edges")
        if edges.isEmpty():
            continue
        moved = connected(edges).select(F.col("id").alias("label"), F.col("label").alias("to"))
        labels = materialize(labels.join(moved, "label", "left").select("id", F.coalesce("to", "label").alias("label")), "labels")

    parts = classes.select("set_hash", "n_shingles", "first", "id").join(labels, "id", "left").withColumn("component", F.coalesce("label", "id"))
    keep = parts.groupBy("component").agg(F.min("first").alias("keep"))
    groups = parts.join(keep, "component").select("set_hash", "n_shingles", "keep")
    alone = F.col("keep").isNull()
    return sketch.drop("bands").join(groups, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("component_id"),
        (alone | (F.col("keep.row_id") == F.col("row_id"))).alias("kept"), "row_id")

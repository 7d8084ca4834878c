"""Hard negatives by inner product, with LEMP-style pruning.

An anchor's positives are the rows of its own label that score highest with it.
For each of them, its hard negatives are the rows of other labels whose score is
highest within a band set by the positive's.  Scores are inner products of whole
numbers, so they are exact.

Vectors are dealt into blocks, and every anchor is sent to every block, never a
vector to an anchor.  In a block, vectors are ordered by length and cut into
buckets; each bucket keeps its directions sorted by each coordinate.  The score
that a row must still reach gives, by Cauchy and Schwarz, a range of values for
the anchor's largest coordinates: rows outside of any range are left out, and
buckets whose longest vector is too short end the search.  What remains is scored.

Rows with a null id, a null label, a null vector, or a component that is null or
not finite take no part.  Missing components of shorter vectors count as zero.
Each row stands for itself: equal rows and rows that repeat an id are candidates
of their own, but a row is never a partner of its own id, and an id is an anchor
once, with its smallest label and vector.  Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

SCALE = 256
BLOCK = 65_536  # vectors
BUCKET = 4_096
FOCUS = 4  # coordinates of an anchor that narrow a bucket
EXACT = 2.0**53  # floats hold whole numbers below it exactly
SLACK = 1e-5  # more than rounding can shift a direction


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of whole numbers, shorter ones filled with zeros."""
    width = max(map(len, vectors), default=0)
    return np.stack([np.pad(v, (0, width - len(v))) if len(v) < width else np.asarray(v) for v in vectors]).astype(np.int64)


class Bucket:
    """Vectors of similar length with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.whole, self.longest = ids, labels, vectors, float(lengths[0])
        self.vectors, self.largest = vectors.astype(np.float64), float(np.abs(vectors).max(initial=0))
        self.directions = (self.vectors / np.maximum(lengths, 1e-300)[:, None]).T.astype(np.float32)
        self.order = np.argsort(self.directions, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, direction: np.ndarray, focus: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows whose direction may have an inner product of ``least`` or more with ``direction``."""
        if least <= 0:
            return slice(None)
        ranges = []
        for f in focus:
            at = direction[f]
            reach = np.sqrt(max(0.0, 1 - least * least) * max(0.0, 1 - at * at)) + SLACK
            low, high = (-1.0 if at <= -least else at * least - reach) - SLACK, (1.0 if at >= least else at * least + reach) + SLACK
            start, end = np.searchsorted(self.sorted[f], (low, high))
            ranges.append((end - start, f, start, end, low, high))
        ranges.sort()
        n, f, start, end, _, _ = ranges[0]
        if n > len(self.ids) // 2:  # the lists exclude too little to be worth it
            return slice(None)
        rows = self.order[f, start:end]
        for _, f, _, _, low, high in ranges[1:]:
            values = self.directions[f, rows]
            rows = rows[(values >= low) & (values <= high)]
        return rows

    def scores(self, rows: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(anchor).max(initial=0)) * max(1, len(anchor)) < EXACT:
            return (self.vectors[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.whole[rows] @ anchor


class Block:
    """A block's vectors in buckets of falling length."""

    def __init__(self, frames: list[pd.DataFrame]) -> None:
        frame = pd.concat(frames)
        vectors = _matrix(frame["vector"])
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        parts = [order[i:i + BUCKET] for i in range(0, len(order), BUCKET)]
        ids, labels = frame["id"].to_numpy(), frame["label"].to_numpy()
        self.width, self.buckets = vectors.shape[1], [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]

    def search(self, vector: np.ndarray, least: Callable[[], float], take: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
        """Hands ids, labels and scores to ``take``: at least of all rows that score ``least()`` or more, which may rise meanwhile."""
        anchor = np.zeros(self.width, np.int64)
        common = min(self.width, len(vector))
        anchor[:common] = vector[:common]
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum())) or 1.0
        direction = anchor / length
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        for bucket in self.buckets:
            wanted = least() / (length * max(bucket.longest, 1e-300))
            if wanted > 1 + SLACK:
                break
            rows = bucket.candidates(direction, focus, wanted)
            take(bucket.ids[rows], bucket.labels[rows], bucket.scores(rows, anchor))


class Best:
    """The ``count`` best rows so far among those scoring from ``low`` to ``high``."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.count, self.low, self.high = count, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if not fits.any():
            return
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        best = np.lexsort((ids, -scores))[:self.count]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.count:
            self.low = self.scores[-1]


def _in_blocks(vectors: DataFrame, anchors: DataFrame, blocks: int, search: Callable[[Block, pd.DataFrame], Iterable[tuple]], schema: str) -> DataFrame:
    """``search(block, anchors)`` for each block, with the anchors in bounded frames; both have the columns id, label, vector."""
    extra = [c for c in anchors.columns if c not in vectors.columns]
    rows = vectors.select("*", *(F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in extra),
                          F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"))
    asked = anchors.select(*vectors.columns, *extra, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, waiting, block = None, [], None
        for frame in frames:
            for (number, asks), some in frame.groupby(["block", "asks"]):
                if number != now:
                    now, waiting, block = number, [], None
                if not asks:
                    waiting.append(some[["id", "label", "vector"]])
                elif waiting or block:
                    block = block or Block(waiting)
                    waiting = []
                    yield pd.DataFrame(list(search(block, some)), columns=[c.split()[0] for c in schema.split(", ")])

    return rows.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInPandas(run, schema)


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each group, ranked from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score, for the rows of ``vectors`` where ``anchors`` holds.

    ``vectors`` has vec_id, label and a column of vectors, whose components
    become floor(scale * x).  A negative's score must be from ``least`` to
    ``most`` percent of the positive's.  All rows are returned if there are
    fewer than ``positives`` or ``negatives``.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")).alias("vector")
    rows = materialize(rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole,
                                   F.coalesce(anchors, F.lit(False)).alias("anchor")), "vectors")
    asking = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.label", "own.vector")
    rows = rows.drop("anchor")
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BLOCK))

    def same_label(block: Block, anchors: pd.DataFrame) -> Iterator[tuple]:
        for anchor, label, v in anchors[["id", "label", "vector"]].itertuples(index=False):
            best = Best(positives)

            def take(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, anchor: int = anchor, label: int = label, best: Best = best) -> None:
                fits = (labels == label) & (ids != anchor)
                best.add(ids[fits], scores[fits])

            block.search(v, lambda best=best: best.low, take)
            yield from ((anchor, i, s) for i, s in zip(best.ids.tolist(), best.scores.tolist(), strict=True))

    found = _first(_in_blocks(rows, asking, blocks, same_label, "anchor long, other long, score long"), ["anchor"], positives)
    found = materialize(found.select("anchor", F.col("rank").alias("place"), F.col("other").alias("positive"), F.col("score").alias("reached")), "positives")
    pairs = found.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "reached"))).alias("pairs"))
    asking = asking.join(pairs, "id").select("id", "label", "vector", F.col("pairs.place").alias("places"), F.col("pairs.reached").alias("reached"))

    def other_labels(block: Block, anchors: pd.DataFrame) -> Iterator[tuple]:
        for anchor, label, v, places, reached in anchors[["id", "label", "vector", "places", "reached"]].itertuples(index=False):
            bands = [(int(p), Best(negatives, -(-least * int(s) // 100), most * int(s) // 100)) for p, s in zip(places, reached, strict=True)]

            def take(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, label: int = label, anchor: int = anchor, bands: list = bands) -> None:
                fits = (labels != label) & (ids != anchor)
                for _, best in bands:
                    best.add(ids[fits], scores[fits])

            block.search(v, lambda bands=bands: min(best.low for _, best in bands), take)
            yield from ((anchor, p, i, s) for p, best in bands for i, s in zip(best.ids.tolist(), best.scores.tolist(), strict=True))

    mined = _first(_in_blocks(rows, asking, blocks, other_labels, "anchor long, place int, other long, score long"), ["anchor", "place"], negatives)
    return mined.join(found, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        F.col("reached").alias("positive_score"), F.col("score").alias("negative_score"))

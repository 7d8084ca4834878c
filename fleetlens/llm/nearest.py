"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own, and a pair of centroids is a
cell.  A query visits cells by falling summed inner product of the halves, with
a heap, until they hold enough entries, and every entry of those cells is
ranked by its exact inner product.  Copies of a vector count as one entry and a
crowded cell as one block, so they don't use up what a query may visit.  Small
cells are stored together in regions and crowded ones are split into blocks, so
a query is sent once to each region and a very common vector spreads over many
tasks.  Vectors are never copied: a task holds one block while the queries
stream past it.

Vectors that are null, zero, hold null or non-finite components or differ in
length from most others take no part.  A row without an id can be found but not
ask.  Rows that share an id don't find each other; equal rows ask once.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

CENTROIDS = 64  # for each half
SAMPLE_ROWS = 20_000  # vectors that the centroids are fitted on, at most
SHARE, ENTRIES = 0.5, 8_000  # a query's cells hold this share of all entries together, and at least so many
BLOCK_ROWS = 4_000


def _centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(5).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        near = _nearest(x, centres)
        sums, n = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, entries: int) -> list[int]:
    """Non-empty cells by falling ``first[i] + second[j]`` until they hold ``entries`` entries."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, met, cells, held = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < entries:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        for k, m in ((i + 1, j), (i, j + 1)):
            if k < len(a) and m < len(b) and (k, m) not in met:
                met.add((k, m))
                heapq.heappush(heap, (-first[a[k]] - second[b[m]], k, m))
    return cells


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best entries found for each row of ``queries``."""
    usable = ("embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
              " and exists(embedding, x -> x <> 0)")
    lengths = vectors.where(usable).groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").head()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # pandas rounds large ids beside nulls, so a flag tells which are known.
    form = "vec_id long, known boolean, embedding array<double>"
    rows, asked = (t.where(usable).where(F.size("embedding") == lengths.length).select(
        F.coalesce("vec_id", F.lit(0)).alias("vec_id"), F.col("vec_id").isNotNull().alias("known"), F.col("embedding").cast("array<double>").alias("embedding"))
        for t in (vectors, queries))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    data = np.vstack(sample["embedding"])
    half = max(1, data.shape[1] // 2)
    books = (_centroids(data[:, :half], CENTROIDS), _centroids(data[:, half:], CENTROIDS))
    width = len(books[1])

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.vstack(frame["embedding"])
                yield frame.assign(cell=_nearest(x[:, :half], books[0]) * width + _nearest(x[:, half:], books[1]))

    index = materialize(rows.mapInPandas(place, form + ", cell int").withColumn("row", F.monotonically_increasing_id()), "vector-index")
    sizes = (index.groupBy("cell", F.xxhash64("embedding").alias("vector")).count().groupBy("cell")
             .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct")).toPandas())  # one row a cell, bounded by the squared number of centroids
    counts, weights = np.zeros((2, len(books[0]) * width), dtype=np.int64)
    counts[sizes["cell"]], weights[sizes["cell"]] = sizes["rows"], np.minimum(sizes["distinct"], BLOCK_ROWS)
    entries = max(ENTRIES, int(share * counts.sum()))
    region = np.cumsum(counts) // BLOCK_ROWS * 2 + (counts > BLOCK_ROWS)  # a crowded cell has a region of its own
    blocks = np.maximum(1, -(-counts // BLOCK_ROWS))

    def probe(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                x = np.vstack(part["embedding"])
                cells = [visit(a, b, weights, entries) for a, b in zip(x[:, :half] @ books[0].T, x[:, half:] @ books[1].T, strict=True)]
                at = []
                for i, own in enumerate(cells):
                    own = np.array(own)
                    own = own[np.argsort(region[own], kind="stable")]
                    for some in np.split(own, np.flatnonzero(np.diff(region[own])) + 1):
                        at += [(i, region[some[0]], b, some) for b in range(blocks[some[0]])]
                i, regions, block, visited = zip(*at, strict=True)
                yield part.iloc[list(i)].assign(region=regions, block=block, cells=visited)

    def rank(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held = None, []
        for frame in frames:
            for key, part in frame.groupby(["region", "block"]):
                if key != place:
                    place, held = key, []
                stored, asking = part[~part["asks"]], part[part["asks"]]
                if len(stored):
                    held.append(stored)
                if len(asking) and held:
                    held = [pd.concat(held).sort_values(["known", "vec_id"])] if len(held) > 1 or len(stored) else held
                    yield _ranked(asking, held[0], k)

    layout = vectors.sparkSession.createDataFrame(
        pd.DataFrame({"cell": np.arange(len(counts)), "region": region, "several": blocks})[counts > 0], "cell int, region long, several long")
    stored = index.join(F.broadcast(layout), "cell").select(
        "vec_id", "known", "embedding", "region", F.pmod(F.xxhash64("row"), "several").cast("int").alias("block"),
        F.array("cell").alias("cells"), F.lit(False).alias("asks"))
    tasks = len(np.unique(region[counts > 0])) + int((blocks - 1).sum())
    once = asked.where("known").repartition(tasks, "vec_id").distinct()
    probes = once.mapInPandas(probe, form + ", region long, block int, cells array<int>").withColumn("asks", F.lit(True))
    best = (stored.unionByName(probes).repartition(tasks, "region", "block").sortWithinPartitions("region", "block", "asks")
            .mapInPandas(rank, "query_id long, asked long, vec_id long, known boolean, score double"))
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "known", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.when(F.col("known"), F.col("vec_id")).alias("vec_id"), "score")


def _ranked(asking: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of the ``stored`` rows, which are in order of their ids, for each row that asks."""
    x, ids, known = np.vstack(stored["embedding"]), stored["vec_id"].to_numpy(), stored["known"].to_numpy(dtype=bool)
    cell, out = np.concatenate(stored["cells"].to_list()), []
    for q, vector, visited in zip(asking["vec_id"], asking["embedding"], asking["cells"], strict=True):
        at = np.flatnonzero(np.isin(cell, visited) & ((ids != q) | ~known))
        # einsum adds in the same order for every row, so equal vectors tie exactly.
        score = np.einsum("jk,k->j", x[at], np.asarray(vector))
        near = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(at) > k else np.arange(len(at))
        near = near[np.argsort(-score[near], kind="stable")][:k]
        out.append(pd.DataFrame({"query_id": q, "asked": zlib.crc32(vector.tobytes()), "vec_id": ids[at[near]], "known": known[at[near]], "score": score[near]}))
    return pd.concat(out)

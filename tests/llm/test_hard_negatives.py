"""Hard negatives against a comparison of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, vector, strict=False)), i, other) for i, other, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and -30 * score <= -100 * n <= -90 * score][:10]
            out += [(anchor, positive, rank + 1, i, -score, -n) for rank, (n, i) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_equals_the_comparison_of_all_pairs(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    vectors = (centres[rng.integers(0, 12, 900)] + 0.4 * rng.normal(size=(900, 6))) * np.exp(spread * rng.normal(size=(900, 1)))
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows[1:6] = [(1, None, 1), (2, [1.0, None], 1), (3, [float("nan")] * 6, 1), (4, [float("inf")] * 6, 2), (5, [1.0] * 6, None)]
    rows[20] = (20, [0.0] * 6, 1)
    rows[21], rows[30] = (21, rows[22][1], 1), (30, rows[31][1][:4], 2)
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as block", "'x' as id", "2 as vector", "true as asks")
    found = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10)


def test_pruned_rows_could_not_reach_the_score():
    rng = np.random.default_rng(1)
    vectors = np.floor(100 * rng.normal(size=(2000, 5)) * np.array([9, 3, 1, 1, 1])).astype(np.int64)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths)
    bucket = hn.Bucket(np.arange(2000)[order], np.zeros(2000), vectors[order], lengths[order])
    anchor = vectors[7] / lengths[7]
    for least in (0.2, 0.9, 0.99):
        kept = np.zeros(2000, bool)
        kept[bucket.candidates(anchor, np.argsort(-np.abs(anchor))[:4], least)] = True
        assert kept[(vectors[order] / lengths[order][:, None]) @ anchor >= least].all()
    assert kept.sum() < 1000


def test_large_ids_large_values_and_no_rows(spark):
    big = 2**60
    rows = [(big, [1e6, 2e6], 1), (big + 1, [1e6, 2e6], 1), (big + 2, [5e5, 1e6], 2), (big + 2, [5e5, 1e6], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, hn.hard_negatives(frame, F.col("vec_id") == big).collect())) == [
        (big, big + 1, rank, big + 2, 65536 * 5 * 10**12, 65536 * 25 * 10**11) for rank in (1, 2)]
    assert hn.hard_negatives(frame.where("false"), F.lit(True)).collect() == []

"""Grid-based density clustering against a brute-force pairwise version, on points built here."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.operators import density


def _points(seed: int, n: int = 400):
    """Made-up points: three tight blobs, a sparse chain, scattered noise and exact repeats."""
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, 12.0, size=(n // 5, 2)) for c in ((0, 0), (400, 50), (150, 600))]
    chain = np.column_stack([np.linspace(-300, -100, 12), np.full(12, -200.0)])
    noise = rng.uniform(-800, 800, size=(n // 5, 2))
    pts = np.vstack(blobs + [chain, noise])
    pts = np.round(pts, 1)
    repeats = pts[rng.integers(0, len(pts), size=20)]
    pts = np.vstack([pts, repeats])
    keys = rng.integers(0, 2, size=len(pts))
    return pts, keys


def _brute(pts, keys, eps, min_samples):
    """Labels and clusters by definition: O(n^2) distances within each key."""
    n = len(pts)
    label = np.array(["noise"] * n, dtype=object)
    comp = np.full(n, -1)
    for k in np.unique(keys):
        idx = np.nonzero(keys == k)[0]
        d = np.hypot(pts[idx, None, 0] - pts[None, idx, 0], pts[idx, None, 1] - pts[None, idx, 1])
        near = d <= eps
        core = near.sum(axis=1) >= min_samples
        # Components of core points.
        parent = list(range(len(idx)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        ci = np.nonzero(core)[0]
        for a in ci:
            for b in ci[near[a, ci]]:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        # Name clusters by their smallest core row index, numbered in that order.
        roots = {}
        for a in ci:
            r = find(a)
            roots[r] = min(roots.get(r, idx[a]), idx[a])
        order = {r: i for i, r in enumerate(sorted(roots, key=lambda r: roots[r]))}
        for j, a in enumerate(idx):
            if core[j]:
                label[a] = "core"
                comp[a] = order[find(j)]
            else:
                touching = [order[find(c)] for c in ci if near[j, c]]
                if touching:
                    label[a] = "border"
                    comp[a] = min(touching)
    return label, comp


@pytest.mark.parametrize("seed,eps,min_samples", [(1, 30.0, 5), (2, 30.0, 5), (3, 150.0, 5), (4, 25.0, 3)])
def test_density_matches_brute_force(spark, seed, eps, min_samples):
    pts, keys = _points(seed)
    rows = [(int(i), f"L{int(k)}", float(x), float(y)) for i, ((x, y), k) in enumerate(zip(pts, keys))]
    df = spark.createDataFrame(rows, "rid int, line_id string, x double, y double")
    label, comp = _brute(pts, keys, eps, min_samples)

    got = {r["rid"]: r["label"] for r in density.density_labels(df, ["line_id"], eps, min_samples).collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in range(len(rows))] == list(label)

    clusters = density.density_clusters(df, ["line_id"], ["rid"], eps, min_samples).collect()
    got_c = {r["rid"]: (r["cluster_id"], r["is_core"]) for r in clusters}
    assert len(got_c) == len(rows)
    assert [got_c[i][0] for i in range(len(rows))] == list(comp)
    assert [got_c[i][1] for i in range(len(rows))] == [lab == "core" for lab in label]


def test_hot_spot_collapses_to_one_weighted_point(spark):
    # A made-up parked bus: thousands of rows at one place stay one core point.
    rows = [(i, "L", 10.0, 10.0) for i in range(3000)] + [(3000, "L", 500.0, 500.0)]
    df = spark.createDataFrame(rows, "rid int, line_id string, x double, y double")
    out = density.density_clusters(df, ["line_id"], ["rid"], 30.0, 5)
    counts = {(r["cluster_id"], r["is_core"]): r["count"] for r in out.groupBy("cluster_id", "is_core").count().collect()}
    assert counts == {(0, True): 3000, (-1, False): 1}


def test_clustering_reads_its_points_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    points = spark.range(20).selectExpr("'483' line_id", "id", "id * 10.0D x", "0.0D y")
    found = density.density_clusters(points.mapInPandas(counted, points.schema), ["line_id"], ["id"], 150.0, 5)
    assert {r["cluster_id"] for r in found.collect()} == {0}
    assert read.value == 20

"""Density clustering (DBSCAN) of projected points, as joins over grid cells.

A point is *core* when at least ``min_samples`` points, itself included, lie
within ``eps`` metres; a *border* point is not core but lies within ``eps`` of
a core point; the rest is *noise*.  Clusters are the connected components of
core points linked when within ``eps``.

Nothing here compares all pairs of a group.  The work is bounded by
geography rather than by ping volume:

* Rows at identical coordinates are collapsed into one weighted point first
  (a partial aggregation), so a bus parked for a day is one point of weight
  n.  Coordinates come with five decimals, so a cell holds a bounded number
  of distinct points however many pings fall into it.
* Space is cut into cells of side ``eps / sqrt(2)``; any two points of one
  cell are within ``eps``.  A cell whose total weight reaches
  ``min_samples`` is all core and needs no pair test; only points of sparse
  cells count their neighbours, over the 5 x 5 block of cells around them.
* Clusters are found on core *cells*: all core points of a cell belong to
  one cluster, and two cells are linked when some pair of their core points
  is within ``eps`` (settled from bounding boxes of cells, then of
  sub-cells, when these are entirely within or beyond ``eps``; only points of
  sub-cell pairs straddling ``eps`` are compared).  The cell
  graph of a key is then resolved by a union-find in one task; its size is
  bounded by the area covered, not by the number of pings.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

CORE, BORDER, NOISE = "core", "border", "noise"

# Offsets of the 5 x 5 block of cells of side eps / sqrt(2) that can hold a
# point within eps of a point of the centre cell.
_REACH = 2


def _cell(v: Column, side: float) -> Column:
    return F.floor(v / F.lit(side)).cast("bigint")


def _block(cx: Column, cy: Column) -> Column:
    """The cells of the 5 x 5 block around (cx, cy), as an array of structs."""
    offs = [(i, j) for i in range(-_REACH, _REACH + 1) for j in range(-_REACH, _REACH + 1)]
    return F.array(*[F.struct((cx + F.lit(i)).alias("bx"), (cy + F.lit(j)).alias("by")) for i, j in offs])


def weighted_points(points: DataFrame, keys: list[str], eps: float) -> DataFrame:
    """Distinct (keys, x, y) with their weight and cell of side eps / sqrt(2)."""
    side = eps / math.sqrt(2.0)
    w = points.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("w"))
    return w.withColumns({"cx": _cell(F.col("x"), side), "cy": _cell(F.col("y"), side)})


def core_points(wp: DataFrame, keys: list[str], eps: float, min_samples: int) -> DataFrame:
    """Weighted points with ``is_core``.

    Points of cells holding at least ``min_samples`` rows are core outright;
    the others sum the weights of points within ``eps`` in their 5 x 5 block.
    """
    cell_w = wp.groupBy(*keys, "cx", "cy").agg(F.sum("w").alias("cw"))
    p = wp.join(cell_w, [*keys, "cx", "cy"])
    dense = p.where(F.col("cw") >= min_samples).select(*keys, "x", "y", "w", "cx", "cy", F.lit(True).alias("is_core"))
    sparse = p.where(F.col("cw") < min_samples).select(*keys, "x", "y", "w", "cx", "cy")
    probe = sparse.select(*keys, "x", "y", "w", "cx", "cy", F.explode(_block(F.col("cx"), F.col("cy"))).alias("b"))
    probe = probe.select(*keys, "x", "y", "w", "cx", "cy", F.col("b.bx").alias("bx"), F.col("b.by").alias("by"))
    others = wp.select(*keys, F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("w").alias("ow"),
                       F.col("cx").alias("bx"), F.col("cy").alias("by"))
    near = probe.join(others, [*keys, "bx", "by"]).where(
        F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= F.lit(float(eps)))
    counts = near.groupBy(*keys, "x", "y").agg(F.sum("ow").alias("n_near"))
    judged = sparse.join(counts, [*keys, "x", "y"], "left").select(
        *keys, "x", "y", "w", "cx", "cy", (F.coalesce(F.col("n_near"), F.lit(0)) >= min_samples).alias("is_core"))
    return dense.unionByName(judged)


def border_points(cored: DataFrame, keys: list[str], eps: float) -> DataFrame:
    """Non-core weighted points within ``eps`` of a core point, with the core point's cell.

    One row per (non-core point, core cell) it touches.
    """
    non_core = cored.where(~F.col("is_core")).select(*keys, "x", "y", "cx", "cy")
    probe = non_core.select(*keys, "x", "y", F.explode(_block(F.col("cx"), F.col("cy"))).alias("b")).select(
        *keys, "x", "y", F.col("b.bx").alias("bx"), F.col("b.by").alias("by"))
    core = cored.where(F.col("is_core")).select(
        *keys, F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("cx").alias("bx"), F.col("cy").alias("by"))
    near = probe.join(core, [*keys, "bx", "by"]).where(
        F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= F.lit(float(eps)))
    return near.select(*keys, "x", "y", F.col("bx").alias("core_cx"), F.col("by").alias("core_cy")).distinct()


def density_labels(points: DataFrame, keys: list[str], eps: float, min_samples: int) -> DataFrame:
    """Every input row with ``label`` 'core', 'border' or 'noise' (no clustering).

    ``points`` carries ``keys``, ``x`` and ``y``; points of different keys
    never interact.
    """
    wp = weighted_points(points, keys, eps)
    cored = core_points(wp, keys, eps, min_samples)
    border = border_points(cored, keys, eps).select(*keys, "x", "y").distinct().withColumn("_b", F.lit(True))
    lab = cored.join(border, [*keys, "x", "y"], "left").select(
        *keys, "x", "y",
        F.when(F.col("is_core"), F.lit(CORE)).when(F.col("_b"), F.lit(BORDER)).otherwise(F.lit(NOISE)).alias("label"),
    )
    return points.join(lab, [*keys, "x", "y"])


def _box_range(a0: str, a1: str, b0: str, b1: str, c0: str, c1: str, d0: str, d1: str) -> tuple[Column, Column]:
    """Smallest and largest distance between points of box [a0,a1]x[c0,c1] and box [b0,b1]x[d0,d1]."""
    col = F.col
    gap_x = F.greatest(col(b0) - col(a1), col(a0) - col(b1), F.lit(0.0))
    gap_y = F.greatest(col(d0) - col(c1), col(c0) - col(d1), F.lit(0.0))
    span_x = F.greatest(col(b1) - col(a0), col(a1) - col(b0))
    span_y = F.greatest(col(d1) - col(c0), col(c1) - col(d0))
    return F.hypot(gap_x, gap_y), F.hypot(span_x, span_y)


# Sub-cells per cell side used to settle cell pairs whose bounding boxes straddle eps.
_SUB = 8


def _cell_links(cored: DataFrame, keys: list[str], eps: float) -> DataFrame:
    """Pairs of distinct core cells (a, b) holding core points within ``eps`` of each other.

    Cell pairs are settled from their points' bounding boxes when these lie
    entirely within or beyond ``eps``.  The others are refined on sub-cells
    of side ``eps / 8`` the same way, and only sub-cell pairs that still
    straddle ``eps`` compare their points, so two crowded neighbouring cells
    never compare all their points with each other.
    """
    core = cored.where(F.col("is_core"))
    boxes = core.groupBy(*keys, "cx", "cy").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    a = boxes.select(*keys, "cx", "cy", "x0", "x1", "y0", "y1",
                     F.explode(_block(F.col("cx"), F.col("cy"))).alias("b"))
    a = a.select(*keys, "cx", "cy", "x0", "x1", "y0", "y1", F.col("b.bx").alias("bx"), F.col("b.by").alias("by"))
    b = boxes.select(*keys, F.col("cx").alias("bx"), F.col("cy").alias("by"),
                     F.col("x0").alias("u0"), F.col("x1").alias("u1"), F.col("y0").alias("v0"), F.col("y1").alias("v1"))
    pairs = a.join(b, [*keys, "bx", "by"]).where(
        (F.col("cx") < F.col("bx")) | ((F.col("cx") == F.col("bx")) & (F.col("cy") < F.col("by"))))
    lo, hi = _box_range("x0", "x1", "u0", "u1", "y0", "y1", "v0", "v1")
    pairs = pairs.withColumns({"_min": lo, "_max": hi}).where(F.col("_min") <= F.lit(float(eps)))
    link = [*keys, "cx", "cy", "bx", "by"]
    sure = pairs.where(F.col("_max") <= F.lit(float(eps))).select(*link)
    unsure = pairs.where(F.col("_max") > F.lit(float(eps))).select(*link)

    side = eps / _SUB
    pts = core.select(*keys, "cx", "cy", "x", "y", _cell(F.col("x"), side).alias("sx"),
                      _cell(F.col("y"), side).alias("sy"))
    subs = pts.groupBy(*keys, "cx", "cy", "sx", "sy").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    sa = unsure.join(subs, [*keys, "cx", "cy"])
    sb = subs.select(*keys, F.col("cx").alias("bx"), F.col("cy").alias("by"), F.col("sx").alias("tx"),
                     F.col("sy").alias("ty"), F.col("x0").alias("u0"), F.col("x1").alias("u1"),
                     F.col("y0").alias("v0"), F.col("y1").alias("v1"))
    sp = sa.join(sb, [*keys, "bx", "by"])
    lo, hi = _box_range("x0", "x1", "u0", "u1", "y0", "y1", "v0", "v1")
    sp = sp.withColumns({"_min": lo, "_max": hi}).where(F.col("_min") <= F.lit(float(eps)))
    sure_sub = sp.where(F.col("_max") <= F.lit(float(eps))).select(*link)
    amb = sp.where(F.col("_max") > F.lit(float(eps))).select(*link, "sx", "sy", "tx", "ty")
    pa = amb.join(pts, [*keys, "cx", "cy", "sx", "sy"])
    pb = pts.select(*keys, F.col("cx").alias("bx"), F.col("cy").alias("by"), F.col("sx").alias("tx"),
                    F.col("sy").alias("ty"), F.col("x").alias("ox"), F.col("y").alias("oy"))
    checked = pa.join(pb, [*keys, "bx", "by", "tx", "ty"]).where(
        F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= F.lit(float(eps))).select(*link)
    return sure.unionByName(sure_sub).unionByName(checked).distinct()


def _union_find(pdf: pd.DataFrame) -> pd.DataFrame:
    """Components of one key's cell graph: every cell with the smallest cell of its component."""
    a = list(zip(pdf["ax"], pdf["ay"]))
    b = list(zip(pdf["bx"], pdf["by"]))
    cells = sorted(set(a) | set(b))
    index = {c: i for i, c in enumerate(cells)}
    parent = np.arange(len(cells))

    def find(i: int) -> int:
        root = i
        while parent[root] != root:
            root = parent[root]
        while parent[i] != root:
            parent[i], i = root, parent[i]
        return root

    for u, v in zip(a, b):
        ru, rv = find(index[u]), find(index[v])
        if ru != rv:
            # Cells are sorted, so the smaller index is the smaller cell: it names the component.
            parent[max(ru, rv)] = min(ru, rv)
    roots = np.array([find(i) for i in range(len(cells))], dtype=np.int64)
    keys = {k: pdf[k].iloc[0] for k in pdf.columns if k not in ("ax", "ay", "bx", "by")}
    out = pd.DataFrame({
        "cx": np.array([c[0] for c in cells], dtype=np.int64), "cy": np.array([c[1] for c in cells], dtype=np.int64),
        "comp_x": np.array([cells[r][0] for r in roots], dtype=np.int64),
        "comp_y": np.array([cells[r][1] for r in roots], dtype=np.int64),
    })
    for k, v in keys.items():
        out[k] = v
    return out


def _components(cored: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    """Connected components of core cells per key: (keys, cx, cy, comp_x, comp_y).

    A key's graph has one node per core cell and at most 24 links per cell,
    so its size is bounded by the area the key covers divided by the cell
    area, however many pings fall there; one task resolves it with a
    union-find.  Every core cell appears as a self-link so that isolated
    cells get their own component.
    """
    nodes = cored.where(F.col("is_core")).select(*keys, "cx", "cy").distinct().select(
        *keys, F.col("cx").alias("ax"), F.col("cy").alias("ay"), F.col("cx").alias("bx"), F.col("cy").alias("by"))
    edges = links.select(*keys, F.col("cx").alias("ax"), F.col("cy").alias("ay"), "bx", "by")
    graph = nodes.unionByName(edges)
    schema = ", ".join([f"{k} {t}" for k, t in _key_types(cored, keys)]
                       + ["cx bigint", "cy bigint", "comp_x bigint", "comp_y bigint"])
    return graph.groupBy(*keys).applyInPandas(_union_find, schema)


def _key_types(df: DataFrame, keys: list[str]) -> list[tuple[str, str]]:
    types = dict(df.dtypes)
    return [(k, types[k]) for k in keys]


def density_clusters(points: DataFrame, keys: list[str], row_key: list[str], eps: float,
                     min_samples: int) -> DataFrame:
    """DBSCAN clusters of every input row: ``cluster_id`` (-1 for noise) and ``is_core``.

    A cluster is named by the smallest ``row_key`` among its core rows, and
    numbered from 0 within ``keys`` in that order.  A border row takes the
    lowest cluster id among the clusters whose core points it touches.  The
    points are written once, as they are read several times and projecting
    them to metres is dear.
    """
    points = materialize(points, "points")
    wp = weighted_points(points, keys, eps)
    cored = materialize(core_points(wp, keys, eps, min_samples))
    links = _cell_links(cored, keys, eps)
    comps = _components(cored, links, keys).select(
        *keys, "cx", "cy", F.struct(F.col("comp_x").alias("x"), F.col("comp_y").alias("y")).alias("comp"))
    # Name each component by its smallest core row, then number them per key.
    core_rows = points.join(
        cored.where(F.col("is_core")).select(*keys, "x", "y", "cx", "cy"), [*keys, "x", "y"]
    ).join(comps, [*keys, "cx", "cy"])
    names = core_rows.groupBy(*keys, "comp").agg(F.min(F.struct(*row_key)).alias("_name"))
    from pyspark.sql import Window

    names = names.withColumn(
        "cluster_id", (F.dense_rank().over(Window.partitionBy(*keys).orderBy("_name")) - 1).cast("int"))
    cell_cluster = comps.join(names.select(*keys, "comp", "cluster_id"), [*keys, "comp"]).select(
        *keys, "cx", "cy", "cluster_id")
    core_lab = cored.where(F.col("is_core")).join(cell_cluster, [*keys, "cx", "cy"]).select(
        *keys, "x", "y", "cluster_id", F.lit(True).alias("is_core"))
    touch = border_points(cored, keys, eps).join(
        cell_cluster.select(*keys, F.col("cx").alias("core_cx"), F.col("cy").alias("core_cy"), "cluster_id"),
        [*keys, "core_cx", "core_cy"])
    border_lab = touch.groupBy(*keys, "x", "y").agg(F.min("cluster_id").alias("cluster_id")).withColumn(
        "is_core", F.lit(False))
    lab = core_lab.unionByName(border_lab)
    out = points.join(lab, [*keys, "x", "y"], "left")
    return out.withColumns({
        "cluster_id": F.coalesce(F.col("cluster_id"), F.lit(-1)).cast("int"),
        "is_core": F.coalesce(F.col("is_core"), F.lit(False)),
    })

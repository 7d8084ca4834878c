"""Snapping points to routes: nearest waypoint, best direction, geofence and terminal proximity.

A route table is bounded by lines x waypoints, not by the pings, so it is
shipped once to every executor (behind a size check) and each partition of
points finds its nearest waypoints in place, vectorised: a map-side step
with no shuffle and no row explosion.  Past the size bound the routes are
packed into one row per line and joined, and the nearest waypoint is an
``array_min`` over the line's waypoints.  Ties go to the lowest ``seq``.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import geo
from fleetlens.operators import routes as R
from fleetlens.session import broadcast_if_small

_WP = ["seq", "x", "y", "dist_m", "lat", "lon"]


def pack_routes(routes: DataFrame) -> DataFrame:
    """One row per line: ``wps1``, ``wps2`` arrays of waypoints (null when the direction has no route)."""
    r = R.with_xy(routes)
    wp = F.struct(*_WP)
    per = r.groupBy("line_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("direction") == 1, wp))).alias("wps1"),
        F.array_sort(F.collect_list(F.when(F.col("direction") == 2, wp))).alias("wps2"),
    )
    return per.select(
        "line_id",
        F.when(F.size("wps1") > 0, F.col("wps1")).alias("wps1"),
        F.when(F.size("wps2") > 0, F.col("wps2")).alias("wps2"),
    )


def nearest(wps: Column, x: Column, y: Column) -> Column:
    """Nearest waypoint of an array by planar distance: struct(off, seq, dist_m, wlat, wlon)."""
    return F.array_min(F.transform(wps, lambda w: F.struct(
        F.hypot(w["x"] - x, w["y"] - y).alias("off"),
        w["seq"].alias("seq"), w["dist_m"].alias("dist_m"), w["lat"].alias("wlat"), w["lon"].alias("wlon"),
    )))


SNAP_FIELDS = ["off", "seq", "dist_m", "wlat", "wlon"]
_SNAP_TYPES = {"off": "double", "seq": "int", "dist_m": "double", "wlat": "double", "wlon": "double",
               "goff": "double"}

# Side of the square cells under which the waypoints near a route are listed.
CELL_M = 100.0
# Point-waypoint pairs compared at once: their arrays stay in the processor's cache.
_PAIRS = 1 << 17
_CELL_BITS = 22


def _fields(geodesic: bool) -> list[str]:
    return [*SNAP_FIELDS, "goff"] if geodesic else SNAP_FIELDS


def _cell_keys(route, cx, cy):
    """One number per (route, cell), or -1 for cells outside the projection's range."""
    import numpy as np

    top = 1 << _CELL_BITS
    inside = (cx >= 0) & (cx < top) & (cy >= 0) & (cy < top)
    cx, cy = (np.where(inside, c, 0).astype(np.int64) for c in (cx, cy))
    return np.where(inside, np.asarray(route, np.int64) << 2 * _CELL_BITS | cx << _CELL_BITS | cy, -1)


def _cell_lists(number: int, x, y):
    """The cells on and beside a route, and for each the waypoints that can be the nearest of a point inside.

    A point lies at most half a diagonal from the middle of its cell.  So its
    nearest waypoint lies at most one diagonal farther from the middle than
    the waypoint nearest to the middle.  Of waypoints in one place, only the
    first can win.
    """
    import numpy as np

    first = np.sort(np.unique(np.stack([x, y]), axis=1, return_index=True)[1])
    ux, uy = x[first], y[first]
    around = np.concatenate([_cell_keys(number, np.floor(ux / CELL_M) + i, np.floor(uy / CELL_M) + j)
                             for i in (-1, 0, 1) for j in (-1, 0, 1)])
    keys = np.unique(around[around >= 0])
    low = (1 << _CELL_BITS) - 1
    mx, my = ((keys >> _CELL_BITS & low) + 0.5) * CELL_M, ((keys & low) + 0.5) * CELL_M
    counts, lists = [], []
    step = max(1, _PAIRS // len(ux))
    for a in range(0, len(keys), step):
        d = np.hypot(mx[a:a + step, None] - ux, my[a:a + step, None] - uy)
        near = d <= d.min(axis=1, keepdims=True) + CELL_M * 2 ** 0.5 + 0.001
        counts.append(near.sum(axis=1))
        lists.append(first[np.nonzero(near)[1]])
    return keys, counts, lists


def _route_index(routes: DataFrame) -> dict:
    """The waypoints of every route as NumPy arrays, ordered by route and seq, listed by cell."""
    import numpy as np

    r = R.with_xy(routes).select("line_id", "direction", "seq", "x", "y", "dist_m", "lat", "lon")
    pdf = r.toPandas().sort_values(["line_id", "direction", "seq"], kind="mergesort")
    index = {c: pdf[c].to_numpy(dtype=np.int32 if c == "seq" else np.float64)
             for c in ("x", "y", "seq", "dist_m", "lat", "lon")}
    numbers, bounds, keys, counts, lists = {}, [0], [], [0], []
    for (line, d), g in pdf.groupby(["line_id", "direction"], sort=False):
        a, b = bounds[-1], bounds[-1] + len(g)
        k, n, w = _cell_lists(len(numbers), index["x"][a:b], index["y"][a:b])
        keys.append(k)
        counts.extend(n)
        lists.extend(a + part for part in w)
        numbers[(line, int(d))] = len(numbers)
        bounds.append(b)
    return index | {
        "numbers": numbers, "bounds": bounds, "cells": np.concatenate([np.empty(0, np.int64), *keys]),
        "starts": np.cumsum(np.hstack(counts)), "listed": np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int32)}


_shipped: WeakKeyDictionary = WeakKeyDictionary()


def _ship_routes(routes: DataFrame, max_rows: int):
    """The broadcast index of a route table, made once for all steps that snap to it; None past ``max_rows``."""
    if routes not in _shipped:
        small = routes.count() <= max_rows
        _shipped[routes] = routes.sparkSession.sparkContext.broadcast(_route_index(routes)) if small else None
    return _shipped[routes]


def _nearest_listed(index: dict, cell, px, py):
    """The nearest waypoint (lowest seq on ties) of points whose cell is listed."""
    import numpy as np

    count = index["starts"][cell + 1] - index["starts"][cell]
    out = np.empty(len(px), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(count) // _PAIRS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(px)], strict=True):
        n = count[a:b]
        begin = np.cumsum(n) - n
        point = np.repeat(np.arange(b - a), n)
        waypoint = index["listed"][np.arange(len(point)) + (index["starts"][cell[a:b]] - begin)[point]]
        dx, dy = px[a:b][point] - index["x"][waypoint], py[a:b][point] - index["y"][waypoint]
        d2 = dx * dx + dy * dy
        hits = np.flatnonzero(d2 == np.minimum.reduceat(d2, begin)[point])
        out[a:b] = waypoint[hits[np.unique(point[hits], return_index=True)[1]]]
    return out


def _nearest_of_all(px, py, wx, wy):
    """The nearest of all waypoints of one route (lowest seq on ties), for points away from it."""
    import numpy as np

    out = np.empty(len(px), dtype=np.int64)
    step = max(1, _PAIRS // len(wx))
    for a in range(0, len(px), step):
        dx, dy = px[a:a + step, None] - wx, py[a:a + step, None] - wy
        out[a:a + step] = np.argmin(dx * dx + dy * dy, axis=1)
    return out


def _nearest_waypoints(index: dict, route, px, py):
    """For each point, the position in ``index`` of the waypoint of its ``route`` that lies nearest."""
    import numpy as np

    keys = _cell_keys(route, np.floor(px / CELL_M), np.floor(py / CELL_M))
    cell = np.minimum(np.searchsorted(index["cells"], keys), len(index["cells"]) - 1)
    listed = index["cells"][cell] == keys
    out = np.empty(len(px), dtype=np.int64)
    if listed.any():
        out[listed] = _nearest_listed(index, cell[listed], px[listed], py[listed])
    for number in np.unique(route[~listed]):
        sel = np.flatnonzero(~listed & (route == number))
        a, b = index["bounds"][number], index["bounds"][number + 1]
        out[sel] = a + _nearest_of_all(px[sel], py[sel], index["x"][a:b], index["y"][a:b])
    return out


def _snap_batches(bc, lat: str, lon: str, prefix: str, geodesic: bool):
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def run(batches):
        index = bc.value
        for batch in batches:
            n = batch.num_rows
            out = {f"{prefix}s{d}_{fld}": np.full(n, np.nan) if _SNAP_TYPES[fld] == "double" else np.full(n, -1, np.int32)
                   for d in (1, 2) for fld in _fields(geodesic)}
            px, py, plat, plon = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("_sx", "_sy", lat, lon))
            found = pc.dictionary_encode(batch.column("line_id"))
            codes = pc.fill_null(found.indices, -1).to_numpy(zero_copy_only=False)
            codes = np.where(np.isnan(px) | np.isnan(py), -1, codes)
            lines = found.dictionary.to_pylist()
            for d in (1, 2):
                route = np.array([*(index["numbers"].get((line, d), -1) for line in lines), -1])[codes]
                sel = np.flatnonzero(route >= 0)
                if not len(sel):
                    continue
                k = _nearest_waypoints(index, route[sel], px[sel], py[sel])
                values = {"off": np.hypot(px[sel] - index["x"][k], py[sel] - index["y"][k]), "seq": index["seq"][k],
                          "dist_m": index["dist_m"][k], "wlat": index["lat"][k], "wlon": index["lon"][k]}
                if geodesic:
                    values["goff"] = geo.geodesic_np(plat[sel], plon[sel], values["wlat"], values["wlon"])
                for fld, v in values.items():
                    out[f"{prefix}s{d}_{fld}"][sel] = v
            added = [pa.array(v, mask=v < 0) if name.endswith("_seq") else pa.array(v) for name, v in out.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *out])

    return run


def with_snaps(points: DataFrame, routes: DataFrame, lat: str = "lat", lon: str = "lon",
               prefix: str = "", geodesic: bool = False) -> DataFrame:
    """Add ``{prefix}s1`` and ``{prefix}s2``: nearest waypoint on each direction's route (null if none).

    Each is a struct (off, seq, dist_m, wlat, wlon): planar offset in
    projected metres, and the waypoint's seq, dist_m and position.  With
    ``geodesic``, ``goff`` follows, the ellipsoidal offset.  The nearest
    waypoint minimises the planar offset, ties to the lowest seq.

    The route table (bounded by lines x waypoints, never by pings) is
    shipped to the executors once, behind a row-count check, and every
    partition of points is snapped in place by vectorised NumPy: no shuffle
    and no per-row Python.  A point is compared only with the waypoints
    around it, so a longer route does not make it dearer.  Other columns pass
    through as they are.  Beyond the bound, the same nearest-waypoint rule
    runs as a JVM join against the packed routes.
    """
    from fleetlens.session import BROADCAST_MAX_ROWS

    bc = _ship_routes(routes, BROADCAST_MAX_ROWS)
    if bc is None:
        return _with_snaps_jvm(points, pack_routes(routes), lat, lon, prefix)
    x, y = geo.utm_xy(F.col(lat), F.col(lon))
    staged = points.withColumns({"_sx": x, "_sy": y})
    from pyspark.sql import types as T

    fields = list(staged.schema.fields)
    for d in (1, 2):
        for fld in _fields(geodesic):
            fields.append(T.StructField(f"{prefix}s{d}_{fld}",
                                        T.IntegerType() if fld == "seq" else T.DoubleType(), True))
    snapped = staged.mapInArrow(_snap_batches(bc, lat, lon, prefix, geodesic), T.StructType(fields))
    cols = {}
    for d in (1, 2):
        name = f"{prefix}s{d}"
        present = F.col(f"{name}_seq").isNotNull()
        cols[name] = F.when(present, F.struct(*[F.col(f"{name}_{fld}").alias(fld) for fld in _fields(geodesic)]))
    out = snapped.withColumns(cols)
    return out.drop("_sx", "_sy", *[f"{prefix}s{d}_{fld}" for d in (1, 2) for fld in _fields(geodesic)])


def _with_snaps_jvm(points: DataFrame, packed: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    """JVM form of ``with_snaps`` over packed routes (one row per line), for route tables past the bound."""
    x, y = geo.utm_xy(F.col(lat), F.col(lon))
    pk = packed.select(F.col("line_id").alias("_pk_line"), F.col("wps1").alias("_wps1"), F.col("wps2").alias("_wps2"))
    j = points.join(pk, points["line_id"] == pk["_pk_line"], "left")
    j = j.withColumns({"_sx": x, "_sy": y})
    j = j.withColumns({
        prefix + "s1": nearest(F.col("_wps1"), F.col("_sx"), F.col("_sy")),
        prefix + "s2": nearest(F.col("_wps2"), F.col("_sx"), F.col("_sy")),
    })
    j = j.drop("_pk_line", "_wps1", "_wps2", "_sx", "_sy")
    cols = {}
    for d in (1, 2):
        name = f"_{prefix}g{d}"
        j = j.withColumns({f"{name}_lat": F.col(f"{prefix}s{d}")["wlat"], f"{name}_lon": F.col(f"{prefix}s{d}")["wlon"]})
        j = geo.with_geodesic(j, lat, lon, f"{name}_lat", f"{name}_lon", f"{name}_off")
        s = F.col(f"{prefix}s{d}")
        cols[f"{prefix}s{d}"] = F.when(s.isNotNull(), F.struct(
            s["off"].alias("off"), s["seq"].alias("seq"), s["dist_m"].alias("dist_m"), s["wlat"].alias("wlat"),
            s["wlon"].alias("wlon"), F.col(f"{name}_off").alias("goff")))
    j = j.withColumns(cols)
    return j.drop(*[c for c in j.columns if c.startswith(f"_{prefix}g")])


def best_of(s1: Column, s2: Column, digits: int | None = None) -> tuple[Column, Column]:
    """(direction, snap) with the smaller offset; direction 1 wins ties; nulls when both are missing.

    Offsets are compared after rounding to ``digits``, if given: routes that
    share a waypoint then tie, whatever the last bits of the distance are.
    """
    off1, off2 = ((s["off"] if digits is None else F.round(s["off"], digits)) for s in (s1, s2))
    use1 = s1.isNotNull() & (s2.isNull() | (off1 <= off2))
    use2 = s2.isNotNull() & ~use1
    direction = F.when(use1, F.lit(1)).when(use2, F.lit(2))
    snap = F.when(use1, s1).when(use2, s2)
    return direction, snap


def snap_to_route(points: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per (point, direction with a route): nearest waypoint's seq and dist_m, and the offset."""
    s = with_snaps(points, routes)
    both = F.array(
        F.struct(F.lit(1).alias("direction"), F.col("s1").alias("s")),
        F.struct(F.lit(2).alias("direction"), F.col("s2").alias("s")),
    )
    e = s.select(*points.columns, F.explode(F.filter(both, lambda t: t["s"].isNotNull())).alias("_t"))
    return e.select(
        *points.columns,
        F.col("_t.direction").alias("direction"),
        F.col("_t.s.seq").alias("seq"), F.col("_t.s.dist_m").alias("dist_m"), F.col("_t.s.off").alias("offset_m"),
    )


def snap_best_direction(points: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per point: the nearer route direction and its snap (nulls when the line has no route)."""
    s = with_snaps(points, routes)
    d, b = best_of(F.col("s1"), F.col("s2"))
    return s.select(
        *points.columns, d.alias("best_direction"),
        b["seq"].alias("seq"), b["dist_m"].alias("dist_m"), b["off"].alias("offset_m"),
    )


def on_route_filter(points: DataFrame, routes: DataFrame, radius_m: float) -> DataFrame:
    """(point, direction) pairs with a waypoint of that route within ``radius_m`` (planar).

    Some waypoint lies within the radius exactly if the nearest one does, so
    the points are snapped and never shuffled.
    """
    near = snap_to_route(points, routes).where(F.col("offset_m") <= float(radius_m))
    return near.select(*points.columns, "direction")


def terminal_proximity(best: DataFrame, terminals: DataFrame) -> DataFrame:
    """Geodesic distance to the arrival terminal of the ping's best direction, and whether it is inside."""
    arr = broadcast_if_small(R.arrival_terminals(terminals))
    b = best.where(F.col("best_direction").isNotNull())
    j = b.join(arr, (b["line_id"] == arr["line_id"]) & (b["best_direction"] == arr["direction"]), "left").drop(
        arr["line_id"]).drop(arr["direction"])
    j = geo.with_geodesic(j, "lat", "lon", "term_lat", "term_lon", "terminal_dist_m")
    return j.select(
        "archive", "member", "pos", "line_id", "best_direction",
        "terminal_dist_m", (F.col("terminal_dist_m") <= F.col("term_radius_m")).alias("at_terminal"),
    )


def geofenced(off: Column, p: Params = DEFAULT) -> Column:
    return off <= F.lit(p.predict_geofence_m)

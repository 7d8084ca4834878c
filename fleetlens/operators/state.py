"""Vehicle state along its route: direction, progress and terminal dwell.

The state of a (vehicle, line) after each ping depends on the state before
it, so the transition is an ordered fold.  Everything the fold needs from
geometry is computed first as columns, JVM-side, against the broadcast
route and terminal tables: for each direction the nearest waypoint's
``dist_m``, the geodesic offset to it, and whether the ping lies inside that
direction's arrival terminal.  The fold itself is then plain scalar logic,
run per (vehicle, line) over the rows in time order, streaming through the
group in Arrow batches so that no group is held in memory whole.  The same
transition drives the stream (``fleetlens.streaming.feed``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, Params
from fleetlens.functions import geo
from fleetlens.operators import routes as R
from fleetlens.operators import snap
from fleetlens.session import broadcast_if_small

STATE_KEY = ["vehicle_id", "line_id"]
ORDER = ["ts", "archive", "member", "pos"]

HISTORY_SCHEMA = (
    "archive string, member string, pos int, vehicle_id string, line_id string, direction int, "
    "dist_m double, ts timestamp, at_terminal boolean, terminal_arrival_ts timestamp"
)

# Columns the fold reads, per ping.
FOLD_INPUT = [
    "archive", "member", "pos", "vehicle_id", "line_id", "ts",
    "has1", "d1", "off1", "in1", "has2", "d2", "off2", "in2",
]


def state_inputs(pings: DataFrame, routes: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per ping and direction: route present, nearest waypoint's dist_m, geodesic offset, inside terminal.

    ``pings`` carries archive, member, pos, vehicle_id, line_id, lat, lon,
    ts.  ``terminals`` is a terminal table (line_id, direction, seq, lat,
    lon, radius_m); the arrival terminal of a direction is its seq 1, else
    its highest seq.
    """
    s = snap.with_snaps(pings, routes, geodesic=True)
    arr = broadcast_if_small(R.arrival_terminals(terminals))
    for d in (1, 2):
        t = arr.where(F.col("direction") == d).select(
            F.col("line_id").alias(f"_t{d}_line"), F.col("term_lat").alias(f"_t{d}_lat"),
            F.col("term_lon").alias(f"_t{d}_lon"), F.col("term_radius_m").alias(f"_t{d}_r"))
        s = s.join(t, s["line_id"] == t[f"_t{d}_line"], "left").drop(f"_t{d}_line")
        s = geo.with_geodesic(s, "lat", "lon", f"_t{d}_lat", f"_t{d}_lon", f"_tdist{d}")
        s = s.withColumns({
            f"off{d}": F.col(f"s{d}")["goff"],
            f"has{d}": F.col(f"s{d}").isNotNull(),
            f"d{d}": F.col(f"s{d}")["dist_m"],
            f"in{d}": F.coalesce(F.col(f"_tdist{d}") <= F.col(f"_t{d}_r"), F.lit(False)),
        })
    extra = [f"{k}{d}" for d in (1, 2) for k in ("has", "d", "off", "in")]
    return s.select(*pings.columns, *extra)


class Transition:
    """The state of one (vehicle, line) and its update rule for one ping."""

    __slots__ = ("direction", "dist_m", "ts", "at_terminal", "arrival", "p")

    def __init__(self, p: Params = DEFAULT):
        self.p = p
        self.direction = None
        self.dist_m = 0.0
        self.ts = None
        self.at_terminal = False
        self.arrival = None

    @staticmethod
    def _best(has1, off1, has2, off2):
        """Direction with the smaller geodesic offset (1 wins ties), or (None, inf)."""
        o1 = off1 if has1 else np.inf
        o2 = off2 if has2 else np.inf
        if not has1 and not has2:
            return None, np.inf
        return (1, o1) if o1 <= o2 else (2, o2)

    def start(self, ts, has1, d1, off1, has2, d2, off2) -> None:
        best, off = self._best(has1, off1, has2, off2)
        if best is not None and off <= self.p.state_geofence_m:
            self.direction = best
            self.dist_m = float(d1 if best == 1 else d2)
        else:
            self.direction = 0
            self.dist_m = 0.0
        self.ts = ts
        self.at_terminal = False
        self.arrival = None

    def step(self, ts, has1, d1, off1, in1, has2, d2, off2, in2) -> None:
        p = self.p
        self.ts = ts
        if self.direction == 0:
            best, off = self._best(has1, off1, has2, off2)
            if best is not None and off <= p.state_geofence_m:
                self.direction = best
                self.dist_m = float(d1 if best == 1 else d2)
                self.at_terminal = False
                self.arrival = None
            return
        cur = self.direction
        has, d, off, inside = (has1, d1, off1, in1) if cur == 1 else (has2, d2, off2, in2)
        if not has:
            return
        if off > p.state_geofence_m and not inside:
            self.direction = 0
        elif inside and not self.at_terminal:
            self.at_terminal = True
            self.arrival = ts
            self.dist_m = float(d)
        elif inside and (ts - self.arrival) >= np.timedelta64(p.dwell_s, "s"):
            self.direction = 2 if cur == 1 else 1
            self.dist_m = float(d)
            self.at_terminal = False
            self.arrival = None
        elif inside:
            self.dist_m = float(d)
        else:
            self.dist_m = float(d)
            self.at_terminal = False
            self.arrival = None

    def as_tuple(self):
        return self.direction, self.dist_m, self.ts, self.at_terminal, self.arrival


def fold_batches(batches: Iterator[pd.DataFrame], p: Params = DEFAULT,
                 state: Transition | None = None) -> Iterator[pd.DataFrame]:
    """Apply the transition to one key's pings, given in time order, batch by batch."""
    st = state
    last_key = None
    for pdf in batches:
        if pdf.empty:
            continue
        ts = pdf["ts"].to_numpy(dtype="datetime64[us]")
        cols = {c: pdf[c].tolist() for c in ("has1", "d1", "off1", "in1", "has2", "d2", "off2", "in2")}
        n = len(pdf)
        out_dir = np.empty(n, dtype=np.int32)
        out_dist = np.empty(n, dtype=np.float64)
        out_ts = np.empty(n, dtype="datetime64[us]")
        out_at = np.empty(n, dtype=bool)
        out_arr = np.empty(n, dtype="datetime64[us]")
        keys = list(zip(ts.tolist(), pdf["archive"].tolist(), pdf["member"].tolist(), pdf["pos"].tolist()))
        for i in range(n):
            if last_key is not None and keys[i] < last_key:
                raise ValueError("vehicle pings reached the state fold out of time order")
            last_key = keys[i]
            args = (ts[i], bool(cols["has1"][i]), cols["d1"][i], cols["off1"][i])
            args2 = (bool(cols["has2"][i]), cols["d2"][i], cols["off2"][i])
            if st is None:
                st = Transition(p)
                st.start(*args, *args2)
            else:
                st.step(ts[i], bool(cols["has1"][i]), cols["d1"][i], cols["off1"][i], bool(cols["in1"][i]),
                        bool(cols["has2"][i]), cols["d2"][i], cols["off2"][i], bool(cols["in2"][i]))
            out_dir[i] = st.direction
            out_dist[i] = st.dist_m
            out_ts[i] = st.ts
            out_at[i] = st.at_terminal
            out_arr[i] = st.arrival if st.arrival is not None else np.datetime64("NaT")
        yield pd.DataFrame({
            "archive": pdf["archive"].to_numpy(), "member": pdf["member"].to_numpy(),
            "pos": pdf["pos"].to_numpy(dtype=np.int32),
            "vehicle_id": pdf["vehicle_id"].to_numpy(), "line_id": pdf["line_id"].to_numpy(),
            "direction": out_dir, "dist_m": out_dist, "ts": pd.to_datetime(out_ts, utc=True),
            "at_terminal": out_at, "terminal_arrival_ts": pd.to_datetime(out_arr, utc=True),
        })


def vehicle_state_history(inputs: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """State after every ping of every (vehicle, line), from ``state_inputs`` rows.

    Rows are hash-partitioned by (vehicle, line) and sorted by time within
    the partition; the grouped fold then meets each key's rows in order
    (the plan adds no other exchange or sort, which keeps that order).
    """
    ordered = inputs.select(*FOLD_INPUT).repartition(*STATE_KEY).sortWithinPartitions(*STATE_KEY, *ORDER)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fold_batches(batches, p)

    return ordered.groupBy(*STATE_KEY).applyInPandas(run, HISTORY_SCHEMA)


def initial_vehicle_state(inputs: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """State from the first ping of each (vehicle, line): best direction within the geofence, else 0.

    The first ping is found with a partial aggregation (``min_by`` on the
    time key), so no key's rows are gathered.
    """
    first = inputs.groupBy(*STATE_KEY).agg(
        F.min_by(F.struct("ts", "has1", "d1", "off1", "has2", "d2", "off2"), F.struct(*ORDER)).alias("f"))
    o1 = F.when(F.col("f.has1"), F.col("f.off1"))
    o2 = F.when(F.col("f.has2"), F.col("f.off2"))
    use1 = o1.isNotNull() & (o2.isNull() | (o1 <= o2))
    use2 = o2.isNotNull() & ~use1
    best_off = F.when(use1, o1).when(use2, o2)
    best_d = F.when(use1, F.col("f.d1")).when(use2, F.col("f.d2"))
    ok = F.coalesce(best_off <= F.lit(p.state_geofence_m), F.lit(False))
    return first.select(
        *STATE_KEY,
        F.when(ok, F.when(use1, F.lit(1)).otherwise(F.lit(2))).otherwise(F.lit(0)).alias("direction"),
        F.when(ok, best_d).otherwise(F.lit(0.0)).alias("dist_m"),
        F.col("f.ts").alias("ts"),
        F.lit(False).alias("at_terminal"),
        F.lit(None).cast("timestamp").alias("terminal_arrival_ts"),
    )

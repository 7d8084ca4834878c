"""Chat formatting with minimum-cost repair of roles.

Legal turns are an optional system message, then user and assistant in turn.
A message can keep its role, take another one, be merged into the message
before it, or have an empty message put in front, each at a cost.  One step of
this automaton is a small matrix over its states, and steps combine by adding
and taking the minimum.  So a conversation is cut into segments of rows, their
matrices are chained, and each segment then chooses its own repairs: no task
needs a whole conversation.  Null and unknown roles have no free choice; null
texts count as empty.  Turns are ordered by turn, role and text; repeated rows
stay.  Rows without a conv_id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

STATES = ("start", "system", "user", "assistant")  # the role of the last message
LEGAL = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
MERGE, RELABEL, INSERT = 1.0, 2.5, 1.5
_FAR = 1e9


def _steps() -> dict[str, list[tuple[int, int, float, str]]]:
    """For each role in the data: (state, next state, cost, action), the cheapest for each two states."""
    table = {}
    for role in (*STATES[1:], ""):
        best: dict[tuple[int, int], tuple[float, str]] = {}
        for a, before in enumerate(STATES):
            for b, now in enumerate(STATES[1:], 1):
                change = 0.0 if now == role else RELABEL
                label = "keep" if now == role else "relabel"
                ways = [(change, label)] if (before, now) in LEGAL else []
                ways += [(change + INSERT, f"insert {m}, {label}") for m in STATES[2:] if (before, m) in LEGAL and (m, now) in LEGAL]
                ways += [(change + MERGE, "merge")] if before == now else []
                if ways:
                    best[a, b] = min(ways)
        table[role] = [(a, b, *way) for (a, b), way in best.items()]
    return table


STEPS = _steps()
_MATRICES = {role: np.full((4, 4), _FAR) for role in STEPS}
for _role, _ways in STEPS.items():
    for _a, _b, _cost, _ in _ways:
        _MATRICES[_role][_a, _b] = _cost


def _chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + second[None]).min(axis=1)


def repair(roles: list[str], start: int = 0, end: int | None = None) -> list[tuple[str, str]]:
    """The cheapest (role, action) for each message between two states."""
    costs, back = np.full(4, _FAR), []
    costs[start] = 0
    for role in roles:
        reach = costs[:, None] + _MATRICES[role]
        back.append(reach.argmin(axis=0))
        costs = reach.min(axis=0)
    state, out = int(costs.argmin()) if end is None else end, []
    for role, came in zip(reversed(roles), reversed(back), strict=True):
        before = int(came[state])
        out.append((STATES[state], next(way for a, b, _, way in STEPS[role] if (a, b) == (before, state))))
        state = before
    return out[::-1]


def format_chats(turns: DataFrame, segment_rows: int = 20_000) -> DataFrame:
    """One row per message: conv_id, position, role, action and its rendered text.

    The rendered texts of a conversation, joined by position, are the chat.
    """
    role = F.lower(F.trim("role"))
    clean = turns.select("conv_id", "turn", F.when(role.isin(*STATES[1:]), role).otherwise("").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("role", F.coalesce("role", F.lit("")))
    parts = max(1, -(-clean.count() // segment_rows), clean.sparkSession.sparkContext.defaultParallelism)
    keys = ["conv_id", "turn", "role", "text", "row"]
    ordered = materialize(clean.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(parts, *keys)
                          .sortWithinPartitions(*keys).withColumn("segment", F.spark_partition_id())
                          .withColumn("position", F.monotonically_increasing_id()).drop("row"), "turns")

    def combine(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for frame in frames:
            for segment, conv, name in zip(frame["segment"], frame["conv_id"], frame["role"], strict=True):
                key = segment, None if pd.isna(conv) else int(conv)
                held[key] = _chain(held[key], _MATRICES[name]) if key in held else _MATRICES[name]
        yield pd.DataFrame([(s, c, m.reshape(-1)) for (s, c), m in held.items()], columns=["segment", "conv_id", "matrix"])

    ends = ordered.groupBy("conv_id").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).where("low < high").drop("low", "high")
    split = ordered.join(ends.withColumnRenamed("conv_id", "conv"), F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi")
    matrices = split.select("segment", "conv_id", "role", "position").repartition("segment").sortWithinPartitions("position").mapInPandas(
        combine, "segment int, conv_id long, matrix array<double>")

    def borders(frame: pd.DataFrame) -> pd.DataFrame:
        """The states in which the cheapest repair enters and leaves each segment."""
        frame = frame.sort_values("segment", ignore_index=True)
        costs, back = np.array([0.0, _FAR, _FAR, _FAR]), []
        for m in frame["matrix"]:
            reach = costs[:, None] + np.array(m).reshape(4, 4)
            back.append(reach.argmin(axis=0))
            costs = reach.min(axis=0)
        state, rows = int(costs.argmin()), []
        for segment, came in zip(frame["segment"][::-1], back[::-1], strict=True):
            rows.append((segment, frame["conv_id"].iloc[0], int(came[state]), state))
            state = int(came[state])
        return pd.DataFrame(rows, columns=["at", "conv", "enter", "leave"])

    edges = matrices.groupBy("conv_id").applyInPandas(borders, "at int, conv long, enter int, leave int")
    known = ordered.join(edges, (F.col("segment") == F.col("at")) & F.col("conv_id").eqNullSafe(F.col("conv")), "left")

    def render(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole(frames):
            chosen = []
            for _, own in frame.groupby(["segment", "conv_id"], sort=False, dropna=False):
                enter, leave = own["enter"].iloc[0], own["leave"].iloc[0]
                chosen += repair(own["role"].tolist(), 0 if pd.isna(enter) else int(enter), None if pd.isna(leave) else int(leave))
            texts = []
            for (name, action), text in zip(chosen, frame["text"], strict=True):
                empty = action.split()[1].rstrip(",") if action.startswith("insert") else ""
                head = f"<|{empty}|>\n\n<|{name}|>\n" if empty else "" if action == "merge" else f"<|{name}|>\n"
                texts.append(head + text + "\n")
            yield pd.DataFrame({"conv_id": frame["conv_id"], "position": frame["position"], "role": [c[0] for c in chosen],
                                "action": [c[1] for c in chosen], "rendered": texts})

    return known.repartition("segment").sortWithinPartitions("position").mapInPandas(
        render, "conv_id long, position long, role string, action string, rendered string")


def _whole(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames cut only where a segment's part of a conversation ends."""
    rest = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame[["segment", "conv_id"]].iloc[-1]
        same = (frame["segment"] == last["segment"]) & ((frame["conv_id"] == last["conv_id"]) | (frame["conv_id"].isna() & pd.isna(last["conv_id"])))
        if not same.all():
            yield frame[~same].reset_index(drop=True)
        rest = frame[same].reset_index(drop=True)
    if rest is not None:
        yield rest

"""Repair of a conversation's structure at the least cost.

Turns must follow ``(s?(ua)+)?``: an optional system turn, then user and
assistant by turns, or nothing at all.  A turn may be kept, given the role user
or assistant, or deleted, and empty turns may be inserted.  Blank turns and those
whose role and text came earlier must go; a text that ends without a full stop,
an exclamation mark or a question mark is truncated and costs extra where it stays.

Each turn becomes one symbol, for its role and its fault.  Pairs of symbols that
are frequent over all conversations become rules of a Re-Pair grammar.  A rule
has one min-plus transfer matrix: the least cost from each state of the turn
automaton to each other, and the two halves that reach it, from which the list
of edits (the audit) is read.  Rules are worked out bottom-up, once, and shared.

Long conversations are cut into segments, whose matrices chain, so no task holds
a whole one.  Only the digest of the repaired turns is taken in order by one task,
which reads them as they come.

A null role or text counts as empty, and a null turn comes first.  Rows of one
turn are ordered by role and text; equal rows are repetitions.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROUNDS, RULES = 4, 24  # rounds of counting pairs, and rules made of the most frequent ones in each
SEGMENT = 2048  # symbols
CACHE = 50_000  # matrices of whole segments that a task remembers
GONE = "D"  # a turn that must be deleted; the others are u, a, s and o (any other role), in capitals where truncated
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FILLER = ("user", "user", "assistant", "user")  # the role that an inserted or changed turn must have after each state
ROLES = "suao"
CLOSING = ("", "II", "I", "")  # insertions that end a conversation legally
LEGAL_PAIRS = {"su", "ua", "au"}


@dataclass(frozen=True)
class Transfer:
    """Least cost between states; ``via`` is the audit itself or the state between two halves; ``rank`` orders a row's audits."""

    cost: list[list[float]]
    via: list[list]
    rank: list[list[int]]
    halves: tuple[Transfer, Transfer] | None = None

    def __matmul__(self, other: Transfer) -> Transfer:
        """First ``self``, then ``other``.

        Audits of one row of the matrix differ, and none begins with another, as
        each ends with the edit of the last turn.  So the first halves decide a tie.
        """
        cost, via, rank = [], [], []
        for mine, order in zip(self.cost, self.rank, strict=True):
            best = [min((mine[k] + other.cost[k][j], order[k], k) for k in STATES) for j in STATES]
            cost.append([b[0] for b in best])
            via.append([b[2] for b in best])
            rank.append(_places([(order[b[2]], other.rank[b[2]][j]) for j, b in enumerate(best)]))
        return Transfer(cost, via, rank, (self, other))

    def audit(self, start: int, end: int) -> str:
        """The edits of the cheapest way from ``start`` to ``end``."""
        out, todo = [], [(self, start, end)]
        while todo:
            part, i, j = todo.pop()
            if part.halves is None:
                out.append(part.via[i][j])
            else:
                k = part.via[i][j]
                todo += [(part.halves[1], k, j), (part.halves[0], i, k)]
        return "".join(out)


def _places(keys: list) -> list[int]:
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return [order.index(i) for i in range(len(keys))]


def _filled(state: int) -> int:
    return NEXT[state, FILLER[state][0]]


def turn_transfer(symbol: str) -> Transfer:
    """The matrix of one turn: insertions before it, then its own edit."""
    best = {(i, j): (inf, "") for i, j in product(STATES, STATES)}
    role, extra = symbol.lower(), TRUNCATED * (symbol != GONE and symbol.isupper())
    for i in STATES:
        state = i
        for inserted in range(3):  # a third one would only come back to the state after the first
            edits = [(DELETE, "D", state)]
            if symbol != GONE:
                edits.append((REROLE + extra, "R", _filled(state)))
                if (state, role) in NEXT:
                    edits.append((extra, "K", NEXT[state, role]))
            for cost, edit, j in edits:
                best[i, j] = min(best[i, j], (cost + inserted * INSERT, "I" * inserted + edit))
            state = _filled(state)
    return Transfer(*([[f(best[i, j]) for j in STATES] for i in STATES] for f in (lambda b: b[0], lambda b: b[1])),
                    [_places([best[i, j][1] for j in STATES]) for i in STATES])


Rules = dict[str, str]  # a new symbol for each pair, in the order in which they are applied


def compress(symbols: str, rules: Rules) -> str:
    """``symbols`` with every pair replaced by the symbol of its rule."""
    for new, pair in rules.items():
        if len(symbols) < 2:
            break
        symbols = symbols.replace(pair, new)
    return symbols


def learn_rules(segments: DataFrame) -> Rules:
    """Rules for the most frequent pairs of the column ``symbols``, counted over all rows.

    At most RULES pairs a round reach the driver.
    """
    rules: Rules = {}
    for _ in range(ROUNDS):
        known = dict(rules)

        def count(frames: Iterable[pd.DataFrame], known: Rules = known) -> Iterator[pd.DataFrame]:
            pairs: Counter[str] = Counter()
            for frame in frames:
                for symbols, n in Counter(frame["symbols"]).items():
                    for a, b in pairwise(compress(symbols, known)):
                        pairs[a + b] += n
            if pairs:
                yield pd.DataFrame({"pair": list(pairs.keys()), "n": list(pairs.values())})

        counted = segments.select("symbols").mapInPandas(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = counted.where("n > 1").orderBy(F.desc("n"), "pair").limit(RULES).collect()
        if not frequent:
            break
        for row in frequent:
            rules[chr(0xE000 + len(rules))] = row["pair"]
    return rules


class Grammar:
    """Matrices of all symbols and rules, and of the segments seen lately."""

    def __init__(self, rules: Rules) -> None:
        self.rules, self.seen = rules, {}
        self.known = {s: turn_transfer(s) for s in (GONE, *ROLES, *ROLES.upper())}
        for new, (a, b) in rules.items():
            self.known[new] = self.known[a] @ self.known[b]

    def transfer(self, symbols: str) -> Transfer:
        found = self.seen.get(symbols)
        if found is None:
            if len(self.seen) > CACHE:
                self.seen.clear()
            first, *rest = (self.known[s] for s in compress(symbols, self.rules))
            for t in rest:
                first = first @ t
            found = self.seen[symbols] = first
        return found


def chain(parts: list[Transfer]) -> tuple[int, list[tuple[int, int]]]:
    """The least cost of a conversation cut into ``parts``, closing included, and each part's first and last state."""
    cost, rank, back = [0 if s == START else inf for s in STATES], list(STATES), []
    for part in parts:
        best = [min((cost[k] + part.cost[k][j], rank[k], k) for k in STATES) for j in STATES]
        rank = _places([(rank[b[2]], part.rank[b[2]][j]) for j, b in enumerate(best)])
        cost = [b[0] for b in best]
        back.append([b[2] for b in best])
    total, _, state = min((cost[s] + INSERT * len(CLOSING[s]), rank[s], s) for s in STATES)
    ways = []
    for came_from in reversed(back):
        ways.append((came_from[state], state))
        state = came_from[state]
    return int(total), ways[::-1]


def _marked(turns: DataFrame) -> DataFrame:
    """conv, at, role, text, n (how many equal rows), and the fault and symbol of the first of them."""
    rows = turns.select(F.col("conv_id").cast("string").alias("conv"), F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("at"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    # Keys are structs so that a null conversation id matches itself; they hold the turn, so a text that is said
    # again and again does not gather in one task.
    key = F.struct("conv", "at", "role", "digest").alias("key")
    first = rows.groupBy("conv", "role", "digest").agg(F.min("at").alias("at")).select(key, F.lit(True).alias("first"))
    rows = rows.groupBy("conv", "at", "role", "digest", "text").agg(F.count("*").alias("n"))
    rows = rows.select("conv", "at", "role", "text", "n", key).join(first, "key", "left")
    spoken = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    rows = rows.withColumn("fault", F.when(spoken == "", "blank").when(F.col("first").isNull(), "duplicate")
                           .when(~F.substring(spoken, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.select("conv", "at", "role", "text", "n", "fault", F.when(F.col("fault").isin("blank", "duplicate"), GONE)
                       .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("symbol"))


def _counts(marked: DataFrame) -> DataFrame:
    """conv, gaps, blank, duplicate and truncated."""
    again = F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("n")).otherwise(F.col("n") - 1)
    turns = marked.groupBy("conv", "at").agg(
        F.sum(F.when(F.col("fault") == "blank", F.col("n")).otherwise(0)).alias("blank"), F.sum(again).alias("duplicate"),
        F.count(F.when(F.col("fault") == "truncated", 1)).alias("truncated"))
    at = F.when(F.col("at") != F.lit(-1 << 63), F.col("at"))
    return turns.groupBy("conv").agg(F.coalesce(F.max(at) - F.min(at) + 1 - F.count(at), F.lit(0)).alias("gaps"),
                                     *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))


def _segments(marked: DataFrame, size: int) -> DataFrame:
    """Each conversation's turns in order, cut into rows of bounded size that are numbered by part and no."""
    pieces = F.explode(F.expr(f"sequence(0L, (n - 1) div {size})")).alias("piece")  # of many equal rows
    copies = F.least(F.lit(size), F.col("n") - F.col("piece") * size).cast("int")
    rows = marked.select("*", pieces).select(
        "conv", "at", "role", "text", "piece", copies.alias("n"),
        F.when(F.col("piece") == 0, F.concat("symbol", F.expr(f"repeat('{GONE}', {size})"))).otherwise(F.lit(GONE * size)).alias("symbols"))
    rows = rows.withColumn("symbols", F.substring("symbols", F.lit(1), F.col("n")))
    order = ["conv", "at", "role", "text", "piece"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        no = 0
        for frame in frames:
            out = []
            for _, whole in frame.groupby(frame["conv"].fillna("\0"), sort=False):
                for start in range(0, len(whole), size):
                    some = whole.iloc[start:start + size]
                    initials = [r[:1] or "-" for r in some["role"]]
                    illegal = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials)) + int((some["n"] - 1).sum())
                    spoken = some[~some["symbols"].str.startswith(GONE)]
                    out.append((some["conv"].iloc[0], some["part"].iloc[0], no, "".join(some["symbols"]), illegal, initials[0] + initials[-1],
                                spoken["role"].tolist(), spoken["text"].tolist()))
                    no += 1
            if out:
                yield pd.DataFrame(out, columns=["conv", "part", "no", "symbols", "illegal", "ends", "roles", "texts"])

    return rows.mapInPandas(cut, "conv string, part int, no int, symbols string, illegal long, ends string, roles array<string>, texts array<string>")


class _Conversation:
    """One conversation: first its segments' symbols, then their turns."""

    def __init__(self) -> None:
        self.parts: list[Transfer] = []
        self.illegal, self.last, self.cost, self.state, self.lines = 0, "", 0, START, 0
        self.ways: Iterator = iter(())
        self.audit, self.digest = [], hashlib.sha256()

    def plan(self, part: Transfer, illegal: int, ends: str) -> None:
        self.parts.append(part)
        self.illegal += illegal + (self.last != "" and self.last + ends[0] not in LEGAL_PAIRS)
        self.last = ends[1]

    def _say(self, role: str, text: str) -> None:
        self.digest.update((("\n" if self.lines else "") + role + ":" + text).encode())
        self.lines += 1

    def repair(self, symbols: str, roles: list[str], texts: list[str]) -> None:
        """The turns of the next segment, as the cheapest edits leave them."""
        if not self.audit:
            self.cost, ways = chain(self.parts)
            self.ways = zip(self.parts, ways, strict=True)
        part, way = next(self.ways)
        edits, symbol, spoken = part.audit(*way), iter(symbols), iter(zip(roles, texts, strict=True))
        self.audit.append(edits)
        for edit in edits:
            role, text = (FILLER[self.state], "") if edit == "I" or next(symbol) == GONE else next(spoken)
            if edit != "D":
                role = role if edit == "K" else FILLER[self.state]
                self.state = NEXT[self.state, role[0]]
                self._say(role, text)

    def result(self, conv: str | None) -> tuple:
        for _ in CLOSING[self.state]:
            self.audit.append("I")
            self._say(FILLER[self.state], "")
            self.state = _filled(self.state)
        return conv, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_structure(turns: DataFrame, ids: DataFrame | None = None, segment: int = SEGMENT) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text), and of ``ids`` (conv_id) if given.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns
    by their first fault, illegal the neighbours that break the turn order; cost
    is that of the cheapest edits and audit lists them (K, R, D, I), the first in
    the alphabet among equally cheap ones; repaired_sha256 is the digest of the
    repaired ``role:text`` lines.  A conversation without turns has zeros and the
    digest of an empty text.
    """
    marked = materialize(_marked(turns), "turns")
    segments = materialize(_segments(marked, segment), "segments")
    rules = learn_rules(segments)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar, now, current = Grammar(rules), None, None
        for frame in frames:
            done = []
            for conv, texts_follow, symbols, illegal, ends, roles, texts in frame[
                    ["conv", "spoken", "symbols", "illegal", "ends", "roles", "texts"]].itertuples(index=False):
                if current is None or conv != now:
                    if current is not None:
                        done.append(current.result(now))
                    now, current = conv, _Conversation()
                if texts_follow:
                    current.repair(symbols, roles, texts)
                else:
                    current.plan(grammar.transfer(symbols), illegal, ends)
            if done:
                yield pd.DataFrame(done, columns=["conv", "illegal", "cost", "audit", "repaired_sha256"])
        if current is not None:
            yield pd.DataFrame([current.result(now)], columns=["conv", "illegal", "cost", "audit", "repaired_sha256"])

    nothing = F.array().cast("array<string>")
    plans = segments.withColumns({"roles": nothing, "texts": nothing, "spoken": F.lit(False)})
    rows = plans.unionByName(segments.withColumn("spoken", F.lit(True))).repartition("conv")
    repaired = rows.sortWithinPartitions("conv", "spoken", "part", "no").mapInPandas(
        run, "conv string, illegal long, cost long, audit string, repaired_sha256 string")
    kind = turns.schema["conv_id"].dataType
    wanted = (turns if ids is None else turns.select("conv_id").union(ids.select("conv_id"))).select("conv_id").distinct()
    key, counts = F.struct("conv").alias("key"), _counts(marked)
    found = wanted.select(F.col("conv_id").cast("string").alias("conv")).select("conv", key)
    found = found.join(counts.select(key, *counts.columns[1:]), "key", "left").join(repaired.select(key, *repaired.columns[1:]), "key", "left")
    return found.select(F.col("conv").cast(kind).alias("conv_id"),
                        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

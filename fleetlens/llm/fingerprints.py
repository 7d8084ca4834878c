"""Document fingerprints by consistent weighted sampling.

A text's terms are its blank-separated words, weighted by how often they occur.
For each of SAMPLES draws, a hash gives every term two gamma-distributed numbers
and a uniform one; they turn its weight into a level and a rank, and the term of
the lowest rank is the sample (Ioffe's scheme).  Two texts draw the same term at
the same level with a probability equal to their generalised Jaccard similarity,
sum(min of weights) / sum(max of weights), so the share of equal samples
estimates it.  The gamma values come from tables of 4,096 quantiles, which takes
a third of the time of working them out.

Null, empty and blank texts have one term, the empty word, so they are alike and
unlike all others.  Equal texts have equal fingerprints; each row has its own
result, also where ids or whole rows repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
TOGETHER = 2  # samples worked out in one row; more make code that the JVM compiles badly
TABLE_BITS = 12
DIGITS = 4  # hexadecimal digits kept of a sample; different samples agree by chance once in 65,536 times
BLANKS = r"[\x20\x09-\x0D]+"


def gamma_quantiles(shares: Iterable[float]) -> list[float]:
    """For each of the rising ``shares``, the value below which that share of the gamma distribution of shape 2 lies."""
    out, x = [], 0.0
    for p in shares:
        low, high = x, 40.0
        while high - low > 1e-12:
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < p else (low, x)
        out.append(x)
    return out


def _table(values: Iterable[float]) -> Column:
    """A constant array; it is written as one text, which is read once, when the plan is made."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _bits(h: Column, start: int, width: int = TABLE_BITS) -> Column:
    """``width`` bits of a hash from bit ``start`` on, as a whole number."""
    return F.shiftrightunsigned(h, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int")


def _terms(rows: DataFrame, key: list[str]) -> DataFrame:
    """key, term, weight (its logarithm) and sides: bit i is set if text i has the term at that weight."""
    body = F.regexp_replace("body", f"^{BLANKS}|{BLANKS}$", "")
    words = (rows.select(*key, F.posexplode("texts").alias("side", "body"))
             .select(*key, "side", F.explode(F.split(body, BLANKS)).alias("word"))
             .select(*key, "side", F.xxhash64("word").alias("term")))
    counts = words.groupBy(*key, "side", "term").count()
    return (counts.groupBy(*key, "term", "count").agg(F.bit_or(F.expr("shiftleft(1, side)")).alias("sides"))
            .select(*key, "term", "sides", F.log(F.col("count").cast("double")).alias("weight")))


def _ranks(terms: DataFrame, key: list[str]) -> DataFrame:
    """key, draws, sides and the ranks s0, s1, ... of every term in TOGETHER samples."""
    size = 1 << TABLE_BITS
    # A draw takes the larger of two places: place i has a share of about i squared.  So the values that win, small ones of
    # the second number and large ones of the first, lie densest.
    shares = [((i + 0.5) / size) ** 2 for i in range(size)]
    gamma, log_gamma = _table(gamma_quantiles([1 - p for p in shares[::-1]])[::-1]), _table(map(math.log, gamma_quantiles(shares)))
    draws = F.explode(F.array(*(F.lit(i) for i in range(SAMPLES // TOGETHER)))).alias("draws")
    hashes = terms.select(*key, "term", "sides", "weight", draws).select(
        *key, "draws", "sides", "weight", *(F.xxhash64("term", "draws", F.lit(j)).alias(f"h{j}") for j in range(TOGETHER)))
    numbers = []
    for j in range(TOGETHER):
        h = F.col(f"h{j}")
        numbers += [F.get(gamma, F.greatest(_bits(h, 0), _bits(h, 12))).alias(f"r{j}"), (_bits(h, 48, 16) * F.lit(2.0**-16)).alias(f"u{j}"),
                    F.get(log_gamma, F.greatest(_bits(h, 24), _bits(h, 36))).alias(f"c{j}")]
    ranks = []
    for j in range(TOGETHER):
        r, u, c = F.col(f"r{j}"), F.col(f"u{j}"), F.col(f"c{j}")
        ranks.append((c - r * (F.floor(F.col("weight") / r + u) - u + F.lit(1.0))).alias(f"s{j}"))
    return hashes.select(*key, "draws", "sides", "weight", *numbers).select(*key, "draws", "sides", *ranks)


def fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",), key: str = "doc_id", dealt_by: str | None = None) -> DataFrame:
    """The column ``key`` and, for each text column, its fingerprint under the column's name.

    The rows are dealt over the cluster once, whole; their words are then
    counted and sampled where they are.  If ``docs`` is already partitioned by a
    column, name it in ``dealt_by``, and they are not moved at all.
    """
    columns = [F.col(key).alias("id"), F.array(*(F.coalesce(F.col(c), F.lit("")) for c in texts)).alias("texts")]
    if dealt_by is None:
        rows = docs.select(F.monotonically_increasing_id().alias("deal"), *columns).repartition("deal").withColumn("row", F.lit(0))
    else:
        rows = docs.select(F.col(dealt_by).alias("deal"), *columns).withColumn("row", F.monotonically_increasing_id())
    by = ["deal", "row", "id"]
    ranks = _ranks(_terms(rows, by), by)
    lowest = ranks.groupBy(*by, "draws").agg(*(
        F.min(F.when(F.col("sides").bitwiseAND(F.lit(1 << i)) != 0, F.col(f"s{j}"))).alias(f"s{i}_{j}")
        for i in range(len(texts)) for j in range(TOGETHER)))
    # A rank comes from one term and level only, so its hash names both.
    parts = [F.concat(*(F.substring(F.lpad(F.hex(F.xxhash64(f"s{i}_{j}")), 16, "0"), 1, DIGITS) for j in range(TOGETHER))).alias(f"part{i}")
             for i in range(len(texts))]
    whole = lowest.select(*by, F.struct("draws", *parts).alias("part")).groupBy(*by).agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(F.col("id").alias(key), *(F.array_join(f"parts.part{i}", "").alias(c) for i, c in enumerate(texts)))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1."""
    equal = [(F.substring(left, at, DIGITS) == F.substring(right, at, DIGITS)).cast("int") for at in range(1, SAMPLES * DIGITS, DIGITS)]
    return sum(equal[1:], equal[0]) / F.lit(float(SAMPLES))

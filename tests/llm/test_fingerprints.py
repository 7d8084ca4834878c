"""Fingerprints: their likeness follows the exact similarity of word counts, whatever the rows look like."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm.fingerprints import SAMPLES, fingerprints, likeness


def test_likeness_estimates_the_similarity_of_word_counts(spark):
    rng = random.Random(7)
    rows, exact = [], {}
    for i in range(300):
        shared = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 200))]
        left, right = (shared + [f"{side}{rng.randrange(40)}" for _ in range(rng.randrange(120))] for side in "ab")
        a, b = Counter(left), Counter(right)
        rows.append((i, " ".join(left), " ".join(right)))
        exact[i] = sum((a & b).values()) / sum((a | b).values())
    docs = spark.createDataFrame(rows, "doc_id long, left string, right string")
    found = fingerprints(docs, ["left", "right"]).select("doc_id", likeness(F.col("left"), F.col("right")).alias("near")).collect()
    errors = [r["near"] - exact[r["doc_id"]] for r in found]
    assert len(errors) == 300
    assert abs(sum(errors) / 300) < 0.02
    assert sum(e * e for e in errors) / 300 < 1.5 * sum(j * (1 - j) for j in exact.values()) / 300 / SAMPLES


def test_equal_texts_and_odd_rows(spark):
    long = "word " * 50_000 + "end"
    rows = [(1, "a b b", "x"), (2, "b a\n b ", "y"), (2, "b a\n b ", "y"), (None, None, "z"), (5, "", "z"), (6, " \t", "z"), (7, long, "z"), (8, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").withColumn("deal", F.lit(1)).withColumn("term", F.lit("t"))
    by_id: dict = {}
    for r in fingerprints(docs).collect():
        by_id.setdefault(r["doc_id"], []).append(r["text"])
    assert {k: len(v) for k, v in by_id.items()} == {1: 1, 2: 2, None: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    assert by_id[1][0] == by_id[2][0] == by_id[2][1]
    assert by_id[None] == by_id[5] == by_id[6]
    assert by_id[7] == by_id[8] != by_id[5]
    assert fingerprints(docs.where("false")).collect() == []


def test_partitioned_input_is_not_moved(spark):
    docs = spark.createDataFrame([(i, f"a b{i}", i % 3) for i in range(30)], "doc_id long, text string, part int").repartition(4, "part")
    plan = fingerprints(docs, dealt_by="part")
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(plan.collect()) == sorted(fingerprints(docs).collect())

"""Null, repeated and very large ids, and extra columns, leave every operator with one result for each row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import bpe, licenses, main_text, nearest, packing, toxicity
from fleetlens.llm.jobs import vocabulary

BIG = 2**60 + 1
IDS = [BIG, None, BIG + 1, 7, 7]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame([(i, f"Text number {n}.") for n, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)
    return table.withColumns({"row_id": F.lit(1), "blob": F.lit("x"), "spans": F.lit("y")})


def ids(frame, column="doc_id"):
    return sorted((r[column] for r in frame.collect()), key=lambda i: (i is None, i))


def test_ids_of_documents_stay_whole(docs):
    want = [7, 7, BIG, BIG + 1, None]
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    assert ids(bpe.round_trip(docs, vocabulary("byte_bpe_50k.json"))) == want
    assert ids(licenses.scan_licenses(docs)) == want
    assert ids(packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))) == want
    assert ids(toxicity.score_toxicity(docs, labels)) == want


def test_ids_of_pages_stay_whole(docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"), "row_id")
    assert ids(main_text.extract_main_text(pages), "page_id") == [7, 7, BIG, BIG + 1, None]


def test_vectors_with_odd_ids(spark):
    rng = np.random.default_rng(1)
    rows = [(BIG + i, rng.normal(size=4).tolist()) for i in range(30)] + [(None, [9.0] * 4), (None, [8.0] * 4)]
    rows += [rows[0], (BIG + 1, [1.0, 2.0, 3.0, 4.0]), (5, [1.0]), (6, [1.0] * 9)]  # repeated row, repeated id, other lengths
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    asking = table.where(F.col("vec_id").isin(BIG, BIG + 1, 5))
    got = {}
    for r in nearest.nearest(table, asking, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    kept = [r for r in rows if len(r[1]) == 4]

    def best(own, vector):
        scored = [(-float(np.dot(vector, v)), i is None, i or 0) for i, v in kept if i != own]
        return [(None if missing else i, round(-s, 9)) for s, missing, i in sorted(scored)[:5]]

    assert set(got) == {BIG, BIG + 1}
    assert got[BIG] == best(BIG, rows[0][1])
    assert sorted(map(str, got[BIG + 1])) == sorted(map(str, best(BIG + 1, rows[1][1]) + best(BIG + 1, [1, 2, 3, 4])))


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([(1, None), (2, []), (3, [0.0])], "vec_id long, embedding array<double>")
    assert nearest.nearest(none, none).collect() == []

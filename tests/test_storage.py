"""Stored tables: create when absent, versioned rebuilds, partition replacement and archive appends."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fleetlens.plans import models


def test_table_is_created_once_and_rebuilt_on_demand(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="stored-"), "clean")
    first = spark.createDataFrame([(1,), (2,)], "v int")
    second = spark.createDataFrame([(3,)], "v int")
    assert sorted(r.v for r in models.write_if_absent(first, base).collect()) == [1, 2]
    assert sorted(r.v for r in models.write_if_absent(second, base).collect()) == [1, 2]
    assert sorted(r.v for r in models.write_if_absent(second, base, force=True).collect()) == [3]
    assert len(os.listdir(base)) == 2


def test_rebuild_replaces_only_rebuilt_routes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "profile")
    schema = "line_id string, direction int, segment int, v double"
    models.replace_partitions(spark.createDataFrame(
        [("483", 1, 0, 1.0), ("483", 2, 0, 2.0), ("0864", 1, 0, 3.0)], schema), path)
    out = models.replace_partitions(spark.createDataFrame([("483", 1, 5, 9.0)], schema), path)
    got = sorted((r.line_id, r.direction, r.segment, r.v) for r in out.collect())
    assert got == [("0864", 1, 0, 3.0), ("483", 1, 5, 9.0), ("483", 2, 0, 2.0)]


def test_queries_are_answered_from_stored_models(spark, data_root, monkeypatch):
    folder, target = f"{data_root}/sf0.001", os.path.join(tempfile.mkdtemp(prefix="models-"), "models")
    first = sorted(map(str, models.predict_with_learned_models(spark, folder, target).collect()))
    monkeypatch.setattr(models, "learn_models", None)
    assert sorted(map(str, models.predict_with_learned_models(spark, folder, target).collect())) == first

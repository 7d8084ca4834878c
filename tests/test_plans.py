"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import jobs, models

RANGE_JOBS = [
    jobs.last_ping_asof, jobs.recent_line_speed, jobs.on_route_filter, jobs.route_interpolate,
    jobs.speed_lookup_neighbourhood, jobs.speed_lookup_hourly, jobs.density_filter, jobs.predict_arrival,
    jobs.predict_position, jobs.snap_best_direction, jobs.segment_trips, jobs.speed_observations,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RANGE_JOBS, ids=[j.__name__ for j in RANGE_JOBS])
def test_no_quadratic_joins_or_row_udfs(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{job.__name__}: {bad}"


def test_model_gates_need_no_cross_join(spark, data_root):
    m = models.Models(models.Fleet(spark, f"{data_root}/sf0.001"))
    plan = _plan(m.gates)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_clean_filter_reaches_the_load_table_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    f = models.Fleet(spark, f"{data_root}/sf0.001")
    plan = f.clean.where(F.col("line_id") == "483")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(reason)" in plan or "IsNull(reason)" in plan
    assert "EqualTo(line_id,483)" in plan

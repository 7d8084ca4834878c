"""Segment-by-segment arrival times against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import travel_time

UTC = dt.timezone.utc
LAST = dt.datetime(2031, 3, 6, 15, 0, tzinfo=UTC)  # noon at UTC-3
ANSWERS = ("batch_id string, id long, pred_ms long, line_id string, query_ts timestamp, last_ts timestamp, direction int, d_last double, d_target double")
PINGS = "line_id string, ts timestamp, speed_kmh int"


def answer(i, d_last, d_target, pred_s=100, batch="a"):
    return batch, i, int((LAST.timestamp() + pred_s) * 1000), "483", LAST + dt.timedelta(minutes=5), LAST, 1, float(d_last), float(d_target)


@pytest.fixture
def lookup(spark):
    rows = [("483", 1, segment, hour, speed) for segment, speed in enumerate((18.0, 36.0, 27.0)) for hour in range(24)]
    return spark.createDataFrame(rows, "line_id string, direction int, segment int, hour int, speed_kmh double")


def arrivals(spark, rows, pings, lookup):
    got = travel_time.with_segment_arrival(spark.createDataFrame(rows, ANSWERS), spark.createDataFrame(pings, PINGS), lookup)
    return {r.id: r.segment_s - LAST.timestamp() for r in got.collect()}


def test_pieces_add_up_in_either_direction(spark, lookup):
    rows = [answer(1, 250, 1250), answer(2, 1250, 250), answer(3, 700, 700), answer(4, 0, 100_000)]
    got = arrivals(spark, rows, [], lookup)
    assert got[1] == got[2] == pytest.approx(50 + 50 + 250 / 7.5)
    assert got[3] == 1
    assert got[4] == 2 * 3600 + 300


def test_traffic_up_to_the_last_ping_counts(spark, lookup):
    slow = [("483", LAST - dt.timedelta(minutes=i), 9) for i in range(60)]
    after = [("483", LAST + dt.timedelta(minutes=i + 1), 100) for i in range(60)]
    assert arrivals(spark, [answer(1, 0, 500)], slow + after, lookup)[1] == pytest.approx(200)


def test_errors_of_batches_and_of_all(spark, lookup):
    rows = [answer(1, 0, 500), answer(1, 0, 500), answer(2, 0, 500, 130, "b"), answer(3, 0, 500, 0, "b")]
    truth = [("a", 1, int(LAST.timestamp() * 1000) + 97_000), ("b", 2, int(LAST.timestamp() * 1000) + 96_000), ("b", 3, None)]
    timed = travel_time.with_segment_arrival(spark.createDataFrame(rows, ANSWERS), spark.createDataFrame([], PINGS), lookup)
    got = travel_time.travel_time_errors(timed, spark.createDataFrame(truth, "batch_id string, id long, true_ms long"))
    assert {r.batch_id: (r.n, round(r.rmse_single_s, 6), round(r.rmse_segment_s, 6)) for r in got.collect()} == {
        "a": (2, 3, 3), "b": (1, 34, 4), None: (3, round(((9 + 9 + 34**2) / 3) ** 0.5, 6), round(((9 + 9 + 16) / 3) ** 0.5, 6))}

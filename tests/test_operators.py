"""Hand-worked cases for single operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT
from fleetlens.functions import geo
from fleetlens.operators import asof, predict, quality, speed, trips
from fleetlens.operators import routes as R
from fleetlens.operators.state import Transition
from fleetlens.schemas import GPS_RAW
from fleetlens.sources import feed, queries

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 3, 4, 13, 0, tzinfo=UTC)  # 10:00 local


def ms(t: dt.datetime) -> str:
    return str(int(t.timestamp() * 1000))


def raw_rows(spark, rows):
    """gps_raw rows from (ordem, linha, lat, lon, device ms, server ms, speed) tuples (made up for the test)."""
    data = [("a.zip", "2031-03-04_10.json", i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, GPS_RAW)


def allow(spark, lines=("483",)):
    return spark.createDataFrame([(x,) for x in lines], "line_id string")


def test_discard_reasons_follow_the_rule_order(spark):
    t = ms(T0)
    raw = raw_rows(spark, [
        ("V1", "483", "-22,9", "-43,2", t, t, "-1"),
        ("V1", "483", "-22,9", "-43,2", t, t, "0"),
        ("V1", "483", "-22,9", "-43,2", t, t, "120"),
        ("V1", "483", "-22,9", "-43,2", t, t, "121"),
        ("V1", "483", "-22,9", "-43,2", t, t, "abc"),
        ("V1", "999", "-21,0", "-43,2", t, t, "10"),
        ("V1", " 483 ", "-22.9", "-43.2", t, t, " 12 "),
        ("V1", "483", "nan", "-43,2", t, t, "10"),
        ("V1", "483", "-22,9", "-43,2", t, "0", "10"),
        ("V1", "483", None, "-43,2", t, t, "10"),
        ("V1", "483", "-22,9", "-43,2", t, "NaN", "10"),
        ("V1", "483", "-22,9", "-43,2", t, t, "12.5"),
    ])
    got = [r["reason"] for r in quality.classify_discards(raw, allow(spark)).orderBy("pos").collect()]
    assert got == [
        "velocidade_invalida", None, None, "velocidade_invalida", None, "fora_bbox", None, "fora_bbox",
        "parse_error", "parse_error", "parse_error", None,
    ]
    typed = feed.normalize(raw).orderBy("pos").collect()
    assert typed[4]["speed_kmh"] == 0 and typed[11]["speed_kmh"] == 0 and typed[6]["speed_kmh"] == 12
    assert typed[6]["line_id"] == "483" and typed[6]["lat"] == -22.9


def test_clean_keeps_local_service_hours(spark):
    base = dt.datetime(2031, 3, 4, 0, 0, tzinfo=UTC)
    times = [base + dt.timedelta(hours=10, minutes=59, seconds=59),  # 07:59:59 local
             base + dt.timedelta(hours=11),  # 08:00:00 local
             base + dt.timedelta(hours=26, minutes=59, seconds=59)]  # 23:59:59 local
    raw = raw_rows(spark, [("V1", "483", "-22,9", "-43,2", ms(t), ms(t), "10") for t in times])
    pings = feed.accepted_pings(raw, spark.createDataFrame([], "archive string, member string, body string"),
                                allow(spark))
    kept = [r["pos"] for r in quality.clean_pings(pings).orderBy("pos").collect()]
    assert kept == [1, 2]


def test_query_time_comes_from_the_file_name(spark):
    rec = spark.createDataFrame(
        [("q.zip", "teste-2024-05-20_21.json", 0, "V1", "483", "-22,9", "-43,2", None)],
        "archive string, member string, id bigint, ordem string, linha string, latitude string, "
        "longitude string, datahora string")
    q = queries.parse_query_files(rec).collect()[0]
    assert q["query_ts"] == dt.datetime(2024, 5, 21, 0, 0)
    assert q["task"] == "T1"


def _pings(spark, rows):
    """Ping rows (vehicle, line, seconds after T0, speed, lat, lon), made up for the test."""
    data = [("a.zip", "m.json", i, v, ln, lat, lon, T0 + dt.timedelta(seconds=s), None, sp)
            for i, (v, ln, s, sp, lat, lon) in enumerate(rows)]
    return spark.createDataFrame(data, "archive string, member string, pos int, vehicle_id string, line_id string, "
                                       "lat double, lon double, ts timestamp, device_ts timestamp, speed_kmh int")


def test_trip_gap_of_exactly_300_seconds_continues(spark):
    p = _pings(spark, [("V1", "483", s, 10, -22.9, -43.2) for s in (0, 300, 601)])
    got = [r["trip_no"] for r in trips.segment_trips(p).orderBy("pos").collect()]
    assert got == [0, 0, 1]


@pytest.mark.parametrize("last,kept", [(600, True), (599, False)])
def test_long_stop_needs_600_seconds(spark, last, kept):
    p = _pings(spark, [("V1", "483", s, 0, -22.9, -43.2) for s in (0, 300, last)])
    assert (trips.long_stops(p).count() == 3) is kept


def test_moving_average_shrinks_at_the_ends(spark):
    r = spark.createDataFrame([("483", 1, i, float(v), 0.0) for i, v in enumerate([0, 10, 20, 30, 40])],
                              "line_id string, direction int, seq int, lat double, lon double")
    got = [x["lat_s"] for x in R.smooth_route(r).orderBy("seq").collect()]
    assert got == pytest.approx([10, 15, 20, 25, 30])


def test_profile_percentiles_interpolate(spark):
    obs = spark.createDataFrame([("483", 1, 0, 8, float(v)) for v in (1, 2, 4)],
                                "line_id string, direction int, segment int, hour int, speed_kmh double")
    row = speed.speed_profile(obs).collect()[0]
    assert (row["p25"], row["p50"], row["p75"], row["p85"], row["n"]) == pytest.approx((1.5, 2, 3, 3.4, 3))


def test_speed_observations_keep_plausible_pairs(spark):
    snapped = spark.createDataFrame(
        [("a", "m", i, "V1", "483", T0 + dt.timedelta(seconds=s), 1, d, 0.0)
         for i, (s, d) in enumerate([(0, 0.0), (30, 150.0), (34, 200.0), (64, 200.0)])],
        "archive string, member string, pos int, vehicle_id string, line_id string, ts timestamp, "
        "direction int, dist_m double, offset_m double")
    got = speed.speed_observations(snapped).orderBy("pos").collect()
    assert [(r["pos"], r["speed_kmh"]) for r in got] == [(1, pytest.approx(18.0))]
    assert got[0]["hour"] == 10 and got[0]["segment"] == 0


def test_hourly_and_neighbourhood_lookups(spark):
    prof = spark.createDataFrame([("483", 1, 0, 7, 12.0), ("483", 1, 0, 9, 36.0)],
                                 "line_id string, direction int, segment int, hour int, p50 double")
    probes = spark.createDataFrame([("483", 1, 0, 8)], "line_id string, direction int, segment int, hour int")
    h = speed.speed_lookup_hourly(probes, prof).collect()[0]
    n = speed.speed_lookup_neighbourhood(probes, prof).collect()[0]
    assert (h["speed_kmh"], h["source"]) == (36.0, "next")
    assert (n["speed_kmh"], n["source"]) == (24.0, "near")


def test_traffic_factor_clamps(spark):
    df = spark.createDataFrame([(3, 20.0, 40.0), (3, 20.0, 5.0), (2, 20.0, 40.0), (3, 20.0, 0.0)],
                               "n int, mean double, hist double")
    got = [r[0] for r in df.select(speed.traffic_factor(F.col("n"), F.col("mean"), F.col("hist"))).collect()]
    assert got == [0.5, 2.0, 1.0, 1.0]


def test_integrated_eta_sums_pieces(spark):
    # Segments 0, 1, 2 at the start hour: 18, 36 and the neighbourhood mean 27.
    speeds = [None] * (3 * 24)
    for seg, v in ((0, 18.0), (1, 36.0), (2, 27.0)):
        speeds[seg * 24 + 8] = v
    df = spark.createDataFrame([(speeds,)], "speeds array<double>")
    eta = df.select(speed.integrated_eta(F.lit(250.0), F.lit(1250.0), F.lit(8), F.lit(1.0), F.col("speeds"))).first()[0]
    assert eta == pytest.approx(50 + 50 + 250 / 7.5)
    zero = df.select(speed.integrated_eta(F.lit(900.0), F.lit(250.0), F.lit(8), F.lit(1.0), F.col("speeds"))).first()[0]
    assert zero == 0.0


def test_as_of_join_bounds_are_exclusive(spark):
    q = spark.createDataFrame([("b", 0, "V1", "483", T0)],
                              "batch_id string, id bigint, vehicle_id string, line_id string, query_ts timestamp")
    p = _pings(spark, [("V1", "483", 0, 10, -22.9, -43.2), ("V1", "483", -4 * 3600, 10, -22.9, -43.2)])
    row = asof.last_ping_asof(q, p).collect()[0]
    assert row["last_ts"] is None
    p2 = _pings(spark, [("V1", "483", -60, 10, -22.91, -43.2), ("V1", "483", -60, 10, -22.90, -43.2)])
    row2 = asof.last_ping_asof(q, p2).collect()[0]
    assert row2["last_lat"] == -22.91


def _straight_route(spark, n=30):
    """A made-up route going north in steps of about 100 m, with dist_m 100 per step."""
    rows = [("483", d, i if d == 1 else n - 1 - i, -22.95 + i * 0.0009, -43.2, 100.0 * (i if d == 1 else n - 1 - i))
            for d in (1, 2) for i in range(n)]
    return spark.createDataFrame(rows, "line_id string, direction int, seq int, lat double, lon double, dist_m double")


def _flat_hourly(spark, v=18.0):
    rows = [("483", d, s, h, v, "same") for d in (1, 2) for s in range(8) for h in range(24)]
    return spark.createDataFrame(rows, "line_id string, direction int, segment int, hour int, speed_kmh double, "
                                       "source string")


def test_arrival_is_distance_over_speed_both_ways(spark):
    routes = _straight_route(spark)
    hourly = _flat_hourly(spark)
    last_ts = T0 - dt.timedelta(minutes=10)
    for tgt, last in ((15, 5), (5, 15)):
        q = spark.createDataFrame(
            [("b", 0, "T1", T0, "V1", "483", -22.95 + tgt * 0.0009, -43.2, None)],
            "batch_id string, id bigint, task string, query_ts timestamp, vehicle_id string, line_id string, "
            "lat double, lon double, target_ts timestamp")
        lp = spark.createDataFrame([("V1", "483", T0, last_ts, -22.95 + last * 0.0009, -43.2)],
                                   "vehicle_id string, line_id string, query_ts timestamp, last_ts timestamp, "
                                   "last_lat double, last_lon double")
        row = predict.predict_arrival(q, lp, allow(spark), routes, hourly).collect()[0]
        assert row["method"] == "model"
        assert row["pred_ms"] == int((last_ts + dt.timedelta(seconds=200)).timestamp() * 1000)


def test_position_dead_reckons_along_the_route(spark):
    routes = _straight_route(spark)
    hourly = _flat_hourly(spark)
    last_ts = T0 - dt.timedelta(minutes=10)
    q = spark.createDataFrame(
        [("b", 0, "T2", T0, "V1", "483", None, None, last_ts + dt.timedelta(seconds=50))],
        "batch_id string, id bigint, task string, query_ts timestamp, vehicle_id string, line_id string, "
        "lat double, lon double, target_ts timestamp")
    lp = spark.createDataFrame([("V1", "483", T0, last_ts, -22.95 + 5 * 0.0009, -43.2)],
                               "vehicle_id string, line_id string, query_ts timestamp, last_ts timestamp, "
                               "last_lat double, last_lon double")
    row = predict.predict_position(q, lp, allow(spark), routes, hourly).collect()[0]
    assert row["method"] == "model"
    assert row["pred_lat"] == pytest.approx(-22.95 + 7.5 * 0.0009)


def test_state_flips_after_dwelling_at_the_terminal():
    st = Transition(DEFAULT)
    t = np.datetime64("2031-03-04T10:00:00", "us")
    st.start(t, True, 1000.0, 5.0, True, 3000.0, 5.0)
    assert st.direction == 1
    st.step(t + np.timedelta64(30, "m"), True, 3900.0, 4.0, True, True, 100.0, 4.0, False)
    assert (st.direction, st.at_terminal) == (1, True)
    st.step(t + np.timedelta64(41, "m"), True, 3900.0, 4.0, True, True, 100.0, 4.0, False)
    assert (st.direction, st.at_terminal, st.arrival) == (2, False, None)


def test_projection_round_trip(spark):
    df = spark.createDataFrame([(-22.9, -43.2)], "lat double, lon double")
    x, y = geo.utm_xy(F.col("lat"), F.col("lon"))
    r = df.select(x.alias("x"), y.alias("y")).collect()[0]
    assert (r["x"], r["y"]) == pytest.approx((684623.67, 7466421.40), abs=0.05)
    lat, lon = geo.utm_latlon(F.lit(r["x"]), F.lit(r["y"]))
    back = df.select(lat, lon).collect()[0]
    assert back[0] == pytest.approx(-22.9, abs=1e-8) and back[1] == pytest.approx(-43.2, abs=1e-8)


def test_geodesic_distance(spark):
    df = spark.createDataFrame([(-22.9, -43.2, -22.9, -43.2), (-22.9, -43.2, -22.8, -43.2)],
                               "a double, b double, c double, d double")
    got = [r["g"] for r in geo.with_geodesic(df, "a", "b", "c", "d", "g").collect()]
    assert got[0] == 0.0
    # One tenth of a degree of latitude near 22.85 S on WGS84.
    assert got[1] == pytest.approx(11074.19, abs=0.01)
    assert not math.isnan(got[1])


def test_sessions_and_pairs_cross_midnight(spark):
    # Made-up pings around 00:00 UTC: a trip and a speed pair both continue across the day boundary.
    base = dt.datetime(2031, 3, 4, 23, 58, 0, tzinfo=UTC)
    rows = [("a", "m", i, "V1", "483", -22.9, -43.2, base + dt.timedelta(seconds=s), None, 0)
            for i, s in enumerate((0, 60, 120, 180, 900, 1000))]
    p = spark.createDataFrame(rows, "archive string, member string, pos int, vehicle_id string, line_id string, "
                                    "lat double, lon double, ts timestamp, device_ts timestamp, speed_kmh int")
    got = [r["trip_no"] for r in trips.segment_trips(p).orderBy("pos").collect()]
    assert got == [0, 0, 0, 0, 1, 1]
    snapped = spark.createDataFrame(
        [("a", "m", i, "V1", "483", base + dt.timedelta(seconds=s), 1, d, 0.0)
         for i, (s, d) in enumerate([(0, 0.0), (60, 300.0), (120, 600.0), (180, 900.0)])],
        "archive string, member string, pos int, vehicle_id string, line_id string, ts timestamp, "
        "direction int, dist_m double, offset_m double")
    obs = speed.speed_observations(snapped).orderBy("pos").collect()
    assert [(r["pos"], r["speed_kmh"], r["hour"]) for r in obs] == [(1, 18.0, 20), (2, 18.0, 20), (3, 18.0, 21)]


def test_trip_directions_read_the_pings_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    pings = spark.range(6).selectExpr(
        "'a' archive", "'m' member", "cast(id as int) pos", "'1' line_id", "concat('v_', id % 2) trip_id",
        "timestamp_seconds(id * 30) ts", "-22.9 + id * 0.001 lat", "-43.2 lon")
    rows = trips.trip_directions(pings.mapInPandas(counted, pings.schema)).collect()
    assert sorted((r.trip_id, r.n_pings, r.direction) for r in rows) == [("v_0", 3, 1), ("v_1", 3, 1)]
    assert read.value == 6


def test_trips_are_found_from_time_slots_not_from_every_ping(spark):
    # Made-up pings: a busy vehicle, with gaps of 300 and 301 seconds, and two pings of one time at the end.
    times = [*range(0, 900, 3), 1197, 1498, 1500, 1500]
    p = _pings(spark, [("V1", "483", s, 10, -22.9 + i * 0.0001, -43.2) for i, s in enumerate(times)])
    assert trips._session_slots(p, 300, "trip_no").count() == 6
    ends = trips.trip_ends(p).orderBy("start_ts").collect()
    assert [(r["trip_id"], r["n_pings"]) for r in ends] == [("V1_0", 301), ("V1_1", 3)]
    assert [r["dlat"] for r in ends] == pytest.approx([0.03, 0.0002])
    counts = trips.segment_trips(p).groupBy("trip_id").count().orderBy("trip_id").collect()
    assert [tuple(r) for r in counts] == [("V1_0", 301), ("V1_1", 3)]

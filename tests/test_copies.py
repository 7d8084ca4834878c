"""Merging of repeated pings, on records that are made up for the test."""

from __future__ import annotations

from fleetlens.operators.copies import merge_resent_pings

FORM = ("archive string, member string, pos int, ordem string, linha string, latitude string, longitude string, datahora string, "
        "datahoraservidor string, velocidade string, is_object boolean")


def test_copies_fill_each_other(spark):
    def record(pos, vehicle="B1", line="483", lat="-22,9", device="1000", server="2000", speed="10", whole=True):
        return ("a.zip", "m.json", pos, vehicle, line, lat, "-43,2", device, server, speed, whole)

    rows = [
        record(0, server="3000", speed="50"), record(1, line=None, lat="0", speed=None), record(2, server=None, speed="999"),  # one ping
        record(3, device="5000", speed="130"), record(4, device="5000", speed="x"),  # the unreadable speed is the only valid one
        record(5, device="6000", speed="130"), record(6, device="6000", speed="140"),  # no valid speed
        record(7, vehicle=" "), record(8, vehicle=""), record(9, device="0"), record(10, device="0"), record(11, device=None),  # of their own
        record(12, device="7000", whole=False), record(13, device="8000", server="0"),
    ]
    allowlist = spark.createDataFrame([("483",), ("",)], "line_id string")
    found = {r.pos: (r.line_id, r.lat, r.speed_kmh, r.n_copies) for r in merge_resent_pings(spark.createDataFrame(rows, FORM), allowlist).collect()}
    alone = ("483", -22.9, 10, 1)
    assert found == {1: ("483", -22.9, 50, 3), 3: ("483", -22.9, 0, 2), **dict.fromkeys((7, 8, 9, 10, 11), alone)}

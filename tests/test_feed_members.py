"""A member is readable only if its whole text is one JSON array."""

from __future__ import annotations

from fleetlens.sources import feed


def test_text_after_the_first_value_makes_a_member_invalid(spark):
    bodies = {"a.json": '[{"a": 1}] ', "b.json": '[{"a": 1}][{"a": 2}]', "c.json": "502 Bad Gateway", "d.json": '{"a": 1}', "e.json": " ", "f.json": "[1",
              "g.json": '[{"a":1}]]', "h.json": '[{"a":1}]] garbage', "i.json": '[{"linha": "1", "linha": "2"}, 7]', "j.json": "[NaN]", "k.json": "[" * 100_000}
    members = spark.createDataFrame([("z", m, b) for m, b in bodies.items()], "archive string, member string, body string")
    raw = spark.createDataFrame([], "archive string, member string")
    got = {r.member[0]: r.status for r in feed.member_audit(members, raw).collect()}
    assert got == {"a": feed.STATUS_OK, "b": feed.STATUS_INVALID, "c": feed.STATUS_INVALID, "d": feed.STATUS_NOT_ARRAY,
                   "e": feed.STATUS_EMPTY, "f": feed.STATUS_INVALID, "g": feed.STATUS_INVALID, "h": feed.STATUS_INVALID, "i": feed.STATUS_OK,
                   "j": feed.STATUS_INVALID, "k": feed.STATUS_INVALID}
    assert [(r.member, r.pos, r.linha, r.is_object) for r in feed.body_records(members).orderBy("member", "pos").collect()] == [
        ("a.json", 0, None, True), ("i.json", 0, "2", True), ("i.json", 1, None, False)]


def test_fields_are_read_as_text(spark):
    body = '[{"ordem": 12, "linha": 1.50, "latitude": "-22,9", "longitude": null, "datahora": true, "velocidade": [1]}]'
    members = spark.createDataFrame([("z", "m.json", body), ("z", "._m.json", body)], "archive string, member string, body string")
    rows = feed.body_records(members).collect()
    assert [tuple(r)[3:] for r in rows] == [("12", "1.50", "-22,9", None, "true", None, '["1"]', True)]

"""Explicit schemas of the input tables and of the typed tables the jobs write.

Inputs are never inferred: every feed field is text, exactly as received.
"""

from __future__ import annotations

from pyspark.sql import types as T

GPS_RAW = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("ordem", T.StringType()),
    T.StructField("linha", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("datahora", T.StringType()),
    T.StructField("datahoraservidor", T.StringType()),
    T.StructField("velocidade", T.StringType()),
])

GPS_MEMBERS = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("body", T.StringType()),
])

QUERY_RECORDS = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("ordem", T.StringType()),
    T.StructField("linha", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("datahora", T.StringType()),
])

ANSWER_RECORDS = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("datahora", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])

LINE_ALLOWLIST = T.StructType([T.StructField("line_id", T.StringType(), False)])

# Feed record fields, in the order of the raw table.
FEED_FIELDS = ["ordem", "linha", "latitude", "longitude", "datahora", "datahoraservidor", "velocidade"]

PINGS_DDL = (
    "archive string, member string, pos int, vehicle_id string, line_id string, "
    "lat double, lon double, ts timestamp, device_ts timestamp, speed_kmh int"
)
PING_COLUMNS = ["archive", "member", "pos", "vehicle_id", "line_id", "lat", "lon", "ts", "device_ts", "speed_kmh"]
PING_KEY = ["archive", "member", "pos"]

ROUTES_DDL = "line_id string, direction int, seq int, lat double, lon double, dist_m double"
TERMINALS_DDL = "line_id string, direction int, seq int, lat double, lon double, radius_m double"
PROFILE_DDL = (
    "line_id string, direction int, segment int, hour int, "
    "p25 double, p50 double, p75 double, p85 double, n bigint"
)

TABLE_SCHEMAS = {
    "gps_raw": GPS_RAW,
    "gps_members": GPS_MEMBERS,
    "query_records": QUERY_RECORDS,
    "answer_records": ANSWER_RECORDS,
    "line_allowlist": LINE_ALLOWLIST,
}

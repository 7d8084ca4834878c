"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is one complete query over the input tables registered as
views under their names (``gps_raw``, ``gps_members``, ``line_allowlist``,
``query_records``, ``answer_records``).  The tests run them with DuckDB on
small tables and compare the rows with the Spark jobs of the same name.
They restate the rules independently of the Spark code: typing, validity
reasons, cleaning, trips, stops, as-of lookups and the load reports.
"""

from __future__ import annotations

from fleetlens.functions.text import WHITESPACE_CHARS

# Characters removed around every text field, as a DuckDB string expression.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS) + ")"
# ASCII white space of an empty member: tab, line feed, vertical tab, form feed, carriage return, space.
_ASCII_WS = "(chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32))"
_DEC = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
_WHOLE = r"[+-]?[0-9]+"
_LONG_MIN = "(-9223372036854775807 - 1)"
_LONG_MAX = "9223372036854775807"


def _whole(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '{_WHOLE}') THEN coalesce(try_cast({t} AS BIGINT), "
            f"CASE WHEN starts_with({t}, '-') THEN {_LONG_MIN} ELSE {_LONG_MAX} END) END")


def _decimal(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{_DEC}') THEN try_cast({t} AS DOUBLE) END"


def _skipped(member: str) -> str:
    base = f"regexp_extract({member}, '[^/]*$')"
    return (f"(NOT suffix({member}, '.json') OR contains({member}, '__MACOSX') OR starts_with({base}, 'treino-') "
            f"OR starts_with({base}, 'teste-') OR starts_with({base}, 'resposta-') OR starts_with({base}, '._'))")


# Typed records of a relation named ``records`` (feed fields as text plus is_object).
_TYPED = f"""
stripped AS (
  SELECT archive, member, pos, is_object,
         trim(ordem, {_WS}) AS t_o, trim(linha, {_WS}) AS t_l,
         replace(trim(latitude, {_WS}), ',', '.') AS t_lat, replace(trim(longitude, {_WS}), ',', '.') AS t_lon,
         trim(datahora, {_WS}) AS t_dh, trim(datahoraservidor, {_WS}) AS t_dhs, trim(velocidade, {_WS}) AS t_v
  FROM records),
wholes AS (
  SELECT *, {_whole('t_dhs')} AS w_dhs, {_whole('t_dh')} AS w_dh, {_whole('t_v')} AS w_v FROM stripped),
typed AS (
  SELECT archive, member, CAST(pos AS INTEGER) AS pos,
         coalesce(t_o, '') AS vehicle_id, coalesce(t_l, '') AS line_id,
         {_decimal('t_lat')} AS lat, {_decimal('t_lon')} AS lon,
         CASE WHEN w_dhs >= 1 AND w_dhs <= 253402300799999 THEN epoch_ms(w_dhs) END AS ts,
         CASE WHEN w_dh >= -62135596800000 AND w_dh <= 253402300799999 THEN epoch_ms(w_dh) END AS device_ts,
         CAST(CASE WHEN w_v IS NULL THEN 0 ELSE least(greatest(w_v, -2147483648), 2147483647) END AS INTEGER) AS speed_kmh,
         is_object
  FROM wholes),
judged AS (
  SELECT t.*,
         CASE WHEN t.lat IS NULL OR t.lon IS NULL OR t.ts IS NULL OR NOT t.is_object THEN 'parse_error'
              WHEN NOT (t.lat BETWEEN -23.5 AND -22.5 AND t.lon BETWEEN -43.9 AND -43.0)
                   OR isnan(t.lat) OR isnan(t.lon) THEN 'fora_bbox'
              WHEN t.line_id NOT IN (SELECT line_id FROM line_allowlist) THEN 'linha_nao_alvo'
              WHEN NOT (t.speed_kmh BETWEEN 0 AND 120) THEN 'velocidade_invalida'
         END AS reason
  FROM typed t)"""

# Records of gps_raw alone (every row, skipped members included).
_RAW_RECORDS = """
records AS (
  SELECT archive, member, pos, ordem, linha, latitude, longitude, datahora, datahoraservidor, velocidade,
         TRUE AS is_object
  FROM gps_raw)"""

# Member statuses, and records of readable members (flattened rows plus body elements).
_MEMBERS = f"""
flat_counts AS (SELECT archive, member, count(*) AS n_flat FROM gps_raw GROUP BY archive, member),
audit AS (
  SELECT m.archive, m.member, m.body, coalesce(f.n_flat, 0) AS n_flat,
         CASE WHEN {_skipped('m.member')} THEN 'skipped'
              WHEN m.body IS NULL THEN 'ok'
              WHEN trim(m.body, {_ASCII_WS}) = '' THEN 'vazio'
              WHEN NOT json_valid(m.body) THEN 'json_invalido'
              WHEN json_type(m.body::JSON) <> 'ARRAY' THEN 'formato_inesperado'
              ELSE 'ok' END AS status
  FROM gps_members m LEFT JOIN flat_counts f ON m.archive = f.archive AND m.member = f.member),
body_elems AS (
  SELECT a.archive, a.member, CAST(r.i AS INTEGER) AS pos,
         json_extract(a.body::JSON, '$[' || r.i || ']') AS e
  FROM audit a,
       range(CASE WHEN a.status = 'ok' AND a.body IS NOT NULL THEN CAST(json_array_length(a.body) AS BIGINT)
                  ELSE 0 END) r(i)),
records AS (
  SELECT archive, member, pos, ordem, linha, latitude, longitude, datahora, datahoraservidor, velocidade,
         TRUE AS is_object
  FROM gps_raw WHERE NOT {_skipped('member')}
  UNION ALL
  SELECT archive, member, pos,
         json_extract_string(e, '$.ordem'), json_extract_string(e, '$.linha'),
         json_extract_string(e, '$.latitude'), json_extract_string(e, '$.longitude'),
         json_extract_string(e, '$.datahora'), json_extract_string(e, '$.datahoraservidor'),
         json_extract_string(e, '$.velocidade'),
         json_type(e) = 'OBJECT'
  FROM body_elems)"""

_PING_COLS = "archive, member, pos, vehicle_id, line_id, lat, lon, ts, device_ts, speed_kmh"

_PINGS = _MEMBERS + "," + _TYPED + f""",
pings AS (SELECT {_PING_COLS} FROM judged WHERE reason IS NULL)"""

_CLEAN = _PINGS + f""",
clean AS (
  SELECT {_PING_COLS} FROM pings
  WHERE hour(ts - INTERVAL 3 HOUR) BETWEEN 8 AND 23 AND speed_kmh <= 120
    AND lat BETWEEN -23.5 AND -22.5 AND lon BETWEEN -43.9 AND -43.0 AND NOT isnan(lat) AND NOT isnan(lon))"""

_TRIPS = _CLEAN + """,
trip_gaps AS (
  SELECT *, floor(epoch_us(ts) / 1000000) - lag(floor(epoch_us(ts) / 1000000))
              OVER (PARTITION BY line_id, vehicle_id ORDER BY ts, archive, member, pos) AS gap
  FROM clean WHERE vehicle_id <> ''),
trips AS (
  SELECT *, CAST(sum(CASE WHEN gap > 300 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY line_id, vehicle_id ORDER BY ts, archive, member, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS trip_no
  FROM trip_gaps),
trips_id AS (SELECT *, vehicle_id || '_' || CAST(trip_no AS VARCHAR) AS trip_id FROM trips)"""

_DIRECTIONS = _TRIPS + """,
trip_ends AS (
  SELECT line_id, trip_id, count(*) AS n_pings,
         arg_max(lat, (ts, archive, member, pos)) - arg_min(lat, (ts, archive, member, pos)) AS dlat,
         arg_max(lon, (ts, archive, member, pos)) - arg_min(lon, (ts, archive, member, pos)) AS dlon
  FROM trips_id GROUP BY line_id, trip_id),
line_axes AS (
  SELECT line_id, median(abs(dlat)) AS mabs_lat, median(abs(dlon)) AS mabs_lon,
         median(dlat) AS med_lat, median(dlon) AS med_lon
  FROM trip_ends GROUP BY line_id),
directions AS (
  SELECT t.line_id, t.trip_id, t.n_pings, t.dlat, t.dlon,
         CASE WHEN (CASE WHEN a.mabs_lat >= a.mabs_lon THEN t.dlat ELSE t.dlon END)
                   * (CASE WHEN (CASE WHEN a.mabs_lat >= a.mabs_lon THEN a.med_lat ELSE a.med_lon END) >= 0
                           THEN 1 ELSE -1 END) >= 0 THEN 1 ELSE 2 END AS direction
  FROM trip_ends t JOIN line_axes a USING (line_id))"""

_STOPS = _CLEAN + """,
zero AS (
  SELECT *, floor(epoch_us(ts) / 1000000) - lag(floor(epoch_us(ts) / 1000000))
              OVER (PARTITION BY line_id, vehicle_id ORDER BY ts, archive, member, pos) AS gap
  FROM clean WHERE speed_kmh = 0 AND vehicle_id <> ''),
episodes AS (
  SELECT *, CAST(sum(CASE WHEN gap > 300 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY line_id, vehicle_id ORDER BY ts, archive, member, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no
  FROM zero),
stops AS (
  SELECT *, (max(epoch_us(ts)) OVER w - min(epoch_us(ts)) OVER w) / 1e6 AS duration_s
  FROM episodes WINDOW w AS (PARTITION BY line_id, vehicle_id, episode_no)
  QUALIFY (max(epoch_us(ts)) OVER w - min(epoch_us(ts)) OVER w) / 1e6 >= 600)"""

_QUERIES = f"""
files AS (
  SELECT archive || '/' || member AS batch_id, bool_or(datahora IS NOT NULL) AS has_target
  FROM query_records GROUP BY 1),
queries AS (
  SELECT q.archive || '/' || q.member AS batch_id, q.id,
         CASE WHEN f.has_target THEN 'T2' ELSE 'T1' END AS task,
         strptime(regexp_replace(regexp_replace(regexp_extract(q.member, '[^/]*$'), '\\.json$', ''),
                                 '^(treino-|teste-|resposta-)', ''), '%Y-%m-%d_%H') + INTERVAL 3 HOUR AS query_ts,
         trim(q.ordem, {_WS}) AS vehicle_id, trim(q.linha, {_WS}) AS line_id,
         {_decimal(f"replace(trim(q.latitude, {_WS}), ',', '.')")} AS lat,
         {_decimal(f"replace(trim(q.longitude, {_WS}), ',', '.')")} AS lon,
         CASE WHEN {_whole(f"trim(q.datahora, {_WS})")} BETWEEN -62135596800000 AND 253402300799999
              THEN epoch_ms({_whole(f"trim(q.datahora, {_WS})")}) END AS target_ts
  FROM query_records q JOIN files f ON q.archive || '/' || q.member = f.batch_id)"""


NORMALIZED_PINGS = "WITH" + _RAW_RECORDS + "," + _TYPED + f"\nSELECT {_PING_COLS} FROM typed"

DISCARD_REASONS = "WITH" + _RAW_RECORDS + "," + _TYPED + "\nSELECT archive, member, pos, reason FROM judged"

MEMBER_STATUS = "WITH" + _MEMBERS + """
SELECT archive, member, status,
       CAST(CASE WHEN status <> 'ok' THEN 0 WHEN body IS NULL THEN n_flat
                 ELSE json_array_length(body) END AS BIGINT) AS n_records,
       CAST(coalesce(e.n_non_object, 0) AS BIGINT) AS n_non_object
FROM audit a LEFT JOIN (
  SELECT archive, member, count(*) FILTER (WHERE json_type(e) <> 'OBJECT') AS n_non_object
  FROM body_elems GROUP BY archive, member) e USING (archive, member)"""

LOADED_PINGS = "WITH" + _PINGS + f"\nSELECT {_PING_COLS} FROM pings"

DISCARD_COUNTS = "WITH" + _MEMBERS + "," + _TYPED + """
SELECT archive, coalesce(reason, 'inserted') AS outcome, count(*) AS n FROM judged GROUP BY 1, 2
UNION ALL
SELECT archive, status AS outcome, count(*) AS n FROM audit
WHERE status IN ('vazio', 'json_invalido', 'formato_inesperado') GROUP BY 1, 2"""

ROWS_PER_ARCHIVE = "WITH" + _PINGS + """
SELECT archive, count(*) AS n FROM pings GROUP BY archive
UNION ALL
SELECT NULL AS archive, count(*) AS n FROM pings"""

ARCHIVE_LOAD_RUNS = "WITH" + _PINGS + """,
archives AS (SELECT DISTINCT archive FROM (SELECT archive FROM gps_members UNION ALL SELECT archive FROM gps_raw)),
ranked AS (SELECT archive, row_number() OVER (ORDER BY archive) AS rk, count(*) OVER () AS n FROM archives),
first_half AS (SELECT archive FROM ranked WHERE rk <= greatest(floor(n / 2), 1)),
per_archive AS (SELECT archive, count(*) AS c FROM pings GROUP BY archive)
SELECT f.archive, 1 AS run, CAST(coalesce(p.c, 0) AS BIGINT) AS n_appended
FROM first_half f LEFT JOIN per_archive p USING (archive)
UNION ALL
SELECT a.archive, 2 AS run,
       CAST(CASE WHEN a.archive IN (SELECT archive FROM first_half) THEN 0 ELSE coalesce(p.c, 0) END AS BIGINT)
FROM archives a LEFT JOIN per_archive p USING (archive)
UNION ALL
SELECT archive, 3 AS run, CAST(0 AS BIGINT) FROM archives"""

STREAMED_PINGS = "WITH" + _RAW_RECORDS.replace(
    "FROM gps_raw)", f"FROM gps_raw WHERE NOT {_skipped('member')})") + "," + _TYPED + f"""
SELECT {_PING_COLS} FROM judged WHERE reason IS NULL"""

NEWEST_ACCEPTED_PING = "WITH" + _RAW_RECORDS.replace(
    "FROM gps_raw)", f"FROM gps_raw WHERE NOT {_skipped('member')})") + "," + _TYPED + """,
acc AS (SELECT * FROM judged WHERE reason IS NULL)
SELECT vehicle_id, line_id, ts, lat, lon, speed_kmh, count(*) OVER (PARTITION BY vehicle_id, line_id) AS n_pings
FROM acc
QUALIFY row_number() OVER (PARTITION BY vehicle_id, line_id
                           ORDER BY ts DESC, lat, lon, archive, member, pos) = 1"""

CLEAN_PINGS = "WITH" + _CLEAN + f"\nSELECT {_PING_COLS} FROM clean"

RETENTION = "WITH" + _CLEAN + """
SELECT n_raw, n_clean, n_raw - n_clean AS n_dropped,
       CASE WHEN n_raw > 0 THEN 100.0 * n_clean / n_raw END AS pct_kept,
       CASE WHEN n_raw > 0 THEN 100.0 * (n_raw - n_clean) / n_raw END AS pct_dropped
FROM (SELECT (SELECT count(*) FROM pings) AS n_raw, (SELECT count(*) FROM clean) AS n_clean)"""

QUALITY_SUMMARY = "WITH" + _PINGS + """,
lags AS (SELECT *, (epoch_us(ts) - epoch_us(device_ts)) / 1e6 AS lag FROM pings)
SELECT count(*) AS n_total,
       count(*) FILTER (WHERE speed_kmh = 0) AS n_stopped,
       count(*) FILTER (WHERE speed_kmh > 120) AS n_over_speed,
       count(*) FILTER (WHERE hour(ts - INTERVAL 3 HOUR) NOT BETWEEN 8 AND 23) AS n_out_of_hours,
       count(*) FILTER (WHERE device_ts IS NULL) AS n_no_device_ts,
       round(avg(lag) FILTER (WHERE device_ts IS NOT NULL AND lag BETWEEN 0 AND 3600), 1) AS mean_lag_s
FROM lags"""

LINE_COVERAGE = "WITH" + _CLEAN + f""",
observed AS (SELECT DISTINCT line_id FROM clean),
seen AS (SELECT DISTINCT trim(linha, {_WS}) AS line_id FROM gps_raw
         WHERE linha IS NOT NULL AND trim(linha, {_WS}) <> '')
SELECT line_id,
       CASE WHEN line_id IN (SELECT line_id FROM line_allowlist) AND line_id IN (SELECT line_id FROM observed)
            THEN 'with_data'
            WHEN line_id IN (SELECT line_id FROM line_allowlist) THEN 'no_data'
            ELSE 'not_allowed' END AS status
FROM (SELECT line_id FROM line_allowlist UNION SELECT line_id FROM seen)"""

LINE_SUPPORT = "WITH" + _CLEAN + "\nSELECT line_id, count(*) AS n FROM clean GROUP BY line_id HAVING count(*) >= 500"

TYPED_QUERIES = "WITH" + _QUERIES + "\nSELECT * FROM queries"

TRUTH_ROWS = f"""WITH
qfiles AS (
  SELECT DISTINCT archive, regexp_extract(member, '^(.*/)?[^/]*$', 1) AS folder,
         regexp_replace(regexp_replace(regexp_extract(member, '[^/]*$'), '\\.json$', ''), '^(treino-|teste-)', '') AS stem,
         archive || '/' || member AS batch_id
  FROM query_records
  WHERE starts_with(regexp_extract(member, '[^/]*$'), 'treino-') OR starts_with(regexp_extract(member, '[^/]*$'), 'teste-'))
SELECT f.batch_id, a.id, {_whole(f"trim(a.datahora, {_WS})")} AS true_ms,
       {_decimal(f"replace(trim(a.latitude, {_WS}), ',', '.')")} AS true_lat,
       {_decimal(f"replace(trim(a.longitude, {_WS}), ',', '.')")} AS true_lon
FROM answer_records a
JOIN qfiles f ON a.archive = f.archive AND regexp_extract(a.member, '^(.*/)?[^/]*$', 1) = f.folder
 AND regexp_replace(regexp_replace(regexp_extract(a.member, '[^/]*$'), '\\.json$', ''), '^resposta-', '') = f.stem
WHERE starts_with(regexp_extract(a.member, '[^/]*$'), 'resposta-')"""

TRIPS = "WITH" + _TRIPS + "\nSELECT archive, member, pos, line_id, vehicle_id, ts, trip_no, trip_id FROM trips_id"

TRIP_DIRECTIONS = "WITH" + _DIRECTIONS + "\nSELECT * FROM directions"

TRIP_SUMMARY = "WITH" + _DIRECTIONS + """
SELECT t.line_id, t.trip_id, any_value(t.vehicle_id) AS vehicle_id, d.direction,
       min(t.ts) AS start_ts, max(t.ts) AS end_ts,
       (epoch_us(max(t.ts)) - epoch_us(min(t.ts))) / 1e6 AS duration_s, count(*) AS n_pings
FROM trips_id t LEFT JOIN directions d ON t.line_id = d.line_id AND t.trip_id = d.trip_id
GROUP BY t.line_id, t.trip_id, d.direction"""

LONG_STOPS = "WITH" + _STOPS + """
SELECT archive, member, pos, line_id, vehicle_id, lat, lon, ts, episode_no, duration_s FROM stops"""

STOP_EPISODES = "WITH" + _STOPS + """
SELECT line_id, vehicle_id, episode_no, min(ts) AS start_ts, max(ts) AS end_ts, any_value(duration_s) AS duration_s,
       count(*) AS n_pings, avg(lat) AS lat, avg(lon) AS lon
FROM stops GROUP BY line_id, vehicle_id, episode_no"""

FLEET_SNAPSHOT_AT_NOON = "WITH" + _PINGS + """
SELECT vehicle_id, line_id, ts, lat, lon, speed_kmh FROM pings
WHERE ts > TIMESTAMP '2031-03-06 15:00:00' - INTERVAL 4 HOUR AND ts < TIMESTAMP '2031-03-06 15:00:00'
QUALIFY row_number() OVER (PARTITION BY vehicle_id, line_id ORDER BY ts DESC, lat, lon, archive, member, pos) = 1"""

LAST_PING_BEFORE_QUERY = "WITH" + _PINGS + "," + _QUERIES + """,
probes AS (SELECT DISTINCT vehicle_id, line_id, query_ts FROM queries
           WHERE vehicle_id IS NOT NULL AND line_id IS NOT NULL),
best AS (
  SELECT p.vehicle_id, p.line_id, p.query_ts, g.ts AS last_ts, g.lat AS last_lat, g.lon AS last_lon
  FROM probes p JOIN pings g ON g.vehicle_id = p.vehicle_id AND g.line_id = p.line_id
   AND g.ts > p.query_ts - INTERVAL 4 HOUR AND g.ts < p.query_ts
  QUALIFY row_number() OVER (PARTITION BY p.vehicle_id, p.line_id, p.query_ts
                             ORDER BY g.ts DESC, g.lat, g.lon, g.archive, g.member, g.pos) = 1)
SELECT q.batch_id, q.id, q.vehicle_id, q.line_id, q.query_ts, b.last_ts, b.last_lat, b.last_lon
FROM queries q LEFT JOIN best b ON q.vehicle_id = b.vehicle_id AND q.line_id = b.line_id AND q.query_ts = b.query_ts"""

RECENT_LINE_SPEED = "WITH" + _CLEAN + "," + _QUERIES + """,
probes AS (SELECT DISTINCT line_id, query_ts FROM queries WHERE line_id IS NOT NULL)
SELECT p.line_id, p.query_ts, count(c.ts) AS n_recent, avg(c.speed_kmh) AS mean_speed_kmh
FROM probes p LEFT JOIN clean c ON c.line_id = p.line_id AND c.ts >= p.query_ts - INTERVAL 2 HOUR
 AND c.ts <= p.query_ts AND c.speed_kmh BETWEEN 1 AND 120
GROUP BY p.line_id, p.query_ts"""

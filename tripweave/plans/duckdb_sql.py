"""DuckDB SQL stating what the table-folder jobs return, for checking them.

Each constant is one SELECT over the tables registered as views under their
names (trips, raw_trips, landing_files, weekly_requests), with the same default
parameters as the jobs in ``tripweave.plans.jobs``. They share SQL fragments for
point and time parsing that follow the same rules as the Spark expressions.
"""

from __future__ import annotations

# Same number and point rules as tripweave.functions.points.
_NUM = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_POINT = rf"^\s*(?i:POINT)\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"

REGION = "Velmora"
DATASOURCE = "metro_hop"
LAT_LO, LAT_HI, LONG_LO, LONG_HI = 47.30, 47.45, 8.45, 8.60


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"


def _coord(c: str, group: int) -> str:
    return f"CAST(NULLIF(regexp_extract({c}, '{_POINT}', {group}), '') AS DOUBLE)"


def _point_status(c: str) -> str:
    return (
        f"CASE WHEN {_blank(c)} THEN 'missing' "
        f"WHEN regexp_matches({c}, '{_POINT}') THEN 'ok' ELSE 'malformed' END"
    )


def _time(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime(regexp_replace({t}, '^([0-9]{{2}})-([0-9]{{2}})-([0-9]{{2}}) ', '\\1-\\2-20\\3 '), '%d-%m-%Y %H:%M') "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
    )


def _time_status(c: str) -> str:
    return (
        f"CASE WHEN {_blank(c)} THEN 'missing' WHEN ({_time(c)}) IS NOT NULL THEN 'ok' ELSE 'malformed' END"
    )


def malformed_reason_sql() -> str:
    parts = [
        f"CASE WHEN {_point_status('origin_coord')} = 'malformed' THEN 'origin_coord' END",
        f"CASE WHEN {_point_status('destination_coord')} = 'malformed' THEN 'destination_coord' END",
        f"CASE WHEN {_time_status('datetime')} = 'malformed' THEN 'datetime' END",
    ]
    return f"NULLIF(concat_ws(',', {', '.join(parts)}), '')"


NORMALIZED_SELECT = f"""NULLIF(region, '') AS region,
    {_coord('origin_coord', 2)} AS origin_lat, {_coord('origin_coord', 1)} AS origin_long,
    {_coord('destination_coord', 2)} AS destination_lat, {_coord('destination_coord', 1)} AS destination_long,
    {_time('datetime')} AS datetime, NULLIF(datasource, '') AS datasource"""

_IN_BOX = (
    f"origin_lat BETWEEN {LAT_LO} AND {LAT_HI} AND destination_lat BETWEEN {LAT_LO} AND {LAT_HI} "
    f"AND origin_long BETWEEN {LONG_LO} AND {LONG_HI} AND destination_long BETWEEN {LONG_LO} AND {LONG_HI}"
)
_IN_REGION = f"region = '{REGION}'"


def week_sql(d: str) -> str:
    return f"({d} - CAST(dayofweek({d}) AS INTEGER))"


def _weekly(where: str, keys: str = "", order: bool = True) -> str:
    k = f"{keys}, " if keys else ""
    return f"""WITH sel AS (SELECT * FROM trips WHERE {where}),
daily AS (SELECT {k}CAST(datetime AS DATE) AS d, count(datetime) AS n FROM sel GROUP BY ALL),
weekly AS (SELECT {k}{week_sql('d')} AS w, round(avg(n), 2) AS a FROM daily GROUP BY ALL)
SELECT {k}strftime(w, '%Y/%m/%d') AS start_of_week, a AS average_trips FROM weekly
{'ORDER BY w DESC NULLS LAST' if order else ''}"""


def _json(weekly_sql: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""WITH wk AS ({weekly_sql})
SELECT {k}'{{' || COALESCE(string_agg('"' || COALESCE(start_of_week, 'null') || '":' || CAST(average_trips AS VARCHAR), ','
    ORDER BY start_of_week DESC NULLS LAST), '') || '}}' AS weekly FROM wk {'GROUP BY ' + keys if keys else ''}"""


PARSE_POINT_TEXT = f"""SELECT point, {_coord('point', 1)} AS long, {_coord('point', 2)} AS lat,
    regexp_matches(point, '{_POINT}') AS valid
FROM (SELECT DISTINCT origin_coord AS point FROM raw_trips WHERE origin_coord IS NOT NULL)"""

SPLIT_COORDINATES = f"""SELECT DISTINCT file_name, line_no,
    {_coord('origin_coord', 2)} AS origin_lat, {_coord('origin_coord', 1)} AS origin_long,
    {_coord('destination_coord', 2)} AS destination_lat, {_coord('destination_coord', 1)} AS destination_long
FROM raw_trips"""

PARSE_TRIP_DATETIME = f"""SELECT text, {_time('text')} AS parsed, {_time_status('text')} <> 'malformed' AS ok
FROM (SELECT DISTINCT datetime AS text FROM raw_trips WHERE datetime IS NOT NULL)"""

TRIP_CALENDAR_FIELDS = f"""SELECT datetime, d AS trip_date, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
    {week_sql('d')} AS week_start, strftime(d, '%Y/%m/%d') AS date_label, strftime({week_sql('d')}, '%Y/%m/%d') AS week_label
FROM (SELECT DISTINCT datetime, CAST(datetime AS DATE) AS d FROM trips WHERE datetime IS NOT NULL)"""

FILTER_REGION = f"SELECT * FROM trips WHERE {_IN_REGION}"
FILTER_DATASOURCE = f"SELECT * FROM trips WHERE datasource = '{DATASOURCE}'"
FILTER_BBOX = f"SELECT * FROM trips WHERE {_IN_BOX}"
FILTER_REGION_BBOX = f"SELECT * FROM trips WHERE {_IN_REGION} AND {_IN_BOX}"

DAILY_TRIP_COUNTS = f"""SELECT d AS date, {week_sql('d')} AS start_of_week, count(*) AS trips
FROM (SELECT CAST(datetime AS DATE) AS d FROM trips WHERE datetime IS NOT NULL) GROUP BY d"""

DAILY_TRIP_COUNTS_BY_REGION = """SELECT region, CAST(datetime AS DATE) AS date, count(*) AS trips
FROM trips WHERE datetime IS NOT NULL GROUP BY ALL"""

REGION_ACTIVITY_SUMMARY = f"""SELECT region, count(*) AS trips, count(DISTINCT CAST(datetime AS DATE)) AS active_days,
    count(DISTINCT {week_sql('CAST(datetime AS DATE)')}) AS active_weeks, min(datetime) AS first_trip,
    max(datetime) AS last_trip, count(DISTINCT datasource) AS sources
FROM trips GROUP BY region"""

NORMALIZE_TRIPS = f"SELECT {NORMALIZED_SELECT} FROM raw_trips"


ROUTE_LANDING_FILES = """WITH firsts AS (
    SELECT file_name, target, row_number() OVER (PARTITION BY file_name ORDER BY event_time, event_id) AS rn
    FROM landing_files),
rows AS (SELECT file_name, count(*) AS n FROM raw_trips GROUP BY file_name)
SELECT f.file_name, f.target, COALESCE(r.n, 0) AS rows_loaded
FROM firsts f LEFT JOIN rows r ON f.file_name = r.file_name WHERE f.rn = 1"""

RAW_TRIP_VALIDATION = f"""SELECT DISTINCT file_name, line_no,
    CASE WHEN region IS NULL OR region = '' THEN 'missing' ELSE 'ok' END AS region_status,
    {_point_status('origin_coord')} AS origin_status, {_point_status('destination_coord')} AS destination_status,
    {_time_status('datetime')} AS datetime_status
FROM raw_trips"""

RAW_TRIP_QUARANTINE = f"""SELECT DISTINCT * FROM (
    SELECT file_name, line_no, region, origin_coord, destination_coord, datetime, datasource, {malformed_reason_sql()} AS reason
    FROM raw_trips) WHERE reason IS NOT NULL"""

LANDING_FILE_REPORT = f"""SELECT file_name, count(*) AS rows,
    count(*) FILTER (WHERE ({malformed_reason_sql()}) IS NOT NULL) AS malformed_rows,
    count(DISTINCT region) AS regions, min({_time('datetime')}) AS earliest_trip, max({_time('datetime')}) AS latest_trip
FROM raw_trips GROUP BY file_name"""


ALL_TRIPS = "SELECT * FROM trips"
APPENDED_TWICE = "SELECT * FROM trips UNION ALL SELECT * FROM trips"

DUPLICATE_TRIP_ROWS = """SELECT region, origin_lat, origin_long, destination_lat, destination_long, datetime, datasource,
    count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) >= 2"""

DEDUPE_TRIPS = "SELECT DISTINCT * FROM trips"

REGION_SPELLING_VARIANTS = """WITH v AS (
    SELECT lower(regexp_replace(nfc_normalize(region), '^\\s+|\\s+$', '', 'g')) AS canonical, region, count(*) AS trips
    FROM trips WHERE region IS NOT NULL GROUP BY region)
SELECT canonical, region, trips FROM v
WHERE canonical IN (SELECT canonical FROM v GROUP BY canonical HAVING count(*) >= 2)"""

TRIP_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS total_rows FROM trips"
    for c in ("region", "origin_lat", "origin_long", "destination_lat", "destination_long", "datetime", "datasource")
)

LANDING_REDELIVERIES = """SELECT file_name, count(*) AS notifications,
    timezone('UTC', min(event_time)) AS first_event_time, timezone('UTC', max(event_time)) AS last_event_time
FROM landing_files GROUP BY file_name HAVING count(*) >= 2"""

LANDING_RECONCILIATION = """WITH n AS (SELECT file_name, count(*) AS notifications, max(size_bytes) AS size_bytes
           FROM landing_files GROUP BY file_name),
r AS (SELECT file_name, count(*) AS rows FROM raw_trips GROUP BY file_name)
SELECT COALESCE(n.file_name, r.file_name) AS file_name, COALESCE(n.notifications, 0) AS notifications,
    COALESCE(r.rows, 0) AS rows,
    CASE WHEN COALESCE(n.notifications, 0) > 0 AND COALESCE(r.rows, 0) > 0 THEN 'ok'
         WHEN COALESCE(n.notifications, 0) > 0 THEN 'no_rows' ELSE 'not_notified' END AS status,
    n.size_bytes
FROM n FULL OUTER JOIN r ON n.file_name = r.file_name"""

LATE_LANDING_ROWS = f"""WITH arrival AS (SELECT file_name, epoch(min(event_time)) AS a FROM landing_files GROUP BY file_name),
lines AS (SELECT DISTINCT file_name, line_no, {_time('datetime')} AS trip_time FROM raw_trips)
SELECT l.file_name, l.line_no, l.trip_time, CAST(floor((a.a - epoch(l.trip_time)) / 60) AS BIGINT) AS delay_minutes
FROM lines l JOIN arrival a ON l.file_name = a.file_name
WHERE l.trip_time IS NOT NULL AND a.a - epoch(l.trip_time) > 72 * 3600"""

REGION_BOUNDING_BOXES = """SELECT region, least(min(origin_lat), min(destination_lat)) AS min_lat,
    greatest(max(origin_lat), max(destination_lat)) AS max_lat,
    least(min(origin_long), min(destination_long)) AS min_long,
    greatest(max(origin_long), max(destination_long)) AS max_long, count(*) AS trips
FROM trips WHERE region IS NOT NULL GROUP BY region"""

DATASOURCE_ACTIVITY_SPAN = """SELECT datasource, count(*) AS trips, min(datetime) AS first_trip, max(datetime) AS last_trip,
    count(DISTINCT CAST(datetime AS DATE)) AS active_days, count(DISTINCT region) AS regions
FROM trips GROUP BY datasource"""

REGIONS_PER_DATASOURCE = """SELECT datasource, list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) AS regions,
    bool_or(region IS NULL) AS has_null_region
FROM trips WHERE datasource IS NOT NULL GROUP BY datasource"""

_TOP2 = "SELECT region FROM trips GROUP BY region ORDER BY count(*) DESC, region ASC NULLS LAST LIMIT 2"
_TOP2_SOURCES = f"""SELECT datasource, max(datetime) AS latest, count(*) AS trips
    FROM trips WHERE region IN ({_TOP2}) GROUP BY datasource"""

TOP_REGIONS_STALEST_SOURCE = f"""SELECT datasource FROM ({_TOP2_SOURCES})
ORDER BY latest ASC NULLS FIRST, datasource ASC NULLS LAST LIMIT 1"""

TOP_REGIONS_FRESHEST_SOURCE = f"""SELECT datasource FROM ({_TOP2_SOURCES})
ORDER BY latest DESC NULLS LAST, datasource ASC NULLS LAST LIMIT 1"""

REGIONS_FOR_DATASOURCE = f"SELECT DISTINCT region FROM trips WHERE datasource = '{DATASOURCE}'"

REGION_FREQUENCY = "SELECT region, count(*) AS frequency FROM trips GROUP BY region"

TOP_REGIONS = """SELECT region, count(*) AS frequency FROM trips GROUP BY region
ORDER BY frequency DESC, region ASC NULLS LAST LIMIT 2"""

DATASOURCE_LATEST = "SELECT datasource, max(datetime) AS latest FROM trips GROUP BY datasource"

FIRST_DATASOURCE_BY_LATEST = """SELECT datasource, max(datetime) AS latest FROM trips GROUP BY datasource
ORDER BY latest ASC NULLS FIRST, datasource ASC NULLS LAST LIMIT 1"""

DISTINCT_REGIONS = "SELECT DISTINCT region FROM trips"

JOIN_TOP_REGIONS = f"SELECT * FROM trips WHERE region IN ({_TOP2})"

DATASOURCE_LATEST_IN_TOP_REGIONS = f"""SELECT datasource, latest, trips,
    CAST(row_number() OVER (ORDER BY latest ASC NULLS FIRST, datasource ASC NULLS LAST) AS INTEGER) AS rank_stalest
FROM ({_TOP2_SOURCES})"""

DATASOURCE_LATEST_PER_REGION = """SELECT region, datasource, count(*) AS trips, max(datetime) AS latest
FROM trips GROUP BY region, datasource"""

_REQUEST_KINDS = """SELECT *,
    CAST((lat1 IS NOT NULL)::INT + (long1 IS NOT NULL)::INT + (lat2 IS NOT NULL)::INT + (long2 IS NOT NULL)::INT AS INTEGER) AS box_count,
    CASE WHEN (lat1 IS NOT NULL)::INT + (long1 IS NOT NULL)::INT + (lat2 IS NOT NULL)::INT + (long2 IS NOT NULL)::INT BETWEEN 1 AND 3 THEN 'partial_box'
         WHEN region IS NOT NULL AND lat1 IS NULL AND long1 IS NULL AND lat2 IS NULL AND long2 IS NULL THEN 'region'
         WHEN region IS NULL AND lat1 IS NOT NULL AND long1 IS NOT NULL AND lat2 IS NOT NULL AND long2 IS NOT NULL THEN 'box'
         WHEN region IS NOT NULL THEN 'region_box'
         ELSE 'no_filter' END AS kind
FROM weekly_requests"""

WEEKLY_REQUEST_VALIDATION = f"""SELECT request_id, kind, box_count, kind IN ('region', 'box', 'region_box') AS valid,
    (backend IS NULL OR backend = 'lite') AS uses_local
FROM ({_REQUEST_KINDS})"""

_REQUEST_MATCHES = f"""SELECT q.request_id, t.datetime
FROM ({_REQUEST_KINDS}) q JOIN trips t ON
    (q.kind IN ('region', 'region_box') AND t.region = q.region OR q.kind = 'box')
    AND (q.kind = 'region' OR (
        t.origin_lat BETWEEN least(q.lat1, q.lat2) AND greatest(q.lat1, q.lat2)
        AND t.destination_lat BETWEEN least(q.lat1, q.lat2) AND greatest(q.lat1, q.lat2)
        AND t.origin_long BETWEEN least(q.long1, q.long2) AND greatest(q.long1, q.long2)
        AND t.destination_long BETWEEN least(q.long1, q.long2) AND greatest(q.long1, q.long2)))
WHERE q.kind IN ('region', 'box', 'region_box')"""

_REQUEST_WEEKLY = f"""WITH m AS ({_REQUEST_MATCHES}),
daily AS (SELECT request_id, CAST(datetime AS DATE) AS d, count(datetime) AS n FROM m GROUP BY ALL),
weekly AS (SELECT request_id, {week_sql('d')} AS w, round(avg(n), 2) AS a FROM daily GROUP BY ALL)
SELECT request_id, strftime(w, '%Y/%m/%d') AS start_of_week, a AS average_trips FROM weekly"""

WEEKLY_REPORT_REQUESTS = _REQUEST_WEEKLY

REQUEST_TRIP_MATCHES = f"""WITH m AS ({_REQUEST_MATCHES})
SELECT q.request_id, count(m.request_id) AS matched, count(m.datetime) AS dated,
    count(DISTINCT CAST(m.datetime AS DATE)) AS active_days
FROM ({_REQUEST_KINDS}) q LEFT JOIN m ON q.request_id = m.request_id
WHERE q.kind IN ('region', 'box', 'region_box') GROUP BY q.request_id"""

WEEKLY_REQUEST_RESPONSES = f"""WITH j AS ({_json(_REQUEST_WEEKLY, 'request_id')})
SELECT q.request_id,
    CASE WHEN q.kind IN ('region', 'box', 'region_box') THEN 'ok' ELSE 'error' END AS status,
    CASE WHEN q.kind IN ('region', 'box', 'region_box') THEN COALESCE(j.weekly, '{{}}') END AS weekly,
    CASE q.kind WHEN 'no_filter' THEN 'no filter' WHEN 'partial_box' THEN 'partial box' END AS error
FROM ({_REQUEST_KINDS}) q LEFT JOIN j ON q.request_id = j.request_id"""

WEEKLY_AVG_REGION = _weekly(_IN_REGION)
WEEKLY_AVG_BBOX = _weekly(_IN_BOX)
WEEKLY_AVG_REGION_BBOX = _weekly(f"{_IN_REGION} AND {_IN_BOX}")
WEEKLY_JSON_MAP = _json(_weekly(_IN_REGION, order=False))
WEEKLY_AVG_ALL_REGIONS = _weekly("region IS NOT NULL", "region", order=False)
WEEKLY_AVG_BY_DATASOURCE = _weekly("datasource IS NOT NULL", "datasource", order=False)
WEEKLY_AVG_ALL_TRIPS = _weekly("true")

_CANONICAL = "lower(regexp_replace(nfc_normalize(region), '^\\s+|\\s+$', '', 'g'))"

WEEKLY_AVG_CANONICAL_REGION = f"""WITH sel AS (SELECT {_CANONICAL} AS canonical_region, datetime FROM trips WHERE region IS NOT NULL),
daily AS (SELECT canonical_region, CAST(datetime AS DATE) AS d, count(datetime) AS n FROM sel GROUP BY ALL),
weekly AS (SELECT canonical_region, {week_sql('d')} AS w, round(avg(n), 2) AS a FROM daily GROUP BY ALL)
SELECT canonical_region, strftime(w, '%Y/%m/%d') AS start_of_week, a AS average_trips FROM weekly"""

DATASOURCE_WEEKLY_SHARE = f"""WITH w AS (
    SELECT region, {week_sql('CAST(datetime AS DATE)')} AS wk, datasource, count(*) AS trips
    FROM trips WHERE region IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL)
SELECT region, strftime(wk, '%Y/%m/%d') AS start_of_week, datasource, trips,
    trips / sum(trips) OVER (PARTITION BY region, wk) AS share
FROM w"""

TOP_REGIONS_BY_WEEK = f"""WITH w AS (
    SELECT {week_sql('CAST(datetime AS DATE)')} AS wk, region, count(*) AS trips
    FROM trips WHERE datetime IS NOT NULL GROUP BY ALL),
r AS (SELECT wk, region, trips,
    CAST(row_number() OVER (PARTITION BY wk ORDER BY trips DESC, region ASC NULLS LAST) AS INTEGER) AS rank FROM w)
SELECT strftime(wk, '%Y/%m/%d') AS start_of_week, rank, region, trips FROM r WHERE rank <= 3"""

DATASOURCE_GAPS = """WITH days AS (SELECT DISTINCT datasource, CAST(datetime AS DATE) AS d FROM trips
                 WHERE datasource IS NOT NULL AND datetime IS NOT NULL),
paired AS (SELECT datasource, d, lead(d) OVER (PARTITION BY datasource ORDER BY d) AS nd FROM days)
SELECT datasource, CAST(d + 1 AS DATE) AS gap_start, CAST(nd - 1 AS DATE) AS gap_end,
    CAST(nd - d - 1 AS INTEGER) AS gap_days
FROM paired WHERE nd - d - 1 >= 1"""

WEEKLY_AVG_REGION_REVISIONS = f"""WITH arr AS (
    SELECT file_name, CAST(timezone('UTC', min(event_time)) AS DATE) AS as_of FROM landing_files GROUP BY file_name),
r AS (SELECT CAST({_time('datetime')} AS DATE) AS d, a.as_of
      FROM raw_trips t JOIN arr a ON t.file_name = a.file_name
      WHERE t.region = '{REGION}' AND ({_time('datetime')}) IS NOT NULL),
per_day AS (SELECT d, as_of, count(*) AS n FROM r GROUP BY ALL),
added AS (SELECT {week_sql('d')} AS wk, as_of, sum(n) AS trips_added FROM per_day GROUP BY ALL),
first_seen AS (SELECT d, min(as_of) AS as_of FROM per_day GROUP BY d),
activated AS (SELECT {week_sql('d')} AS wk, as_of, count(*) AS days_added FROM first_seen GROUP BY ALL),
ev AS (SELECT a.wk, a.as_of, a.trips_added, COALESCE(v.days_added, 0) AS days_added
       FROM added a LEFT JOIN activated v ON a.wk = v.wk AND a.as_of = v.as_of)
SELECT strftime(wk, '%Y/%m/%d') AS start_of_week, as_of,
    round(sum(trips_added) OVER w / sum(days_added) OVER w, 2) AS average_trips
FROM ev WINDOW w AS (PARTITION BY wk ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_ARRIVALS = "SELECT file_name, min(event_time) AS arrival, arg_min(target, (event_time, event_id)) AS target FROM landing_files GROUP BY 1"

REPEATED_UPLOADS = f"""WITH lines AS (SELECT DISTINCT file_name, line_no, coalesce(region, '') AS r, coalesce(origin_coord, '') AS o,
    coalesce(destination_coord, '') AS d, coalesce(datetime, '') AS t, coalesce(datasource, '') AS s FROM raw_trips),
files AS (SELECT file_name, count(DISTINCT line_no) AS lines, list((line_no, r, o, d, t, s) ORDER BY (line_no, r, o, d, t, s)) AS content
    FROM lines GROUP BY 1)
SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY arrival NULLS LAST, file_name) AS original, lines
FROM files LEFT JOIN ({_ARRIVALS}) USING (file_name)"""


def weekly_of(trips: str) -> str:
    """The weekly report of every region over a query that gives region and datetime."""
    return f"""SELECT region, strftime({week_sql('d')}, '%Y/%m/%d') AS start_of_week, round(avg(n), 2) AS average_trips
FROM (SELECT region, CAST(datetime AS DATE) AS d, count(datetime) AS n FROM ({trips}) WHERE region IS NOT NULL GROUP BY ALL) GROUP BY ALL"""


LANDING_TO_WEEKLY_REPORTS = weekly_of(f"""SELECT NULLIF(region, '') AS region, {_time('datetime')} AS datetime FROM (
    SELECT DISTINCT ON (file_name, line_no) * FROM raw_trips
    WHERE file_name IN (SELECT original FROM ({REPEATED_UPLOADS}))) WHERE ({malformed_reason_sql()}) IS NULL""")

ANNOUNCED = f"SELECT NULLIF(region, '') AS region, {_time('datetime')} AS datetime, arrival, target FROM raw_trips JOIN ({_ARRIVALS}) USING (file_name)"
_SINCE = "TIMESTAMPTZ '2023-02-01 00:00:00+00'"

REFRESH_WEEKLY_REPORTS = f"""WITH old AS ({weekly_of(f'SELECT * FROM ({ANNOUNCED}) WHERE arrival < {_SINCE}')}),
new AS ({weekly_of(ANNOUNCED)}),
touched AS (SELECT region, strftime({week_sql('CAST(datetime AS DATE)')}, '%Y/%m/%d') AS start_of_week, count(*) AS new_trips
    FROM ({ANNOUNCED}) WHERE arrival >= {_SINCE} AND region IS NOT NULL GROUP BY ALL)
SELECT t.region, t.start_of_week, new_trips, old.average_trips AS old_average, new.average_trips AS new_average
FROM touched t JOIN new ON t.region = new.region AND t.start_of_week IS NOT DISTINCT FROM new.start_of_week
LEFT JOIN old ON t.region = old.region AND t.start_of_week IS NOT DISTINCT FROM old.start_of_week"""

UNDO_FILE_LOAD = f"""SELECT {NORMALIZED_SELECT} FROM raw_trips WHERE file_name <> (
    SELECT file_name FROM (SELECT DISTINCT file_name FROM raw_trips) LEFT JOIN ({_ARRIVALS}) USING (file_name)
    ORDER BY arrival DESC NULLS LAST, file_name LIMIT 1)"""

_T = "trim(datetime)"
_FURTHER_TIME = f"""coalesce({_time('datetime')},
    CASE WHEN regexp_matches({_T}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}$')
        THEN try_strptime(regexp_replace({_T}, '-([0-9]+) ', '-20\\1 '), '%d-%m-%Y %H:%M') END,
    CASE WHEN regexp_matches({_T}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}$')
        THEN try_strptime({_T}, '%d/%m/%Y %H:%M') END)"""

REPROCESS_QUARANTINE = f"""SELECT file_name, line_no, left_over IS NULL AS recovered, trip_time, left_over AS reason FROM (
    SELECT *, NULLIF(concat_ws(',', CASE WHEN {_point_status('origin_coord')} = 'malformed' THEN 'origin_coord' END,
        CASE WHEN {_point_status('destination_coord')} = 'malformed' THEN 'destination_coord' END,
        CASE WHEN NOT {_blank('datetime')} AND trip_time IS NULL THEN 'datetime' END), '') AS left_over
    FROM (SELECT *, {_FURTHER_TIME} AS trip_time FROM ({RAW_TRIP_QUARANTINE})))"""

_HELD_MATCHES = (
    _REQUEST_MATCHES.replace("JOIN trips t ON", f"JOIN (SELECT {NORMALIZED_SELECT}, arrival, target FROM raw_trips JOIN ({_ARRIVALS}) USING (file_name)) t ON")
    + " AND t.arrival <= q.requested_at AND (t.target = 'lite') = (q.backend IS NULL OR q.backend = 'lite')"
)
REPLAY_WEEKLY_REQUESTS = _REQUEST_WEEKLY.replace(_REQUEST_MATCHES, _HELD_MATCHES)


def _on_earth(end: str) -> str:
    return f"({end}_lat BETWEEN -90 AND 90 AND {end}_long BETWEEN -180 AND 180)"


SIMILAR_TRIP_GROUPS = f"""SELECT CAST(floor(origin_lat * 10) AS BIGINT) AS origin_lat_cell, CAST(floor(origin_long * 10) AS BIGINT) AS origin_long_cell,
    CAST(floor(destination_lat * 10) AS BIGINT) AS destination_lat_cell, CAST(floor(destination_long * 10) AS BIGINT) AS destination_long_cell,
    CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS trips, count(DISTINCT CAST(datetime AS DATE)) AS days
FROM trips WHERE datetime IS NOT NULL AND {_on_earth('origin')} AND {_on_earth('destination')} GROUP BY ALL"""

PICKUP_ZONES = f"""WITH RECURSIVE cells AS (SELECT CAST(floor(origin_lat * 20) AS BIGINT) AS i, CAST(floor(origin_long * 20) AS BIGINT) AS j, count(*) AS n
    FROM trips WHERE {_on_earth('origin')} GROUP BY ALL),
dense AS (SELECT * FROM cells WHERE n * 10000 >= (SELECT sum(n) FROM cells)),
reach AS (SELECT i, j, i AS a, j AS b FROM dense
    UNION SELECT d.i, d.j, r.a, r.b FROM reach r JOIN dense d ON abs(d.i - r.i) + abs(d.j - r.j) = 1),
zones AS (SELECT i, j, min((a, b)) AS first FROM reach GROUP BY i, j)
SELECT first[1] AS lat_cell, first[2] AS long_cell, count(*) AS cells, CAST(sum(n) AS BIGINT) AS trips,
    min(i) / 20 AS min_lat, (max(i) + 1) / 20 AS max_lat, min(j) / 20 AS min_long, (max(j) + 1) / 20 AS max_long
FROM zones JOIN dense USING (i, j) GROUP BY first"""


def _swapped(end: str) -> str:
    lat, long = f"{end}_lat", f"{end}_long"
    return (
        f"coalesce(NOT isnan({lat}) AND NOT isnan({long}) AND (abs({lat} - c.lat) > 1 OR abs({long} - c.long) > 1)"
        f" AND abs({long} - c.lat) <= 1 AND abs({lat} - c.long) <= 1, false)"
    )


def _middle(axis: str) -> str:
    """The smaller middle value of an axis over all trip ends of each region."""
    return f"""SELECT region, v AS {axis} FROM (SELECT region, v, row_number() OVER (PARTITION BY region ORDER BY v) AS k,
        count(*) OVER (PARTITION BY region) AS n FROM (SELECT region, unnest([origin_{axis}, destination_{axis}]) AS v FROM trips)
        WHERE region IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)) WHERE k = (n + 1) // 2"""


REPAIR_SWAPPED_COORDINATES = f"""WITH c AS (SELECT * FROM ({_middle('lat')}) FULL JOIN ({_middle('long')}) USING (region)),
judged AS (SELECT t.*, {_swapped('origin')} AS os, {_swapped('destination')} AS ds FROM trips t LEFT JOIN c ON t.region = c.region)
SELECT region, CASE WHEN os THEN origin_long ELSE origin_lat END AS origin_lat, CASE WHEN os THEN origin_lat ELSE origin_long END AS origin_long,
    CASE WHEN ds THEN destination_long ELSE destination_lat END AS destination_lat,
    CASE WHEN ds THEN destination_lat ELSE destination_long END AS destination_long,
    datetime, datasource, os AS origin_swapped, ds AS destination_swapped FROM judged"""

_MONTH_FIRST = f"""CASE WHEN regexp_matches(trim(datetime), '^(0[1-9]|1[0-2])-[0-9]{{2}}-[0-9]{{2}} ') THEN
    make_timestamp(year({_time('datetime')}), day({_time('datetime')}), month({_time('datetime')}),
        hour({_time('datetime')}), minute({_time('datetime')}), 0.0) ELSE {_time('datetime')} END"""
MONTH_FIRST_REPORT_ERRORS = f"""SELECT coalesce(o.region, r.region) AS region, coalesce(o.start_of_week, r.start_of_week) AS start_of_week,
    o.average_trips AS old_average, r.average_trips AS right_average
FROM ({weekly_of(f"SELECT NULLIF(region, '') AS region, {_MONTH_FIRST} AS datetime FROM raw_trips")}) o
FULL JOIN ({weekly_of(f"SELECT NULLIF(region, '') AS region, {_time('datetime')} AS datetime FROM raw_trips")}) r
ON o.region = r.region AND coalesce(o.start_of_week, '') = coalesce(r.start_of_week, '')"""

UNUSUAL_FEED_DAYS = """WITH n AS (SELECT datasource, CAST(datetime AS DATE) AS date, count(*) AS trips FROM trips
    WHERE datasource IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL),
days AS (SELECT datasource, unnest(generate_series(min(date) + 35, (SELECT max(date) FROM n), INTERVAL 1 DAY))::DATE AS date FROM n GROUP BY 1),
usual AS (SELECT d.datasource, d.date, CAST(median(coalesce(n.trips, 0)) AS BIGINT) AS usual
    FROM days d CROSS JOIN generate_series(7, 35, 7) w(back)
    LEFT JOIN n ON n.datasource = d.datasource AND n.date = d.date - CAST(back AS INTEGER) GROUP BY ALL)
SELECT u.datasource, u.date, coalesce(n.trips, 0) AS trips, usual FROM usual u LEFT JOIN n ON n.datasource = u.datasource AND n.date = u.date
WHERE (coalesce(n.trips, 0) - usual) ** 2 > 9 * (usual + 1)"""


def _cells(per_degree: int) -> str:
    sides = [f"{end}_{axis}" for end in ("origin", "destination") for axis in ("lat", "long")]
    return ", ".join(f"CAST(floor({side} * {per_degree}) AS BIGINT) AS {side}_cell" for side in sides)


_FOUR = "origin_lat_cell, origin_long_cell, destination_lat_cell, destination_long_cell"
PUBLISH_ANONYMOUS_TRIPS = f"""WITH one AS (SELECT *, count(*) OVER (PARTITION BY {_FOUR}, hour) AS n FROM (
    SELECT *, {_cells(10)}, CAST(hour(datetime) AS INTEGER) AS hour FROM (SELECT DISTINCT * FROM trips)
    WHERE datetime IS NOT NULL AND {_on_earth('origin')} AND {_on_earth('destination')})),
two AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY {_FOUR}) AS n FROM one WHERE n < 10),
three AS (SELECT {_cells(1)} FROM two WHERE n < 10)
SELECT DISTINCT 1 AS level, {_FOUR}, hour, n AS trips FROM one WHERE n >= 10
UNION ALL SELECT DISTINCT 2, {_FOUR}, NULL, n FROM two WHERE n >= 10
UNION ALL SELECT 3, {_FOUR}, NULL, count(*) FROM three GROUP BY ALL HAVING count(*) >= 10"""

_SPELLED = f"""SELECT t.* REPLACE (s.usual AS region) FROM trips t LEFT JOIN (
    SELECT region AS written, first_value(region) OVER (PARTITION BY {_CANONICAL} ORDER BY count(*) DESC, region) AS usual
    FROM trips WHERE region IS NOT NULL GROUP BY region) s ON t.region = s.written"""
_REPAIRED = REPAIR_SWAPPED_COORDINATES.replace("FROM trips", "FROM spelled")
CLEAN_TRIPS_TABLE = f"""WITH spelled AS ({_SPELLED}),
repaired AS (SELECT * EXCLUDE (origin_swapped, destination_swapped) FROM ({_REPAIRED})),
placed AS (SELECT *, CASE WHEN {_on_earth('origin')} THEN floor(origin_lat * 20) END AS i, CASE WHEN {_on_earth('origin')} THEN floor(origin_long * 20) END AS j FROM repaired),
usual AS (SELECT DISTINCT ON (i, j) i, j, region AS usual FROM (SELECT i, j, region, count(*) AS n FROM placed WHERE region IS NOT NULL AND i IS NOT NULL GROUP BY ALL)
    ORDER BY i, j, n DESC, region)
SELECT DISTINCT coalesce(region, usual) AS region, origin_lat, origin_long, destination_lat, destination_long, datetime, datasource
FROM placed LEFT JOIN usual ON placed.i = usual.i AND placed.j = usual.j"""

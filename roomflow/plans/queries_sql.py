"""SQL (DuckDB dialect) stating what each batch query in ``queries.py`` returns.

Each constant states, independently of the Spark plan, what the query of the
same name returns, over views named after the tables.  The timeline SQL
expands periods minute by minute rather than clipping per hour, so it checks
the hour-and-clip algorithm instead of repeating it.  Tests compare each
query with its constant.
"""

H = 3600000
M = 60000
D = 86400000


def _floor(x: str, n: int) -> str:
    return f"(({x}) - ((({x}) % {n}) + {n}) % {n})"


# Presence periods folded in arrival order.
_PERIODS = """periods AS (
  SELECT corr_id,
         arg_min_null(user_id, seq) AS user_id,
         arg_min_null(room_id, seq) AS room_id,
         arg_max(time_ms, seq) FILTER (WHERE event_type = 'ENTER') AS start_ms,
         arg_max(time_ms, seq) FILTER (WHERE event_type IS DISTINCT FROM 'ENTER') AS end_ms
  FROM location_events GROUP BY corr_id)"""

_VISITS = """visits AS (
  SELECT * FROM periods
  WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL AND start_ms <= end_ms)"""

_STORED_PERIODS = """stored_periods AS (
  SELECT id AS corr_id,
         json_extract_string(payload, '$.userId') AS user_id,
         json_extract_string(payload, '$.roomId') AS room_id,
         CAST(json_extract(payload, '$.startTime') AS BIGINT) AS start_ms,
         CAST(json_extract(payload, '$.endTme') AS BIGINT) AS end_ms
  FROM presence
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')"""

_STORED_TIMELINES = """stored_raw AS (
  SELECT id, json_extract_string(timeline, '$.roomId') AS room_id,
         CAST(json_extract(timeline, '$.sliceStartMillis') AS BIGINT) AS hour_ms,
         TRY_CAST(json_extract(timeline, '$.occupancies') AS INTEGER[]) AS occupancies
  FROM room_timelines
  WHERE json_valid(timeline) AND json_type(timeline) = 'OBJECT'
    AND json_type(timeline, '$.roomId') = 'VARCHAR'
    AND json_type(timeline, '$.sliceStartMillis') IN ('BIGINT', 'UBIGINT')
    AND json_type(timeline, '$.occupancies') = 'ARRAY'
    AND json_array_length(timeline, '$.occupancies') = 60
    AND len(list_filter(json_extract(timeline, '$.occupancies[*]'),
                        lambda x: json_type(x) NOT IN ('BIGINT', 'UBIGINT'))) = 0),
stored_timelines AS (
  SELECT * FROM stored_raw
  WHERE occupancies IS NOT NULL AND len(list_filter(occupancies, lambda x: x IS NULL)) = 0)"""

_CURRENT_UPDATES = """current_updates AS (
  SELECT * FROM period_updates
  QUALIFY row_number() OVER (PARTITION BY corr_id ORDER BY batch_id DESC) = 1)"""


def _timelines(src: str, name: str = "timelines") -> str:
    """Timelines of the complete periods of CTE ``src``: the keys are the
    hours each period reaches; the counts come from a minute expansion."""
    fs, fe = _floor("start_ms", H), _floor("end_ms", H)
    return f"""{name}_complete AS (
  SELECT room_id, start_ms, end_ms FROM {src}
  WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL),
{name}_keys AS (
  SELECT DISTINCT room_id, unnest(generate_series({fs}, {fe}, {H})) AS hour_ms
  FROM {name}_complete WHERE {fs} <= {fe}),
{name}_minutes AS (
  SELECT room_id, unnest(generate_series({_floor("start_ms", M)} // {M}, {_floor("end_ms", M)} // {M})) AS m
  FROM {name}_complete),
{name}_counts AS (
  SELECT room_id, m, count(*) AS n FROM {name}_minutes GROUP BY ALL),
{name} AS (
  SELECT k.room_id, k.hour_ms,
         list(CAST(coalesce(c.n, 0) AS INTEGER) ORDER BY r.i) AS occupancies
  FROM {name}_keys k CROSS JOIN range(60) r(i)
  LEFT JOIN {name}_counts c
    ON c.room_id IS NOT DISTINCT FROM k.room_id AND c.m = k.hour_ms // {M} + r.i
  GROUP BY k.room_id, k.hour_ms)"""


_TIMELINES = _timelines("periods")

# One row per (room, minute) of the computed timelines.
_MINUTES = """minutes AS (
  SELECT room_id, hour_ms, hour_ms + 60000 * (i - 1) AS minute_ms,
         occupancies[i] AS occupancy
  FROM timelines, range(1, 61) r(i))"""

BATCH_EVENTS_TO_TIMELINES = f"""WITH {_PERIODS}, {_TIMELINES}
SELECT room_id, hour_ms, occupancies FROM timelines"""

PRESENCE_PERIODS = f"""WITH {_PERIODS}
SELECT corr_id, user_id, room_id, start_ms, end_ms FROM periods"""

COMPLETE_PERIODS = f"""WITH {_PERIODS}
SELECT corr_id, user_id, room_id, start_ms, end_ms FROM periods
WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL"""

OPEN_PERIODS = f"""WITH {_PERIODS}
SELECT corr_id, user_id, room_id, start_ms FROM periods
WHERE start_ms IS NOT NULL AND end_ms IS NULL"""

PERIOD_HOURS = f"""WITH {_PERIODS},
hours AS (
  SELECT corr_id, room_id, start_ms, end_ms,
         unnest(generate_series({_floor("start_ms", H)}, {_floor("end_ms", H)}, {H})) AS hour_ms
  FROM periods
  WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL
    AND {_floor("start_ms", H)} <= {_floor("end_ms", H)})
SELECT corr_id, hour_ms, room_id,
       CAST((greatest(start_ms, hour_ms) - hour_ms) // {M} AS INTEGER) AS first_minute,
       CAST((least(end_ms, hour_ms + {H - 1}) - hour_ms) // {M} AS INTEGER) AS last_minute
FROM hours"""

# Asia/Kolkata keeps a fixed +05:30 offset, so its local hours start at
# half past each UTC hour.
_KOLKATA_OFFSET = 19800000
TIMELINES_IN_ZONE = f"""WITH {_PERIODS},
shifted AS (
  SELECT room_id, start_ms + {_KOLKATA_OFFSET} AS start_ms, end_ms + {_KOLKATA_OFFSET} AS end_ms
  FROM periods),
{_timelines("shifted", "local_tl")}
SELECT room_id, hour_ms - {_KOLKATA_OFFSET} AS hour_ms, occupancies FROM local_tl"""

TIMELINES_FROM_PRESENCE = f"""WITH {_STORED_PERIODS}, {_timelines("stored_periods")}
SELECT room_id, hour_ms, occupancies FROM timelines"""

TIMELINES_FROM_CHANGELOG = f"""WITH {_CURRENT_UPDATES}, {_timelines("current_updates")}
SELECT room_id, hour_ms, occupancies FROM timelines"""

LEGACY_CHANGELOG_TIMELINES = f"""WITH {_timelines("period_updates")}
SELECT room_id, hour_ms, occupancies FROM timelines"""

LATEST_PERIOD_SNAPSHOT = f"""WITH {_CURRENT_UPDATES}
SELECT corr_id, batch_id, user_id, room_id, start_ms, end_ms FROM current_updates"""

PERIODS_TO_EVENTS = f"""WITH {_STORED_PERIODS}
SELECT corr_id || 'A' AS event_id, corr_id, 'ENTER' AS event_type, user_id, room_id, start_ms AS time_ms
FROM stored_periods WHERE start_ms IS NOT NULL
UNION ALL
SELECT corr_id || 'B', corr_id, 'LEAVE', user_id, room_id, end_ms
FROM stored_periods WHERE end_ms IS NOT NULL"""

DECODE_PRESENCE_PAYLOADS = f"""WITH {_STORED_PERIODS}
SELECT corr_id, user_id, room_id, start_ms, end_ms FROM stored_periods"""

DECODE_TIMELINE_PAYLOADS = f"""WITH {_STORED_TIMELINES}
SELECT room_id, hour_ms, occupancies FROM stored_timelines"""

# Event-line decoding: the first failed check names the reject reason.
_CLASSIFIED_LINES = """classified AS (
  SELECT seq, file_name, line_no, value,
    CASE
      WHEN value IS NULL OR length(value) = 0 THEN 'empty'
      WHEN regexp_full_match(value, '\\s*') THEN 'blank line'
      WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not a JSON object'
      WHEN NOT list_has_all(['id', 'corrId', 'eventType', 'userId', 'roomId', 'time'], json_keys(value))
        THEN 'unknown field'
      WHEN json_extract_string(value, '$.corrId') IS NULL THEN 'missing or null corrId'
      WHEN json_extract_string(value, '$.eventType') IS NOT NULL
           AND (json_type(value, '$.eventType') <> 'VARCHAR'
                OR json_extract_string(value, '$.eventType') NOT IN ('ENTER', 'LEAVE'))
        THEN 'eventType not ENTER or LEAVE'
      WHEN json_extract_string(value, '$.time') IS NULL THEN 'missing or null time'
      WHEN TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.time') AS DECIMAL(38, 9))) AS BIGINT) IS NULL
        THEN 'time not numeric'
      ELSE 'ok'
    END AS status
  FROM event_lines)"""

INGEST_EVENT_LINES = f"""WITH {_CLASSIFIED_LINES}
SELECT seq, file_name, line_no,
       json_extract_string(value, '$.id') AS event_id,
       json_extract_string(value, '$.corrId') AS corr_id,
       json_extract_string(value, '$.eventType') AS event_type,
       json_extract_string(value, '$.userId') AS user_id,
       json_extract_string(value, '$.roomId') AS room_id,
       CAST(trunc(CAST(json_extract_string(value, '$.time') AS DECIMAL(38, 9))) AS BIGINT) AS time_ms
FROM classified WHERE status = 'ok'"""

REJECTED_EVENT_LINES = f"""WITH {_CLASSIFIED_LINES}
SELECT seq, file_name, line_no, value, status AS reason
FROM classified WHERE status NOT IN ('ok', 'empty')"""

INGEST_FILE_AUDIT = f"""WITH {_CLASSIFIED_LINES}
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'ok') AS decoded,
       count(*) FILTER (WHERE status NOT IN ('ok', 'empty')) AS rejected,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM classified GROUP BY file_name"""

LOOKUP_PERIODS = f"""WITH {_STORED_PERIODS}
SELECT r.request_id, r.corr_id, p.corr_id IS NOT NULL AS found,
       p.user_id, p.room_id, p.start_ms, p.end_ms
FROM period_requests r LEFT JOIN stored_periods p ON p.corr_id = r.corr_id"""

LOOKUP_TIMELINES = f"""WITH {_STORED_TIMELINES}
SELECT r.request_id, r.room_id, r.hour_ms, s.occupancies
FROM timeline_requests r
LEFT JOIN stored_timelines s ON s.id = r.room_id || '_' || CAST(r.hour_ms AS VARCHAR)"""

UPSERT_PERIODS = f"""WITH {_STORED_PERIODS}, {_CURRENT_UPDATES}
SELECT corr_id, user_id, room_id, start_ms, end_ms FROM current_updates
UNION ALL
SELECT s.corr_id, s.user_id, s.room_id, s.start_ms, s.end_ms FROM stored_periods s
WHERE s.corr_id NOT IN (SELECT corr_id FROM current_updates)"""

_STORED_BY_KEY = """stored_by_key AS (
  SELECT room_id, hour_ms, arg_min(occupancies, id) AS occupancies
  FROM stored_timelines GROUP BY room_id, hour_ms)"""

UPSERT_TIMELINES = f"""WITH {_STORED_TIMELINES}, {_STORED_BY_KEY}, {_PERIODS}, {_TIMELINES}
SELECT room_id, hour_ms, occupancies FROM timelines
UNION ALL
SELECT s.room_id, s.hour_ms, s.occupancies FROM stored_by_key s
WHERE NOT EXISTS (SELECT 1 FROM timelines t
                  WHERE t.room_id IS NOT DISTINCT FROM s.room_id AND t.hour_ms = s.hour_ms)"""

ADD_PERIODS_TO_TIMELINES = f"""WITH {_STORED_TIMELINES}, {_STORED_BY_KEY}, {_CURRENT_UPDATES},
{_timelines("current_updates", "fresh")}
SELECT coalesce(s.room_id, f.room_id) AS room_id, coalesce(s.hour_ms, f.hour_ms) AS hour_ms,
       CASE WHEN s.occupancies IS NULL THEN f.occupancies
            WHEN f.occupancies IS NULL THEN s.occupancies
            ELSE list_transform(range(1, 61), lambda i: s.occupancies[i] + f.occupancies[i]) END AS occupancies
FROM stored_by_key s FULL JOIN fresh f
  ON s.room_id IS NOT DISTINCT FROM f.room_id AND s.hour_ms = f.hour_ms"""

# The job of the same name in ``jobs.py``; it also reads timelines of the null room.
REFRESH_STORED_TABLES = f"""WITH {_STORED_TIMELINES.replace("= 'VARCHAR'", "IN ('VARCHAR', 'NULL')")},
{_STORED_BY_KEY}, {_STORED_PERIODS}, {_CURRENT_UPDATES},
new_periods AS (
  SELECT room_id, start_ms, end_ms FROM current_updates
  UNION ALL
  SELECT room_id, start_ms, end_ms FROM stored_periods
  WHERE corr_id NOT IN (SELECT corr_id FROM current_updates)),
changed AS (
  SELECT room_id, start_ms, end_ms FROM current_updates
  UNION ALL
  SELECT room_id, start_ms, end_ms FROM stored_periods
  WHERE corr_id IN (SELECT corr_id FROM current_updates)),
{_timelines("new_periods", "counted")}, {_timelines("changed", "touched")}
SELECT c.room_id, c.hour_ms, c.occupancies FROM counted c
WHERE EXISTS (SELECT 1 FROM touched t
              WHERE t.room_id IS NOT DISTINCT FROM c.room_id AND t.hour_ms = c.hour_ms)
UNION ALL
SELECT s.room_id, s.hour_ms, s.occupancies FROM stored_by_key s
WHERE NOT EXISTS (SELECT 1 FROM touched t
                  WHERE t.room_id IS NOT DISTINCT FROM s.room_id AND t.hour_ms = s.hour_ms)"""

TIMELINE_DRIFT_REPORT = f"""WITH {_STORED_TIMELINES}, {_STORED_BY_KEY}, {_PERIODS}, {_TIMELINES},
j AS (
  SELECT coalesce(s.room_id, t.room_id) AS room_id, coalesce(s.hour_ms, t.hour_ms) AS hour_ms,
         s.occupancies AS so, t.occupancies AS co
  FROM stored_by_key s FULL JOIN timelines t
    ON s.room_id IS NOT DISTINCT FROM t.room_id AND s.hour_ms = t.hour_ms),
d AS (
  SELECT room_id, hour_ms,
         CASE WHEN co IS NULL THEN 'only_stored' WHEN so IS NULL THEN 'only_computed'
              ELSE 'different' END AS status,
         CAST(list_sum(so) AS BIGINT) AS stored_sum, CAST(list_sum(co) AS BIGINT) AS computed_sum,
         CAST(len(list_filter(range(1, 61),
              lambda i: coalesce(so[i], 0) <> coalesce(co[i], 0))) AS INTEGER) AS differing_minutes
  FROM j)
SELECT * FROM d WHERE status <> 'different' OR differing_minutes > 0"""

ROOM_MINUTE_SERIES = """WITH parts AS (
  SELECT string_split(value, ',') AS f FROM timeline_csv),
good AS (
  SELECT f[1] AS room_id, CAST(f[2] AS BIGINT) AS hour_ms, f FROM parts
  WHERE len(f) = 62 AND regexp_full_match(f[2], '-?[0-9]+')
    AND len(list_filter(f[3:62], lambda x: NOT regexp_full_match(x, '-?[0-9]+'))) = 0
    AND f[1] = 'hq-atrium'),
m AS (
  SELECT room_id, hour_ms + 60000 * (i - 1) AS minute_ms, CAST(f[i + 2] AS INTEGER) AS occupancy
  FROM good, range(1, 61) r(i))
SELECT room_id, minute_ms, occupancy,
       CAST(row_number() OVER (ORDER BY minute_ms) AS INTEGER) AS minute_index
FROM m"""

ALL_ROOMS_MINUTE_SERIES = f"""WITH {_STORED_TIMELINES},
m AS (
  SELECT room_id, hour_ms + 60000 * (i - 1) AS minute_ms, occupancies[i] AS occupancy
  FROM stored_timelines, range(1, 61) r(i))
SELECT room_id, minute_ms, occupancy,
       CAST(row_number() OVER (PARTITION BY room_id ORDER BY minute_ms) AS INTEGER) AS minute_index
FROM m"""

DENSIFY_TIMELINES = f"""WITH {_PERIODS}, {_TIMELINES},
span AS (
  SELECT room_id, unnest(generate_series(min(hour_ms), max(hour_ms), {H})) AS hour_ms
  FROM timelines WHERE room_id IS NOT NULL GROUP BY room_id)
SELECT s.room_id, s.hour_ms, coalesce(t.occupancies, list_transform(range(60), lambda i: 0)) AS occupancies
FROM span s LEFT JOIN timelines t ON t.room_id = s.room_id AND t.hour_ms = s.hour_ms"""

OCCUPANCY_ROLLING_AVERAGE = f"""WITH {_PERIODS}, {_TIMELINES}, {_MINUTES}
SELECT room_id, minute_ms, occupancy,
       sum(occupancy) OVER (PARTITION BY room_id ORDER BY minute_ms
                            RANGE BETWEEN 840000 PRECEDING AND CURRENT ROW) / 15.0 AS avg_15m
FROM minutes"""

CROWDING_RUNS = f"""WITH {_PERIODS}, {_TIMELINES}, {_MINUTES},
hot AS (
  SELECT room_id, minute_ms, occupancy,
         minute_ms - 60000 * row_number() OVER (PARTITION BY room_id ORDER BY minute_ms) AS g
  FROM minutes WHERE occupancy >= 10)
SELECT room_id, min(minute_ms) AS run_start_ms, max(minute_ms) AS run_end_ms,
       count(*) AS minutes, max(occupancy) AS peak
FROM hot GROUP BY room_id, g"""

ROOM_PEAK_OCCUPANCY = f"""WITH {_PERIODS}, {_TIMELINES}, {_MINUTES},
per_room AS (
  SELECT room_id, max(occupancy) AS peak, sum(occupancy) AS person_minutes,
         count(DISTINCT hour_ms) AS hours
  FROM minutes GROUP BY room_id)
SELECT p.room_id, p.peak,
       (SELECT min(m.minute_ms) FROM minutes m
        WHERE m.room_id IS NOT DISTINCT FROM p.room_id AND m.occupancy = p.peak) AS peak_minute_ms,
       CAST(p.person_minutes AS BIGINT) AS person_minutes, p.hours
FROM per_room p"""

DAILY_ROOM_UTILISATION = f"""WITH {_PERIODS}, {_TIMELINES}, {_MINUTES}
SELECT room_id, CAST(to_timestamp(minute_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(occupancy) AS BIGINT) AS person_minutes, max(occupancy) AS peak,
       count(*) FILTER (WHERE occupancy > 0) AS occupied_minutes
FROM minutes GROUP BY ALL"""

HOURLY_OCCUPANCY_STATS = f"""WITH {_PERIODS}, {_TIMELINES}
SELECT room_id, hour_ms, CAST(list_sum(occupancies) AS BIGINT) AS person_minutes,
       list_max(occupancies) AS peak, list_sum(occupancies) / 60.0 AS mean_occupancy,
       CAST(len(list_filter(occupancies, lambda x: x > 0)) AS INTEGER) AS occupied_minutes
FROM timelines"""

BUSIEST_ROOMS_TOP_K = f"""WITH {_PERIODS}, {_TIMELINES},
r AS (
  SELECT room_id, CAST(sum(list_sum(occupancies)) AS BIGINT) AS person_minutes
  FROM timelines WHERE room_id IS NOT NULL GROUP BY room_id)
SELECT CAST(row_number() OVER (ORDER BY person_minutes DESC, room_id) AS INTEGER) AS rank,
       room_id, person_minutes
FROM r ORDER BY person_minutes DESC, room_id LIMIT 10"""

BUSIEST_HOURS_PER_ROOM = f"""WITH {_PERIODS}, {_TIMELINES},
r AS (
  SELECT room_id, hour_ms, CAST(list_sum(occupancies) AS BIGINT) AS person_minutes,
         CAST(row_number() OVER (PARTITION BY room_id
                                 ORDER BY list_sum(occupancies) DESC, hour_ms) AS INTEGER) AS rank
  FROM timelines WHERE room_id IS NOT NULL)
SELECT room_id, rank, hour_ms, person_minutes FROM r WHERE rank <= 3"""

WEEKLY_OCCUPANCY_PROFILE = f"""WITH {_PERIODS}, {_TIMELINES},
t AS (
  SELECT room_id, to_timestamp(hour_ms / 1000) AT TIME ZONE 'UTC' AS ts, occupancies FROM timelines)
SELECT room_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       count(*) AS hours, sum(list_sum(occupancies)) / (60.0 * count(*)) AS avg_occupancy,
       max(list_max(occupancies)) AS peak
FROM t GROUP BY ALL"""

OCCUPANCY_HISTOGRAM = f"""WITH {_PERIODS}, {_TIMELINES}
SELECT room_id, occupancy, count(*) AS minutes
FROM (SELECT room_id, unnest(occupancies) AS occupancy FROM timelines) GROUP BY ALL"""

USER_VISIT_SUMMARY = f"""WITH {_PERIODS}, {_VISITS}
SELECT user_id, count(*) AS visits, CAST(sum(end_ms - start_ms) AS BIGINT) AS total_ms,
       count(DISTINCT room_id) AS rooms, min(start_ms) AS first_start_ms, max(end_ms) AS last_end_ms
FROM visits WHERE user_id IS NOT NULL GROUP BY user_id"""

_VISIT_DAYS = f"""visit_days AS (
  SELECT *, unnest(generate_series({_floor("start_ms", D)} // {D}, {_floor("end_ms", D)} // {D})) AS dnum
  FROM visits)"""

USER_DAILY_DWELL = f"""WITH {_PERIODS}, {_VISITS}, {_VISIT_DAYS}
SELECT user_id, CAST(DATE '1970-01-01' + CAST(dnum AS INTEGER) AS DATE) AS day, count(*) AS visits,
       CAST(sum(least(end_ms, dnum * {D} + {D}) - greatest(start_ms, dnum * {D})) AS BIGINT) AS dwell_ms
FROM visit_days WHERE user_id IS NOT NULL GROUP BY ALL"""

DAILY_UNIQUE_VISITORS = f"""WITH {_PERIODS}, {_VISITS}, {_VISIT_DAYS}
SELECT room_id, CAST(DATE '1970-01-01' + CAST(dnum AS INTEGER) AS DATE) AS day,
       count(DISTINCT user_id) AS visitors, count(*) AS visits
FROM visit_days WHERE room_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

ROOM_TRANSITIONS = f"""WITH {_PERIODS}, {_VISITS},
o AS (
  SELECT user_id, room_id AS to_room,
         lag(room_id) OVER (PARTITION BY user_id ORDER BY start_ms, corr_id) AS from_room
  FROM visits WHERE user_id IS NOT NULL)
SELECT from_room, to_room, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM o WHERE from_room IS NOT NULL AND to_room IS NOT NULL GROUP BY ALL"""

CURRENT_ROOM_HEADCOUNT = f"""WITH {_PERIODS}
SELECT room_id, count(*) AS people, count(DISTINCT user_id) AS users
FROM periods
WHERE start_ms IS NOT NULL AND start_ms <= 1771237800000
  AND (end_ms IS NULL OR end_ms >= 1771237800000)
GROUP BY room_id"""

ROOM_DWELL_PERCENTILES = f"""WITH {_PERIODS}, {_VISITS},
d AS (
  SELECT room_id, end_ms - start_ms AS d,
         row_number() OVER (PARTITION BY room_id ORDER BY end_ms - start_ms) AS rn,
         count(*) OVER (PARTITION BY room_id) AS n
  FROM visits WHERE room_id IS NOT NULL)
SELECT room_id, any_value(n) AS visits,
       max(d) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_ms,
       max(d) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90_ms
FROM d GROUP BY room_id"""

VISIT_DURATION_HISTOGRAM = f"""WITH {_PERIODS}, {_VISITS}
SELECT room_id,
       CASE WHEN end_ms - start_ms >= 1440 * 60000 THEN 1440
            WHEN end_ms - start_ms >= 480 * 60000 THEN 480
            WHEN end_ms - start_ms >= 120 * 60000 THEN 120
            WHEN end_ms - start_ms >= 60 * 60000 THEN 60
            WHEN end_ms - start_ms >= 30 * 60000 THEN 30
            WHEN end_ms - start_ms >= 15 * 60000 THEN 15
            WHEN end_ms - start_ms >= 5 * 60000 THEN 5
            ELSE 0 END AS bucket_lo_min,
       count(*) AS visits
FROM visits GROUP BY ALL"""

USER_FAVOURITE_ROOM = f"""WITH {_PERIODS}, {_VISITS},
t AS (
  SELECT user_id, room_id, CAST(sum(end_ms - start_ms) AS BIGINT) AS total_ms
  FROM visits WHERE user_id IS NOT NULL AND room_id IS NOT NULL GROUP BY ALL)
SELECT user_id, room_id, total_ms FROM t
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY total_ms DESC, room_id) = 1"""

_SHARED = f"""mins AS (
  SELECT DISTINCT room_id, user_id,
         unnest(generate_series(start_ms // {M}, end_ms // {M})) AS m
  FROM visits WHERE room_id IS NOT NULL AND user_id IS NOT NULL),
shared AS (
  SELECT a.room_id, a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_minutes
  FROM mins a JOIN mins b ON a.room_id = b.room_id AND a.m = b.m AND a.user_id < b.user_id
  GROUP BY ALL)"""

DISTINCT_PEOPLE_TIMELINES = f"""WITH {_PERIODS}, {_VISITS}, {_SHARED},
keys AS (
  SELECT DISTINCT room_id, m // 60 * {H} AS hour_ms FROM mins),
per_minute AS (
  SELECT room_id, m, count(*) AS n FROM mins GROUP BY ALL)
SELECT k.room_id, k.hour_ms,
       list(CAST(coalesce(p.n, 0) AS INTEGER) ORDER BY r.i) AS people
FROM keys k CROSS JOIN range(60) r(i)
LEFT JOIN per_minute p ON p.room_id = k.room_id AND p.m = k.hour_ms // {M} + r.i
GROUP BY k.room_id, k.hour_ms"""

ROOM_CO_PRESENCE = f"""WITH {_PERIODS}, {_VISITS}, {_SHARED}
SELECT room_id, user_a, user_b, shared_minutes FROM shared"""

CONTACT_TRACE_HOPS = f"""WITH RECURSIVE {_PERIODS}, {_VISITS}, {_SHARED},
edges AS (
  SELECT user_a AS src, user_b AS dst FROM shared GROUP BY ALL HAVING sum(shared_minutes) >= 15
  UNION ALL
  SELECT user_b, user_a FROM shared GROUP BY ALL HAVING sum(shared_minutes) >= 15),
walk(user_id, hops) AS (
  SELECT 'emp-000000003', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.user_id WHERE w.hops < 3)
SELECT user_id, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE user_id <> 'emp-000000003' GROUP BY user_id"""

OVERLAPPING_USER_PERIODS = f"""WITH {_PERIODS}, {_VISITS}
SELECT a.user_id, a.corr_id AS corr_a, b.corr_id AS corr_b, a.room_id AS room_a, b.room_id AS room_b,
       least(a.end_ms, b.end_ms) - greatest(a.start_ms, b.start_ms) AS overlap_ms
FROM visits a JOIN visits b
  ON a.user_id = b.user_id AND a.corr_id < b.corr_id
 AND greatest(a.start_ms, b.start_ms) <= least(a.end_ms, b.end_ms)
WHERE a.user_id IS NOT NULL"""

PERIOD_ANOMALIES = f"""WITH {_PERIODS},
ev AS (
  SELECT corr_id,
         count(DISTINCT room_id) AS rooms, count(DISTINCT user_id) AS users,
         count(DISTINCT time_ms) FILTER (WHERE event_type = 'ENTER') AS enter_times,
         count(DISTINCT time_ms) FILTER (WHERE event_type IS DISTINCT FROM 'ENTER') AS exit_times
  FROM location_events GROUP BY corr_id),
flags AS (
  SELECT p.corr_id, [
    CASE WHEN start_ms IS NULL THEN 'no_enter' END,
    CASE WHEN end_ms IS NULL THEN 'no_leave' END,
    CASE WHEN end_ms < start_ms THEN 'inverted' END,
    CASE WHEN end_ms - start_ms > {D} THEN 'over_24h' END,
    CASE WHEN rooms > 1 THEN 'room_conflict' END,
    CASE WHEN users > 1 THEN 'user_conflict' END,
    CASE WHEN enter_times > 1 OR exit_times > 1 THEN 'repeated_bound' END] AS issues
  FROM periods p JOIN ev USING (corr_id))
SELECT corr_id, issue FROM (SELECT corr_id, unnest(issues) AS issue FROM flags) WHERE issue IS NOT NULL"""

DUPLICATE_EVENTS = """SELECT event_id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT (corr_id, event_type, user_id, room_id, time_ms)) = 1 AS identical
FROM location_events GROUP BY event_id HAVING count(*) > 1"""

DEDUP_LOCATION_EVENTS = """SELECT seq, batch_id, received_at, event_id, corr_id, event_type, user_id, room_id, time_ms
FROM location_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1"""

LATE_EVENT_REPORT = """WITH l AS (
  SELECT batch_id,
         max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
         time_ms
  FROM location_events),
x AS (
  SELECT batch_id, CASE WHEN newest IS NULL THEN 0 ELSE greatest(newest - time_ms, 0) END AS lateness
  FROM l)
SELECT batch_id, count(*) AS events, count(*) FILTER (WHERE lateness > 3600000) AS late_events,
       max(lateness) AS max_lateness_ms
FROM x GROUP BY batch_id"""

HOURLY_ARRIVALS = f"""WITH first AS (
  SELECT * FROM location_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1)
SELECT room_id, {_floor("time_ms", H)} AS hour_ms,
       count(*) FILTER (WHERE event_type = 'ENTER') AS arrivals,
       count(*) FILTER (WHERE event_type = 'LEAVE') AS departures,
       count(*) FILTER (WHERE event_type IS NULL) AS untyped
FROM first GROUP BY ALL"""

USER_FIRST_LAST_SEEN = """SELECT user_id, min(time_ms) AS first_ms, max(time_ms) AS last_ms,
       count(DISTINCT event_id) AS events, count(DISTINCT room_id) AS rooms
FROM location_events WHERE user_id IS NOT NULL GROUP BY user_id"""

VISIT_SESSIONS = f"""WITH {_PERIODS},
v AS (SELECT * FROM periods WHERE start_ms <= end_ms AND user_id IS NOT NULL),
marked AS (SELECT *, max(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms, corr_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v),
numbered AS (SELECT *, sum(CASE WHEN start_ms - before >= 600000 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY start_ms, corr_id ROWS UNBOUNDED PRECEDING) AS s FROM marked),
stays AS (SELECT user_id, s, room_id, min(start_ms) AS a, max(end_ms) AS b, count(*) AS n FROM numbered GROUP BY ALL)
SELECT user_id, min(a) AS session_start_ms, max(b) AS session_end_ms, CAST(sum(n) AS BIGINT) AS visits,
       coalesce(list(room_id ORDER BY a, room_id) FILTER (WHERE room_id IS NOT NULL), []) AS rooms
FROM stays GROUP BY user_id, s"""

ROOM_CAPACITY_ALERTS = f"""WITH {_PERIODS}, {_timelines("periods")},
minutes AS (SELECT room_id, hour_ms + 60000 * (i - 1) AS minute_ms, occupancies[i] AS occupancy
            FROM timelines, range(1, 61) r(i))
SELECT room_id, minute_ms, occupancy, capacity, occupancy - capacity AS excess
FROM minutes JOIN room_capacities USING (room_id) WHERE occupancy > capacity"""

VISITS_WITHOUT_CORRELATION_IDS = """WITH e AS (
  SELECT DISTINCT user_id, room_id, time_ms, event_type IS DISTINCT FROM 'ENTER' AS leaves
  FROM location_events WHERE user_id IS NOT NULL AND room_id IS NOT NULL),
n AS (SELECT *, lead(leaves) OVER w AS next_leaves, lead(time_ms) OVER w AS next_ms, lag(leaves) OVER w AS previous_leaves
      FROM e WINDOW w AS (PARTITION BY user_id, room_id ORDER BY time_ms, leaves))
SELECT user_id, room_id, CASE WHEN NOT leaves THEN time_ms END AS start_ms,
       CASE WHEN leaves THEN time_ms WHEN next_leaves THEN next_ms END AS end_ms
FROM n WHERE NOT leaves OR coalesce(previous_leaves, true)"""

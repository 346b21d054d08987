"""Reference SQL (DuckDB dialect) for the log-side reports.

Each constant states, in plain SQL over the raw tables ``action_log``,
``op_codes`` and ``flagged_players``, what one report returns.  The tests
run them in DuckDB and compare with the Spark jobs.
"""

# Parsing, written once: dictionary in force, vector slots, and every line
# with its parsed fields and first failing check.
PARSE_CTE = r"""
WITH dict AS (
    SELECT op_id,
           arg_max(actor_idx, line_no) AS actor_idx,
           arg_max_null(op_name, line_no) AS op_name,
           count(*) AS n_lines
    FROM op_codes GROUP BY op_id
),
slots AS (
    SELECT *, CAST(row_number() OVER (ORDER BY op_id) - 1 AS INTEGER) AS feature_idx FROM dict
),
fields AS (
    SELECT line_id, source, received_at, line,
           nullif(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '') AS ts_text,
           nullif(regexp_extract(line, '(?:PLAYER|LOGIN)\|\[([0-9]{7})\]', 1), '') AS op_id,
           regexp_extract(
               regexp_replace(regexp_extract(line, '(?s)(?:PLAYER|LOGIN)\|\[[0-9]{7}\](.*)', 1), '\]+$', ''),
               '(?s)([^\]]*)$', 1) AS args
    FROM action_log
),
looked_up AS (
    SELECT f.*, try_strptime(f.ts_text, '%Y-%m-%d %H:%M:%S') AS ts, d.actor_idx,
           string_split(f.args, ',')[d.actor_idx + 1] AS raw_actor
    FROM fields f LEFT JOIN dict d ON f.op_id = d.op_id
),
classified AS (
    SELECT *,
           regexp_replace(raw_actor, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS actor_id,
           CAST(ts AS DATE) AS day,
           CASE
               WHEN ts_text IS NULL THEN 'no_timestamp'
               WHEN substr(ts_text, 1, 4) <> '2016' THEN 'wrong_year'
               WHEN ts IS NULL THEN 'impossible_time'
               WHEN op_id IS NULL THEN 'no_marker'
               WHEN actor_idx IS NULL THEN 'unknown_op'
               WHEN raw_actor IS NULL THEN 'missing_actor'
               WHEN regexp_replace(raw_actor, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty_actor'
           END AS reason
    FROM looked_up
),
parsed AS (SELECT * FROM classified WHERE reason IS NULL),
events AS (SELECT line_id, actor_id, day, ts, op_id FROM parsed)
"""

# Per actor-day session figures over the parsed events.
DAYS_CTE = PARSE_CTE + r""",
days AS (
    SELECT actor_id, day,
           count(*) AS n_events,
           count(DISTINCT op_id) AS n_ops,
           min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (WHERE op_id = '5300030') AS n_login,
           count(*) FILTER (WHERE op_id = '5300035') AS n_logout,
           CAST(coalesce(sum(epoch(ts)) FILTER (WHERE op_id = '5300035'), 0)
                - coalesce(sum(epoch(ts)) FILTER (WHERE op_id = '5300030'), 0) AS BIGINT) AS signed_seconds
    FROM events GROUP BY actor_id, day
),
balanced AS (
    SELECT actor_id, day, n_login, n_logout, signed_seconds AS online_seconds,
           signed_seconds / 3600.0 AS online_hours
    FROM days WHERE n_login = n_logout
),
positive AS (SELECT * FROM balanced WHERE online_seconds > 0)
"""

PARSED_EVENTS_SQL = PARSE_CTE + "SELECT line_id, actor_id, day, ts, op_id FROM events"

QUARANTINED_LINES_SQL = PARSE_CTE + "SELECT line_id, source, reason, line FROM classified WHERE reason IS NOT NULL"

OP_DICTIONARY_SQL = PARSE_CTE + "SELECT op_id, actor_idx, feature_idx, n_lines, op_name FROM slots"

DICTIONARY_CONFLICTS_SQL = r"""
SELECT line_no, op_id, actor_idx,
       count(*) OVER (PARTITION BY op_id) AS n_lines,
       line_no = max(line_no) OVER (PARTITION BY op_id) AS in_force
FROM op_codes
QUALIFY count(*) OVER (PARTITION BY op_id) > 1
"""

FLAGGED_PAIRS_SQL = "SELECT day, actor_id, count(*) AS n_rows FROM flagged_players GROUP BY day, actor_id"

FLAGGED_BY_DAY_SQL = ("SELECT day, count(*) AS n_rows, count(DISTINCT actor_id) AS n_actors "
                      "FROM flagged_players GROUP BY day")

ACTOR_DAYS_SQL = DAYS_CTE + "SELECT actor_id, day, n_events, n_ops, first_ts, last_ts FROM days"

SESSION_COUNTS_SQL = DAYS_CTE + ("SELECT actor_id, day, n_login, n_logout, n_login = n_logout AS balanced "
                                 "FROM days")

BALANCED_DAYS_SQL = DAYS_CTE + "SELECT actor_id, day, n_login, n_logout FROM balanced"

ONLINE_HOURS_SQL = DAYS_CTE + "SELECT actor_id, day, online_seconds, online_hours FROM balanced"

POSITIVE_DAYS_SQL = DAYS_CTE + "SELECT actor_id, day, online_seconds, online_hours FROM positive"

LONGEST_ONLINE_SQL = DAYS_CTE + r"""
SELECT row_number() OVER (ORDER BY online_hours DESC, actor_id, day) AS rank,
       actor_id, day, online_seconds, online_hours
FROM positive
"""

UNBALANCED_DAYS_SQL = DAYS_CTE + r"""
SELECT actor_id, day, n_login, n_logout, n_login - n_logout AS surplus, n_events
FROM days WHERE n_login <> n_logout
"""

NONPOSITIVE_DURATION_DAYS_SQL = DAYS_CTE + (
    "SELECT actor_id, day, n_login, online_seconds FROM balanced WHERE online_seconds <= 0")

AUDIT_EXPORT_SIZES_SQL = DAYS_CTE + r"""
SELECT 'all_days' AS export, count(*) AS n_rows FROM days
UNION ALL SELECT 'balanced_days', count(*) FROM balanced
UNION ALL SELECT 'balanced_durations', count(*) FROM balanced
UNION ALL SELECT 'positive_durations', count(*) FROM positive
"""

DAY_EVENT_COUNTS_SQL = PARSE_CTE + (
    "SELECT day, count(*) AS n_events, count(DISTINCT actor_id) AS n_actors FROM events GROUP BY day")

IRREGULAR_ACTOR_IDS_SQL = PARSE_CTE + r"""
SELECT actor_id, count(*) AS n_events, count(DISTINCT day) AS n_days, CAST(length(actor_id) AS INTEGER) AS n_chars
FROM events WHERE regexp_matches(actor_id, '[^0-9]') GROUP BY actor_id
"""

PARSE_QUALITY_BY_SOURCE_SQL = PARSE_CTE + (
    "SELECT source, coalesce(reason, 'ok') AS reason, count(*) AS n_lines FROM classified GROUP BY ALL")

UNKNOWN_OP_CODES_SQL = PARSE_CTE + r"""
SELECT op_id, count(*) AS n_lines, count(DISTINCT source) AS n_sources
FROM classified WHERE reason = 'unknown_op' GROUP BY op_id
"""

DUPLICATE_LINES_SQL = r"""
SELECT line, count(*) AS n_copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM action_log GROUP BY line HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = PARSE_CTE + r"""
SELECT day, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_delay_seconds
FROM parsed GROUP BY day
"""

HOURLY_ACTIVITY_SQL = PARSE_CTE + r"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS n_events,
       count(*) FILTER (WHERE op_id = '5300030') AS n_logins,
       count(*) FILTER (WHERE op_id = '5300035') AS n_logouts,
       count(DISTINCT actor_id) AS n_actors
FROM events GROUP BY 1
"""

LATE_LINES_BY_ARRIVAL_HOUR_SQL = PARSE_CTE + r"""
SELECT date_trunc('hour', received_at) AS hour, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late
FROM parsed GROUP BY 1
"""

BUSIEST_ACTORS_SQL = PARSE_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, actor_id) AS INTEGER) AS rank, actor_id,
       count(*) AS n_events, count(*) / (SELECT count(*) FROM events) AS share
FROM events GROUP BY actor_id
ORDER BY rank LIMIT 20
"""

FLAGGED_UNKNOWN_ACTORS_SQL = PARSE_CTE + r"""
SELECT actor_id, count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM flagged_players
WHERE actor_id NOT IN (SELECT DISTINCT actor_id FROM events)
GROUP BY actor_id
"""

FLAGGED_COVERAGE_SQL = DAYS_CTE + r"""
, pairs AS (SELECT DISTINCT day, actor_id FROM flagged_players)
SELECT p.day, count(*) AS n_flagged,
       count(*) FILTER (WHERE d.actor_id IS NOT NULL) AS n_active,
       count(*) FILTER (WHERE q.actor_id IS NOT NULL) AS n_labelled
FROM pairs p
LEFT JOIN days d ON d.day = p.day AND d.actor_id = p.actor_id
LEFT JOIN positive q ON q.day = p.day AND q.actor_id = p.actor_id
GROUP BY p.day
"""

WHITESPACE_MISMATCHED_FLAGS_SQL = DAYS_CTE + r"""
, pairs AS (SELECT DISTINCT day, actor_id FROM flagged_players)
SELECT p.day, p.actor_id, d.actor_id AS matched_actor,
       EXISTS (SELECT 1 FROM positive q WHERE q.day = p.day AND q.actor_id = d.actor_id) AS kept
FROM pairs p
JOIN days d ON d.day = p.day
   AND d.actor_id = regexp_replace(p.actor_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.day = p.day AND e.actor_id = p.actor_id)
"""

UNFLAGGED_DAYS_SQL = DAYS_CTE + r"""
SELECT day, count(*) AS n_positive FROM positive
WHERE day NOT IN (SELECT DISTINCT day FROM flagged_players)
GROUP BY day
"""

# Gaps between neighbouring session events of an actor-day.
SESSION_GAPS_SQL = "WITH events AS (" + PARSED_EVENTS_SQL + r"""),
ordered AS (
  SELECT line_id, actor_id, day, op_id, ts,
         lag(op_id) OVER w AS prev_op_id, lag(ts) OVER w AS prev_ts
  FROM events WHERE op_id IN ('5300030', '5300035')
  WINDOW w AS (PARTITION BY actor_id, day ORDER BY ts, line_id))
SELECT line_id, actor_id, day, prev_op_id, op_id, ts, date_diff('second', prev_ts, ts) AS gap_seconds
FROM ordered WHERE prev_op_id IS NOT NULL"""

PLAY_SESSIONS_SQL = f"""
WITH events AS (
    SELECT min(e.line_id) AS line_id, e.actor_id, e.ts, e.op_id
    FROM ({PARSED_EVENTS_SQL}) e JOIN action_log l USING (line_id)
    GROUP BY l.line, e.actor_id, e.ts, e.op_id
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY ts, line_id) AS place FROM events
), marks AS (
    SELECT *, lead(op_id) OVER w AS next_op, lead(ts) OVER w AS next_ts, lead(place) OVER w AS next_place
    FROM numbered WHERE op_id IN ('5300030', '5300035')
    WINDOW w AS (PARTITION BY actor_id ORDER BY place)
), last_places AS (SELECT actor_id, max(place) AS last_place FROM numbered GROUP BY actor_id)
SELECT line_id, actor_id, ts AS login_ts,
       CASE WHEN next_op = '5300035' THEN next_ts END AS logout_ts,
       CASE WHEN next_op = '5300035' THEN CAST(epoch(next_ts) - epoch(ts) AS BIGINT) END AS online_seconds,
       CAST(coalesce(next_place, last_place + 1) - place - 1 AS BIGINT) AS n_actions
FROM marks JOIN last_places USING (actor_id) WHERE op_id = '5300030'
"""

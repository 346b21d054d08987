"""Reference SQL (DuckDB dialect) for the reports on earlier activity."""

from .feature_sql import FEATURES_CTE
from .log_sql import PARSE_CTE

BEHAVIOUR_CHANGES_SQL = FEATURES_CTE + r""",
totals AS (
    SELECT a.actor_id, a.day, a.op_id, a.n, sum(b.n) AS earlier, count(*) AS n_earlier_days
    FROM grid a JOIN grid b ON b.actor_id = a.actor_id AND b.op_id = a.op_id AND b.day < a.day
    GROUP BY ALL)
SELECT actor_id, day, max(n_earlier_days) AS n_earlier_days,
       sum(n * earlier) / (sqrt(sum(n * n)) * sqrt(sum(earlier * earlier))) AS similarity
FROM totals GROUP BY actor_id, day
"""

LAST_ACTIVITY_SQL = PARSE_CTE + r""",
found AS (
    SELECT f.entry_id, max({'ts': e.ts, 'line_id': e.line_id, 'op_id': e.op_id}) AS last
    FROM flag_entries f JOIN events e ON e.actor_id = f.actor_id AND e.ts <= f.entered_at
    GROUP BY f.entry_id)
SELECT f.entry_id, f.actor_id, f.day, f.entered_at, last.line_id AS last_line_id, last.op_id AS last_op_id,
       last.ts AS last_ts, date_diff('second', last.ts, f.entered_at) AS idle_seconds
FROM flag_entries f LEFT JOIN found USING (entry_id)
"""

# Exact counts; the report's sketches are exact too while they hold all actors.
ACTIVE_AND_RETURNING_SQL = PARSE_CTE + r""",
seen AS (SELECT DISTINCT day, actor_id FROM events),
windows AS (SELECT DISTINCT day, unnest([1, 7, 28]) AS window_days FROM seen),
actors AS (
    SELECT w.day, w.window_days, s.actor_id, bool_or(s.day > w.day - w.window_days) AS now,
           bool_or(s.day <= w.day - w.window_days) AS before
    FROM windows w JOIN seen s ON s.day <= w.day AND s.day > w.day - 2 * w.window_days
    GROUP BY ALL)
SELECT day, window_days, count(*) FILTER (WHERE now) AS n_active, count(*) FILTER (WHERE now AND before) AS n_returning
FROM actors GROUP BY day, window_days
"""

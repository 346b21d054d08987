"""Reference SQL (DuckDB dialect) for the reports on ways of playing and on what earlier runs knew."""

from .feature_sql import FEATURES_CTE
from .log_sql import PARSE_CTE, PARSED_EVENTS_SQL

ACTION_SEQUENCES_SQL = f"""
WITH events AS (
    SELECT min(e.line_id) AS line_id, e.actor_id, e.ts, e.op_id
    FROM ({PARSED_EVENTS_SQL}) e JOIN action_log l USING (line_id)
    GROUP BY l.line, e.actor_id, e.ts, e.op_id
), marked AS (
    SELECT *, op_id IN ('5300030', '5300035') AS is_session,
           count(*) FILTER (WHERE op_id IN ('5300030', '5300035')) OVER (PARTITION BY actor_id ORDER BY ts, line_id) AS nth
    FROM events
), sessions AS (
    SELECT m.actor_id, m.nth, f.actor_id IS NOT NULL AS flagged
    FROM marked m LEFT JOIN (SELECT DISTINCT day, actor_id FROM flagged_players) f
         ON f.actor_id = m.actor_id AND f.day = CAST(m.ts AS DATE)
    WHERE m.op_id = '5300030'
), actions AS (
    SELECT actor_id, nth, op_id AS a, lead(op_id, 1) OVER w AS b, lead(op_id, 2) OVER w AS c, lead(op_id, 3) OVER w AS d
    FROM marked WHERE NOT is_session WINDOW w AS (PARTITION BY actor_id, nth ORDER BY ts, line_id)
), held AS (
    SELECT DISTINCT actor_id, nth, unnest([a || ' ' || b, a || ' ' || b || ' ' || c, a || ' ' || b || ' ' || c || ' ' || d]) AS ops FROM actions
), totals AS (
    SELECT count(*) FILTER (WHERE flagged) AS all_flagged, count(*) FILTER (WHERE NOT flagged) AS all_other FROM sessions
), shares AS (
    SELECT ops, n_flagged, n_other, coalesce(n_flagged / nullif(all_flagged, 0), 0.0) AS flagged_share,
           coalesce(n_other / nullif(all_other, 0), 0.0) AS other_share
    FROM (SELECT ops, count(*) FILTER (WHERE flagged) AS n_flagged, count(*) FILTER (WHERE NOT flagged) AS n_other
          FROM held JOIN sessions USING (actor_id, nth) WHERE ops IS NOT NULL GROUP BY ops), totals)
SELECT * FROM shares WHERE flagged_share >= 0.05 AND flagged_share >= 2 * other_share
"""

STALE_LABELS_SQL = PARSE_CTE + r""",
exports AS (
    SELECT DISTINCT run_id, try_strptime(run_id, '%Y%m%d%H%M%S') AS exported_at FROM model_scores
    WHERE regexp_full_match(run_id, '[0-9]{14}')
), flags AS (SELECT actor_id, day, min(entered_at) AS flagged_at FROM flag_entries GROUP BY actor_id, day
), session_events AS (
    SELECT actor_id, day, received_at, CASE op_id WHEN '5300035' THEN 1 ELSE -1 END AS sign, epoch(ts) AS seconds
    FROM parsed WHERE op_id IN ('5300030', '5300035')
), now_kept AS (
    SELECT actor_id, day FROM session_events GROUP BY actor_id, day HAVING sum(sign) = 0 AND sum(sign * seconds) > 0
), exported AS (
    SELECT run_id, exported_at, actor_id, day FROM exports JOIN session_events ON received_at < exported_at
    GROUP BY ALL HAVING sum(sign) = 0 AND sum(sign * seconds) > 0)
SELECT run_id, actor_id, day, flagged_at
FROM exported JOIN now_kept USING (actor_id, day) JOIN flags USING (actor_id, day) WHERE flagged_at >= exported_at
"""

LATE_FLAG_LABELS_SQL = PARSE_CTE + r"""
SELECT actor_id, day, min(f.entered_at) AS flagged_at
FROM (SELECT DISTINCT actor_id, day FROM parsed WHERE received_at < day + INTERVAL 5 DAY) JOIN flag_entries f USING (actor_id, day)
WHERE f.entered_at < day + INTERVAL 45 DAY GROUP BY actor_id, day
"""

# Every unflagged actor-day that has a lookalike, with the greatest similarity, by comparing all pairs.
ALL_LOOKALIKES_SQL = FEATURES_CTE + r""",
slots_used AS (SELECT actor_id, day, label, unnest(features) AS x, generate_subscripts(features, 1) AS slot FROM normalized),
pairs AS (
    SELECT a.actor_id, a.day, b.actor_id AS flagged_actor_id, b.day AS flagged_day, sum(a.x * b.x) AS similarity
    FROM slots_used a JOIN slots_used b USING (slot) WHERE a.label = 1 AND b.label = 0 AND a.x > 0 AND b.x > 0 GROUP BY ALL)
SELECT * FROM pairs WHERE similarity >= 0.9
"""

"""Reference SQL (DuckDB dialect) for the feature-side reports."""

from .log_sql import DAYS_CTE

# Zero-filled op grid of the kept actor-days, labels, and rate vectors.
FEATURES_CTE = DAYS_CTE + r""",
op_counts AS (SELECT actor_id, day, op_id, count(*) AS n FROM events GROUP BY ALL),
grid AS (
    SELECT p.actor_id, p.day, p.online_hours, s.op_id, s.feature_idx, coalesce(c.n, 0) AS n
    FROM positive p CROSS JOIN slots s
    LEFT JOIN op_counts c ON c.actor_id = p.actor_id AND c.day = p.day AND c.op_id = s.op_id
),
flag_pairs AS (SELECT DISTINCT day, actor_id FROM flagged_players),
labelled AS (
    SELECT p.actor_id, p.day, p.online_hours, f.actor_id IS NOT NULL AS is_flagged,
           CASE WHEN f.actor_id IS NOT NULL THEN 0.0 ELSE 1.0 END AS label
    FROM positive p LEFT JOIN flag_pairs f ON f.day = p.day AND f.actor_id = p.actor_id
),
vectors AS (
    SELECT actor_id, day, list(n / online_hours ORDER BY feature_idx) AS rates
    FROM grid GROUP BY actor_id, day
),
features AS (SELECT l.*, v.rates FROM labelled l JOIN vectors v USING (actor_id, day)),
normalized AS (
    SELECT *, CASE WHEN norm > 0 THEN list_transform(rates, lambda x: x / norm) ELSE rates END AS features
    FROM (SELECT *, sqrt(list_sum(list_transform(rates, lambda x: x * x))) AS norm FROM features)
),
split AS (
    SELECT *, CASE WHEN CAST('0x' || substr(md5('22|' || actor_id || '|' || strftime(day, '%Y-%m-%d')), 1, 8) AS BIGINT)
                        < 3006477107 THEN 'train' ELSE 'test' END AS split
    FROM features
)
"""

ACTION_COUNTS_SQL = FEATURES_CTE + "SELECT actor_id, day, op_id, feature_idx, n FROM grid"

ACTION_RATES_SQL = FEATURES_CTE + "SELECT actor_id, day, op_id, feature_idx, n / online_hours AS rate FROM grid"

LABELLED_ACTOR_DAYS_SQL = FEATURES_CTE + "SELECT actor_id, day, is_flagged, label FROM labelled"

LABELLED_FEATURES_SQL = FEATURES_CTE + "SELECT actor_id, day, online_hours, is_flagged, label, rates FROM features"

LIBSVM_ROWS_SQL = FEATURES_CTE + "SELECT label, rates FROM features"

NORMALIZED_FEATURES_SQL = FEATURES_CTE + "SELECT actor_id, day, label, features FROM normalized"

SPLIT_EXAMPLES_SQL = FEATURES_CTE + "SELECT actor_id, day, label, split FROM split"

CLASS_BALANCE_SQL = FEATURES_CTE + "SELECT split, label, count(*) AS n FROM split GROUP BY split, label"

SPLIT_LEAKAGE_SQL = FEATURES_CTE + r"""
SELECT actor_id, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE label = 0.0) AS n_flagged
FROM split GROUP BY actor_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""

FEATURE_CONSISTENCY_SQL = FEATURES_CTE + r"""
SELECT f.actor_id, f.day, d.n_events,
       CAST(round(list_sum(f.rates) * f.online_hours) AS BIGINT) AS implied,
       CAST(round(list_sum(f.rates) * f.online_hours) AS BIGINT) = d.n_events
           AND len(f.rates) = (SELECT count(*) FROM slots) AS consistent
FROM features f JOIN days d USING (actor_id, day)
"""

OP_USAGE_SQL = FEATURES_CTE + r"""
, usage AS (
    SELECT op_id, count(*) AS n_events, count(DISTINCT actor_id) AS n_actors,
           count(DISTINCT (actor_id, day)) AS n_actor_days
    FROM events GROUP BY op_id
),
flagged_events AS (
    SELECT g.op_id, sum(g.n) AS n_flagged_events
    FROM grid g JOIN labelled l USING (actor_id, day) WHERE l.is_flagged GROUP BY g.op_id
)
SELECT s.op_id, coalesce(u.n_events, 0) AS n_events, coalesce(u.n_actors, 0) AS n_actors,
       coalesce(u.n_actor_days, 0) AS n_actor_days,
       CAST(coalesce(fe.n_flagged_events, 0) AS BIGINT) AS n_flagged_events
FROM slots s LEFT JOIN usage u USING (op_id) LEFT JOIN flagged_events fe USING (op_id)
"""

FLAGGED_RATE_PROFILE_SQL = FEATURES_CTE + r"""
SELECT s.op_id, n.is_flagged, count(*) AS n_days,
       avg(n.rates[s.feature_idx + 1]) AS mean_rate, avg(n.features[s.feature_idx + 1]) AS mean_share
FROM normalized n CROSS JOIN slots s
GROUP BY s.op_id, n.is_flagged
"""

TOP_ACTORS_PER_OP_SQL = FEATURES_CTE + r"""
SELECT op_id, CAST(rank AS INTEGER) AS rank, actor_id, day, rate FROM (
    SELECT op_id, actor_id, day, n / online_hours AS rate,
           row_number() OVER (PARTITION BY op_id ORDER BY n / online_hours DESC, actor_id, day) AS rank
    FROM grid WHERE n > 0
) WHERE rank <= 10
"""

DAILY_FUNNEL_SQL = FEATURES_CTE + r"""
SELECT d.day, sum(d.n_events) AS n_events, count(*) AS n_actor_days,
       count(*) FILTER (WHERE d.n_login = d.n_logout) AS n_balanced,
       count(*) FILTER (WHERE d.n_login = d.n_logout AND d.signed_seconds > 0) AS n_positive,
       count(*) FILTER (WHERE l.is_flagged) AS n_flagged
FROM days d LEFT JOIN labelled l USING (actor_id, day)
GROUP BY d.day
"""

ACTOR_ACTIVITY_SUMMARY_SQL = FEATURES_CTE + r"""
SELECT d.actor_id, sum(d.n_events) AS n_events, count(*) AS n_days,
       count(*) FILTER (WHERE d.n_login = d.n_logout) AS n_balanced,
       count(*) FILTER (WHERE d.n_login = d.n_logout AND d.signed_seconds > 0) AS n_positive,
       coalesce(sum(d.signed_seconds / 3600.0) FILTER (WHERE d.n_login = d.n_logout AND d.signed_seconds > 0), 0.0)
           AS total_hours,
       count(*) FILTER (WHERE l.is_flagged) AS n_flagged_days
FROM days d LEFT JOIN labelled l USING (actor_id, day)
GROUP BY d.actor_id
"""

# Saved vectors: valid rows densified to their width.
SAVED_CTE = r"""
WITH valid AS (
    SELECT * FROM saved_features
    WHERE size = 200 AND len(indices) = len("values")
      AND coalesce(list_bool_and(list_transform(indices, lambda i: i >= 0 AND i < size)), true)
      AND list_sort(indices) = indices AND len(list_distinct(indices)) = len(indices)
),
dense AS (
    SELECT example_id, label,
           list_transform(range(size), lambda i: coalesce(
               "values"[list_position(indices, CAST(i AS INTEGER))], 0.0)) AS features
    FROM valid
)
"""

RELOADED_SAVED_FEATURES_SQL = SAVED_CTE + "SELECT example_id, label, features FROM dense"

NORMALIZED_SAVED_FEATURES_SQL = SAVED_CTE + r"""
SELECT example_id, label,
       CASE WHEN norm > 0 THEN list_transform(features, lambda x: x / norm) ELSE features END AS features
FROM (SELECT *, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM dense)
"""

SAVED_FEATURE_PROFILE_SQL = SAVED_CTE + r"""
SELECT label, CAST(slot AS INTEGER) AS slot, count(*) AS n_rows,
       count(*) FILTER (WHERE x <> 0) AS n_nonzero, avg(x) AS mean_value
FROM (SELECT label, unnest(features) AS x, unnest(range(len(features))) AS slot FROM dense)
GROUP BY label, slot
"""

QUARANTINED_SAVED_FEATURES_SQL = r"""
SELECT * FROM (SELECT *, CASE
    WHEN size <> 200 THEN 'wrong_size'
    WHEN len(indices) <> len("values") THEN 'length_mismatch'
    WHEN NOT coalesce(list_bool_and(list_transform(indices, lambda i: i >= 0 AND i < size)), true)
        THEN 'index_out_of_range'
    WHEN list_sort(indices) <> indices OR len(list_distinct(indices)) <> len(indices) THEN 'indices_not_increasing'
    WHEN list_count("values") <> len("values") THEN 'null_value'
END AS reason
FROM saved_features) WHERE reason IS NOT NULL
"""


def features_cte(log_source: str = "action_log", event_filter: str = "TRUE") -> str:
    """``FEATURES_CTE`` over another set of raw lines and/or a filter on parsed lines."""
    cte = FEATURES_CTE.replace("    FROM action_log\n),\nlooked_up", f"    FROM {log_source}\n),\nlooked_up")
    return cte.replace("events AS (SELECT line_id, actor_id, day, ts, op_id FROM parsed)",
                       f"events AS (SELECT line_id, actor_id, day, ts, op_id FROM parsed WHERE {event_filter})")


_FEATURE_ROWS = " SELECT actor_id, day, online_hours, rates FROM features"

# Each byte-identical line text kept once, at its smallest line_id.
_FIRST_COPIES = "(SELECT * FROM action_log QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_id) = 1)"

DUPLICATE_IMPACT_SQL = ("WITH full_build AS (" + features_cte() + _FEATURE_ROWS + "),\n"
                        "dedup_build AS (" + features_cte(_FIRST_COPIES) + _FEATURE_ROWS + "),\n"
                        "repeats AS (" + FEATURES_CTE + r"""
    SELECT actor_id, day, sum(copies - 1) AS n_repeats
    FROM (SELECT actor_id, day, line, count(*) AS copies FROM parsed GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL)
SELECT actor_id, day, f.online_hours AS full_hours, d.online_hours AS dedup_hours,
       CAST(coalesce(r.n_repeats, 0) AS BIGINT) AS n_repeats
FROM full_build f FULL JOIN dedup_build d USING (actor_id, day)
LEFT JOIN repeats r USING (actor_id, day)
WHERE f.online_hours IS NULL OR d.online_hours IS NULL OR f.online_hours <> d.online_hours OR f.rates <> d.rates
""")

LATE_DATA_RESTATEMENT_SQL = (
    "WITH on_time AS (" + features_cte(event_filter="received_at < CAST(day AS TIMESTAMP) + INTERVAL 25 HOUR")
    + _FEATURE_ROWS + "),\nfinal_build AS (" + features_cte() + _FEATURE_ROWS + r""")
SELECT actor_id, day, o.online_hours AS on_time_hours, f.online_hours AS final_hours,
       coalesce(o.online_hours IS NOT NULL AND f.online_hours IS NOT NULL AND o.rates <> f.rates, false)
           AS rates_changed
FROM on_time o FULL JOIN final_build f USING (actor_id, day)
WHERE o.online_hours IS NULL OR f.online_hours IS NULL OR o.online_hours <> f.online_hours OR o.rates <> f.rates
""")

ACTOR_RATE_ZSCORES_SQL = FEATURES_CTE + r"""
, rated AS (SELECT op_id, actor_id, day, n / online_hours AS rate FROM grid),
stats AS (SELECT op_id, avg(rate) AS mean_rate, stddev_pop(rate) AS std_rate FROM rated GROUP BY op_id)
SELECT op_id, actor_id, day, rate, mean_rate, std_rate,
       CASE WHEN std_rate > 0 THEN (rate - mean_rate) / std_rate END AS z
FROM rated JOIN stats USING (op_id)
"""

"""Reference SQL (DuckDB dialect) for naive Bayes, which has a closed form."""

from .feature_sql import FEATURES_CTE

# Unit-length train rows, their class counts and per-slot sums.
BAYES_CTE = FEATURES_CTE + r""",
examples AS (
    SELECT n.actor_id, n.day, n.label, n.features, s.split
    FROM normalized n JOIN split s USING (actor_id, day)
),
train_slots AS (
    SELECT label, CAST(j AS INTEGER) AS feature_idx, sum(x) AS s
    FROM (SELECT label, unnest(features) AS x, unnest(range(len(features))) AS j FROM examples WHERE split = 'train')
    GROUP BY ALL
),
priors AS (
    SELECT label, ln(count(*) + 1.0) - ln((SELECT count(*) FROM examples WHERE split = 'train') + 2.0) AS log_prior
    FROM examples WHERE split = 'train' GROUP BY label
),
theta AS (
    SELECT t.label, t.feature_idx, p.log_prior,
           ln(t.s + 1.0) - ln(sum(t.s) OVER (PARTITION BY t.label) + (SELECT count(*) FROM slots)) AS log_theta
    FROM train_slots t JOIN priors p USING (label)
)
"""

BAYES_PARAMETERS_SQL = BAYES_CTE + "SELECT label, feature_idx, log_prior, log_theta FROM theta"

BAYES_PREDICTIONS_SQL = BAYES_CTE + r"""
, class_scores AS (
    SELECT e.actor_id, e.day, e.label, t.label AS class, max(t.log_prior) + sum(e.x * t.log_theta) AS score
    FROM (SELECT actor_id, day, label, unnest(features) AS x, unnest(range(len(features))) AS j
          FROM examples WHERE split = 'test') e
    JOIN theta t ON t.feature_idx = e.j
    GROUP BY ALL
)
SELECT actor_id, day, label,
       CASE WHEN max(score) FILTER (WHERE class = 1.0) > max(score) FILTER (WHERE class = 0.0) THEN 1.0 ELSE 0.0 END
           AS prediction,
       max(score) FILTER (WHERE class = 1.0) - max(score) FILTER (WHERE class = 0.0) AS margin
FROM class_scores GROUP BY actor_id, day, label
"""

"""Reference SQL (DuckDB dialect) for the reports over ``model_scores``."""


def _curve_cte(positive: str, negative: str, sign: str) -> str:
    """Cumulative counts per distinct score; ``sign`` '-' negates scores."""
    return rf"""
WITH per AS (
    SELECT run_id, model, {sign}score AS score,
           count(*) FILTER (WHERE label = {positive}) AS pos,
           count(*) FILTER (WHERE label = {negative}) AS neg
    FROM model_scores WHERE score IS NOT NULL GROUP BY ALL
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY run_id, model) AS P,
           sum(neg) OVER (PARTITION BY run_id, model) AS N
    FROM per
    WINDOW w AS (PARTITION BY run_id, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
    SELECT *, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM cum
),
points AS (
    SELECT *,
           coalesce(lag(fp) OVER o, 0) AS prev_fp, coalesce(lag(tp) OVER o, 0) AS prev_tp,
           lag(precision) OVER o AS prev_precision
    FROM curve WINDOW o AS (PARTITION BY run_id, model ORDER BY score DESC)
)
"""


def _areas_sql(positive: str, negative: str, sign: str) -> str:
    return _curve_cte(positive, negative, sign) + r"""
SELECT run_id, model, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(max(P) AS BIGINT) AS n_positive,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN
           sum((fp - prev_fp) / N * (tp / P + prev_tp / P) / 2) END AS area_roc,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN
           sum((tp - prev_tp) / P * (precision + coalesce(prev_precision, precision)) / 2) END AS area_pr,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN
           sum((tp - prev_tp) / P * (precision + coalesce(prev_precision, 1.0)) / 2) END AS area_pr_start_one
FROM points GROUP BY run_id, model
"""


THRESHOLD_CURVE_SQL = _curve_cte("1.0", "0.0", "") + r"""
SELECT run_id, model, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall,
       CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM curve
"""

SCORE_AREAS_SQL = _areas_sql("1.0", "0.0", "")

FLAGGED_SCORE_AREAS_SQL = _areas_sql("0.0", "1.0", "-")

THRESHOLD_AT_RECALL_SQL = _curve_cte("1.0", "0.0", "") + r"""
SELECT run_id, model, arg_max(score, score) AS threshold, arg_max(precision, score) AS precision,
       arg_max(recall, score) AS recall,
       arg_max(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END, score)
           AS f1
FROM curve WHERE recall >= 0.9 GROUP BY run_id, model
"""


def _prediction_sql(positive: str) -> str:
    return rf"""
WITH agg AS (
    SELECT run_id, model, count(*) AS n,
           count(*) FILTER (WHERE prediction = label) AS right_,
           count(*) FILTER (WHERE prediction = {positive} AND label = {positive}) AS tp,
           count(*) FILTER (WHERE prediction = {positive}) AS pp,
           count(*) FILTER (WHERE label = {positive}) AS ap
    FROM model_scores WHERE prediction IS NOT NULL GROUP BY ALL
),
pr AS (
    SELECT *, CASE WHEN pp > 0 THEN tp / pp END AS precision, CASE WHEN ap > 0 THEN tp / ap END AS recall FROM agg
)
SELECT run_id, model, n, right_ / n AS accuracy, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


PREDICTION_METRICS_SQL = _prediction_sql("1.0")

FLAGGED_PREDICTION_METRICS_SQL = _prediction_sql("0.0")

CONFUSION_COUNTS_SQL = r"""
SELECT run_id, model,
       count(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS tp,
       count(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS fp,
       count(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS fn,
       count(*) FILTER (WHERE prediction = 0.0 AND label = 0.0) AS tn
FROM model_scores WHERE prediction IS NOT NULL GROUP BY ALL
"""

SVM_THRESHOLD_PREDICTIONS_SQL = r"""
SELECT run_id, example_id, label, score, CASE WHEN score > 0.8 THEN 1.0 ELSE 0.0 END AS prediction
FROM model_scores WHERE model = 'svm' AND score IS NOT NULL
"""

METRIC_ROWS_CTE = ("WITH areas AS (" + SCORE_AREAS_SQL + "), preds AS (" + PREDICTION_METRICS_SQL + r"""),
report AS (
    SELECT run_id, model, 'areaUnderROC' AS metric, area_roc AS value FROM areas WHERE model IN ('svm', 'logistic')
    UNION ALL SELECT run_id, model, 'areaUnderPR', area_pr FROM areas WHERE model IN ('svm', 'logistic')
    UNION ALL SELECT run_id, model, 'accuracy', accuracy FROM preds WHERE model IN ('tree', 'forest', 'bayes')
    UNION ALL SELECT run_id, model, 'precision', precision FROM preds WHERE model IN ('tree', 'forest', 'bayes')
    UNION ALL SELECT run_id, model, 'recall', recall FROM preds WHERE model IN ('tree', 'forest', 'bayes')
    UNION ALL SELECT run_id, model, 'f1Measure', f1 FROM preds WHERE model IN ('tree', 'forest', 'bayes')
)
""")

METRIC_REPORT_SQL = METRIC_ROWS_CTE + "SELECT run_id, model, metric, value FROM report"

RUN_OVER_RUN_SQL = METRIC_ROWS_CTE + r"""
, runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run FROM (SELECT DISTINCT run_id FROM report))
SELECT c.model, c.metric, r.previous_run, c.run_id, p.value AS previous_value, c.value, c.value - p.value AS change
FROM report c JOIN runs r ON r.run_id = c.run_id
JOIN report p ON p.run_id = r.previous_run AND p.model = c.model AND p.metric = c.metric
"""

MODEL_AGREEMENT_SQL = r"""
WITH wide AS (
    SELECT run_id, example_id,
           max(prediction) FILTER (WHERE model = 'tree') AS pt, max(label) FILTER (WHERE model = 'tree') AS lt,
           max(prediction) FILTER (WHERE model = 'forest') AS pf, max(label) FILTER (WHERE model = 'forest') AS lf,
           max(prediction) FILTER (WHERE model = 'bayes') AS pb, max(label) FILTER (WHERE model = 'bayes') AS lb
    FROM model_scores WHERE prediction IS NOT NULL GROUP BY ALL
)
SELECT run_id, count(*) AS n,
       count(*) FILTER (WHERE pt = pf AND pf = pb) AS n_all_agree,
       count(*) FILTER (WHERE pt = lt AND pf = lf AND pb = lb) AS n_all_right,
       count(*) FILTER (WHERE pt <> lt AND pf <> lf AND pb <> lb) AS n_all_wrong
FROM wide WHERE pt IS NOT NULL AND pf IS NOT NULL AND pb IS NOT NULL
GROUP BY run_id
"""

BEST_MODEL_PER_RUN_SQL = "WITH areas AS (" + SCORE_AREAS_SQL + "), preds AS (" + PREDICTION_METRICS_SQL + r""")
SELECT run_id, 'score' AS kind, arg_min(model, (-area_roc, model)) AS model, max(area_roc) AS value
FROM areas WHERE area_roc IS NOT NULL GROUP BY run_id
UNION ALL
SELECT run_id, 'prediction', arg_min(model, (-f1, model)), max(f1)
FROM preds WHERE f1 IS NOT NULL GROUP BY run_id
"""

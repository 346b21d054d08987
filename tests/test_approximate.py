"""Approximate reports checked against exact answers from DuckDB, within their stated bounds."""

from botsight.plans import feature_reports as FR
from botsight.plans import feature_sql as FQ
from botsight.plans import log_reports as LR
from botsight.plans import log_sql as LQ
from botsight.plans import score_reports as SR
from botsight.plans import score_sql as SQ
from oracle import duckdb_rows


def test_distinct_actors_per_day_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(LQ.DAY_EVENT_COUNTS_SQL, sf001)
    approx = {r["day"]: r for r in LR.approx_distinct_actors_per_day(spark, sf001).collect()}
    assert set(approx) == {day for day, _, _ in exact}
    for day, n_events, n_actors in exact:
        assert approx[day]["n_events"] == n_events
        assert abs(approx[day]["approx_actors"] - n_actors) <= 0.05 * n_actors


def test_rate_quantiles_lie_within_one_percent_of_rank(spark, sf001):
    _, rates = duckdb_rows(FQ.ACTION_RATES_SQL, sf001)
    by_op = {}
    for _, _, op_id, _, rate in rates:
        by_op.setdefault(op_id, []).append(rate)
    for row in FR.approx_rate_quantiles(spark, sf001).collect():
        values = sorted(by_op[row["op_id"]])
        n = len(values)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.95, row["p95"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    sql = LQ.PARSE_CTE + "SELECT actor_id, count(*) FROM events GROUP BY actor_id"
    _, counts = duckdb_rows(sql, sf001)
    total = sum(c for _, c in counts)
    got = {r["actor_id"]: r["est_events"] for r in LR.approx_busiest_actors(spark, sf001).collect()}
    exact = dict(counts)
    assert {a for a, c in counts if c >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.005 * total for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * total for a in got)


def test_binned_areas_within_tolerance_of_exact(spark, sf001):
    _, exact = duckdb_rows(SQ.SCORE_AREAS_SQL, sf001)
    binned = {(r["run_id"], r["model"]): r for r in SR.binned_score_metrics(spark, sf001).collect()}
    for run_id, model, _, _, roc, pr, _ in exact:
        assert abs(binned[(run_id, model)]["area_roc"] - roc) <= 0.01
        assert abs(binned[(run_id, model)]["area_pr"] - pr) <= 0.01

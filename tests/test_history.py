"""Reports on earlier activity: against SQL, and on rows made up for the test."""

import datetime as dt

import pytest

from botsight.operators import history as H
from botsight.plans import history_reports as HR
from botsight.plans import history_sql as HQ
from oracle import assert_matches_sql

DAY = dt.date(2016, 4, 10)


@pytest.mark.parametrize("report, sql", [
    (HR.behaviour_changes, HQ.BEHAVIOUR_CHANGES_SQL),
    (HR.last_activity_before_flag, HQ.LAST_ACTIVITY_SQL),
    (HR.active_and_returning_actors, HQ.ACTIVE_AND_RETURNING_SQL),
])
def test_reports_match_sql(spark, sf001, report, sql):
    assert_matches_sql(report(spark, sf001), sql, sf001)


def test_behaviour_is_compared_with_earlier_days_only(spark):
    rows = [("a", 0, {0: 2, 1: 2}), ("a", 1, {0: 1, 1: 1, 2: 2}), ("b", 0, {0: 1}), ("c", 3, {2: 5}), ("c", 9, {2: 1})]
    days = spark.createDataFrame([(a, DAY + dt.timedelta(d), n) for a, d, n in rows], "actor_id string, day date, op_counts map<int, bigint>")
    found = {(r["actor_id"], (r["day"] - DAY).days): (r["n_earlier_days"], round(r["similarity"], 6)) for r in H.behaviour_changes(days).collect()}
    assert found == {("a", 1): (1, 0.57735), ("c", 9): (1, 1.0)}
    later = days.union(spark.createDataFrame([("a", DAY + dt.timedelta(2), {1: 9})], days.schema))
    again = {(r["actor_id"], (r["day"] - DAY).days): (r["n_earlier_days"], round(r["similarity"], 6)) for r in H.behaviour_changes(later).collect()}
    assert {k: v for k, v in again.items() if k != ("a", 2)} == found


def at(day, second):
    return dt.datetime(2016, 4, day) + dt.timedelta(seconds=second)


def test_last_activity(spark):
    """Ties in time, entries before any event, days between, actors never seen and missing actors."""
    events = [(1, "a", at(1, 50), "x"), (3, "a", at(1, 90), "y"), (2, "a", at(1, 90), "z"), (9, "a", at(5, 0), "late"), (4, "b", at(2, 0), "x")]
    entries = [(1, at(1, 90), "a"), (2, at(1, 49), "a"), (3, at(4, 86399), "a"), (4, at(1, 89), "a"), (5, at(3, 0), " b"), (6, at(3, 0), None), (7, at(1, 90), "a")]
    found = H.last_activity_before(
        spark.createDataFrame([(i, t, DAY, a) for i, t, a in entries], "entry_id long, entered_at timestamp_ntz, day date, actor_id string"),
        spark.createDataFrame(events, "line_id long, actor_id string, ts timestamp_ntz, op_id string"))
    assert {r["entry_id"]: (r["last_line_id"], r["last_op_id"], r["idle_seconds"]) for r in found.collect()} == {
        1: (3, "y", 0), 2: (None, None, None), 3: (3, "y", 3 * 86400 + 86309), 4: (1, "x", 39), 5: (None, None, None), 6: (None, None, None), 7: (3, "y", 0)}


def test_sketches_stay_within_their_error(spark):
    """More actors than a sketch has entries, some of them on both days."""
    events = spark.range(60_000).selectExpr("date'2016-04-10' AS day", "cast(id AS string) AS actor_id").unionByName(
        spark.range(40_000, 90_000).selectExpr("date'2016-04-11' AS day", "cast(id AS string) AS actor_id"))
    found = {(r["day"].day, r["window_days"]): r for r in H.active_and_returning(H.daily_actor_sketches(events)).collect()}
    assert abs(found[11, 1]["n_active"] - 50_000) < 2500 and abs(found[11, 1]["n_returning"] - 20_000) < 4500
    assert abs(found[11, 7]["n_active"] - 90_000) < 4500 and found[11, 7]["n_returning"] == 0

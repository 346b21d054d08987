"""Reports on what earlier runs knew: against SQL, and on rows made up for the test."""

import datetime as dt
import os

import pytest

from botsight.operators import hindsight as HS
from botsight.plans import hindsight_reports as HR
from botsight.plans import play_sql as PQ
from botsight.plans.context import DetectionInputs
from oracle import assert_matches_sql

DAY = dt.date(2016, 4, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_labels_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(HR.stale_labels(spark, data_dir), PQ.STALE_LABELS_SQL, data_dir)


def at(hours):
    return dt.datetime(2016, 4, 4) + dt.timedelta(hours=hours)


def test_stale_labels_need_the_row_in_the_export_and_today(spark):
    """Rows incomplete at the export, spoiled later, or flagged before it are left out."""
    log = [("a", "5300030", 1, 2), ("a", "5300035", 3, 4),
           ("late", "5300030", 1, 2), ("late", "5300035", 3, 30),
           ("spoiled", "5300030", 1, 2), ("spoiled", "5300035", 3, 4), ("spoiled", "5300030", 5, 40),
           ("known", "5300030", 1, 2), ("known", "5300035", 3, 4)]
    lines = spark.createDataFrame([(i, a, DAY, at(ts), op, at(r)) for i, (a, op, ts, r) in enumerate(log)],
                                  "line_id long, actor_id string, day date, ts timestamp_ntz, op_id string, received_at timestamp_ntz")
    flags = [("a", 20), ("a", 50), ("late", 50), ("spoiled", 50), ("known", 9), ("known", 50), ("absent", 50)]
    entries = spark.createDataFrame([(i, at(h), DAY, a) for i, (a, h) in enumerate(flags)], "entry_id long, entered_at timestamp_ntz, day date, actor_id string")
    exports = [("first", at(10)), ("second", at(20)), ("third", at(45))]
    found = {(r["run_id"], r["actor_id"]): r["flagged_at"] for r in HS.stale_labels(lines, entries, exports).collect()}
    assert found == {("first", "a"): at(20), ("second", "a"): at(20), ("third", "late"): at(50)}
    assert HS.stale_labels(lines, entries, []).count() == 0


def test_backtest_counts_what_was_known(spark, data_root):
    """Each week's training rows equal a full build from only the lines received before it."""
    data_dir = os.path.join(data_root, "sf0.001")
    weeks = {r["week_start"]: r for r in HR.backtest_detection(spark, data_dir).collect()}
    full = DetectionInputs(spark, data_dir)
    assert sum(r["n_scored"] for r in weeks.values()) == full.positive.count()
    assert all(monday.weekday() == 0 for monday in weeks)
    for monday in (min(weeks), max(weeks)):
        known = full.with_lines(full.action_log.where(f"received_at < timestamp_ntz'{monday} 00:00:00'")).positive
        assert weeks[monday]["n_train"] == known.count()
    assert weeks[min(weeks)]["area_roc"] is None
